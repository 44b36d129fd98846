"""Column expressions for timezone-naive timestamps.

Bars use exchange-local time without a time zone. Avoid ``date_trunc``, ``timestampdiff`` and ``date_format``:
they convert through the session time zone, which shifts values that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring, when

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def strip_fractional_seconds(text: Column) -> Column:
    """Remove fractional seconds from a timestamp string."""
    return substring(text, 1, _TIMESTAMP_LENGTH)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time, truncated to whole seconds. Return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        strip_fractional_seconds(text).try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal without any time zone conversion."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def bar_date() -> Column:
    """Return the calendar date on which a bar starts."""
    return col("ts").cast("date")
