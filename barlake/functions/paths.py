"""Path expressions for raw files and exports. A raw file's series is identified only by its path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from barlake.schemas import DAILY, MINUTE

# Matches /<ticker>/<interval>/, where the ticker is three to six uppercase letters or digits.
SERIES_DIR_PATTERN = r"/([A-Z0-9]{3,6})/(1[dm])/"

# Matches the temporary file name used while a write is in progress.
TEMP_FILE_PATTERN = r"\.[0-9a-f]{12}\.unfinished"

_DAILY_CHUNK_PATTERN = r"^[^/]+/1d/(\d{4})\.json\z"
_MINUTE_CHUNK_PATTERN = r"^[^/]+/1m/(\d{4})/(0[1-9]|1[0-2])\.json\z"
_UNSAFE_CHARACTERS = r"\x00-\x1f%:*?\"<>|\\\[\]{}"


def build_chunk_path(ticker: Column, year: Column, month: Column) -> Column:
    """Build the path of a chunk: a year of daily bars if ``month`` is null, otherwise a month of minute bars."""
    daily_path = format_string(f"%s/{DAILY}/%d.json", ticker, year)
    minute_path = format_string(f"%s/{MINUTE}/%d/%02d.json", ticker, year, month)
    return when(month.isNull(), daily_path).otherwise(minute_path)


def parse_chunk_path(path: Column) -> dict[str, Column]:
    """Parse a path built by :func:`build_chunk_path`. Other paths yield a false ``is_chunk`` and null fields."""
    is_daily = path.rlike(_DAILY_CHUNK_PATTERN)
    is_minute = path.rlike(_MINUTE_CHUNK_PATTERN)

    def extract_int(pattern: str, group: int) -> Column:
        return regexp_extract(path, pattern, group).try_cast("int")

    return {
        "is_chunk": is_daily | is_minute,
        "bar_interval": when(is_daily, DAILY).when(is_minute, MINUTE),
        "chunk_year": coalesce(
            extract_int(_DAILY_CHUNK_PATTERN, 1), extract_int(_MINUTE_CHUNK_PATTERN, 1)
        ),
        "chunk_month": extract_int(_MINUTE_CHUNK_PATTERN, 2),
    }


def parse_series_path(path: Column) -> dict[str, Column]:
    """Extract ``ticker`` and ``bar_interval`` from a relative path. Both are null if the path does not match."""
    rooted_path = concat(lit("/"), path)
    return {
        name: nullif(regexp_extract(rooted_path, SERIES_DIR_PATTERN, group), lit(""))
        for group, name in enumerate(["ticker", "bar_interval"], start=1)
    }


def top_name(path: Column | str) -> Column:
    """Return the first segment of a relative path."""
    return substring_index(path, "/", 1)


def escape_name(name: Column, extra_chars: str = "") -> Column:
    """Percent-encode characters that file systems reject or treat as globs, plus any in ``extra_chars``."""
    unsafe_pattern = f"[{_UNSAFE_CHARACTERS}{extra_chars}]"

    def encode(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    return when(
        name.rlike(unsafe_pattern), array_join(transform(split(name, ""), encode), "")
    ).otherwise(name)


def escape_hidden_path(path: Column) -> Column:
    """Escape segments that Spark's readers would treat as hidden or that would allow path traversal."""
    return _escape_reserved_segments(
        regexp_replace(
            regexp_replace(path, r"(?<![^/])\.", "%2E"), r"(?<![^/])_", "%5F"
        )
    )


def escape_path(path: Column) -> Column:
    """Escape a relative path for storage. Ordinary paths are unchanged, even with a leading ``_`` or ``.``."""
    return _escape_reserved_segments(escape_name(path))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs. Return null if the encoding is invalid."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def unescape_path(path: Column) -> Column:
    """Reverse :func:`escape_path`, preserving any percent sign that it could not have produced."""
    with_empty_segments = regexp_replace(path, r"(?<![^/])%(?![^/])", "")
    return percent_decode(
        regexp_replace(with_empty_segments, "%(?![0-7][0-9A-F])", "%25")
    )


def _escape_reserved_segments(path: Column) -> Column:
    """Escape reserved path segments: ``.``, ``..``, temporary file names and empty segments."""
    dot_escaped_path = regexp_replace(
        path, rf"(?<![^/])(?=(?:\.\.?|{TEMP_FILE_PATTERN})(?![^/]))\.", "%2E"
    )
    return regexp_replace(dot_escaped_path, r"(?<![^/])(?![^/])", "%")
