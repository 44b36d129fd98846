"""Parse raw files into typed, validated, deduplicated bars.

The input is one row per file, with its relative ``file_path`` and its ``body``, so the same transformations
work on a folder, a file stream and an archive table.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from barlake.functions.paths import parse_series_path
from barlake.functions.prices import finite_or_null
from barlake.functions.times import parse_timestamp
from barlake.schemas import (
    BAR_KEY,
    MEASURES,
    RAW_RECORD,
    RECORD_COLUMNS,
    SERIES,
    TEXT_FIELDS,
    schema,
)
from barlake.scratch import unique_name

# Deduplication keeps the greatest record by these columns. Volume is first because later downloads include more of it.
DEDUP_ORDER_COLUMNS = ["volume", "close_price", "open_price", "high_price", "low_price"]

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SINGLE_LINE_PATTERN = rf'^(?:[^"\r\n]++|{_JSON_STRING_PATTERN})*+(?:\r?\n|\r)?\z'
_ENVELOPE_SCHEMA = schema(parts=ArrayType(ArrayType(RAW_RECORD)))


def is_json_file() -> Column:
    """Return whether ``file_path`` ends in ``.json``. Cleaning ignores all other files."""
    return col("file_path").endswith(".json")


def with_series(files: DataFrame) -> DataFrame:
    """Filter to JSON files and add ``ticker`` and ``bar_interval`` from the path, or nulls if it does not match."""
    return files.filter(is_json_file()).withColumns(parse_series_path(col("file_path")))


def series_files(files: DataFrame) -> DataFrame:
    """Return the JSON files whose path identifies a series."""
    return with_series(files).filter(col("ticker").isNotNull())


def find_unmatched_files(files: DataFrame) -> DataFrame:
    """Return the JSON files whose path does not identify a series."""
    return with_series(files).filter(col("ticker").isNull())


def with_records(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``, which is null unless the body is a single-line JSON array of objects.

    Spark's parser accepts a bare object and ignores trailing text, so the body is wrapped in an array between two
    unique sentinels. These parse as the first and third elements only if the body is exactly one JSON value.
    """
    token = unique_name()
    sentinel = json.dumps([{"begin": token}])
    envelope = concat(lit(f'{{"parts":[{sentinel},'), "body", lit(f",{sentinel}]}}"))
    parsed = from_json(envelope, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})
    # Unpack through a generator to block predicate pushdown, which would parse the JSON twice.
    unpacked = files.select(
        "*", inline(array(when(_is_single_line(col("body")), parsed)))
    )
    prefix, records, suffix = (get("parts", index) for index in range(3))
    sentinels_match = (get(prefix, 0)["begin"] == token) & (
        get(suffix, 0)["begin"] == token
    )
    is_valid = sentinels_match & ~exists(records, lambda record: record.isNull())
    return unpacked.withColumn("records", when(is_valid, records)).drop("body", "parts")


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` of files that :func:`with_records` cannot parse, such as truncated or empty ones."""
    return with_records(files).filter(col("records").isNull()).select("file_path")


def record_columns(record: Column) -> list[Column]:
    """Map the eight fields of a parsed record to named columns, replacing non-finite numbers with null."""
    return [
        (
            record[field] if field in TEXT_FIELDS else finite_or_null(record[field])
        ).alias(column)
        for field, column in RECORD_COLUMNS.items()
    ]


def parse_raw_records(files: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_series` into one row per raw record, skipping unreadable files."""
    exploded = with_records(files).select(
        "file_path", *SERIES, explode("records").alias("record")
    )
    return exploded.select("file_path", *SERIES, *record_columns(col("record")))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a close price and a valid timestamp, added as ``ts``. Other measures may be null."""
    ts = when(col("close_price").isNotNull(), parse_timestamp(col("begin_text")))
    # The generator blocks predicate pushdown, which would decode the record twice.
    return records.withColumn("ts", explode(array(ts))).filter(col("ts").isNotNull())


def dedup_aggregate() -> Column:
    """Return an aggregate that selects one whole record among duplicate bars, regardless of row order."""
    return F.max(struct(*DEDUP_ORDER_COLUMNS))


def deduplicate(bars: DataFrame) -> DataFrame:
    """Return one row per bar key. Partial aggregation before the shuffle keeps duplicates from causing skew."""
    deduplicated = bars.groupBy(*BAR_KEY).agg(dedup_aggregate().alias("kept"))
    return deduplicated.select(
        *BAR_KEY, *(col("kept")[name].alias(name) for name in MEASURES)
    )


def clean_bars(files: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate the output of :func:`series_files` into Silver rows."""
    return deduplicate(filter_valid_records(parse_raw_records(files)))


def _is_single_line(body: Column) -> Column:
    """Check that a body is one line with valid JSON strings. Substring checks let most bodies skip the slow regex."""
    needs_regex_check = greatest(
        *(body.contains(character) for character in "\n\r\t\\")
    )
    return ~needs_regex_check | body.rlike(_SINGLE_LINE_PATTERN)
