"""Parse feed attempts: resolve each request's response, track chunk pagination and extract page records.

An *attempt* is a single HTTP call for one page of one chunk. A page is a JSON object whose ``candles`` member
has a header, ``columns``, and positional rows, ``data``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    reverse,
    row_number,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from barlake.functions.tickers import interval_label
from barlake.operators.cleaning import filter_valid_records
from barlake.schemas import (
    BAR_KEY,
    CHUNK_KEY,
    MEASURES,
    NUMBER_FIELDS,
    RECORD_COLUMNS,
    TEXT_FIELDS,
)

# Feed protocol: page size, maximum attempts per request, and retryable HTTP statuses.
PAGE_ROWS = 500
MAX_ATTEMPTS = 6
HTTP_OK, HTTP_THROTTLED = 200, 429
RETRY_STATUSES = (429, 500, 502, 503, 504)

_PLAIN_DECIMAL = r"^-?\d+(?:\.\d+)?\z"


def decode_pages(attempts: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with the attempt's columns, ``row_no`` and the record's fields.

    Cells are mapped to fields using each page's header. If a row and the header differ in length, both are
    truncated to the shorter one. For duplicate column names, the last cell is used.
    """
    passthrough_cols = [name for name in attempts.columns if name != "body"]
    pages = _with_parsed_page(attempts).select(
        *passthrough_cols,
        try_variant_get("page", "$[0].candles.columns", "array<string>").alias(
            "header"
        ),
        try_variant_get("page", "$[0].candles.data", "array<array<variant>>").alias(
            "data"
        ),
    )
    exploded = pages.select(
        *passthrough_cols, "header", posexplode("data").alias("position", "cells")
    ).select(
        *passthrough_cols,
        (col("position") + 1).alias("row_no"),
        reverse(F.slice("header", 1, array_size("cells"))).alias("names_backwards"),
        reverse(F.slice("cells", 1, array_size("header"))).alias("cells_backwards"),
    )
    converted = exploded.withColumns(
        {
            "texts": _extract_fields(TEXT_FIELDS, _parse_text),
            "numbers": _extract_fields(NUMBER_FIELDS, _parse_number),
        }
    )
    values = {field: col("texts")[index] for index, field in enumerate(TEXT_FIELDS)}
    values |= {
        field: col("numbers")[index] for index, field in enumerate(NUMBER_FIELDS)
    }
    return converted.select(
        *passthrough_cols,
        "row_no",
        *(values[field].alias(name) for field, name in RECORD_COLUMNS.items()),
    )


def parse_page_bars(attempts: DataFrame) -> DataFrame:
    """Return the valid records of all valid pages as bars, without deduplicating."""
    records = decode_pages(attempts).withColumn(
        "bar_interval", interval_label(col("interval_code"))
    )
    return filter_valid_records(records).select(*BAR_KEY, *MEASURES)


def scan_chunks(attempts: DataFrame) -> DataFrame:
    """Replay each chunk's pagination from the first page until a partial page or a failed request.

    Returns the chunk key, ``failed``, the ordered ``page_ids`` of the non-empty pages received, their
    ``row_count``, the ``last_offset`` requested and the ``last_status`` received. Bodies are reduced to a row
    count before any shuffle, and attempts to one response per request. The list collected per chunk therefore
    holds only four numbers per page, and a full month of minute bars has ninety pages.
    """
    responses = collect_list(
        struct("start_offset", "response_id", "http_status", "page_rows")
    )
    chunks = (
        resolve_responses(attempts)
        .groupBy(*CHUNK_KEY)
        .agg(sort_array(responses).alias("answers"))
    )
    final_state = aggregate(
        "answers", struct(*_initial_scan_state()), _advance_scan_state
    )
    return chunks.select(*CHUNK_KEY, inline(array(final_state))).drop("reading")


def get_failed_chunks(attempts: DataFrame) -> DataFrame:
    """Return the failed chunks, with the ``cause`` and the number of rows received but discarded."""
    status = col("last_status")
    cause = when(status.isNull(), "retries_exhausted").when(
        status == HTTP_OK, "broken_page"
    )
    failed = scan_chunks(attempts).filter("failed")
    return failed.select(
        *CHUNK_KEY,
        col("row_count").alias("discarded_rows"),
        status.alias("http_status"),
        cause.otherwise("refused").alias("cause"),
    )


def resolve_responses(attempts: DataFrame) -> DataFrame:
    """Return the ``response_id``, ``http_status`` and ``page_rows`` of each request's final response.

    The final response is the first non-retryable attempt within the retry limit. ``page_rows``
    is null if there is no such attempt or it is not a valid page.
    """
    request_key = [*CHUNK_KEY, "start_offset"]
    data = try_variant_get("page", "$[0].candles.data", "array<boolean>")
    page_rows = when(col("page").isNotNull(), coalesce(array_size(data), lit(0)))
    attempt_no = row_number().over(
        Window.partitionBy(*request_key).orderBy("response_id")
    )
    is_final = ~col("http_status").isin(*RETRY_STATUSES)
    return (
        _with_parsed_page(attempts)
        .select(
            *request_key, "response_id", "http_status", page_rows.alias("page_rows")
        )
        .withColumn("attempt_no", attempt_no)
        .filter(col("attempt_no") <= MAX_ATTEMPTS)
        .groupBy(*request_key)
        .agg(
            F.min(
                when(is_final, struct("response_id", "http_status", "page_rows"))
            ).alias("answer")
        )
        .select(*request_key, "answer.*")
    )


def status_counts() -> list[Column]:
    """Return aggregates that count attempts in total and in five categories based only on HTTP status."""
    status = col("http_status")
    is_server_error = status.between(500, 599)
    return [
        count("*").alias("attempts"),
        count_if(status == HTTP_OK).alias("answered"),
        count_if(status == HTTP_THROTTLED).alias("throttled"),
        count_if(is_server_error).alias("server_errors"),
        count_if(status.isNull()).alias("no_answer"),
        count_if(~status.isin(HTTP_OK, HTTP_THROTTLED) & ~is_server_error).alias(
            "other_errors"
        ),
    ]


def _with_parsed_page(attempts: DataFrame) -> DataFrame:
    """Add ``page``: the body wrapped in a one-element JSON array, or null if it is not a valid page.

    The parser ignores trailing text after the first value; wrapping turns it into a parse error or a second
    element. The explode blocks predicate pushdown, which would otherwise parse the body twice.
    """
    # JSON allows duplicate keys, with the last value taking precedence. Spark only accepts them with this option.
    attempts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    body = col("body")
    has_outer_braces = body.rlike(r"^\s*\{") & substring_index(body, "}", -1).rlike(
        r"^\s*\z"
    )
    parsed = try_parse_json(concat(lit("["), body, lit("]")))
    candidate = when((col("http_status") == HTTP_OK) & has_outer_braces, parsed)
    is_single_value = try_variant_get("page", "$[1]", "variant").isNull()
    return attempts.withColumn("page", explode(array(candidate))).withColumn(
        "page", when(is_single_value, col("page"))
    )


def _extract_fields(
    fields: Sequence[str], convert: Callable[[Column], Column]
) -> Column:
    """Return an array with the last matching cell for each field, converted with ``convert``.

    With one expression per field, the generated method would be too large for the JVM to compile and 3x slower.
    """

    def get_last_cell(field: Column) -> Column:
        return get(
            "cells_backwards", array_position("names_backwards", field).cast("int") - 1
        )

    return transform(transform(lit(list(fields)), get_last_cell), convert)


def _parse_text(cell: Column) -> Column:
    return cell.try_cast("string")


def _parse_number(cell: Column) -> Column:
    """Cast a JSON number or a plain decimal string to double; return null for any other cell."""
    needs_validation = schema_of_variant(cell).isin("STRING", "BOOLEAN")
    return when(
        ~needs_validation | _parse_text(cell).rlike(_PLAIN_DECIMAL),
        cell.try_cast("double"),
    )


def _initial_scan_state() -> list[Column]:
    return [
        lit(True).alias("reading"),
        lit(False).alias("failed"),
        array().cast("array<bigint>").alias("page_ids"),
        lit(0).cast("long").alias("row_count"),
        lit(0).alias("last_offset"),
        lit(None).cast("int").alias("last_status"),
    ]


def _advance_scan_state(done: Column, answer: Column) -> Column:
    """Apply a response to a chunk's scan state if the scan is active and the response is at the expected offset."""
    page_rows = zeroifnull(answer["page_rows"])
    offset = answer["start_offset"]
    appended_page_ids = array_append(done["page_ids"], answer["response_id"])
    next_state = struct(
        (page_rows >= PAGE_ROWS).alias("reading"),
        answer["page_rows"].isNull().alias("failed"),
        when(page_rows > 0, appended_page_ids)
        .otherwise(done["page_ids"])
        .alias("page_ids"),
        (done["row_count"] + page_rows).alias("row_count"),
        when(page_rows >= PAGE_ROWS, offset + page_rows)
        .otherwise(offset)
        .alias("last_offset"),
        answer["http_status"].alias("last_status"),
    )
    return when(done["reading"] & (offset == done["row_count"]), next_state).otherwise(
        done
    )
