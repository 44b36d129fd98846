"""Download planning. A *chunk* is one raw file: a year of daily bars or a month of minute bars for one ticker."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    try_divide,
    when,
)

from barlake.functions.paths import parse_chunk_path, build_chunk_path, top_name
from barlake.functions.tickers import (
    DAILY_CODE,
    MARKET_INDEX,
    MINUTE_CODE,
    instrument_route,
    interval_label,
    looks_like_ticker,
    normalize_ticker,
)
from barlake.operators.ordering import with_global_row_number
from barlake.operators.series import cumulative_frame
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize

DEFAULT_YEARS_BACK = 3
EARLIEST_YEAR = 1900

# Outcomes of a planned chunk: downloaded and saved, already stored, or no file written.
SAVED, SKIPPED, EMPTY = "SUCCESS", "SKIP", "EMPTY"

# The download phase advances a load task's progress from 10 to 70 percent.
DOWNLOAD_STARTS_AT, DOWNLOAD_ENDS_AT = 10, 70


def plan_chunks(
    requests: DataFrame, as_of: date, indexes: Collection[str] = (MARKET_INDEX,)
) -> DataFrame:
    """Return one row per distinct chunk covered by the load requests, with its path, dates and feed route.

    All requested ranges end at ``as_of``, so only the longest per ticker is expanded, which avoids duplicates.
    """
    last_month = when(col("chunk_year") == as_of.year, as_of.month).otherwise(12)
    whole_year_and_months = array_prepend(
        sequence(lit(1), last_month), lit(None).cast("int")
    )
    return (
        _explode_requests(requests, as_of)
        .groupBy("ticker")
        .agg(F.min("first_year").alias("first_year"))
        .withColumn("chunk_year", explode(sequence("first_year", lit(as_of.year))))
        .withColumn("chunk_month", explode(whole_year_and_months))
        .transform(_build_download_plan, indexes)
    )


def plan_refetch(
    files: DataFrame, indexes: Collection[str] = (MARKET_INDEX,)
) -> DataFrame:
    """Build a download plan for existing chunk files, with the same schema as :func:`plan_chunks`."""
    chunks = files.withColumns(parse_chunk_path(col("file_path"))).filter("is_chunk")
    return _build_download_plan(
        chunks.withColumn("ticker", top_name("file_path")), indexes
    )


def with_chunk_dates(chunks: DataFrame) -> DataFrame:
    """Add ``date_from`` and ``date_till``: the first and last day of a chunk's calendar month or year."""
    first_day = make_date("chunk_year", coalesce("chunk_month", lit(1)), lit(1))
    last_day = F.last_day(
        make_date("chunk_year", coalesce("chunk_month", lit(12)), lit(1))
    )
    return chunks.withColumns({"date_from": first_day, "date_till": last_day})


def filter_open_chunks(plan: DataFrame, as_of: date) -> DataFrame:
    """Return the planned chunks whose date range includes ``as_of``."""
    return plan.filter(lit(as_of).between(col("date_from"), col("date_till")))


def mark_stored(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``stored``: whether a file exists at the chunk's exact path, regardless of its contents."""
    stored_paths = files.select("file_path", lit(True).alias("stored"))
    return plan.join(stored_paths, "file_path", "left").fillna({"stored": False})


def chunk_outcomes(chunks: DataFrame) -> DataFrame:
    """Add each planned chunk's ``outcome``, derived from ``stored``, ``failed`` and ``row_count``.

    In the input, ``failed`` and ``row_count`` are null for chunks unknown to the feed.
    """
    is_failed = coalesce("failed", lit(False))
    is_saved = ~is_failed & (col("row_count") > 0)
    return chunks.withColumns(
        {
            "outcome": when(col("stored"), SKIPPED)
            .when(is_saved, SAVED)
            .otherwise(EMPTY),
            "row_count": when(col("stored"), None)
            .when(is_saved, col("row_count"))
            .otherwise(0),
            "failed": is_failed,
        }
    )


def summarize_outcomes(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Count a download run's chunks by outcome and sum its saved rows, optionally grouped by ``group_cols``."""
    outcome = col("outcome")
    return outcomes.groupBy(*group_cols).agg(
        count("*").alias("processed_chunks"),
        count_if(outcome == SAVED).alias("saved_chunks"),
        count_if(outcome == SKIPPED).alias("skipped_chunks"),
        count_if(outcome == EMPTY).alias("empty_chunks"),
        count_if("failed").alias("failed_chunks"),
        coalesce(F.sum("row_count"), lit(0)).alias("saved_rows"),
    )


def compute_request_progress(
    requests: DataFrame, files: DataFrame, as_of: date
) -> DataFrame:
    """Return the stored and pending chunk counts and the progress percentage for each load request.

    Counts are pre-aggregated per ticker and start year, so each request joins to one row per ticker
    instead of being exploded into chunks.
    """
    year_onward_frame = cumulative_frame(
        Window.partitionBy("ticker").orderBy(desc("first_year"))
    )
    coverage = (
        mark_stored(plan_chunks(requests, as_of), files)
        .groupBy("ticker", col("chunk_year").alias("first_year"))
        .agg(
            count("*").alias("total"),
            count_if("stored").alias("done"),
            F.min(when(~col("stored"), col("file_path"))).alias("pending"),
        )
        .withColumns(
            {
                "total": F.sum("total").over(year_onward_frame),
                "done": F.sum("done").over(year_onward_frame),
                "pending": F.min("pending").over(year_onward_frame),
            }
        )
    )
    request_ranges = (
        _explode_requests(requests, as_of)
        .select("request_id", "ticker", "first_year")
        .distinct()
    )
    joined = join_lookup(
        request_ranges,
        materialize(coverage),
        ["ticker", "first_year"],
        "inner",
        "request_id",
    )
    total, done = (coalesce(F.sum(name), lit(0)) for name in ("total", "done"))
    progress = DOWNLOAD_STARTS_AT + floor(
        try_divide((DOWNLOAD_ENDS_AT - DOWNLOAD_STARTS_AT) * done, total)
    )
    return (
        joined.unionByName(requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            total.alias("total_chunks"),
            done.alias("done_chunks"),
            (total - done).alias("pending_chunks"),
            F.min("pending").alias("first_pending"),
            progress.cast("int").alias("progress"),
        )
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's top-level folder, size and any chunk metadata parsed from its path."""
    inventory = files.select(
        "file_path", top_name("file_path").alias("top_name"), "size_bytes"
    )
    return inventory.withColumns(parse_chunk_path(col("file_path")))


def list_stored_tickers(files: DataFrame) -> DataFrame:
    """Return the raw folder's top-level names that look like tickers, each with its ``file_count``."""
    file_counts = files.groupBy(top_name("file_path").alias("ticker")).agg(
        count("*").alias("file_count")
    )
    return file_counts.filter(looks_like_ticker(col("ticker")))


def discover_tickers(files: DataFrame) -> DataFrame:
    """Return the tickers from :func:`list_stored_tickers`, numbered in alphabetical order."""
    numbered = with_global_row_number(list_stored_tickers(files), ["ticker"], "list_no")
    return numbered.select("ticker", col("list_no").cast("int"), "file_count")


def find_incomplete_chunks(files: DataFrame, as_of: date) -> DataFrame:
    """Return chunks written before their period ended. They count as stored, so they are never backfilled.

    ``missing_days`` counts the calendar days after the write, up to the earlier of the period end and ``as_of``.
    """
    landed_on = col("modified_at").cast("date")
    chunks = (
        files.withColumns(parse_chunk_path(col("file_path")))
        .filter("is_chunk")
        .transform(with_chunk_dates)
    )
    coverage_end = greatest(landed_on, date_sub("date_from", 1))
    missing_days = datediff(least("date_till", lit(as_of)), coverage_end)
    return chunks.filter(landed_on <= col("date_till")).select(
        "file_path",
        top_name("file_path").alias("ticker"),
        "bar_interval",
        "date_from",
        "date_till",
        landed_on.alias("landed_on"),
        greatest(missing_days, lit(0)).alias("missing_days"),
        (col("date_till") >= as_of).alias("still_open"),
    )


def _build_download_plan(chunks: DataFrame, indexes: Collection[str]) -> DataFrame:
    """Derive the path, interval, dates and feed route for each ``ticker``, ``chunk_year`` and ``chunk_month``."""
    ticker = col("ticker")
    year = col("chunk_year")
    month = col("chunk_month")
    interval_code = when(month.isNull(), DAILY_CODE).otherwise(MINUTE_CODE)
    plan = chunks.select(
        build_chunk_path(ticker, year, month).alias("file_path"),
        ticker,
        interval_label(interval_code).alias("bar_interval"),
        interval_code.alias("interval_code"),
        year,
        month,
    )
    return with_chunk_dates(plan).withColumns(instrument_route(ticker, indexes))


def _explode_requests(requests: DataFrame, as_of: date) -> DataFrame:
    """Explode requests into one row per ``ticker``, with its ``first_year``. Skip negative ``years_back``."""
    years_back = coalesce("years_back", lit(DEFAULT_YEARS_BACK))
    first_year = greatest(as_of.year - years_back, lit(EARLIEST_YEAR))
    return (
        requests.filter(years_back >= 0)
        .withColumn("typed", explode("tickers"))
        .withColumns({"ticker": normalize_ticker("typed"), "first_year": first_year})
        .filter(col("ticker").isNotNull())
    )
