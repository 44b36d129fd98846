"""Tables updated incrementally from a stream of feed request attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.cleaning import deduplicate
from barlake.operators.pages import parse_page_bars, status_counts
from barlake.schemas import LONG, SILVER, TIME, schema
from barlake.sources.deltas import MergeOnReadTable
from barlake.streaming.runner import StreamRun

_COUNT_COLUMNS = [
    "attempts",
    "answered",
    "throttled",
    "server_errors",
    "no_answer",
    "other_errors",
]


def feed_bars_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of cleaned bars. Deduplication keeps each bar's top-ranked row, so replays are idempotent."""
    return MergeOnReadTable(spark, path, SILVER, deduplicate)


def keep_feed_bars(
    attempts: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Start a stream that merges the bars from every valid page into ``table``."""
    return run.fold_into(table, parse_page_bars(attempts))


def feed_health_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of attempt counts by window and status, with each window's error rate."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    def add_error_share(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "error_share", (col("attempts") - col("answered")) / col("attempts")
        )

    return MergeOnReadTable(
        spark,
        path,
        schema(window_start=TIME, **dict.fromkeys(_COUNT_COLUMNS, LONG)),
        merge_counts,
        add_error_share,
    )


def keep_feed_health(
    attempts: DataFrame,
    table: MergeOnReadTable,
    run: StreamRun,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Start a stream that counts attempts by status in sliding windows."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        window_counts = batch_df.groupBy(window("fetched_at", length, slide)).agg(
            *status_counts()
        )
        return window_counts.withColumn("window_start", col("window.start"))

    return run.fold_into(
        table, attempts.select("fetched_at", "http_status"), aggregate_batch
    )
