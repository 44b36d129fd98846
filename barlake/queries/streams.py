"""Streaming queries. Each replays a snapshot table in several micro-batches and returns the final output table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.plans.registry import Registry
from barlake.queries import shared_sql as sql
from barlake.queries.layers import BRONZE_TO_GOLD_SQL
from barlake.queries.records import LATEST_STATE_SQL
from barlake.queries.snapshot import LOADED_AT, restore_lake, table, table_stream
from barlake.schemas import BAR_KEY
from barlake.scratch import new_folder_path
from barlake.sources.deltas import MergeOnReadTable
from barlake.streaming import bars, feed, records
from barlake.streaming.refresh import start_lake_refresh_stream
from barlake.streaming.runner import REPLAY_BATCHES, StreamRun

INCREMENTAL_REFRESH_SQL = f"""
WITH fresh AS ({BRONZE_TO_GOLD_SQL})
SELECT * FROM fresh UNION ALL SELECT * FROM gold_metrics ANTI JOIN fresh USING (ticker)"""


def incremental_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the raw files as a stream and return Gold. Each micro-batch rebuilds only the tickers it contains."""
    lake = restore_lake(spark, snapshot, "bronze", "silver", "gold")
    files_per_batch = max(
        1, math.ceil(table(spark, snapshot, "bronze_files").count() / REPLAY_BATCHES)
    )
    start_lake_refresh_stream(
        lake, StreamRun(new_folder_path(spark, "stream")), files_per_batch, LOADED_AT
    ).awaitTermination()
    return lake.gold.read()


LIVE_STATE_SQL = LATEST_STATE_SQL


def live_state(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest state of each task from a stream that includes late and duplicate patches."""
    patches = table_stream(spark, snapshot, "task_patches")
    return _run_stream_to_table(
        patches, records.task_board_table, records.keep_task_board
    )


def stream_analysis_saves(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the saved analyses after merging a stream that includes late and duplicate save requests."""
    base_path = new_folder_path(spark, "stream")
    registry = Registry(spark, f"{base_path}/registry")
    registry.analyses.append(table(spark, snapshot, "saved_analyses"))
    saves = table_stream(spark, snapshot, "analysis_saves")
    run = StreamRun(f"{base_path}/checkpoint")
    records.start_saved_analyses_stream(
        saves, registry, run, table(spark, snapshot, "owners")
    ).awaitTermination()
    return registry.saved_analyses()


STREAM_FEED_BARS_SQL = f"""
WITH {sql.PAGE_RECORDS},
labelled AS (SELECT *, if(interval_code = 1, '1m', '1d') AS bar_interval FROM page_records)
{sql.deduplicate_bars(sql.usable("labelled"))}"""


def stream_feed_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return cleaned, deduplicated bars merged from a stream of feed responses."""
    return _run_stream_to_table(
        table_stream(spark, snapshot, "feed_pages"),
        feed.feed_bars_table,
        feed.keep_feed_bars,
    )


STREAM_FEED_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * step) AS window_start, count(*) AS attempts,
    count(*) FILTER (http_status = 200) AS answered, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS no_answer,
    attempts - answered - throttled - server_errors - no_answer AS other_errors,
    (attempts - answered) / attempts AS error_share
FROM feed_pages, range(4) steps(step) GROUP BY 1"""


def stream_feed_health(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the feed's throttling and error rates over a one-hour sliding window."""
    statuses = table_stream(spark, snapshot, "feed_pages", "fetched_at", "http_status")
    return _run_stream_to_table(statuses, feed.feed_health_table, feed.keep_feed_health)


STREAM_HOURLY_BARS_SQL = f"""
SELECT ticker, date_trunc('hour', ts) AS hour_start, {sql.CANDLE}, count(*) AS bar_count
FROM {sql.MINUTE_BARS} GROUP BY ALL"""


def stream_hourly_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate a stream of minute bars into hourly candles, updating them when late bars arrive."""
    return _run_stream_to_table(
        table_stream(spark, snapshot, "silver_bars"),
        bars.hourly_bars_table,
        bars.keep_hourly_bars,
    )


STREAM_LATEST_INDICATORS_SQL = f"""
SELECT ticker, bar_interval, ts, close_price, sma_20, rsi_14, row_number() OVER ({sql.SERIES_WINDOW}) AS bar_count
FROM {sql.with_indicators("silver_bars")} QUALIFY lead(ts) OVER ({sql.SERIES_WINDOW}) IS NULL"""


def stream_latest_indicators(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest close and indicators for each series from a stream of out-of-order bars."""
    closes = table_stream(spark, snapshot, "silver_bars", *BAR_KEY, "close_price")
    return _run_stream_to_table(
        closes, bars.latest_indicators_table, bars.keep_latest_indicators
    )


STREAM_TRADING_SESSIONS_SQL = f"""
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bar_count, sum(volume) AS volume
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER ({sql.SERIES_WINDOW}) AS session_no
    FROM (SELECT *, ts - lag(ts) OVER ({sql.SERIES_WINDOW}) AS pause FROM {sql.MINUTE_BARS}))
GROUP BY ticker, session_no"""


def stream_trading_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize a stream of minute bars into periods of continuous trading for each ticker."""
    volumes = table_stream(spark, snapshot, "silver_bars", *BAR_KEY, "volume")
    return _run_stream_to_table(volumes, bars.sessions_table, bars.keep_sessions)


def _run_stream_to_table(
    stream: DataFrame,
    open_table: Callable[[SparkSession, str], MergeOnReadTable],
    start_query: Callable[[DataFrame, MergeOnReadTable, StreamRun], StreamingQuery],
) -> DataFrame:
    """Run a streaming query into a new table until ``stream`` is fully processed, then read that table."""
    base_path = new_folder_path(stream.sparkSession, "stream")
    sink_table = open_table(stream.sparkSession, f"{base_path}/table")
    start_query(
        stream, sink_table, StreamRun(f"{base_path}/checkpoint")
    ).awaitTermination()
    return sink_table.read()
