"""Tables updated incrementally from a stream of cleaned bars, which may be out of order but must not be duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from barlake.operators.indicators import INDICATOR_WINDOW_SIZE, indicators_over
from barlake.operators.series import (
    filter_by_interval,
    series_tails,
    series_window,
    cumulative_frame,
)
from barlake.schemas import (
    BAR_KEY,
    DOUBLE,
    INDICATORS,
    LONG,
    MEASURES,
    MINUTE,
    SERIES,
    TEXT,
    TIME,
    schema,
)
from barlake.sources.deltas import MergeOnReadTable
from barlake.streaming.runner import StreamRun

SESSION_GAP_MINUTES = 30

HOURLY_BARS = schema(
    ticker=TEXT, hour_start=TIME, **dict.fromkeys(MEASURES, DOUBLE), bar_count=LONG
)
SESSIONS = schema(
    ticker=TEXT, first_ts=TIME, last_ts=TIME, bar_count=LONG, volume=DOUBLE
)
LATEST_INDICATORS = schema(
    ticker=TEXT,
    bar_interval=TEXT,
    ts=TIME,
    **dict.fromkeys(["close_price", *INDICATORS], DOUBLE),
    bar_count=LONG,
)


def hourly_bars_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the hourly OHLCV table. Partial aggregates store open and close timestamps, so they merge in any order."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("ticker", "hour_start").agg(
            min_by("open_price", "open_ts").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "close_ts").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("bar_count").alias("bar_count"),
            F.min("open_ts").alias("open_ts"),
            F.max("close_ts").alias("close_ts"),
        )

    state_schema = schema(HOURLY_BARS, open_ts=TIME, close_ts=TIME)
    return MergeOnReadTable(
        spark,
        path,
        state_schema,
        merge_partials,
        lambda candles: candles.select(*HOURLY_BARS.names),
    )


def keep_hourly_bars(
    bars: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Aggregate minute bars into hourly candles, updating existing candles when late bars arrive."""
    partials = filter_by_interval(bars, MINUTE).select(
        "ticker",
        window("ts", "1 hour")["start"].alias("hour_start"),
        *MEASURES,
        lit(1).alias("bar_count"),
        when(col("open_price").isNotNull(), col("ts")).alias("open_ts"),
        col("ts").alias("close_ts"),
    )
    return run.fold_into(table, partials)


def sessions_table(
    spark: SparkSession, path: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> MergeOnReadTable:
    """Return the table of trading sessions per ticker, split on gaps longer than ``gap_minutes``.

    Partial sessions that start in the same tumbling window of that length always share a session. Pre-aggregating by
    window spreads a skewed ticker across all tasks and limits the window function's input to one row per time bucket.
    """

    def merge_partials(partials: DataFrame) -> DataFrame:
        pre_aggregated = partials.groupBy(
            "ticker", window("first_ts", f"{gap_minutes} minutes")
        ).agg(*_session_aggregates())
        return _merge_sessions(pre_aggregated, gap_minutes)

    return MergeOnReadTable(spark, path, SESSIONS, merge_partials)


def keep_sessions(
    bars: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Sessionize minute bars. A late bar may merge two existing sessions."""
    session_columns = {"first_ts": col("ts"), "last_ts": col("ts"), "bar_count": lit(1)}
    return run.fold_into(
        table,
        filter_by_interval(bars, MINUTE)
        .withColumns(session_columns)
        .select(*SESSIONS.names),
    )


def latest_indicators_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of latest indicators per series, storing only a bar count and a ``tail`` of recent closes."""
    tail_type = ArrayType(schema(ts=TIME, close_price=DOUBLE))

    def merge_partials(partials: DataFrame) -> DataFrame:
        closes_desc = sort_array(flatten(collect_list("tail")), asc=False)
        tail = F.slice(closes_desc, 1, INDICATOR_WINDOW_SIZE).alias("tail")
        return partials.groupBy(*SERIES).agg(
            F.sum("bar_count").alias("bar_count"), tail
        )

    def compute_latest_indicators(state_df: DataFrame) -> DataFrame:
        bars = indicators_over(state_df.select("*", inline("tail")), series_window())
        return bars.filter(col("ts") == col("tail")[0]["ts"]).select(
            *LATEST_INDICATORS.names
        )

    return MergeOnReadTable(
        spark,
        path,
        schema(ticker=TEXT, bar_interval=TEXT, bar_count=LONG, tail=tail_type),
        merge_partials,
        compute_latest_indicators,
    )


def keep_latest_indicators(
    bars: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the bar count, latest close and indicators for each series. Late bars are ordered by event time."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        tail = array(struct("ts", "close_price")).alias("tail")
        counts = batch_df.groupBy(*SERIES).agg(count("*").alias("bar_count"))
        return counts.unionByName(
            series_tails(batch_df, INDICATOR_WINDOW_SIZE).select(*SERIES, tail),
            allowMissingColumns=True,
        )

    return run.fold_into(table, bars.select(*BAR_KEY, "close_price"), aggregate_batch)


def _merge_sessions(partials: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each ticker's partial sessions that overlap or are at most ``gap_minutes`` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "after_pause",
            col("first_ts") - previous_max_ts > timedelta(minutes=gap_minutes),
        )
        .withColumn(
            "session", count_if("after_pause").over(cumulative_frame(ticker_window))
        )
        .groupBy("ticker", "session")
        .agg(*_session_aggregates())
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("bar_count").alias("bar_count"),
        F.sum("volume").alias("volume"),
    ]
