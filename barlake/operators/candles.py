"""Aggregate bars into candles over longer intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_sub,
    least,
    lit,
    max_by,
    min_by,
    weekday,
    when,
    window,
)

from barlake.functions.times import bar_date
from barlake.operators.series import with_bar_numbers, filter_by_interval
from barlake.schemas import DAILY, MINUTE, SERIES

OVERVIEW_CANDLES = 500


def candle_aggregates() -> list[Column]:
    """Return the OHLCV aggregates that merge bars into one candle. They skip nulls and do not depend on row order."""
    return [
        min_by("open_price", when(col("open_price").isNotNull(), col("ts"))).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "ts").alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def aggregate_minute_bars(
    bars: DataFrame, minutes: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each ticker's minute bars over tumbling windows, identified by their ``start`` timestamp."""
    grouped = filter_by_interval(bars, MINUTE).groupBy(
        "ticker", window("ts", f"{minutes} minutes")
    )
    aggregated = grouped.agg(*aggregates, count("*").alias("bar_count"))
    return aggregated.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "start"
    )


def resample(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample minute bars to ``minutes``-minute bars and daily bars to weeks starting Monday, adding ``bar_count``."""
    intraday = aggregate_minute_bars(bars, minutes, *candle_aggregates())
    week_start = date_sub(bar_date(), weekday(bar_date())).cast("timestamp_ntz")
    weekly = (
        filter_by_interval(bars, DAILY)
        .groupBy("ticker", week_start.alias("start"))
        .agg(*candle_aggregates(), count("*").alias("bar_count"))
    )
    return (
        intraday.withColumn("bar_interval", lit(f"{minutes}m"))
        .unionByName(weekly.withColumn("bar_interval", lit("1w")))
        .withColumnRenamed("start", "ts")
    )


def downsample(bars: DataFrame, max_candles: int = OVERVIEW_CANDLES) -> DataFrame:
    """Downsample each series to at most ``max_candles`` candles with roughly equal bar counts."""
    scaled_index = (col("bar_no") - 1) * least("series_rows", lit(max_candles))
    candle_no = (call_function("div", scaled_index, col("series_rows")) + 1).cast("int")
    return (
        with_bar_numbers(bars)
        .groupBy(*SERIES, candle_no.alias("candle_no"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("bar_count"),
            *candle_aggregates(),
        )
    )
