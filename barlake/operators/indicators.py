"""Technical indicators: moving averages, RSI, Bollinger Bands and price changes.

Window frames are row-based, so they span nights and data gaps. There is no warm-up period: the first bars of
a series use a partial frame. RSI uses simple averages, not exponential smoothing.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from barlake.functions.prices import (
    bar_range,
    gain,
    loss,
    percent_change,
    relative_strength,
    simple_return,
)
from barlake.functions.times import bar_date
from barlake.operators.series import (
    SeriesStats,
    filter_by_interval,
    with_window_columns,
    cumulative_frame,
    trailing_frame,
)
from barlake.schemas import DAILY, MINUTE

SMA_PERIOD = 20
RSI_PERIOD = 14

# Number of trailing bars needed to compute both default indicators for the latest bar of a series.
INDICATOR_WINDOW_SIZE = max(SMA_PERIOD, RSI_PERIOD + 1)

# Spark re-aggregates a sliding frame for every row. Above this frame length, combining block sums is faster.
_LONG_FRAME_THRESHOLD = 32


def with_indicators(
    bars: DataFrame,
    sma_periods: Sequence[int] = (SMA_PERIOD,),
    rsi_periods: Sequence[int] = (RSI_PERIOD,),
    series_stats: SeriesStats | None = None,
) -> DataFrame:
    """Add ``sma_N`` and ``rsi_N`` for each given period N, in one shuffle and one sort."""
    if any(period < 1 for period in [*sma_periods, *rsi_periods]):
        raise ValueError("Periods must be at least one bar long")
    lookback = max([0, *(period - 1 for period in sma_periods), *rsi_periods])
    add_indicators = partial(
        indicators_over, sma_periods=sma_periods, rsi_periods=rsi_periods
    )
    return with_window_columns(
        bars, add_indicators, before=lookback, census=series_stats
    )


def indicators_over(
    bars: DataFrame,
    window: WindowSpec,
    sma_periods: Sequence[int] = (SMA_PERIOD,),
    rsi_periods: Sequence[int] = (RSI_PERIOD,),
) -> DataFrame:
    """Add the same columns as :func:`with_indicators`, using the caller's time-ordered ``window``."""
    long_periods = [period for period in sma_periods if period > _LONG_FRAME_THRESHOLD]
    block_size = math.isqrt(min(long_periods, default=1))
    prepared_bars = bars.withColumns(
        {
            "close_change": _close_change(window),
            "block_sum": F.sum("close_price").over(trailing_frame(window, block_size)),
        }
    )
    sma_cols = {
        f"sma_{period}": (
            _blockwise_moving_average(window, period, block_size)
            if period in long_periods
            else avg("close_price").over(trailing_frame(window, period))
        )
        for period in sma_periods
    }
    change = col("close_change")
    rsi_cols = {
        f"rsi_{period}": relative_strength(
            F.sum(gain(change)).over(trailing_frame(window, period)),
            F.sum(loss(change)).over(trailing_frame(window, period)),
        )
        for period in rsi_periods
    }
    return prepared_bars.withColumns(sma_cols | rsi_cols).drop(
        "close_change", "block_sum"
    )


def with_gains_and_losses(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add the intermediate RSI columns: ``close_change``, ``gain``, ``loss``, ``avg_gain`` and ``avg_loss``."""

    def add_gains_and_losses(df: DataFrame, window: WindowSpec) -> DataFrame:
        change = col("close_change")
        frame = trailing_frame(window, period)
        return (
            df.withColumn("close_change", _close_change(window))
            .withColumns({"gain": gain(change), "loss": loss(change)})
            .withColumns(
                {
                    "avg_gain": avg("gain").over(frame),
                    "avg_loss": avg("loss").over(frame),
                }
            )
        )

    return with_window_columns(bars, add_gains_and_losses, before=period)


def with_bands(
    bars: DataFrame, period: int = SMA_PERIOD, num_stddevs: float = 2.0
) -> DataFrame:
    """Add the moving average, Bollinger Bands at ``num_stddevs`` standard deviations, and the mean bar range."""

    def add_bands(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = trailing_frame(window, period)
        sma = col(f"sma_{period}")
        half_width = num_stddevs * col("deviation")
        rolling_stats = df.withColumns(
            {
                f"sma_{period}": avg("close_price").over(frame),
                "deviation": stddev_pop("close_price").over(frame),
                "mean_range": avg(bar_range()).over(frame),
            }
        )
        return rolling_stats.withColumns(
            {"upper_band": sma + half_width, "lower_band": sma - half_width}
        )

    return with_window_columns(bars, add_bands, before=period - 1).drop("deviation")


def previous_close(window: WindowSpec) -> Column:
    """Return the previous bar's close, or null for the first bar of a series."""
    return lag("close_price").over(window)


def price_change(window: WindowSpec) -> Column:
    """Return the percent change from the previous close; null on the first bar and after a zero or null close."""
    return percent_change("close_price", previous_close(window))


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add ``previous_close``."""
    return with_window_columns(
        bars,
        lambda df, window: df.withColumn("previous_close", previous_close(window)),
        1,
    )


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add the ``price_change`` column, as defined by :func:`price_change`."""
    change = percent_change("close_price", "previous_close")
    return (
        with_previous_close(bars)
        .withColumn("price_change", change)
        .drop("previous_close")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``ticker``, ``ts`` and ``daily_return`` (as a fraction) for daily bars with a non-null return."""
    daily_bars = with_previous_close(filter_by_interval(bars, DAILY))
    daily_return = simple_return("close_price", "previous_close").alias("daily_return")
    return daily_bars.select("ticker", "ts", daily_return).filter(
        col("daily_return").isNotNull()
    )


def with_session_vwap(bars: DataFrame) -> DataFrame:
    """Return minute bars with the day's cumulative ``day_volume`` and ``vwap``, counting only positive volume."""
    session_frame = cumulative_frame(Window.partitionBy("ticker", "day").orderBy("ts"))
    positive_volume = when(col("volume") > 0, col("volume")).otherwise(0.0)
    running_totals = {
        "day_volume": F.sum(positive_volume).over(session_frame),
        "day_turnover": F.sum(positive_volume * col("close_price")).over(session_frame),
    }
    minute_bars = (
        filter_by_interval(bars, MINUTE)
        .withColumn("day", bar_date())
        .withColumns(running_totals)
    )
    return minute_bars.select(
        *bars.columns,
        "day_volume",
        try_divide("day_turnover", "day_volume").alias("vwap"),
    )


def _close_change(window: WindowSpec) -> Column:
    return col("close_price") - previous_close(window)


def _blockwise_moving_average(
    window: WindowSpec, period: int, block_size: int
) -> Column:
    """Average a long frame from block sums and leftover bars, avoiding the cancellation error of prefix sums."""
    bars_in_blocks = period - period % block_size
    total = col("block_sum")
    for offset in range(block_size, bars_in_blocks, block_size):
        total += lag("block_sum", offset, 0.0).over(window)
    for offset in range(bars_in_blocks, period):
        total += lag("close_price", offset, 0.0).over(window)
    return total / least(row_number().over(window), lit(period))
