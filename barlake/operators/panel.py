"""Align the daily closes of all tickers to a shared trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from barlake.functions.prices import percent_change
from barlake.functions.times import bar_date
from barlake.operators.ordering import with_global_row_number
from barlake.operators.series import filter_by_interval
from barlake.operators.skew import join_lookup
from barlake.schemas import DAILY


def price_panel(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and trading day, from its first bar to its last, forward-filling missing closes.

    A trading day is a date on which any ticker has a daily bar. Bars are deduplicated to the latest per ticker and
    date before the window is applied. ``source_date`` is the date of the close, ``stale_days`` is the number of
    trading days since then, and ``price_change`` is the percent change from the previous row.
    """
    daily = filter_by_interval(bars, DAILY).withColumn("source_date", bar_date())
    calendar = with_global_row_number(
        daily.select("source_date").distinct(), ["source_date"], "day_no"
    )
    closes = daily.groupBy("ticker", "source_date").agg(
        max_by("close_price", "ts").alias("close_price")
    )
    window = Window.partitionBy("ticker").orderBy("day_no")
    close = col("close_price")
    stale_days = col("stale_days")
    gap_days = zeroifnull(lead("day_no").over(window) - col("day_no") - 1).cast("int")
    forward_filled = (
        join_lookup(closes, calendar, ["source_date"], "inner", spread_by="ticker")
        .withColumns({"holes": gap_days, "previous": lag(close).over(window)})
        .withColumn("stale_days", explode(sequence(lit(0), "holes")))
        .withColumn("day_no", col("day_no") + stale_days)
    )
    change = percent_change(
        close, when(stale_days == 0, col("previous")).otherwise(close)
    )
    trading_days = calendar.withColumnRenamed("source_date", "trade_date")
    panel = join_lookup(
        forward_filled, trading_days, ["day_no"], "inner", spread_by="ticker"
    )
    return panel.select(
        "ticker",
        "trade_date",
        "source_date",
        close,
        stale_days,
        change.alias("price_change"),
    )
