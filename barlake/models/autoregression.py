"""Per-series AR(1) models: a positive slope indicates momentum, a negative slope mean reversion."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    regr_intercept,
    regr_slope,
    when,
)

from barlake.functions.prices import percent_change
from barlake.operators.indicators import previous_close, price_change
from barlake.operators.market import has_multiple_values
from barlake.operators.series import with_window_columns
from barlake.schemas import SERIES


def fit_autoregressions(bars_df: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Regress each percent change on the previous one, and forecast the change after the latest bar.

    Least squares needs only sums, so each series is fitted in a single aggregation regardless of its length.
    """

    def add_regression_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_change = percent_change(
            previous_close(window), lag("close_price", 2).over(window)
        )
        pairs_df = df.withColumns({"y": price_change(window), "x": lagged_change})
        return pairs_df.withColumn("x", when(col("y").isNotNull(), col("x")))

    can_fit = (count("x") >= min_pairs) & has_multiple_values("x")
    intercept = when(can_fit, regr_intercept("y", "x"))
    slope = when(can_fit, regr_slope("y", "x"))
    return (
        with_window_columns(bars_df, add_regression_columns, before=2)
        .groupBy(*SERIES)
        .agg(
            count("x").alias("pair_count"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            (intercept + slope * max_by("y", "ts")).alias("next_change"),
        )
    )
