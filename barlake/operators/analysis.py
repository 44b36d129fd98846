"""Built-in and user-defined analyses of the latest bars in each published series."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from barlake.functions.prices import bar_range
from barlake.operators.indicators import price_change
from barlake.operators.series import (
    fits_single_task,
    get_latest_bars,
    with_window_columns,
    series_window,
    whole,
    with_running_aggregates,
)
from barlake.operators.serving import DEFAULT_LIMIT
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, INDICATORS, MEASURES, SERIES, SERVED, TEXT, schema
from barlake.scratch import materialize, materialize_to_parquet

# Takes one series and returns the result, or None if it added columns in place.
Analysis = Callable[[pd.DataFrame], pd.DataFrame | None]

FEATURES = ["volatility", "price_change"]
HISTOGRAM_BINS = 50

DRAWDOWN_SCHEMA = (
    "ticker string, bar_interval string, ts timestamp_ntz, close_price double, "
    "peak_close double, drawdown double, bars_since_peak int"
)


def apply_per_series(
    gold: DataFrame,
    analysis: Analysis,
    output_schema: StructType | str,
    limit: int | None = DEFAULT_LIMIT,
    error_column: str | None = None,
) -> DataFrame:
    """Apply ``analysis`` to each series' latest ``limit`` bars, sorted oldest first with measures cast to double.

    If ``limit`` is None, the function receives the whole series, which must fit in a single task's memory.

    ``output_schema`` selects the result columns to keep. If the function raises, the job fails with a message
    identifying the series. If ``error_column`` is set, the job continues instead, and the failed series
    produces a single row with that message.
    """
    analysis_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    result_schema = (
        analysis_schema
        if error_column is None
        else schema(analysis_schema, **{error_column: TEXT})
    )

    def run_analysis(key: tuple[str, str], bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("ts", ignore_index=True)
        try:
            result = analysis(bars)
            result = (bars if result is None else result)[analysis_schema.names]
        except Exception as error:
            message = f"The analysis of {key[0]} {key[1]} raised {type(error).__name__}: {error}"
            if error_column is None:
                raise RuntimeError(message) from error
            error_row = {**dict(zip(SERIES, key)), error_column: message}
            return pd.DataFrame(
                [{name: error_row.get(name) for name in result_schema.names}]
            )
        if result.empty:
            # An empty DataFrame may have column dtypes that Arrow cannot convert.
            return pd.DataFrame()
        return result if error_column is None else result.assign(**{error_column: None})

    numeric_cols = (
        col(name).try_cast("double").alias(name) for name in MEASURES + INDICATORS
    )
    bars = gold if limit is None else get_latest_bars(gold, limit)
    return (
        bars.select(*BAR_KEY, *numeric_cols)
        .groupBy(*SERIES)
        .applyInPandas(run_analysis, result_schema)
    )


def make_series_transform(
    analysis: Analysis, added_columns_ddl: str
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a single-series pandas function as a transformation of all series that keeps every output column.

    ``added_columns_ddl`` declares the new columns, e.g. ``"label string, since timestamp_ntz"``. Measures and indicators
    that the function drops are filled with nulls. Adding an undeclared column is an error.
    """
    output_schema = StructType([*SERVED, *StructType.fromDDL(added_columns_ddl)])

    def run_and_enforce_schema(bars: pd.DataFrame) -> pd.DataFrame:
        result = analysis(bars)
        result = bars if result is None else result
        if undeclared := [
            name for name in result.columns if name not in output_schema.names
        ]:
            raise ValueError(f"it left the undeclared columns {undeclared}")
        return result.assign(
            **{
                name: None
                for name in MEASURES + INDICATORS
                if name not in result.columns
            }
        )

    return lambda bars: apply_per_series(
        bars, run_and_enforce_schema, output_schema, limit=None
    )


def with_trading_labels(bars: DataFrame) -> DataFrame:
    """Add trading signals from stored indicators. An example native Spark analysis that splits long series across tasks.

    Bars with a null close are dropped. ``signal_count`` and ``last_signal_ts`` are running aggregates of all buys and sells.
    """
    rsi = col("rsi_14")
    signal = when(rsi < 30, "buy").when(rsi > 70, "sell").when(rsi.isNotNull(), "hold")
    labels = {"trade_signal": signal, "above_sma": col("close_price") > col("sma_20")}
    is_buy_or_sell = col("trade_signal").isin("buy", "sell")
    return with_running_aggregates(
        bars.where(col("close_price").isNotNull()).withColumns(labels),
        {
            "signal_count": (F.sum, when(is_buy_or_sell, 1).otherwise(0)),
            "last_signal_ts": (F.max, when(is_buy_or_sell, col("ts"))),
        },
    )


def compute_drawdown(bars: pd.DataFrame) -> pd.DataFrame:
    """Compute the percent drawdown from the running peak close and the bars since that peak. An example pandas analysis."""
    close = bars["close_price"]
    position = pd.Series(np.arange(len(bars)))
    peak = close.cummax().ffill()
    return bars.assign(
        peak_close=peak,
        drawdown=(close / peak.where(peak > 0) - 1) * 100,
        bars_since_peak=(position - position.where(close == peak).ffill()).astype(
            "Int32"
        ),
    )


def with_features(gold: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest bars with the built-in features ``volatility`` (high-low range) and ``price_change``.

    The limit is applied first, as it is for user-defined analyses, so the oldest remaining bar has a null change.
    """

    def add_features(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return bars.withColumns(
            {"volatility": bar_range(), "price_change": price_change(window)}
        )

    latest_bars = get_latest_bars(gold, limit)
    return (
        add_features(latest_bars, series_window())
        if fits_single_task(gold, limit)
        else with_window_columns(materialize_to_parquet(latest_bars), add_features, 1)
    )


def preview_features(
    gold: DataFrame, num_rows: int = 3, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first rows of :func:`with_features` for each series, with row counts before and after the limit."""
    first_rows = with_features(gold, limit).where(col("bar_no") <= num_rows)
    return first_rows.select(
        *SERIES,
        col("bar_no").cast("int").alias("row_no"),
        "ts",
        "close_price",
        *FEATURES,
        least("series_rows", lit(limit)).alias("result_rows"),
        "series_rows",
    )


def change_histogram(
    gold: DataFrame, bins: int = HISTOGRAM_BINS, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Count each series' recent price changes in equal-width bins between its minimum and maximum change."""
    change = col("price_change")
    min_change = col("min_change")
    max_change = col("max_change")
    changes = with_features(gold, limit).where(change.isNotNull())
    min_max_exprs = {"min_change": F.min(change), "max_change": F.max(change)}
    if fits_single_task(gold, limit):
        changes = changes.withColumns(
            {
                name: expr.over(whole(series_window()))
                for name, expr in min_max_exprs.items()
            }
        )
    else:
        bounds = changes.groupBy(*SERIES).agg(
            *(expr.alias(name) for name, expr in min_max_exprs.items())
        )
        changes = join_lookup(
            changes, materialize(bounds), SERIES, "inner", spread_by="ts"
        )
    bin_index = coalesce(
        floor(try_divide(bins * (change - min_change), max_change - min_change)), lit(0)
    )
    binned = changes.groupBy(
        *SERIES, least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")
    )
    return binned.agg(
        count("*").alias("bar_count"),
        F.min(min_change).alias("min_change"),
        F.max(max_change).alias("max_change"),
    )
