"""Market-wide analytics: daily top movers, market breadth and index betas."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    year,
)

from barlake.functions.prices import position_vs_average
from barlake.functions.tickers import MARKET_INDEX
from barlake.operators.indicators import (
    SMA_PERIOD,
    daily_returns,
    indicators_over,
    previous_close,
    with_price_change,
)
from barlake.operators.ordering import with_running_total
from barlake.operators.series import filter_by_interval, with_window_columns
from barlake.operators.skew import join_lookup
from barlake.schemas import DAILY
from barlake.scratch import materialize

# Round to this many decimals before ranking so that floating-point noise does not break ties.
RANK_DECIMALS = 9


def top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each trading day's top gainers and losers. Each task shuffles only its local top N rows."""
    change = col("price_change")
    rank_window = Window.partitionBy("ts", "side").orderBy(desc("size"), "ticker")
    return (
        with_price_change(filter_by_interval(bars, DAILY))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("size", F.round(F.abs(change), RANK_DECIMALS))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("ts", "side", "place", "ticker", "close_price", change)
    )


def breadth(bars: DataFrame) -> DataFrame:
    """Return daily counts of advancers, decliners and tickers above their SMA, plus the advance-decline line."""

    def add_breadth_inputs(df: DataFrame, window: WindowSpec) -> DataFrame:
        return indicators_over(
            df.withColumn("previous", previous_close(window)), window, rsi_periods=()
        )

    close = col("close_price")
    daily_counts = (
        with_window_columns(
            filter_by_interval(bars, DAILY), add_breadth_inputs, before=SMA_PERIOD - 1
        )
        .groupBy("ts")
        .agg(
            count("*").alias("ticker_count"),
            count_if(close > col("previous")).alias("advancers"),
            count_if(close < col("previous")).alias("decliners"),
            count_if(position_vs_average(close, col("sma_20")) == "above").alias(
                "above_sma"
            ),
        )
    )
    return with_running_total(
        daily_counts, ["ts"], col("advancers") - col("decliners"), "advance_decline"
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values. Variance is unreliable here due to rounding."""
    return F.min(column) < F.max(column)


def index_betas(
    bars: DataFrame, index: str = MARKET_INDEX, min_pairs: int = 10
) -> DataFrame:
    """Compute the beta and correlation of daily returns against the index, per ticker and year."""
    is_index = col("ticker") == index
    index_returns = daily_returns(bars.filter(is_index)).select(
        "ts", col("daily_return").alias("market")
    )
    pairs = join_lookup(
        daily_returns(bars.filter(~is_index)),
        materialize(index_returns),
        ["ts"],
        "inner",
        "ticker",
    )
    is_defined = (count("*") >= min_pairs) & has_multiple_values("market")
    covariance = when(
        has_multiple_values("daily_return"), covar_pop("daily_return", "market")
    )
    beta = try_divide(coalesce(covariance, lit(0.0)), var_pop("market"))
    correlation = try_divide(
        covariance, stddev_pop("daily_return") * stddev_pop("market")
    )
    return pairs.groupBy("ticker", year("ts").alias("trade_year")).agg(
        count("*").alias("pair_count"),
        when(is_defined, beta).alias("beta"),
        when(is_defined, correlation).alias("correlation"),
    )
