"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    xxhash64,
    year,
)

from barlake.functions.tickers import normalize_ticker
from barlake.functions.times import bar_date
from barlake.operators.indicators import with_price_change
from barlake.operators.targets import Targets
from barlake.schemas import SERIES
from barlake.scratch import materialize

PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)

# Sized for a rank error of 0.05%, a standard error of 0.8% on distinct counts, and 10,000 tracked tickers.
_QUANTILE_ACCURACY = 2000
_DISTINCT_PRECISION = 14
_TRACKED_TICKERS = 10_000


def estimate_change_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Return approximate price change quantiles and the exact change count, one row per series and percentile."""
    quantiles = percentile_approx(
        "price_change", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_price_change(bars)
        .groupBy(*SERIES)
        .agg(
            count("price_change").alias("change_count"),
            quantiles.alias("quantile_value"),
        )
        .filter(col("change_count") > 0)
        .withColumn("percent_level", lit(list(percentiles)))
        .select(
            *SERIES,
            "change_count",
            inline(arrays_zip("percent_level", "quantile_value")),
        )
        .select(*SERIES, "percent_level", "change_count", "quantile_value")
    )


def estimate_coverage(bars: DataFrame) -> DataFrame:
    """Return exact bar counts and approximate ticker and ticker-day counts per interval and month, year or ``all``.

    The bars are scanned once. Rollups merge the monthly HLL ticker sketches and sum the monthly ticker-days.
    """
    ticker_day_sketch = hll_sketch_agg(
        xxhash64("ticker", bar_date()), _DISTINCT_PRECISION
    )
    monthly_stats = bars.groupBy(
        "bar_interval", year("ts").alias("year"), month("ts").alias("month")
    ).agg(
        count("*").alias("bar_count"),
        hll_sketch_agg(xxhash64("ticker"), _DISTINCT_PRECISION).alias("tickers"),
        hll_sketch_estimate(ticker_day_sketch).alias("ticker_days"),
    )
    time_spans = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        monthly_stats.withColumn("time_span", explode(time_spans))
        .groupBy("bar_interval", "time_span")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_count"),
            F.sum("ticker_days").alias("ticker_days"),
        )
    )


def estimate_popular_tickers(
    requests: DataFrame, gold: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of all requests, with a ``published`` flag.

    The sketch's counts are approximate, so the threshold is lowered to 75% of that share to avoid false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k = call_function(
        "approx_top_k", col("ticker"), lit(k), lit(max(_TRACKED_TICKERS, 20 * k))
    )
    popular = materialize(
        requests.select(normalize_ticker("ticker").alias("ticker"))
        .dropna()
        .agg(top_k.alias("leaders"), count("*").alias("total_requests"))
        .select(inline("leaders").alias("ticker", "request_count"), "total_requests")
        .filter(col("request_count") >= threshold * col("total_requests"))
    )
    published = (
        Targets.exactly(popular)
        .select(gold, spread_by="ts")
        .select("ticker")
        .distinct()
    )
    flagged = popular.join(
        published.withColumn("published", lit(True)), "ticker", "left"
    )
    return flagged.fillna({"published": False})
