"""Reconcile the Bronze, Silver and Gold layers, and minute bars against daily bars."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from barlake.functions.prices import nearly_equal
from barlake.functions.times import bar_date
from barlake.operators.cleaning import series_files, with_records
from barlake.operators.indicators import with_indicators
from barlake.schemas import BAR_KEY, DAILY, INDICATORS, MEASURES, MINUTE, SERIES


def count_rows(files: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count the Bronze records, Silver bars and Gold bars of each series."""
    layers = {
        "bronze_rows": (with_records(series_files(files)), array_size("records")),
        "silver_rows": (silver, lit(1)),
        "gold_rows": (gold, lit(1)),
    }
    layer_counts = (
        df.filter(size > 0).select(
            *SERIES,
            *(lit(size if name == count_col else 0).alias(name) for name in layers),
        )
        for count_col, (df, size) in layers.items()
    )
    return (
        reduce(DataFrame.union, layer_counts)
        .groupBy(*SERIES)
        .agg(*(F.sum(name).alias(name) for name in layers))
    )


def compare_layers(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count, per series, the bars found in only one layer and those whose measures match or differ."""

    def pack_measures(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*BAR_KEY, struct(*MEASURES).alias(name))

    silver_measures = col("clean")
    gold_measures = col("published")
    return (
        pack_measures(silver, "clean")
        .join(pack_measures(gold, "published"), BAR_KEY, "full")
        .groupBy(*SERIES)
        .agg(
            count_if(gold_measures.isNull()).alias("silver_only"),
            count_if(silver_measures.isNull()).alias("gold_only"),
            count_if(silver_measures == gold_measures).alias("equal_bars"),
            count_if(silver_measures != gold_measures).alias("changed_bars"),
            F.max(when(silver_measures.isNotNull(), col("ts"))).alias("silver_last_ts"),
            F.max(when(gold_measures.isNotNull(), col("ts"))).alias("gold_last_ts"),
        )
        .withColumn(
            "in_sync", col("silver_only") + col("gold_only") + col("changed_bars") == 0
        )
    )


def find_stale_tickers(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the Silver tickers whose bars do not exactly match those in Gold.

    Each layer is reduced to a count and a 128-bit checksum per ticker, so unlike :func:`compare_layers` this
    shuffles no bars. Spark's hash skips nulls, so null flags are included to identify which measure is missing.
    """
    hash_cols = ["bar_interval", "ts", *MEASURES, *(isnull(name) for name in MEASURES)]
    hashes = (bit_xor(xxhash64(*columns)) for columns in (hash_cols, hash_cols[::-1]))
    checksum = struct(count("*"), *hashes).alias("checksum")
    silver_checksums, gold_checksums = (
        bars.groupBy("ticker").agg(checksum) for bars in (silver, gold)
    )
    return silver_checksums.join(
        gold_checksums, ["ticker", "checksum"], "left_anti"
    ).select("ticker")


def compare_indicators(gold: DataFrame) -> DataFrame:
    """Recompute indicators from the stored closes and report mismatch counts and maximum errors per series.

    Bars with a null close cannot be checked and are excluded from all window frames.
    """
    stored_cols = {name: f"stored_{name}" for name in INDICATORS}
    recomputed = with_indicators(
        gold.filter(col("close_price").isNotNull()).withColumnsRenamed(stored_cols)
    )
    is_stale = {
        name: ~nearly_equal(col(name), col(stored_cols[name])) for name in INDICATORS
    }
    return recomputed.groupBy(*SERIES).agg(
        count("*").alias("checked_bars"),
        *(count_if(is_stale[name]).alias(f"stale_{name}") for name in INDICATORS),
        *(
            F.max(F.abs(col(name) - col(stored_cols[name]))).alias(f"max_error_{name}")
            for name in INDICATORS
        ),
        F.min(when(greatest(*is_stale.values()), col("ts"))).alias("first_stale_ts"),
    )


def compare_intervals(bars: DataFrame) -> DataFrame:
    """Compare aggregated minute bars with the date's last daily bar, for each ticker and date with minute bars.

    Both intervals go through one aggregation, so no join is needed.
    """
    is_minute = col("bar_interval") == MINUTE
    is_daily = col("bar_interval") == DAILY
    measure_cols = {
        "close": "close_price",
        "high": "high_price",
        "low": "low_price",
        "volume": "volume",
    }
    daily_stats = (
        bars.filter(is_minute | is_daily)
        .groupBy("ticker", bar_date().alias("trade_date"))
        .agg(
            count_if(is_minute).alias("minute_bars"),
            max_by("close_price", when(is_minute, col("ts"))).alias("minute_close"),
            F.max(when(is_minute, col("high_price"))).alias("minute_high"),
            F.min(when(is_minute, col("low_price"))).alias("minute_low"),
            F.sum(when(is_minute, col("volume"))).alias("minute_volume"),
            bool_or(is_daily).alias("has_daily"),
            *(
                max_by(column, when(is_daily, col("ts"))).alias(f"daily_{name}")
                for name, column in measure_cols.items()
            ),
        )
    )
    all_match = reduce(
        and_,
        (
            nearly_equal(col(f"minute_{name}"), col(f"daily_{name}"))
            for name in measure_cols
        ),
    )
    status = (
        when(~col("has_daily"), "no_daily")
        .when(all_match, "match")
        .otherwise("differs")
    )
    return daily_stats.filter(col("minute_bars") > 0).select(
        "ticker",
        "trade_date",
        "minute_bars",
        *(f"minute_{name}" for name in measure_cols),
        "daily_close",
        "daily_volume",
        status.alias("verdict"),
    )
