"""Detect bad prints by iterative sigma clipping of price changes, so large outliers cannot mask smaller ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, stddev_pop, when

from barlake.operators.indicators import price_change
from barlake.operators.series import segment_window, split_series, is_segmented, whole
from barlake.schemas import BAR_KEY, SERIES
from barlake.scratch import materialize, materialize_to_parquet

# Prevents floating-point noise from producing outliers in a series whose changes are all equal.
_TOLERANCE = 1e-9


def clip_outliers(
    bars: DataFrame, num_stddevs: float = 5.0, passes: int = 10
) -> DataFrame:
    """Return the bars whose ``price_change`` is an outlier, with the pass that clipped it as ``round_no``.

    Each pass removes changes more than ``num_stddevs`` standard deviations from the mean of the remaining
    changes in their series. A series that fits in one task runs all passes there after a single shuffle.
    Only the few oversized series are scanned once per pass.
    """
    segments = split_series(bars, before=1)
    flagged = _clip_with_windows(
        _price_changes(segments.rows.filter(~is_segmented())), num_stddevs, passes
    )
    if segments.is_split:
        flagged = flagged.union(
            _clip_with_aggregates(
                _price_changes(segments.rows.filter(is_segmented())),
                num_stddevs,
                passes,
            )
        )
    return flagged.filter(col("round_no").isNotNull()).drop("piece")


def _price_changes(df: DataFrame) -> DataFrame:
    changes = df.withColumn("price_change", price_change(segment_window()))
    return changes.filter("owned").select(*BAR_KEY, "piece", "price_change").dropna()


def _pass_aggregates(
    remaining: Column, mean_col: str, stddev_col: str
) -> dict[str, Column]:
    """Return the mean, standard deviation, min and max aggregates of a series' remaining changes for one pass."""
    return {
        mean_col: avg(remaining),
        stddev_col: stddev_pop(remaining),
        "lowest": F.min(remaining),
        "highest": F.max(remaining),
    }


def _outlier_flags(
    mean_col: str, stddev_col: str, num_stddevs: float
) -> dict[str, Column]:
    """Return outlier conditions for a row's price change and for the minimum and maximum of its series."""
    threshold = num_stddevs * col(stddev_col) + _TOLERANCE
    return {
        name: F.abs(col(name) - col(mean_col)) > threshold
        for name in ("price_change", "lowest", "highest")
    }


def _clip_with_windows(
    changes: DataFrame, num_stddevs: float, passes: int
) -> DataFrame:
    """Clip with one window per pass. Once a series' min and max are in bounds, its unclipped rows skip later passes."""
    series_window = whole(segment_window())
    is_clipped = col("round_no").isNotNull()
    stats = _pass_aggregates(
        when(~is_clipped, col("price_change")), "mean", "deviation"
    )
    window_stats = {name: stat.over(series_window) for name, stat in stats.items()}
    is_outlier = _outlier_flags("mean", "deviation", num_stddevs)
    flagged = changes.withColumn("round_no", lit(None).cast("int"))
    for pass_number in range(1, passes + 1):
        round_no = coalesce(
            "round_no", when(is_outlier["price_change"], pass_number)
        ).alias("round_no")
        candidates = flagged.withColumns(window_stats).filter(
            is_clipped | is_outlier["lowest"] | is_outlier["highest"]
        )
        flagged = candidates.select(*changes.columns, round_no)
    return flagged


def _clip_with_aggregates(
    changes: DataFrame, num_stddevs: float, passes: int
) -> DataFrame:
    """Clip segmented series, accumulating each pass's mean and standard deviation in one row per series."""
    changes = changes_with_stats = materialize_to_parquet(changes)
    round_no, stat_cols = lit(None).cast("int"), []
    for pass_number in range(1, passes + 1):
        mean_col = f"mean_{pass_number}"
        stddev_col = f"deviation_{pass_number}"
        stats = _pass_aggregates(
            when(round_no.isNull(), col("price_change")), mean_col, stddev_col
        )
        aggregates = (stat.alias(name) for name, stat in stats.items())
        series_stats = materialize(
            changes_with_stats.groupBy(*SERIES, *stat_cols).agg(*aggregates)
        )
        is_outlier = _outlier_flags(mean_col, stddev_col, num_stddevs)
        if series_stats.filter(is_outlier["lowest"] | is_outlier["highest"]).isEmpty():
            break
        stat_cols += [mean_col, stddev_col]
        # Safe to broadcast: only skewed series are segmented, and their number is bounded by the cluster size.
        changes_with_stats = changes.join(broadcast(series_stats), SERIES)
        round_no = coalesce(round_no, when(is_outlier["price_change"], pass_number))
    return changes_with_stats.select(*changes.columns, round_no.alias("round_no"))
