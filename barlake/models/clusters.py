"""Cluster tickers with Spark's k-means on three standardized features.

Centroids are initialized from the best equal-frequency binning of a single feature rather than at random.
Lloyd's algorithm never increases the cost, so the result is deterministic and at least as good as any of
those binnings.
"""

import numpy as np
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from barlake.operators.indicators import with_price_change
from barlake.operators.market import has_multiple_values
from barlake.operators.ordering import with_group_row_number
from barlake.operators.series import filter_by_interval
from barlake.schemas import DAILY
from barlake.scratch import materialize

FEATURE_COLUMNS = ["mean_move", "up_share", "log_volume"]

_SCORE_COLUMNS = [f"{feature}_score" for feature in FEATURE_COLUMNS]

# Lloyd's algorithm always terminates, so use the largest iteration limit that k-means accepts.
_UNLIMITED_ITERATIONS = 2**31 - 1

# Squared distances below this are floating-point error from averaging identical points.
_SQUARED_DISTANCE_TOLERANCE = 1e-24


def cluster_tickers(
    bars: DataFrame, num_clusters: int = 4, min_changes: int = 30
) -> DataFrame:
    """Return the features and zero-based ``cluster_no`` of each ticker with at least ``min_changes`` daily changes."""
    features = materialize(compute_ticker_features(bars, min_changes))
    stat_exprs = (
        struct(avg(feature), when(has_multiple_values(feature), stddev_pop(feature)))
        for feature in FEATURE_COLUMNS
    )
    num_tickers, *feature_stats = features.agg(count("*"), *stat_exprs).first()
    points = features.withColumns(
        {
            score_col: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for score_col, feature, (mean, stddev) in zip(
                _SCORE_COLUMNS, FEATURE_COLUMNS, feature_stats
            )
        }
    )
    cluster_no = (
        _run_kmeans(points, _initialize_centroids(points, num_tickers, num_clusters))
        if num_tickers
        else lit(0)
    )
    return points.select("ticker", *FEATURE_COLUMNS, cluster_no.alias("cluster_no"))


def compute_ticker_features(bars: DataFrame, min_changes: int) -> DataFrame:
    """Compute each ticker's mean absolute daily change, fraction of positive changes, and log mean volume."""
    change = col("price_change")
    return (
        with_price_change(filter_by_interval(bars, DAILY))
        .groupBy("ticker")
        .agg(
            count(change).alias("changes"),
            avg(F.abs(change)).alias("mean_move"),
            try_divide(count_if(change > 0), count(change)).alias("up_share"),
            log1p(zeroifnull(avg(when(col("volume") > 0, col("volume"))))).alias(
                "log_volume"
            ),
        )
        .filter(col("changes") >= min_changes)
        .drop("changes")
    )


def _initialize_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> list[np.ndarray]:
    """Return the centroids of the single-feature, equal-frequency binning with the lowest within-bin sum of squares."""
    unpivoted = points.unpivot(
        ["ticker", *_SCORE_COLUMNS], FEATURE_COLUMNS, "trait", "value"
    )
    ranked = with_group_row_number(unpivoted, ["trait"], ["value", "ticker"], "rank")
    bin_size, remainder = divmod(num_points, num_clusters)
    boundaries = [i * bin_size + min(i, remainder) for i in range(1, num_clusters)]
    bin_no = sum(
        ((col("rank") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    sum_of_squares = count("*") * sum(
        var_pop(score_col) for score_col in _SCORE_COLUMNS
    )
    bins = (
        ranked.groupBy("trait", bin_no.alias("no"))
        .agg(sum_of_squares.alias("scatter"), _centroid())
        .collect()
    )
    best_feature = min(
        FEATURE_COLUMNS,
        key=lambda feature: sum(row.scatter for row in bins if row.trait == feature),
    )
    return [np.array(row.centre) for row in sorted(bins) if row.trait == best_feature]


def _run_kmeans(points: DataFrame, centroids: list[np.ndarray]) -> Column:
    """Run k-means to convergence and return the cluster assignment. Empty clusters are reseeded at the farthest point."""
    # Only the RDD-based k-means API accepts an initial model.
    vectors = points.select(*_SCORE_COLUMNS).rdd.map(list)
    while True:
        initial_model = KMeansModel(centroids)
        centroids = KMeans.train(
            vectors,
            initial_model.k,
            _UNLIMITED_ITERATIONS,
            epsilon=_SQUARED_DISTANCE_TOLERANCE**0.5,
            initialModel=initial_model,
        ).centers
        nearest = _nearest_centroid(centroids)
        nonempty_clusters, (max_distance, *farthest_point) = points.agg(
            collect_set(nearest["no"]),
            F.max(struct(nearest["distance"], *_SCORE_COLUMNS)),
        ).first()
        if (
            len(nonempty_clusters) == len(centroids)
            or max_distance <= _SQUARED_DISTANCE_TOLERANCE
        ):
            return nearest["no"]
        centroids[min(set(range(len(centroids))).difference(nonempty_clusters))] = (
            np.array(farthest_point)
        )


def _centroid() -> Column:
    return array(*(avg(score_col) for score_col in _SCORE_COLUMNS)).alias("centre")


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return a struct with the squared ``distance`` and index (``no``) of a point's nearest centroid."""

    def distance_struct(index: int) -> Column:
        distance = sum(
            (col(score_col) - value) ** 2
            for score_col, value in zip(_SCORE_COLUMNS, centroids[index].tolist())
        )
        return struct(distance.alias("distance"), lit(index).alias("no"))

    return array_min(array(*map(distance_struct, range(len(centroids)))))
