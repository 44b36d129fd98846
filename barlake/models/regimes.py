"""Detect calm and turbulent volatility regimes from each series' own history.

A bar's ``activity`` is the rolling mean of log moves, where a move is the larger of a bar's absolute percent
change and its percent range. Each series' activity is modelled as a two-component Gaussian mixture. The mixture
is fitted to a fine-grained histogram rather than to the bars, so its cost does not grow with series length.

A mixture would also split the skewed distribution of a single regime. Real regimes persist over time, so a series
only gets two if the variance ratio test (Lo and MacKinlay, 1988) shows significant volatility clustering.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from barlake.functions.prices import bar_range
from barlake.operators.indicators import price_change
from barlake.operators.series import with_window_columns, trailing_frame
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, SERIES
from barlake.scratch import materialize, materialize_to_parquet
from barlake.settings import get_shuffle_task_count

# One basis point, in percent. Added to every move to avoid log(0) on flat bars.
_MIN_MOVE = 0.01
_BIN_WIDTH = 0.02

# Fraction of bars to winsorize in each tail, so that a few bad prints do not become a regime.
_TAIL_QUANTILE = 0.02

# A fit has converged once every bin's probability changes by less than this in one iteration.
_CONVERGENCE_TOLERANCE = 1e-3

# Independent moves have a variance ratio of 1. Two regimes require exceeding this ratio and 1 plus this many standard errors.
_MIN_RATIO = 1.5
_STANDARD_ERRORS = 4

# Approximate number of series fitted per batch. A single histogram is too small to benefit from NumPy vectorization.
_SERIES_PER_BATCH = 100


def label_regimes(bars: DataFrame, period: int = 10, min_bars: int = 30) -> DataFrame:
    """Return each bar's ``activity`` over ``period`` bars, its ``turbulent_probability`` and its ``regime``.

    A series too short or too uniform to show two regimes is labelled calm, with a null probability. Windows containing
    a flat bar are labelled but excluded from training; otherwise a halt would make normal trading look turbulent.
    """

    def add_activity(df: DataFrame, window: WindowSpec) -> DataFrame:
        range_pct = try_divide(bar_range(), "close_price") * 100
        move = greatest(F.abs(price_change(window)), F.abs(range_pct), lit(0.0))
        moves = df.withColumns({"log_move": log(move + _MIN_MOVE), "move": move})
        frame = trailing_frame(window, period)
        is_full_frame = count_if(col("move") > 0).over(frame) == period
        return moves.withColumns(
            {"activity": avg("log_move").over(frame), "full_frame": is_full_frame}
        )

    def fit_batch(histograms: pd.DataFrame) -> pd.DataFrame:
        histograms = histograms.sort_values([*SERIES, "bin"])
        series_idx = histograms.groupby(SERIES, sort=False).ngroup().to_numpy()
        midpoints = (histograms["bin"].to_numpy() + 0.5) * _BIN_WIDTH
        counts = histograms["count"].to_numpy()
        intercept, slope = _fit_mixture_log_odds(series_idx, midpoints, counts)
        return (
            histograms[SERIES]
            .drop_duplicates()
            .assign(intercept=intercept, slope=slope)
        )

    bars_with_activity = with_window_columns(bars, add_activity, before=period)
    activity = materialize_to_parquet(
        bars_with_activity.select(*BAR_KEY, "activity", "log_move", "full_frame")
    )
    regime_flags = activity.groupBy(*SERIES).agg(
        ((count("*") >= min_bars) & _has_volatility_clustering(period)).alias(
            "has_regimes"
        )
    )
    eligible_series = materialize(regime_flags.where("has_regimes"))
    bin_counts = (
        activity.where("full_frame")
        .groupBy(*SERIES, floor(col("activity") / _BIN_WIDTH).alias("bin"))
        .count()
    )
    histograms = bin_counts.join(eligible_series, SERIES, "left_semi")
    batch_id = pmod(
        xxhash64(*SERIES), lit(1 + eligible_series.count() // _SERIES_PER_BATCH)
    )
    batches = histograms.withColumn("batch", batch_id).repartition(
        get_shuffle_task_count(bars.sparkSession), "batch"
    )
    models = batches.groupBy("batch").applyInPandas(
        fit_batch, "ticker string, bar_interval string, intercept double, slope double"
    )
    probability = 1 / (1 + exp(-col("intercept") - col("slope") * col("activity")))
    return join_lookup(
        activity, materialize(models), SERIES, "left", spread_by="ts"
    ).select(
        *BAR_KEY,
        "activity",
        probability.alias("turbulent_probability"),
        when(probability > 0.5, "turbulent").otherwise("calm").alias("regime"),
    )


def _has_volatility_clustering(period: int) -> Column:
    """Test whether a series' activity varies significantly more than a rolling mean of independent moves would."""
    activity_var, log_move_var = (
        var_pop(when(col("full_frame"), col(name))) for name in ("activity", "log_move")
    )
    std_error = sqrt(
        try_divide(
            lit(2 * (2 * period - 1) * (period - 1) / (3 * period)),
            count_if("full_frame"),
        )
    )
    return period * activity_var > greatest(
        lit(_MIN_RATIO), 1 + _STANDARD_ERRORS * std_error
    ) * (log_move_var + _BIN_WIDTH**2)


def _fit_mixture_log_odds(
    series_idx: np.ndarray, midpoints: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit two Gaussians per series by expectation-maximization and return the upper component's log-odds coefficients.

    The components share a variance, so the log odds are linear and higher activity never implies a calmer regime.
    The result has a row of intercepts and a row of slopes, with NaN for a series with only one distinct value.
    """
    sum_by_series = partial(np.bincount, series_idx)
    frequencies, midpoints = counts / sum_by_series(counts)[series_idx], _winsorize(
        series_idx, midpoints, counts
    )
    turbulent_prob = (
        midpoints > sum_by_series(frequencies * midpoints)[series_idx]
    ).astype(float)
    coefficients = np.full((2, series_idx[-1] + 1), np.nan)
    unconverged = (sum_by_series(turbulent_prob) > 0) & (
        sum_by_series(1 - turbulent_prob) > 0
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        while unconverged.any():
            weights = np.stack([1 - turbulent_prob, turbulent_prob]) * frequencies
            priors = np.stack([sum_by_series(weight) for weight in weights])
            means = (
                np.stack([sum_by_series(weight * midpoints) for weight in weights])
                / priors
            )
            variance = (
                sum_by_series(
                    (weights * (midpoints - means[:, series_idx]) ** 2).sum(axis=0)
                )
                + _BIN_WIDTH**2
            )
            slope = (means[1] - means[0]) / variance
            intercept = np.log(priors[1] / priors[0]) - slope * means.mean(axis=0)
            coefficients = np.where(unconverged, [intercept, slope], coefficients)
            previous_prob, turbulent_prob = (
                turbulent_prob,
                (
                    1
                    + np.tanh(
                        (intercept[series_idx] + slope[series_idx] * midpoints) / 2
                    )
                )
                / 2,
            )
            unconverged &= (
                sum_by_series(
                    np.abs(turbulent_prob - previous_prob) >= _CONVERGENCE_TOLERANCE
                )
                > 0
            )
    return coefficients


def _winsorize(
    series_idx: np.ndarray, midpoints: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Clip each series' bin midpoints, which must be sorted ascending, to its lower and upper tail quantiles."""
    sizes = np.bincount(series_idx, counts)
    ranks = (
        sizes.cumsum() - sizes + np.ceil(quantile * sizes)
        for quantile in (_TAIL_QUANTILE, 1 - _TAIL_QUANTILE)
    )
    lower, upper = (midpoints[np.searchsorted(counts.cumsum(), rank)] for rank in ranks)
    return np.clip(midpoints, lower[series_idx], upper[series_idx])
