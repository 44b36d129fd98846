"""Linear forecasting models, trained across all tickers before a cutoff and evaluated on bars at or after it.

Features are backward-looking, which prevents target leakage. Spark ML fits the coefficients, which are then
applied as a plain column expression.
"""

import logging
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expm1,
    greatest,
    lead,
    lit,
    log1p,
    signum,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from barlake.functions.prices import bar_range
from barlake.functions.times import timestamp_ntz_literal
from barlake.operators.indicators import INDICATOR_WINDOW_SIZE, indicators_over
from barlake.operators.series import (
    filter_by_interval,
    with_window_columns,
    trailing_frame,
)
from barlake.schemas import DAILY, MINUTE
from barlake.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# The total ridge penalty is fixed, so it only matters for small training sets. Scaling a feature down raises
# its effective penalty, so features other than the last move's direction need strong evidence to gain weight.
_RANGE_PENALTY = 20
_EXTRA_FEATURE_SCALE = 0.05

_NUM_LAGS = 3
_MIN_PROBABILITY = 1e-6
_RANGE_WINDOW_SIZES = (1, 5, 20, 60)


class Forecast(NamedTuple):
    """Scored bars with the mean errors of the model and a naive baseline. Errors are None if no bars were scored."""

    scored: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_next_moves(bars: DataFrame, cutoff: datetime) -> Forecast:
    """Predict the probability that each minute bar's next close is higher, using indicators and recent moves.

    The error metric is log loss. The baseline uses only the direction of the last move.
    """
    examples, feature_cols = _build_move_features(filter_by_interval(bars, MINUTE))
    train_df = examples.filter(col("next_ts") < timestamp_ntz_literal(cutoff))
    counts_by_last_move = (
        train_df.groupBy("last_move").agg(F.count("*"), count_if("went_up")).collect()
    )
    baseline, probability = lit(0.5), lit(0.5)
    for last_move, count, up_count in counts_by_last_move:
        baseline = when(
            col("last_move") == last_move, (up_count + 1) / (count + 2)
        ).otherwise(baseline)
    if train_size := sum(count for _, count, _ in counts_by_last_move):
        estimator = LogisticRegression(
            regParam=1 / train_size, standardization=False, tol=1e-5
        )
        score = _fit(
            estimator,
            train_df.withColumn("label", col("went_up").cast("double")),
            feature_cols,
        )
        probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-score))

    def log_loss(up_probability: Column) -> Column:
        return -avg(
            F.log(when(col("went_up"), up_probability).otherwise(1 - up_probability))
        )

    test_df = examples.filter(col("ts") >= timestamp_ntz_literal(cutoff))
    errors = test_df.agg(log_loss(probability), log_loss(baseline)).first()
    log.info("Log loss of the next-move model: %s; of the baseline: %s", *errors)
    return Forecast(
        test_df.select("ticker", "ts", "went_up", probability.alias("up_probability")),
        *errors,
    )


def forecast_ranges(bars: DataFrame, cutoff: datetime) -> Forecast:
    """Predict each daily bar's high-low range as a percentage of its close, using the ticker's earlier ranges.

    The model is linear in log space, so it targets the typical range and is robust to bad prints. The error
    metric is mean absolute error. The baseline repeats the previous range.
    """
    examples, feature_cols = _build_range_features(filter_by_interval(bars, DAILY))
    train_df = examples.filter(col("ts") < timestamp_ntz_literal(cutoff))
    baseline = predicted = col("previous_pct")
    if train_size := train_df.count():
        score = _fit(
            LinearRegression(regParam=_RANGE_PENALTY / train_size, solver="normal"),
            train_df,
            feature_cols,
        )
        predicted = expm1(greatest(score, lit(0.0)))
    test_df = examples.filter(col("ts") >= timestamp_ntz_literal(cutoff))
    errors = test_df.agg(
        *(avg(F.abs(estimate - col("range_pct"))) for estimate in (predicted, baseline))
    ).first()
    log.info("Mean absolute error of the range model: %s; of the baseline: %s", *errors)
    return Forecast(
        test_df.select(
            "ticker", "ts", "range_pct", baseline, predicted.alias("predicted_pct")
        ),
        *errors,
    )


def _fit(estimator: Estimator, train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a linear model to ``label`` and return its linear predictor as a column expression."""
    model = estimator.fit(
        train_df.select(
            "label", array_to_vector(array(*feature_cols)).alias("features")
        )
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _build_move_features(minute_bars: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build bounded features for bars that have a next bar, and return the examples and feature names.

    Some tickers show momentum and others mean reversion, so each lagged move's direction is weighted by the
    ticker's rolling sign autocorrelation at that lag. These are the ``echo_*`` columns.
    """
    close = col("close_price")
    move = col("move")
    direction = col("last_move")

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        closes = [
            close,
            *(F.lag(close, lag).over(window) for lag in range(1, _NUM_LAGS + 2)),
        ]
        signs = [
            zeroifnull(signum(later - earlier)) for later, earlier in pairwise(closes)
        ]
        sign_cols = [
            "last_move",
            *(f"direction_{lag}" for lag in range(1, _NUM_LAGS + 1)),
        ]
        lead_exprs = {
            "next_ts": lead("ts").over(window),
            "went_up": lead(close).over(window) > close,
        }
        moves = df.withColumns(
            dict(zip(sign_cols, signs)) | lead_exprs | {"move": close - closes[1]}
        )
        frame = trailing_frame(window, INDICATOR_WINDOW_SIZE)
        autocorr_features = {
            f"echo_{lag}": avg(direction * col(sign_cols[lag])).over(frame)
            * col(sign_cols[lag - 1])
            for lag in range(1, _NUM_LAGS + 1)
        }
        return indicators_over(moves, window).withColumns(
            autocorr_features | {"usual_move": avg(F.abs(move)).over(frame)}
        )

    def normalize_by_mean_move(price_diff: Column) -> Column:
        return zeroifnull(tanh(try_divide(price_diff, 2 * col("usual_move"))))

    extra_features = {
        **{f"echo_{lag}": col(f"echo_{lag}") for lag in range(1, _NUM_LAGS + 1)},
        "move_size": normalize_by_mean_move(move),
        "stretch": normalize_by_mean_move(close - col("sma_20")),
        "strength": col("rsi_14") / 50 - 1,
    }
    features = {
        "rose": (direction > 0).cast("double"),
        "fell": (direction < 0).cast("double"),
        **{
            name: _EXTRA_FEATURE_SCALE * feature
            for name, feature in extra_features.items()
        },
    }
    examples = (
        with_window_columns(
            minute_bars,
            add_window_features,
            before=INDICATOR_WINDOW_SIZE + _NUM_LAGS,
            after=1,
        )
        .filter(col("next_ts").isNotNull())
        .withColumns(features)
        .select("ticker", "ts", "next_ts", "went_up", "last_move", *features)
    )
    return materialize_to_parquet(examples), list(features)


def _build_range_features(daily_bars: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build rolling means of prior log ranges for valid bars with a predecessor; return the examples and feature names."""
    window_sizes = {f"mean_of_{size}": size for size in _RANGE_WINDOW_SIZES}

    def add_lag_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        means = {
            name: avg("label").over(window.rowsBetween(-size, -1))
            for name, size in window_sizes.items()
        }
        return df.withColumns(means | {"previous_pct": F.lag("range_pct").over(window)})

    valid_bars = (
        daily_bars.filter(
            (col("close_price") > 0) & (col("high_price") >= col("low_price"))
        )
        .withColumn("range_pct", bar_range() / col("close_price") * 100)
        .withColumn("label", log1p("range_pct"))
    )
    examples = with_window_columns(
        valid_bars, add_lag_features, before=max(_RANGE_WINDOW_SIZES)
    ).filter(col("previous_pct").isNotNull())
    return materialize_to_parquet(
        examples.select(
            "ticker", "ts", "range_pct", "previous_pct", "label", *window_sizes
        )
    ), list(window_sizes)
