"""Tests for models against exact solutions, synthetic data with known structure and holdout data."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from barlake.models.clusters import FEATURE_COLUMNS, cluster_tickers
from barlake.models.factor import fit_market_factor
from barlake.models.forecasts import forecast_next_moves, forecast_ranges
from barlake.models.regimes import label_regimes
from barlake.queries.models import HOLDOUT_START
from barlake.queries.shared_sql import (
    DAILY_BARS,
    MINUTE_BARS,
    PRICE_CHANGE,
    SERIES_WINDOW,
)
from barlake.queries.snapshot import silver_bars
from barlake.settings import BROADCAST_BYTES
from tests import awkward
from tests.support import (
    DAY,
    START,
    assert_rows_equal,
    configured,
    make_df,
    generate_noise,
    run_sql,
    make_bars,
    values,
    closes_from_returns,
)


def fetch_sql_rows(sql, snapshot):
    return zip(*run_sql(sql, snapshot).to_pydict().values())


def assert_is_leading_singular_vector(spark, bars):
    daily_pdf = pd.DataFrame(bars).query("bar_interval == '1d'").sort_values("ts")
    daily_pdf["r"] = (
        daily_pdf["close_price"]
        / daily_pdf.groupby("ticker")["close_price"].shift().replace(0, np.nan)
        - 1
    )
    returns = daily_pdf.pivot(index="ts", columns="ticker", values="r")
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    centred = (returns - returns.mean()).fillna(0)
    _, singular_values, vectors = np.linalg.svd(
        centred / np.linalg.norm(centred, axis=0)
    )

    actual = (
        fit_market_factor(make_df(spark, bars))
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert actual["return_count"].to_dict() == returns.count().to_dict()
    assert actual["loading"].to_numpy() == pytest.approx(
        vectors[0] * np.sign(vectors[0].sum()), abs=1e-4
    )
    assert actual["explained_share"].to_numpy() == pytest.approx(
        singular_values[0] ** 2 / len(actual), rel=1e-9
    )


def test_market_factor_matches_svd_on_edge_cases(spark):
    assert_is_leading_singular_vector(spark, awkward.silver_bars())


def test_market_factor_matches_svd_without_dominant_component(spark):
    histories = (
        make_bars(
            f"T{index}",
            closes_from_returns(generate_noise(400, index)),
            start=START + index * DAY,
        )
        for index in range(150)
    )
    assert_is_leading_singular_vector(
        spark, [bar for history in histories for bar in history]
    )


def test_market_factor_matches_svd_when_calendar_exceeds_broadcast_threshold(spark):
    market_returns = np.array(generate_noise(60, seed=99))
    bars = [
        bar
        for index in range(4)
        for bar in make_bars(
            f"T{index}",
            closes_from_returns(market_returns + generate_noise(60, index, 0.003)),
        )
    ]
    with configured(spark, {BROADCAST_BYTES: 4000}):
        assert_is_leading_singular_vector(spark, bars)


def test_next_move_forecast_is_no_worse_than_baseline_on_holdout(spark, snapshot):
    scored, loss, baseline_loss = forecast_next_moves(
        silver_bars(spark, snapshot), HOLDOUT_START
    )
    holdout_sql = f"""
        SELECT ticker, ts, lead(close_price) OVER ({SERIES_WINDOW}) > close_price AS went_up FROM {MINUTE_BARS}
        QUALIFY went_up IS NOT NULL AND ts >= '{HOLDOUT_START}'"""
    rows = scored.collect()
    assert_rows_equal((row[:3] for row in rows), fetch_sql_rows(holdout_sql, snapshot))
    assert loss == pytest.approx(
        -np.mean(
            [
                math.log(up_prob if went_up else 1 - up_prob)
                for *_, went_up, up_prob in rows
            ]
        )
    )
    assert loss <= baseline_loss + 0.002


def test_range_forecast_beats_previous_range_baseline_on_holdout(spark, snapshot):
    scored, mae, baseline_mae = forecast_ranges(
        silver_bars(spark, snapshot), HOLDOUT_START
    )
    holdout_sql = f"""
        SELECT ticker, ts, (high_price - low_price) / close_price * 100 AS pct, lag(pct) OVER ({SERIES_WINDOW}) AS previous
        FROM {DAILY_BARS} WHERE close_price > 0 AND high_price >= low_price
        QUALIFY previous IS NOT NULL AND ts >= '{HOLDOUT_START}'"""
    rows = scored.collect()
    assert_rows_equal((row[:4] for row in rows), fetch_sql_rows(holdout_sql, snapshot))
    assert mae == pytest.approx(
        np.mean([abs(row.predicted_pct - row.range_pct) for row in rows])
    )
    assert mae <= 0.95 * baseline_mae


@pytest.mark.parametrize(
    ("forecast", "column", "sees_own_bar"),
    [
        (forecast_next_moves, "up_probability", True),
        (forecast_ranges, "predicted_pct", False),
    ],
)
def test_forecasts_have_no_lookahead_bias(
    spark, any_scale, forecast, column, sees_own_bar
):
    bars = awkward.silver_bars()
    cutoff = datetime(2024, 1, 20)
    as_of = datetime(2024, 2, 21)
    is_future = (
        (lambda bar: bar["ts"] > as_of)
        if sees_own_bar
        else (lambda bar: bar["ts"] >= as_of)
    )
    perturbed_bars = [
        bar | {"close_price": bar["close_price"] * 3} if is_future(bar) else bar
        for bar in bars
    ]
    predictions, perturbed_predictions = (
        values(
            forecast(make_df(spark, rows), cutoff).scored.where(
                f"ts <= TIMESTAMP_NTZ '{as_of}'"
            ),
            "ts",
            column,
        )
        for rows in (bars, perturbed_bars)
    )
    assert len(predictions) > 10 and all(
        0 <= value < math.inf for _, value in predictions
    )
    assert_rows_equal(predictions, perturbed_predictions)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    bars = make_df(spark, awkward.silver_bars())
    early_cutoff = datetime(2000, 1, 1)
    assert set(
        values(forecast_next_moves(bars, early_cutoff).scored, "up_probability")
    ) == {0.5}
    range_forecast = forecast_ranges(bars, early_cutoff)
    assert range_forecast.error == range_forecast.baseline_error


def test_up_probability_stays_below_one_when_all_training_labels_are_positive(spark):
    bars = make_df(
        spark,
        make_bars("AAA", range(9), "1m")
        + make_bars("AAA", [9, 8, 7], "1m", HOLDOUT_START),
    )
    assert all(
        0.5 < up_prob < 1
        for up_prob in values(
            forecast_next_moves(bars, HOLDOUT_START).scored, "up_probability"
        )
    )


def test_range_forecast_reproduces_constant_range(spark):
    bars = make_bars(
        "AAA", [10] * 9, start=HOLDOUT_START - 6 * DAY, high_price=11, low_price=10
    )
    assert values(
        forecast_ranges(make_df(spark, bars), HOLDOUT_START).scored, "predicted_pct"
    ) == pytest.approx([10] * 3)


def test_clustering_converges_and_is_no_worse_than_single_feature_binning(
    spark, snapshot
):
    actual = (
        cluster_tickers(silver_bars(spark, snapshot))
        .toPandas()
        .sort_values("ticker", ignore_index=True)
    )
    features_sql = f"""
        SELECT ticker, avg(abs(change)), avg((change > 0)::INT), ln(1 + coalesce(avg(volume) FILTER (volume > 0), 0))
        FROM (SELECT *, {PRICE_CHANGE} AS change FROM {DAILY_BARS}) GROUP BY ticker HAVING count(change) >= 30"""
    assert_rows_equal(
        actual[["ticker", *FEATURE_COLUMNS]].itertuples(index=False),
        fetch_sql_rows(features_sql, snapshot),
    )

    points = (actual[FEATURE_COLUMNS] - actual[FEATURE_COLUMNS].mean()) / actual[
        FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = points.groupby(actual["cluster_no"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == actual["cluster_no"]).all()
    for feature in FEATURE_COLUMNS:
        buckets = np.array_split(
            points.sort_values(feature, kind="stable").to_numpy(), 4
        )
        assert (
            distances.min(axis=1).sum()
            <= sum(((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets)
            + 1e-9
        )


@pytest.mark.parametrize(
    ("volumes", "clusters"),
    [([1] * 12 + [50, 60, 70], 4), ([1] * 5 + [9] * 2, 2), ([None], 1)],
)
def test_cluster_count_matches_distinct_feature_vectors(spark, volumes, clusters):
    bars = [
        bar
        for index, volume in enumerate(volumes)
        for bar in make_bars(f"T{index}", [5] * 31, volume=volume)
    ]
    assignments = set(
        values(cluster_tickers(make_df(spark, bars)), "log_volume", "cluster_no")
    )
    assert (
        len(assignments)
        == len({cluster_no for _, cluster_no in assignments})
        == clusters
    )


def test_recovers_synthetic_regimes_relative_to_series_volatility(spark, any_scale):
    turbulent_mask = [index // 100 % 3 == 1 for index in range(900)]
    bars = make_bars("FLAT", [1] * 50) + make_bars("SHORT", [1, 0, 9])
    for seed, (ticker, volatility) in enumerate([("QUIET", 0.001), ("LOUD", 0.02)]):
        returns = [
            noise * (5 if is_turbulent else 1)
            for noise, is_turbulent in zip(
                generate_noise(900, seed, volatility), turbulent_mask
            )
        ]
        returns[250] = 9
        bars += make_bars(ticker, closes_from_returns(returns))
    labels = (
        label_regimes(make_df(spark, bars))
        .toPandas()
        .sort_values("ts")
        .groupby("ticker")
    )
    assert labels.size().sum() == len(bars)
    for ticker in ("QUIET", "LOUD"):
        assert (
            np.mean(
                (labels.get_group(ticker)["regime"].to_numpy()[1:] == "turbulent")
                == turbulent_mask
            )
            > 0.9
        )
    for ticker in ("FLAT", "SHORT"):
        assert set(labels.get_group(ticker)["regime"]) == {"calm"}


def test_constant_variance_noise_is_calm_despite_price_spikes_or_trading_halt(spark):
    bars = []
    for seed, length in enumerate([40, 60, 100, 250, 500, 1000, 3000, 9000]):
        closes = closes_from_returns(generate_noise(length, seed))
        spiked = [
            close * (10 if index % 97 == 20 else 1)
            for index, close in enumerate(closes)
        ]
        bars += (
            make_bars(f"N{seed}", closes)
            + make_bars(f"S{seed}", spiked)
            + make_bars(f"H{seed}", [100] * 30 + closes)
        )
    labels = label_regimes(make_df(spark, bars)).toPandas()
    assert (labels["regime"] == "calm").groupby(labels["ticker"]).mean().min() >= 0.95


def test_regimes_are_fitted_independently_per_series(spark):
    target_bars = make_bars(
        "MID", closes_from_returns(generate_noise(80, 1) + generate_noise(40, 2, 0.05))
    )
    other_bars = (
        make_bars("AAA", closes_from_returns(generate_noise(300, 3)))
        + make_bars("FLAT", [1] * 50)
        + make_bars("ZZZ", closes_from_returns(generate_noise(99, 4, 0.1)))
    )
    isolated_df, combined_df = (
        label_regimes(make_df(spark, bars)).where("ticker = 'MID'")
        for bars in (target_bars, target_bars + other_bars)
    )
    assert_rows_equal(combined_df.collect(), isolated_df.collect())
