"""Tests for indicators against hand-computed values and pure Python reference implementations."""

import statistics
from itertools import accumulate, pairwise

import pytest

from barlake.operators.indicators import with_indicators
from barlake.operators.outliers import clip_outliers
from barlake.operators.reconciliation import compare_indicators
from barlake.operators.signals import backtest_sma_strategy, crossovers
from barlake.operators.smoothing import exponential_averages
from barlake.schemas import GOLD
from tests.support import (
    DAY,
    START,
    assert_rows_equal,
    make_df,
    generate_noise,
    make_bars,
    values,
    closes_from_returns,
)


def collect_in_time_order(df, column):
    return [value for _, value in values(df, "ts", column)]


@pytest.mark.parametrize(
    ("closes", "averages", "strengths"),
    [
        ([105, 102], [105, 103.5], [100, 0]),
        ([5, 5, 5], [5, 5, 5], [100, 100, 100]),
        (
            [10, 11, 10.5, 12, 11],
            [10, 10.5, 10.5, 10.875, 10.9],
            [100, 100, 200 / 3, 250 / 3, 62.5],
        ),
    ],
)
def test_initial_bars_use_partial_windows(spark, closes, averages, strengths):
    result = with_indicators(make_df(spark, make_bars("AAA", closes)))
    assert collect_in_time_order(result, "sma_20") == pytest.approx(averages)
    assert collect_in_time_order(result, "rsi_14") == pytest.approx(strengths)


def test_rolling_windows_exclude_bars_older_than_period(spark, any_scale):
    result = with_indicators(make_df(spark, make_bars("AAA", [20, *range(10, 31)])))
    assert collect_in_time_order(result, "rsi_14")[13:16] == pytest.approx(
        [1200 / 22, 1300 / 23, 100]
    )
    assert collect_in_time_order(result, "sma_20")[19:] == pytest.approx(
        [19.05, 19.5, 20.5]
    )


def test_sma_retains_precision_after_spike_leaves_window(spark, any_scale):
    closes = [1.0, 1e18, *closes_from_returns(generate_noise(150, seed=1))]
    result = with_indicators(make_df(spark, make_bars("AAA", closes)), (1, 33, 101), ())
    for period in (1, 33, 101):
        expected = [
            statistics.fmean(closes[max(end - period, 0) : end])
            for end in range(1, len(closes) + 1)
        ]
        assert collect_in_time_order(result, f"sma_{period}") == pytest.approx(
            expected, rel=1e-12
        )


def test_period_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least one bar"):
        with_indicators(make_df(spark, []), sma_periods=[0])


def test_detects_crossover_after_long_flat_period(spark, any_scale):
    closes = [10] + [11] * 90 + [12] * 90 + [11]
    assert values(
        crossovers(make_df(spark, make_bars("AAA", closes))), "ts", "new_side"
    ) == [(START + 181 * DAY, "below")]


def test_ema_matches_recursive_definition(spark, any_scale):
    histories = {
        "LONG": [1e9, 0.0, *closes_from_returns(generate_noise(200, seed=3))],
        "ONE": [4.0],
        "FLAT": [2.5] * 30,
    }
    periods = (1, 12, 500)

    def compute_ema(closes, period):
        return accumulate(
            closes, lambda ema, close: ema + 2 / (period + 1) * (close - ema)
        )

    expected = [
        (ticker, "1d", START + index * DAY, *close_and_emas)
        for ticker, closes in histories.items()
        for index, close_and_emas in enumerate(
            zip(closes, *(compute_ema(closes, period) for period in periods))
        )
    ]
    bars = make_df(
        spark, [bar for item in histories.items() for bar in reversed(make_bars(*item))]
    )
    assert_rows_equal(exponential_averages(bars, periods).collect(), expected)


def reference_clip(closes, passes):
    changes = {
        index: (close / prev_close - 1) * 100
        for index, (prev_close, close) in enumerate(pairwise(closes), 1)
        if prev_close
    }
    for pass_no in range(1, passes + 1 if changes else 0):
        mean, stddev = statistics.fmean(changes.values()), statistics.pstdev(
            changes.values()
        )
        for index in [
            index
            for index, change in changes.items()
            if abs(change - mean) > 5 * stddev + 1e-9
        ]:
            yield START + index * DAY, changes.pop(index), pass_no


@pytest.mark.parametrize("passes", [2, 10])
def test_large_outliers_do_not_mask_smaller_outliers(spark, any_scale, passes):
    def make_closes_with_spikes(length):
        returns = generate_noise(length, seed=length)
        returns[5], returns[15], returns[25], returns[35] = 5000, 100, 3, -0.2
        return closes_from_returns(returns)

    histories = {
        "LONG": make_closes_with_spikes(700),
        "SHORT": make_closes_with_spikes(50),
        "ZERO": [1, 0, 2, 2],
        "ONE": [1],
        "FLAT": [3] * 40,
    }
    expected = [
        (ticker, "1d", *row)
        for ticker, closes in histories.items()
        for row in reference_clip(closes, passes)
    ]
    assert max(pass_no for *_, pass_no in expected) == min(passes, 4)
    bars = make_df(
        spark, [bar for item in histories.items() for bar in make_bars(*item)]
    )
    assert_rows_equal(clip_outliers(bars, passes=passes).collect(), expected)


def test_backtest_compounds_returns_and_skips_zero_closes(spark):
    # RULE closes above its SMA at 120, 150 and 130 (SMA: 110, 123.3 and 115), so the strategy is long from 120 to 75
    # and from 130 to 260: 75 / 120 * 2 = 1.25.
    histories = {
        "RULE": [100, 120, 150, 75, 130, 260],
        "SPIKE": [100, 1000, 100],
        "ZERO": [100, 110, 0, 121],
    }
    bars = make_df(
        spark,
        [
            bar
            for ticker, closes in histories.items()
            for bar in make_bars(ticker, closes)
        ],
    )
    assert_rows_equal(
        backtest_sma_strategy(bars).drop("bar_interval").collect(),
        [
            ("RULE", 6, 3, 2, 2, 25.0, 160.0),
            ("SPIKE", 3, 1, 0, 1, -90.0, 0.0),
            ("ZERO", 3, 1, 1, 1, 10.0, 21.0),
        ],
    )


def test_drift_counts_mismatches_between_stored_and_recomputed_indicators(spark):
    # Recomputing from the closes gives SMA values of 10, 15 and 15, and RSI values of 100, 100 and 100 * 10 / 15.
    stored = [(10, 100), (99, 99), (15, None), (18, 60)]
    bars = [
        bar | {"sma_20": sma, "rsi_14": rsi}
        for bar, (sma, rsi) in zip(make_bars("AAA", [10, None, 20, 15]), stored)
    ]
    expected = [("AAA", "1d", 3, 1, 2, 3.0, 20 / 3, START + 2 * DAY)]
    assert_rows_equal(
        compare_indicators(make_df(spark, bars, GOLD)).collect(), expected
    )
