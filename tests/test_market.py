"""Tests for correlations, comovement groups and sketches against brute-force results."""

import math
import random
import weakref
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from barlake.operators import correlation, sketches
from barlake.operators.components import connected_components
from barlake.queries.market import COMOVEMENT_GROUPS_SQL, comovement_groups
from barlake.schemas import BAR_REQUESTS, GOLD
from tests import awkward
from tests.support import (
    DAY,
    START,
    assert_matches_sql,
    configured,
    make_df,
    generate_noise,
    make_bars,
    values,
    closes_from_returns,
    write_snapshot,
)


def test_correlations_use_overlapping_days_and_skip_zero_variance_pairs(spark):
    doubling_then_noisy = closes_from_returns(
        [1.0] * 40 + generate_noise(40, seed=1), first=1.0
    )
    histories = {
        "EARLY": closes_from_returns(generate_noise(40, seed=2)),
        "FULL": closes_from_returns(generate_noise(80, seed=3)),
        "TWIN": closes_from_returns(generate_noise(80, seed=3)),
        "MIXED": doubling_then_noisy,
        "STEADY": closes_from_returns(
            0.01 + noise for noise in generate_noise(80, seed=4, size=1e-8)
        ),
        "SHORT": closes_from_returns(generate_noise(29, seed=5)),
    }
    returns = pd.DataFrame(
        {ticker: pd.Series(closes).pct_change() for ticker, closes in histories.items()}
    )
    expected = returns.corr(min_periods=30).stack()
    bars = make_df(
        spark, [bar for item in histories.items() for bar in make_bars(*item)]
    )
    peers = correlation.find_closest_peers(bars, places=9).collect()

    actual = {(row.ticker, row.peer): row.correlation for row in peers}
    assert actual == pytest.approx(
        {pair: value for pair, value in expected.items() if pair[0] != pair[1]},
        abs=1e-8,
    )
    assert ("EARLY", "MIXED") not in actual and ("FULL", "MIXED") in actual
    assert all(
        value == actual[peer, ticker] for (ticker, peer), value in actual.items()
    )
    ranks = {row.peer: row.place for row in peers if row.ticker == "EARLY"}
    assert ranks["TWIN"] == ranks["FULL"] + 1


def test_transitively_linked_tickers_form_one_group(spark, tmp_path):
    market_returns = generate_noise(2400, seed=6)
    offsets = random.Random(7).sample(range(0, 2300, 100), 23)
    bars = [
        bar
        for index, offset in enumerate(offsets)
        for bar in make_bars(
            f"T{index:02d}",
            closes_from_returns(market_returns[offset : offset + 140]),
            start=START + offset * DAY,
        )
    ]
    snapshot = write_snapshot(tmp_path, {"silver_bars": bars})
    assert set(
        values(comovement_groups(spark, snapshot), "group_name", "group_size")
    ) == {("T00", 23)}
    assert_matches_sql(comovement_groups, spark, snapshot, COMOVEMENT_GROUPS_SQL)


def test_task_releases_each_tile_before_computing_next(spark, monkeypatch):
    original_correlate = correlation._correlate
    matrix_refs = []

    def correlate_with_leak_check(*args):
        if any(matrix_ref() is not None for matrix_ref in matrix_refs):
            raise MemoryError("an earlier tile is still held")
        tile = original_correlate(*args)
        matrix_refs.append(weakref.ref(tile.correlation))
        return tile

    monkeypatch.setattr(correlation, "_correlate", correlate_with_leak_check)
    monkeypatch.setattr(correlation, "_BLOCK_TICKERS", 2)
    bars = make_df(
        spark,
        [
            bar
            for index in range(12)
            for bar in make_bars(
                f"T{index:02d}", closes_from_returns(generate_noise(40, seed=1))
            )
        ],
    )
    assert (
        values(correlation.find_comovement_groups(bars), "group_name", "link_count")
        == [("T00", 11)] * 12
    )


def test_finds_connected_components_across_small_arrow_batches(spark):
    nodes = random.Random(8).sample(range(1000), 200)
    chain = nodes[:120]
    star = nodes[120:199]
    self_loop_node = nodes[199]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (self_loop_node, self_loop_node),
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = values(connected_components(make_df(spark, edges, "a long, b long")))
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


def test_quantile_rank_error_is_within_half_percent(spark, any_scale):
    bars = awkward.silver_bars() + make_bars(
        "LONG", closes_from_returns(generate_noise(30_000, seed=9)), "1m"
    )
    bars_pdf = pd.DataFrame(bars).sort_values("ts")
    prev_close = (
        bars_pdf.groupby(["ticker", "bar_interval"])["close_price"]
        .shift()
        .replace(0, np.nan)
    )
    changes = bars_pdf.assign(
        change=(bars_pdf["close_price"] / prev_close - 1) * 100
    ).dropna(subset="change")
    changes_by_series = {
        key: sorted(group)
        for key, group in changes.groupby(["ticker", "bar_interval"])["change"]
    }

    estimates = sketches.estimate_change_quantiles(make_df(spark, bars)).collect()
    assert len(estimates) == len(changes_by_series) * len(sketches.PERCENT_LEVELS)
    for ticker, interval, percentile, count, estimate in estimates:
        sorted_changes = changes_by_series[ticker, interval]
        min_rank = math.floor((percentile / 100 - 0.005) * count)
        max_rank = math.ceil((percentile / 100 + 0.005) * count) + 1
        assert count == len(sorted_changes)
        assert (
            sorted_changes[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_changes[min(max_rank, count) - 1]
        )


def test_coverage_counts_distinct_tickers_across_months(spark):
    extra_bars = [
        bar
        for index in range(9000)
        for bar in make_bars(f"N{index}", [1, 2, 3], start=START + index % 400 * DAY)
    ]
    bars_pdf = pd.DataFrame(awkward.silver_bars() + extra_bars)
    spans = pd.concat(
        bars_pdf.assign(span=bars_pdf["ts"].dt.strftime(span_format))
        for span_format in ("%Y-%m", "%Y", "all")
    )
    expected_groups = spans.assign(
        day=spans["ticker"] + spans["ts"].dt.strftime("|%F")
    ).groupby(["bar_interval", "span"])

    estimates = sketches.estimate_coverage(
        make_df(spark, awkward.silver_bars() + extra_bars)
    ).collect()
    assert len(estimates) == expected_groups.ngroups
    for interval, span, bar_count, ticker_count, ticker_days in estimates:
        group = expected_groups.get_group((interval, span))
        assert bar_count == len(group)
        assert (ticker_count, ticker_days) == pytest.approx(
            (group["ticker"].nunique(), group["day"].nunique()), rel=0.05
        )


def test_finds_popular_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    raw_tickers = (
        [f"N{index}" for index in range(40_000)]
        + ["aaa", " AAA"] * 4630
        + ["BBB"] * 500
        + ["CCC"] * 240
    )
    random.Random(10).shuffle(raw_tickers)
    requests = make_df(
        spark,
        [{"ticker": ticker} for ticker in [*raw_tickers, None, " "]],
        BAR_REQUESTS,
    )
    estimates = values(
        sketches.estimate_popular_tickers(
            requests, make_df(spark, make_bars("AAA", [1, 2]), GOLD)
        )
    )
    exact_counts = Counter(ticker.strip().upper() for ticker in raw_tickers)
    assert [(ticker, *rest) for ticker, _, *rest in estimates] == [
        ("AAA", 50_000, True),
        ("BBB", 50_000, False),
    ]
    assert all(
        abs(count - exact_counts[ticker]) <= 250 for ticker, count, *_ in estimates
    )
