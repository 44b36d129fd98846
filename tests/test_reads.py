"""Tests that jobs avoid unnecessary reads without changing their series splits or results."""

import json

import pytest

from barlake.operators.chunks import plan_chunks
from barlake.operators.series import split_series, compute_series_stats
from barlake.operators.tally import SeriesSizeSketch
from barlake.operators.targets import as_targets, create_load_request
from barlake.plans.backfill import Loader
from barlake.plans.ingest import Download
from barlake.queries.drills import gold_publish_recovery
from barlake.schemas import FEED_ATTEMPTS
from barlake.settings import MIN_PIECE_ROWS
from barlake.sources.feed import RecordedFeed
from tests.support import (
    LOAD_TIME,
    START,
    TODAY,
    attempts,
    configured,
    make_df,
    add_row_numbers,
    page,
    make_raw_file_body,
    read_tree,
    count_rows_read,
    make_bars,
    values,
    write_snapshot,
    write_tree,
)

# Duplicate bars, and long series with null tickers, intervals or timestamps.
EDGE_CASE_BARS = [
    *make_bars("HOT", [1.0] * 150) * 2,
    *make_bars("HOT", [1.0] * 3, ts=None),
    *make_bars("HOT", range(90), None),
    *make_bars(None, range(90)),
    *make_bars("MID", range(40)),
    *make_bars("", [None, 2.0]),
]


@pytest.fixture
def small_pieces(spark):
    with configured(spark, {MIN_PIECE_ROWS: 20}):
        yield


def test_recovery_drill_counts_silver_once_for_both_jobs(spark, tmp_path, small_pieces):
    bars = make_bars("HOT", range(990)) + make_bars("AAA", range(10))
    snapshot = write_snapshot(
        tmp_path, {"silver_bars": bars, "load_requests": [(1, START, ["HOT"], 1)]}
    )
    stats_rows = 2 * 1000
    compute_rows = 2 * 1000
    readback_rows = 2 * 990
    request_rows = 1
    rows_read = count_rows_read(spark, lambda: gold_publish_recovery(spark, snapshot))
    assert rows_read == stats_rows + compute_rows + readback_rows + request_rows


@pytest.mark.parametrize("tickers", [None, ["HOT"], ["MID"], ["GONE"]])
def test_precomputed_stats_produce_same_splits_for_any_ticker_filter(
    spark, small_pieces, tickers
):
    silver_df = make_df(spark, EDGE_CASE_BARS)
    targets = as_targets(spark, tickers)
    bars_df = targets.select(silver_df, spread_by="ts") if targets else silver_df
    splits = split_series(
        bars_df, before=3, census=compute_series_stats(silver_df).of(targets)
    )
    assert splits.is_split == (tickers != ["GONE"])
    assert values(splits.rows) == values(split_series(bars_df, before=3).rows)


@pytest.fixture
def loader(spark, lake):
    return Loader(
        lake, RecordedFeed(make_df(spark, [], FEED_ATTEMPTS)), TODAY, LOAD_TIME
    )


def test_backfill_reads_newly_written_silver_bars_once(spark, lake, loader):
    write_tree(lake.bronze.root, {"AAA/1d/2023.json": make_raw_file_body(*range(1000))})
    assert (
        1000
        <= count_rows_read(spark, lambda: loader.backfill(["AAA"], years_back=0))
        < 2000
    )


def test_backfill_without_valid_bars_publishes_existing_silver_data(
    spark, lake, loader, small_pieces
):
    lake.silver.replace_all(make_df(spark, EDGE_CASE_BARS))
    write_tree(lake.bronze.root, {"HOT/1d/2023.json": make_raw_file_body(None)})
    assert loader.backfill(["HOT", "hot", None], years_back=0).published_bars == 393


def test_sketch_with_more_series_than_counters_produces_same_splits(
    spark, lake, small_pieces
):
    lake.silver.replace_all(make_df(spark, EDGE_CASE_BARS))
    short_series = [
        bar
        for i in range(100)
        for interval in ("1d", "1m")
        for bar in make_bars(f"T{i}", [1], interval)
    ]
    sketch = SeriesSizeSketch(spark)
    lake.silver.replace_partitions(
        make_df(spark, short_series + make_bars("NEW", range(400))), tally=sketch
    )
    unchanged_tickers = lake.silver.tickers() - lake.silver.last_written()
    assert unchanged_tickers == {"HOT", "MID", ""}
    splits_df = split_series(
        lake.silver.read(),
        before=3,
        census=sketch.census(lake.silver.read(unchanged_tickers)),
    ).rows
    assert set(values(splits_df.filter("piece > 0"), "ticker")) == {"HOT", "NEW"}
    assert values(splits_df) == values(split_series(lake.silver.read(), before=3).rows)


def test_download_batch_skips_fetched_files_from_other_batches(spark, lake):
    closes = {f"T{i:03d}": i for i in range(400)}
    responses = [
        row
        for ticker, close in closes.items()
        for row in attempts(ticker, (0, 200, page(1, close=close)))
    ]
    recorded_attempts = add_row_numbers(
        responses
        + attempts("NOBODY", (0, 200, None))
        + attempts(None, (0, 200, page(1)))
    )
    feed = RecordedFeed(
        make_df(spark, recorded_attempts + recorded_attempts[:1], FEED_ATTEMPTS)
    )
    plan_df = plan_chunks(
        create_load_request(spark, [*closes, "NOBODY", None], 1), TODAY
    ).filter("file_path LIKE '%/2023.json'")
    rows_read = count_rows_read(spark, Download(lake.bronze, plan_df, feed).run)
    files = read_tree(lake.bronze.root)
    ingested_closes = {
        path.partition("/")[0]: [bar["close"] for bar in json.loads(body)]
        for path, body in files.items()
    }
    assert ingested_closes == {ticker: [close] for ticker, close in closes.items()} | {
        "T000": [0, 0]
    }
    assert spark.conf.get("parquet.page.row.count.limit", None) is None
    outcome_rows = 2 * plan_df.count()
    assert rows_read - outcome_rows < 2 * len(ingested_closes)
