"""Tests for streams stopped between micro-batches, or after a batch is written but before it is committed."""

import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlake.operators.indicators import with_indicators
from barlake.queries import streams
from barlake.queries.snapshot import TABLES, table_stream
from barlake.settings import INLINE_TARGETS, MIN_PIECE_ROWS
from barlake.streaming import bars, feed, records
from barlake.streaming.refresh import start_lake_refresh_stream
from barlake.streaming.runner import StreamRun, replay_as_stream
from tests import awkward
from tests.support import (
    DAY,
    START,
    make_arrow_table,
    assert_rows_equal,
    configured,
    make_df,
    generate_noise,
    make_raw_file_body,
    run_sql,
    make_bars,
    values,
    closes_from_returns,
    write_snapshot,
    write_tree,
)

JOBS = [
    (
        "silver_bars",
        bars.hourly_bars_table,
        bars.keep_hourly_bars,
        streams.STREAM_HOURLY_BARS_SQL,
    ),
    (
        "silver_bars",
        bars.sessions_table,
        bars.keep_sessions,
        streams.STREAM_TRADING_SESSIONS_SQL,
    ),
    (
        "silver_bars",
        bars.latest_indicators_table,
        bars.keep_latest_indicators,
        streams.STREAM_LATEST_INDICATORS_SQL,
    ),
    (
        "feed_pages",
        feed.feed_bars_table,
        feed.keep_feed_bars,
        streams.STREAM_FEED_BARS_SQL,
    ),
    (
        "feed_pages",
        feed.feed_health_table,
        feed.keep_feed_health,
        streams.STREAM_FEED_HEALTH_SQL,
    ),
    (
        "task_patches",
        records.task_board_table,
        records.keep_task_board,
        streams.LIVE_STATE_SQL,
    ),
]


class CrashingRun(StreamRun):
    """A stream run that fails after processing a batch, so the next run replays the same batch."""

    def start(self, stream_df, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream_df, process_batch_then_fail)


def crash_and_resume(start_query, checkpoint):
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(CrashingRun(str(checkpoint))).awaitTermination()
    start_query(StreamRun(str(checkpoint))).awaitTermination()


@pytest.mark.parametrize(
    ("source", "open_table", "keep", "sql"), JOBS, ids=[job[2].__name__ for job in JOBS]
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, tmp_path, source, open_table, keep, sql
):
    rows = awkward.make_tables()[source]
    random.Random(0).shuffle(rows)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(TABLES[source]).parquet(str(input_dir))
    table = open_table(spark, str(tmp_path / "t"))
    for file_index in range(2):
        pq.write_table(
            make_arrow_table(rows[file_index::2], TABLES[source]),
            input_dir / f"{file_index}.parquet",
        )
        crash_and_resume(
            lambda run: keep(stream_df, table, run), tmp_path / "checkpoint"
        )
    expected = run_sql(sql, write_snapshot(tmp_path, {source: rows}))
    assert_rows_equal(
        table.read().select(*expected.column_names).collect(),
        zip(*expected.to_pydict().values()),
    )


def test_late_files_update_only_affected_tickers(spark, lake, tmp_path):
    def ingest_files(files):
        write_tree(lake.bronze.root, files)
        crash_and_resume(
            lambda run: start_lake_refresh_stream(lake, run), tmp_path / "checkpoint"
        )

    lake.silver.replace_all(make_df(spark, make_bars("AAA", [99], "1m")))
    ingest_files(
        {
            "AAA/1d/2023.json": make_raw_file_body(10, 20, volume=1),
            "BBB/1d/2023.json": make_raw_file_body(5),
        }
    )
    original_files = lake.gold.read(["BBB"]).inputFiles()
    ingest_files(
        {
            "AAA/1d/2022.json": make_raw_file_body(40, start=START - 9 * DAY),
            "AAA/1d/2023 (2).json": make_raw_file_body(30, volume=2),
        }
    )

    published_df = (
        lake.gold.read()
        .filter("ticker = 'AAA'")
        .orderBy("ts")
        .select("close_price", "sma_20")
    )
    assert [tuple(bar) for bar in published_df.collect()] == [
        (40, 40),
        (30, 35),
        (20, 30),
    ]
    assert original_files and lake.gold.read(["BBB"]).inputFiles() == original_files


def test_backlog_partitions_only_large_tickers_by_period(spark, lake, tmp_path):
    def ingest_chunks(*chunks):
        files = {
            f"{ticker}/1m/{year}/01.json": make_raw_file_body(
                *closes_from_returns(generate_noise(num_bars - 1, year)),
                start=datetime(year, 1, 1),
            )
            for ticker, year, num_bars in chunks
        }
        write_tree(lake.bronze.root, files)
        with configured(spark, {INLINE_TARGETS: 2, MIN_PIECE_ROWS: 10}):
            crash_and_resume(
                lambda run: start_lake_refresh_stream(lake, run),
                tmp_path / "checkpoint",
            )
        assert_rows_equal(
            lake.gold.read().drop("created_at").collect(),
            with_indicators(lake.silver.read()).collect(),
        )
        silver_partitions, gold_partitions = (
            values(table.periods(), "ticker", "period")
            for table in (lake.silver, lake.gold)
        )
        assert silver_partitions == gold_partitions
        return [" ".join(partition) for partition in gold_partitions]

    initial_partitions = ingest_chunks(
        ("AAA", 2021, 2), ("AAA", 2022, 3), ("BBB", 2022, 8), ("CCC", 2022, 11)
    )
    assert initial_partitions == ["AAA all", "BBB all", "CCC 1m-2022"]
    updated_partitions = ingest_chunks(
        ("AAA", 2020, 3), ("BBB", 2020, 3), ("CCC", 2020, 3)
    )
    assert updated_partitions == [
        "AAA all",
        "BBB 1m-2020",
        "BBB 1m-2022",
        "CCC 1m-2020",
        "CCC 1m-2022",
    ]
    assert lake.gold.read().count() == 33


def test_stream_discovers_empty_and_underscore_prefixed_files(lake, tmp_path):
    write_tree(
        lake.bronze.root,
        {"aaa/1d/2023.json": "", "_old/AAA/1d/_2023.json": make_raw_file_body(5)},
    )
    start_lake_refresh_stream(
        lake, StreamRun(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert values(lake.gold.read(), "close_price") == [5]
    assert values(
        lake.spark.read.parquet(f"{lake.reports}/rejected_files"), "file_path"
    ) == ["aaa/1d/2023.json"]


def test_task_board_stream_applies_task_log_and_deletes_last_task(
    spark, lake, tmp_path
):
    board = records.task_board_table(spark, str(tmp_path / "board"))
    run = StreamRun(str(tmp_path / "checkpoint"), every="100 milliseconds")
    task_id = lake.tasks.add("AAA")
    query = records.keep_task_board(lake.tasks.new_patches(), board, run)
    try:
        query.processAllAvailable()
        assert values(board.read()) == [(task_id, "AAA", 0, "Queued", "PENDING")]
        lake.tasks.withdraw(task_id)
        query.processAllAvailable()
        query.processAllAvailable()
        assert board.read().collect() == []
    finally:
        query.stop()


def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path):
    batches = []
    stream_df = replay_as_stream(spark.range(100), str(tmp_path / "inbox"))
    run = StreamRun(str(tmp_path / "checkpoint"))
    run.start(
        stream_df, lambda batch_df, _: batches.append(values(batch_df, "id"))
    ).awaitTermination()
    assert len(batches) > 1 and sorted(
        id_ for batch in batches for id_ in batch
    ) == list(range(100))


def test_table_with_many_files_is_streamed_in_place(spark, tmp_path):
    patches_df = make_df(spark, [(seq,) for seq in range(60)], TABLES["task_patches"])
    batches = []
    patches_df.repartition(30).write.parquet(str(tmp_path / "task_patches.parquet"))
    stream_df = table_stream(spark, str(tmp_path), "task_patches", "seq").select(
        "seq", "_metadata.file_path"
    )
    run = StreamRun(str(tmp_path / "checkpoint"))
    run.start(
        stream_df, lambda batch_df, _: batches.append(values(batch_df))
    ).awaitTermination()
    assert len(batches) > 1 and sorted(
        seq for batch in batches for seq, _ in batch
    ) == list(range(60))
    assert all("task_patches.parquet" in path for batch in batches for _, path in batch)
