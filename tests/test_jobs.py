"""Tests for jobs that write to Silver and Gold: scope, reporting, interruption and reruns."""

import math
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from barlake.operators.targets import create_load_request
from barlake.operators.tasks import current_records
from barlake.plans import backfill
from barlake.plans.backfill import Loader, NothingToResync
from barlake.plans.staged_loads import apply_staged_loads
from barlake.queries.drills import ingest_cancel_resume
from barlake.queries.ingestion import BRONZE_INGEST_SQL
from barlake.schemas import FEED_ATTEMPTS, GOLD, STAGED_LOADS
from barlake.scratch import unique_name
from barlake.sources.feed import RecordedFeed
from barlake.sources.task_log import TaskCancelled
from barlake.sources.warehouse import Warehouse
from tests.support import (
    LOAD_TIME,
    TODAY,
    assert_rows_equal,
    attempts,
    make_df,
    add_row_numbers,
    page,
    make_raw_file_body,
    read_tree,
    run_sql,
    make_bars,
    values,
    write_tree,
)

OLD, NEW = 1.0, 2.0


def make_one_bar_per_ticker(tickers, close):
    return [bar for ticker in tickers for bar in make_bars(ticker, [close])]


def closes(table):
    return values(table.read(), "ticker", "close_price")


def report(lake, name):
    return lake.spark.read.parquet(f"{lake.reports}/{name}")


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse(
        spark, "jdbc:derby:memory:jobs;create=true", f"gold_{unique_name()}"
    )
    assert warehouse.read().collect() == []
    warehouse.replace(
        make_df(spark, make_one_bar_per_ticker(["AAA", "BBB", "CCC"], OLD), GOLD)
    )
    return warehouse


@pytest.fixture
def parquet_gold(spark, lake):
    lake.gold.replace_all(
        make_df(spark, make_one_bar_per_ticker(["AAA", "BBB", "CCC"], OLD), GOLD)
    )
    return lake.gold


def test_warehouse_deduplicates_rows_staged_by_retried_task(spark, warehouse):
    assert warehouse.replace(make_df(spark, make_bars("AAA", [NEW]) * 2, GOLD)) == 1


def test_warehouse_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        Warehouse(spark, "jdbc:derby:memory:jobs", "gold; DROP TABLE owners")


def test_rejected_loads_are_reported_with_reason(spark, lake, parquet_gold):
    staged = [(1, "AAA", "1d", "2024-01-01")] * 2 + [
        (2, "BBB", "1d", "soon"),
        (2, "CCC", "1d", "2024-01-01"),
    ]
    apply_staged_loads(lake, make_df(spark, staged, STAGED_LOADS))
    rejected = values(
        report(lake, "refused_loads"), "run_id", "reason", "offending_rows"
    )
    assert rejected == [(1, "duplicate_key", 2), (2, "incomplete_key", 1)]
    assert closes(parquet_gold) == [("AAA", OLD), ("BBB", OLD), ("CCC", OLD)]


@pytest.fixture
def loader(spark, lake):
    recording = [
        *attempts("AAA", (0, 200, page(1, close=NEW))),
        *attempts(
            "AAA", (0, 200, page(1, start=datetime(2024, 1, 2), close=NEW)), year=2024
        ),
        *attempts("BBB", (0, 200, page(500)), (500, 404, None), year=2024),
    ]
    return Loader(
        lake,
        RecordedFeed(make_df(spark, add_row_numbers(recording), FEED_ATTEMPTS)),
        TODAY,
        LOAD_TIME,
    )


@pytest.mark.parametrize("stage", ["refresh_silver", "refresh_gold"])
def test_failed_backfill_resumes_without_refetching(spark, loader, monkeypatch, stage):
    def fail_stage(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(backfill, stage, fail_stage)
        loader.backfill(["aaa"], years_back=1)
    result = replace(
        loader, feed=RecordedFeed(make_df(spark, [], FEED_ATTEMPTS))
    ).backfill(["aaa"], years_back=1)

    assert result.published_bars == 2 and closes(loader.lake.gold) == [("AAA", NEW)] * 2
    non_empty_outcomes = report(loader.lake, "chunk_outcomes").filter(
        f"run = '{result.task_id}' AND outcome <> 'EMPTY'"
    )
    assert values(non_empty_outcomes, "outcome") == ["SKIP", "SKIP"]
    assert values(current_records(loader.lake.tasks.patches()).drop("task_id")) == [
        ("AAA", 100, "Completed", "SUCCESS"),
        ("AAA", 100, "RuntimeError: power cut", "FAILURE"),
    ]


def test_batched_download_keeps_written_chunks_and_reports_progress(spark, loader):
    tickers = [f"T{index:02d}" for index in range(12)]
    recording = add_row_numbers(
        row for ticker in tickers for row in attempts(ticker, (0, 200, page(1)))
    )
    feed = RecordedFeed(make_df(spark, recording, FEED_ATTEMPTS))
    requested_batches = []

    def fail_after_two_batches(chunks):
        requested_batches.append(chunks)
        if len(requested_batches) > 2:
            raise ConnectionError
        return feed.attempts(chunks)

    with pytest.raises(ConnectionError):
        replace(
            loader,
            feed=SimpleNamespace(attempts=fail_after_two_batches, chunks_at_once=1000),
        ).backfill(tickers, 1)
    assert values(loader.lake.tasks.patches(), "progress") == [None, 10, 16, 22, 100]
    assert "Downloaded 42 of 204 chunks" in values(
        loader.lake.tasks.patches(), "status_text"
    )
    assert values(loader.reported_outcomes(), "done_no") == list(range(1, 43))
    written_count = len(read_tree(loader.lake.bronze.root))
    outcomes = Counter(
        values(
            replace(loader, feed=feed).backfill(tickers, years_back=1).outcomes,
            "outcome",
        )
    )
    assert 0 < written_count < 12 and outcomes == {
        "SKIP": written_count,
        "SUCCESS": 12 - written_count,
        "EMPTY": 12 * 16,
    }


def test_interrupted_task_is_revoked_and_can_be_deleted(lake):
    with pytest.raises(KeyboardInterrupt), lake.tasks.track("AAA") as task_id:
        raise KeyboardInterrupt
    assert values(current_records(lake.tasks.patches()), "task_state") == ["REVOKED"]
    lake.tasks.withdraw(task_id)
    assert current_records(lake.tasks.patches()).collect() == []
    assert None not in values(lake.tasks.patches(), "patched_at")


def test_resync_without_tickers_does_not_trigger_full_refresh(loader, parquet_gold):
    write_tree(loader.lake.bronze.root, {"007/1d/2023.json": make_raw_file_body(NEW)})
    with pytest.raises(NothingToResync):
        loader.resync()
    assert closes(parquet_gold) == [("AAA", OLD), ("BBB", OLD), ("CCC", OLD)]


def test_open_chunk_is_overwritten_only_by_complete_download(spark, loader):
    unchanged_files = dict.fromkeys(
        ["AAA/1d/2023.json", "BBB/1d/2024.json"], make_raw_file_body(OLD)
    )
    write_tree(
        loader.lake.bronze.root,
        unchanged_files
        | {"AAA/1d/2024.json": make_raw_file_body(7, 8, start=datetime(2024, 1, 2))},
    )
    loader.refresh_open_chunks(create_load_request(spark, ["AAA", "BBB"]))
    assert closes(loader.lake.gold) == [("AAA", OLD), ("AAA", NEW)]
    assert all(
        read_tree(loader.lake.bronze.root)[path] == body.encode()
        for path, body in unchanged_files.items()
    )


# These synthetic file bodies are intentionally corrupted.
@pytest.mark.parametrize(
    "body", [make_raw_file_body(OLD)[:-3], ""], ids=["cut_off", "empty"]
)
def test_repair_refetches_only_unreadable_chunks(loader, body):
    corrupted_files = dict.fromkeys(
        ["AAA/1d/2023.json", "AAA/1d/copy.json", "BBB/1d/2024.json"], body
    )
    write_tree(
        loader.lake.bronze.root,
        corrupted_files
        | {"AAA/1d/2024.json": make_raw_file_body(OLD, start=datetime(2024, 1, 2))},
    )
    outcomes = values(loader.repair().outcomes, "file_path", "outcome", "failed")
    assert outcomes == [
        ("AAA/1d/2023.json", "SUCCESS", False),
        ("BBB/1d/2024.json", "EMPTY", True),
    ]
    assert closes(loader.lake.gold) == [("AAA", OLD), ("AAA", NEW)]
    assert values(loader.repair().outcomes, "file_path") == ["BBB/1d/2024.json"]


def test_cancelled_load_keeps_bronze_files_and_publishes_nothing(loader):
    tasks = loader.lake.tasks

    def cancel_during_fetch(chunks):
        tasks.cancel(current_records(tasks.patches()).first().task_id)
        return loader.feed.attempts(chunks)

    with pytest.raises(TaskCancelled):
        replace(
            loader,
            feed=SimpleNamespace(attempts=cancel_during_fetch, chunks_at_once=None),
        ).backfill(["AAA"], 0)
    assert values(current_records(tasks.patches()), "task_state", "progress") == [
        ("REVOKED", 100)
    ]
    assert (
        list(read_tree(loader.lake.bronze.root)) == ["AAA/1d/2024.json"]
        and closes(loader.lake.gold) == []
    )


def test_cancelled_download_stops_within_one_batch_and_resumes_on_rerun(
    spark, snapshot
):
    chunks = ingest_cancel_resume(spark, snapshot)
    uninterrupted = run_sql(BRONZE_INGEST_SQL, snapshot)
    assert_rows_equal(
        chunks.select(*uninterrupted.column_names).collect(),
        zip(*uninterrupted.to_pydict().values()),
    )
    total = uninterrupted.num_rows
    completed = values(chunks.dropna(subset="done_no"), "done_no", "progress")
    assert completed == [
        (position, 10 + 60 * position // total)
        for position in range(1, len(completed) + 1)
    ]
    assert 0 <= len(completed) - math.ceil(total / 2) <= max(12, total // 10)
    for outcome, done_no, resumed_outcome in values(
        chunks, "outcome", "done_no", "resumed_outcome"
    ):
        assert resumed_outcome == (
            "SKIP" if done_no and outcome == "SUCCESS" else outcome
        )
    assert set(values(chunks.filter("outcome = 'SUCCESS'"), "resumed_outcome")) == {
        "SKIP",
        "SUCCESS",
    }


def test_backfill_tolerates_tickers_unusable_as_directory_names(loader):
    write_tree(loader.lake.bronze.root, {"README": "notes"})
    assert (
        loader.backfill(["AAA", "README", "X" * 300], years_back=0).published_bars == 1
    )
