"""Tests for atomic writes to Parquet tables, merge-on-read tables and directory trees of named files."""

from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    raise_error,
    rpad,
    substring,
)

from barlake.schemas import LONG, TEXT, schema
from barlake.sources import files as named_files
from barlake.sources import versions
from barlake.sources.bronze import Bronze
from barlake.sources.deltas import COMPACTION_THRESHOLD, MergeOnReadTable
from barlake.sources.files import FileLayout, partition_by_file, write_files
from barlake.sources.folders import HadoopFileSystem
from barlake.sources.tables import Table
from barlake.sources.versions import KEPT_VERSIONS
from tests.awkward import EDGE_CASE_TICKERS
from tests.support import (
    configured,
    make_df,
    make_raw_file_body,
    read_tree,
    make_bars,
    values,
    write_tree,
)

NOTES_SCHEMA = schema(ticker=TEXT, note=TEXT)
OLD = [("AAA", "old"), ("BBB", "old"), ("CCC", "old")]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    assert table.read().collect() == []
    assert table.replace_all(make_df(spark, OLD, NOTES_SCHEMA)) == 3
    return table


def new(table, *tickers):
    return make_df(table.spark, [(ticker, "new") for ticker in tickers], NOTES_SCHEMA)


def count_loads(table):
    return len(list(Path(table.path).glob("load=*")))


def test_partition_values_round_trip_as_strings(table):
    table.replace_all(new(table, *EDGE_CASE_TICKERS))
    assert (
        values(table.read(), "ticker")
        == values(table.read(EDGE_CASE_TICKERS), "ticker")
        == sorted(EDGE_CASE_TICKERS)
    )
    table.replace_partitions(new(table, "007"), vacate=EDGE_CASE_TICKERS)
    assert values(table.read(), "ticker") == ["007"]


def test_replace_partitions_preserves_other_tickers_and_reader_snapshot(table):
    files_before = read_tree(table.path)
    snapshot_df = table.read()
    unaffected_files = table.read(["CCC"]).inputFiles()
    table.replace_partitions(new(table, "AAA"), vacate=["BBB", "UNKNOWN"])
    assert values(table.read()) == [("AAA", "new"), ("CCC", "old")]
    assert (
        files_before.items() <= read_tree(table.path).items()
        and table.read(["CCC"]).inputFiles() == unaffected_files
    )
    assert values(snapshot_df) == OLD


def test_versions_beyond_retention_limit_are_deleted(table):
    for _ in range(KEPT_VERSIONS + 2):
        table.replace_partitions(new(table, "AAA"))
    assert len(list(Path(table.path).rglob("ticker=AAA"))) == KEPT_VERSIONS
    assert len(list(Path(table.path).glob("versions/*.json"))) == KEPT_VERSIONS
    assert values(table.read()) == [("AAA", "new"), ("BBB", "old"), ("CCC", "old")]


def test_ticker_can_switch_between_period_partitions_and_single_partition(table):
    def write_by_first_letter(*notes):
        notes_df = make_df(table.spark, [("AAA", note) for note in notes], NOTES_SCHEMA)
        table.replace_partitions(notes_df, period=substring("note", 1, 1))
        return values(table.read(["AAA"]), "note")

    assert write_by_first_letter("a1", "b1") == ["a1", "b1"]
    assert write_by_first_letter("b2", "c2") == ["a1", "b2", "c2"]
    periods_df = make_df(
        table.spark, [("AAA", "b"), ("BBB", "b")], "ticker string, period string"
    )
    assert values(table.read_periods(periods_df)) == [("AAA", "b2"), ("BBB", "old")]
    table.replace_partitions(new(table, "AAA"))
    assert values(table.read(["AAA"]), "note") == ["new"]


def test_empty_write_leaves_table_unchanged(table):
    assert (
        table.replace_all(new(table))
        == table.replace_partitions(new(table), vacate=["AAA"])
        == 0
    )
    assert values(table.read()) == OLD and count_loads(table) == 1


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="out of luck"):
        table.replace_all(
            table.read().withColumn(
                "note", raise_error(concat("note", lit(", out of luck")))
            )
        )
    assert values(table.read()) == OLD and count_loads(table) == 1


@contextmanager
def storage_fails(monkeypatch, methods, after=0):
    """Allow `after` total calls to the given filesystem methods, then fail. Failing all writes simulates a crash."""
    allowed_calls = iter(range(after))

    def inject_failure(method):
        def wrapper(*args):
            if next(allowed_calls, None) is None:
                raise OSError("storage is away")
            return method(*args)

        return wrapper

    with monkeypatch.context() as patcher, suppress(OSError):
        for name in methods:
            patcher.setattr(
                HadoopFileSystem, name, inject_failure(getattr(HadoopFileSystem, name))
            )
        yield


def simulate_crash(monkeypatch, after):
    return storage_fails(monkeypatch, ["write_text", "make", "move", "remove"], after)


def test_failed_commit_leaves_table_unchanged(table, monkeypatch):
    with storage_fails(monkeypatch, ["move"]):
        table.replace_partitions(new(table, "AAA", "BBB"))
    assert values(table.read()) == OLD and count_loads(table) == 1


@pytest.mark.parametrize("steps", range(4))
def test_replace_partitions_is_atomic_on_crash_at_any_step(table, monkeypatch, steps):
    with simulate_crash(monkeypatch, steps):
        table.replace_partitions(new(table, "AAA", "BBB"), vacate=["CCC"])
    assert values(table.read()) == (
        OLD if steps < 3 else [("AAA", "new"), ("BBB", "new")]
    )


def test_recovery_after_crashed_commit_does_not_restore_deleted_ticker(
    table, monkeypatch
):
    with simulate_crash(monkeypatch, 2):
        table.replace_partitions(new(table, "AAA"))
    table.replace_partitions(new(table, "AAA"))
    table.replace_partitions(new(table, "BBB"), vacate=["AAA"])
    assert table.recover() == []
    assert values(table.read()) == [("BBB", "new"), ("CCC", "old")]


def test_publish_after_crashed_refresh_preserves_other_tickers(table, monkeypatch):
    with simulate_crash(monkeypatch, 2):
        table.replace_all(new(table, "AAA", "BBB", "CCC"))
    assert count_loads(table) == 2 and table.recover() == [] and count_loads(table) == 1
    table.replace_partitions(new(table, "AAA"))
    assert values(table.read()) == [("AAA", "new"), ("BBB", "old"), ("CCC", "old")]


def test_orphan_files_from_another_process_are_listed_but_not_deleted(
    table, monkeypatch
):
    uncommitted = table.stage(new(table, "BBB"))
    monkeypatch.setattr(versions, "_written", set())
    files_before = read_tree(table.path)
    for _ in range(KEPT_VERSIONS):
        table.replace_partitions(new(table, "AAA"))
    assert {path.rpartition("/")[2] for path in table.recover()} == {
        uncommitted.load,
        "ticker=AAA",
        "0000000001.json",
    }
    assert files_before.items() <= read_tree(table.path).items()
    assert values(table.read()) == [("AAA", "new"), ("BBB", "old"), ("CCC", "old")]


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return MergeOnReadTable(
        spark, str(tmp_path / "totals"), schema(id=LONG, total=LONG), sum_by_id
    )


def make_unit_totals(table, num_ids):
    return table.spark.range(num_ids).withColumn("total", lit(1))


def test_append_is_idempotent_per_batch_id(totals):
    assert totals.read().collect() == []
    for batch_id in (0, 0, 1, 1):
        totals.append(make_unit_totals(totals, batch_id + 1), batch_id)
    assert values(totals.read()) == [(0, 2), (1, 1)]


def test_small_batches_are_compacted_without_rewriting_large_table(totals):
    totals.append(make_unit_totals(totals, 100_000))
    base_files = read_tree(totals.path)
    num_batches = 2 * COMPACTION_THRESHOLD
    for _ in range(num_batches):
        files_before = read_tree(totals.path)
        totals.append(make_unit_totals(totals, 2))
        bytes_written = sum(
            len(content)
            for path, content in read_tree(totals.path).items()
            if path not in files_before
        )
        assert bytes_written < 4000 < sum(map(len, base_files.values())) / 50
        assert count_loads(totals) <= COMPACTION_THRESHOLD + KEPT_VERSIONS + 1
    assert values(totals.read().filter("id < 3")) == [
        (0, num_batches + 1),
        (1, num_batches + 1),
        (2, 1),
    ]


def test_stored_bars_are_sorted_within_files(spark, lake):
    lake.silver.replace_all(
        make_df(
            spark,
            (make_bars("AAA", range(5)) + make_bars("AAA", range(5, 9), "1m"))[::-1],
        )
    )
    [file] = Path(lake.silver.path).rglob("*.parquet")
    assert pq.ParquetFile(file).read()["close_price"].to_pylist() == list(range(9))


def test_write_files_supports_files_spanning_arrow_batches(spark, tmp_path):
    parts_df = spark.range(25).select(
        "id", format_string("d/%d.txt", col("id") % 2).alias("disk_path")
    )
    parts_df = partition_by_file(
        parts_df.withColumn("text", col("id").cast("string")), ["disk_path"], ["id"]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert write_files(parts_df, str(tmp_path), FileLayout("[", ", ", "]")) == 2
    assert read_tree(tmp_path) == {
        f"d/{parity}.txt": str(list(range(parity, 25, 2))).encode() for parity in (0, 1)
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="does not name a file below"):
        write_files(
            make_df(spark, [("../x", "text")], "disk_path string, text string"),
            str(tmp_path / "root"),
        )
    assert read_tree(tmp_path) == {}


def test_regular_raw_files_are_stored_unchanged(spark, lake):
    files = {
        "AAA/1m/2024/01 (2).json": "[]\n",
        "ЖЩФ/1d/notes.txt": "é\r\n",
        "AAA/1d/2024.json": "",
        "_a/.b": "",
    }
    assert (
        lake.bronze.store(
            make_df(spark, files.items(), "file_path string, body string")
        )
        == 4
    )
    assert read_tree(lake.bronze.root) == {
        path: body.encode() for path, body in files.items()
    }


def test_all_completed_raw_files_are_listed_and_read(lake, any_scale):
    files = dict.fromkeys(
        ["AAA/1d/_extra.json", "_old/BBB/1d/2023.json", "AAA/1d/.copy.json"],
        make_raw_file_body(1),
    )
    files["AAA/1d/2024.json"] = ""
    write_tree(lake.bronze.root, files | {"AAA/1d/.0123456789ab.unfinished": "["})
    assert values(lake.bronze.listing(), "file_path") == sorted(files)
    assert values(lake.bronze.files(), "file_path", "body") == sorted(files.items())


def test_raw_file_writes_limit_arrow_batch_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_joined_runs = named_files._joined_runs
    file_bytes = 100_000

    def joined_runs_with_size_check(batches, separator):
        for batch in batches:
            if batch.nbytes > 30 * file_bytes:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_joined_runs([batch], separator)

    monkeypatch.setattr(named_files, "_joined_runs", joined_runs_with_size_check)
    path = format_string("%d.json", "id")
    body = rpad(col("id").cast("string"), file_bytes, " ")
    files_df = session.range(200, numPartitions=1).select(
        path.alias("file_path"), body.alias("body")
    )
    assert Bronze(session, str(tmp_path)).store(files_df) == 200
    assert read_tree(tmp_path) == {
        f"{i}.json": str(i).ljust(file_bytes).encode() for i in range(200)
    }
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
