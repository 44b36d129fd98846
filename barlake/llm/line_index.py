"""An LSM-style index of previously seen lines, stored as levels of sorted runs of line hashes.

A run is a Parquet folder, bucketed and sorted by hash, that maps each line to the first document containing it. Each
batch adds one run at level 0, and ``fanout`` runs on one level are compacted into a single run on the next. Both the
number of runs and the write amplification are therefore logarithmic, and stored hashes are never reshuffled: bucket
``i`` of a batch is merged with bucket ``i`` of each run.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barlake.scratch import new_folder_path, parquet_writer, unique_name
from barlake.settings import get_shuffle_task_count
from barlake.sources.folders import HadoopFileSystem

HASH_COLUMNS = ["high", "low"]

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)")


class Run(NamedTuple):
    """A sorted run of the line hashes first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's folder name."""
        return (
            f"level{self.level}-batches{self.first}-{self.last}-buckets{self.buckets}"
        )


class LineIndex:
    """An index of sorted runs in a shared folder (a new one by default). Only one job may write at a time.

    Runs are committed by atomic rename, and the folder listing is the only state. The number of ``buckets`` is
    fixed by the first run and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs")
        self._spark, self._fanout = spark, fanout
        folder = folder or new_folder_path(spark, "lines")
        self._folders = HadoopFileSystem(spark, folder)
        self._root = self._folders.qualified(folder)
        self._buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_task_count(spark),
        )
        self._written: set[Run] = set()

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first, excluding those superseded by a compacted run."""
        all_runs = [
            Run(*map(int, match.groups()))
            for match in map(_RUN_NAME_PATTERN.fullmatch, self._names())
            if match
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def batch_count(self) -> int:
        """Return the number of batches added so far."""
        return max((run.last + 1 for run in self.runs()), default=0)

    def read(self, run: Run) -> DataFrame:
        """Read a run's ``high``, ``low`` and ``doc_id`` columns as a bucketed, sorted table."""
        keys = ", ".join(HASH_COLUMNS)
        with self._table_name() as table:
            location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {table} (high LONG, low LONG, doc_id LONG) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table).hint("merge")

    def bucketed(self, hashes_df: DataFrame) -> DataFrame:
        """Repartition rows to match the index's bucketing, so that joins do not shuffle the runs."""
        return hashes_df.repartition(self._buckets, *HASH_COLUMNS)

    def add(self, hashes_df: DataFrame) -> None:
        """Add a batch of distinct hashes, each with a ``doc_id``, writing those not yet indexed as a new run."""
        unseen_df = self.bucketed(hashes_df)
        for run in self.runs():
            unseen_df = unseen_df.join(self.read(run), HASH_COLUMNS, "left_anti")
        batch_id = self.batch_count()
        self._write(unseen_df, Run(0, batch_id, batch_id, self._buckets))
        self._compact()

    def _compact(self) -> None:
        while (
            len(latest := self.runs()[-self._fanout :]) == self._fanout
            and latest[0].level <= latest[-1].level
        ):
            merged_run = Run(
                max(run.level for run in latest) + 1,
                latest[0].first,
                latest[-1].last,
                self._buckets,
            )
            self._write(
                self.bucketed(reduce(DataFrame.unionByName, map(self.read, latest))),
                merged_run,
            )
            # Superseded runs from earlier jobs are ignored, not deleted; the storage lifecycle policy expires them.
            for run in self._written.intersection(latest):
                self._folders.remove(self._path(run))

    def _write(self, df: DataFrame, run: Run) -> None:
        with self._folders.temporary(
            f"{self._root}/staging-"
        ) as staging, self._table_name() as table:
            writer = (
                parquet_writer(df.select(*HASH_COLUMNS, "doc_id"))
                .bucketBy(run.buckets, *HASH_COLUMNS)
                .sortBy(*HASH_COLUMNS)
            )
            writer.saveAsTable(table, path=f"{staging}/run")
            self._folders.move(f"{staging}/run", self._path(run))
        self._written.add(run)

    def _names(self) -> list[str]:
        return self._folders.names(self._root)

    def _path(self, run: Run) -> str:
        return f"{self._root}/{run.name}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external table leaves its files and any
        DataFrames that read them intact.
        """
        name = f"line_run_{unique_name()}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
