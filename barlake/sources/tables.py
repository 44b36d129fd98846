"""Parquet tables partitioned by ticker, with atomic partition overwrites."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, explode, lit
from pyspark.sql.types import StructType

from barlake.operators.tally import SeriesSizeSketch
from barlake.operators.targets import Targets
from barlake.schemas import TEXT, schema
from barlake.scratch import parquet_writer
from barlake.settings import configure_for_small_files, get_shuffle_task_count
from barlake.sources.folders import HadoopFileSystem, escape_glob
from barlake.sources.versions import LOAD, VersionLog

# The period value of a partition that holds a ticker's full history.
FULL_HISTORY_PERIOD = "all"

# Splitting a skewed shuffle partition splits the files of every ticker in it, so each should hold few tickers.
_MIN_SHUFFLE_BLOCKS = 64

# The directory name Spark uses for a partition whose value is the empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed to its table."""

    load: str
    folders: list[str]
    row_count: int


class _Partition(NamedTuple):
    folder: str
    period: str
    ticker: str

    @property
    def load(self) -> str:
        return self.folder.partition("/")[0]


@dataclass(frozen=True, eq=False)
class Table:
    """A table partitioned as ``load=<id>/period=<period>/ticker=<ticker>`` and tracked by a :class:`VersionLog`.

    Each ticker has one partition, unless an incremental job has partitioned it by period. Files are sorted by
    ``order`` to enable data skipping with Parquet statistics. On write, rows are conformed to ``schema`` by column
    name: extra columns are dropped, and missing ones are filled with nulls.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str] = ()

    def read(self, tickers: Targets | Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruning partitions to ``tickers``. A missing table reads as empty."""
        partitions = _parse_partitions(self._versions.current().folders)
        if tickers is not None:
            selected_tickers = _filter_stored_tickers(tickers, partitions)
            partitions = [
                partition
                for partition in partitions
                if partition.ticker in selected_tickers
            ]
        return self._read([partition.folder for partition in partitions])

    def tickers(self, targets: Targets | None = None) -> set[str]:
        """Return the tickers in the table, optionally filtered to ``targets``."""
        partitions = _parse_partitions(self._versions.current().folders)
        return (
            {partition.ticker for partition in partitions}
            if targets is None
            else _filter_stored_tickers(targets, partitions)
        )

    def last_written(self) -> set[str]:
        """Return the tickers written by the latest commit, whose partitions are listed last in the manifest."""
        partitions = _parse_partitions(self._versions.current().folders)
        return {
            partition.ticker
            for partition in partitions
            if partition.load == partitions[-1].load
        }

    def periods(self) -> DataFrame:
        """Return the ``folder``, ``period`` and ``ticker`` of every partition."""
        partitions = [
            partition._asdict()
            for partition in _parse_partitions(self._versions.current().folders)
        ]
        arrow_schema = pa.schema(dict.fromkeys(_Partition._fields, pa.string()))
        return self.spark.createDataFrame(
            pa.Table.from_pylist(partitions, arrow_schema)
        )

    def read_periods(self, requested: DataFrame) -> DataFrame:
        """Read each requested ``ticker`` and ``period``. Tickers not partitioned by period are read in full."""
        partition_keys = requested.select(
            "ticker", explode(array("period", lit(FULL_HISTORY_PERIOD))).alias("period")
        )
        matched = self.periods().join(partition_keys, ["ticker", "period"], "left_semi")
        return self._read(matched.select("folder").toArrow()["folder"].to_pylist())

    def replace_all(self, df: DataFrame, clustered: bool = False) -> int:
        """Overwrite the whole table with ``df`` and return the row count. Empty input is a no-op."""
        base_version = self._versions.current()
        staged = self.stage(df, clustered)
        if staged.row_count:
            self._versions.commit(base_version, staged.load, staged.folders)
        return staged.row_count

    def replace_partitions(
        self,
        df: DataFrame,
        vacate: Targets | Iterable[str] = (),
        clustered: bool = False,
        period: Column | None = None,
        tally: SeriesSizeSketch | None = None,
    ) -> int:
        """Overwrite the tickers in ``df``, or only their ``period`` partitions, and return the row count.

        Tickers in ``vacate`` have all existing rows deleted even if they have no new ones. So does a ticker being
        partitioned by period for the first time. Empty input is a no-op, and other files are never modified.
        """
        base_version = self._versions.current()
        staged = self.stage(df, clustered, period, tally)
        if staged.row_count:
            existing = _parse_partitions(base_version.folders)
            incoming = _parse_partitions(staged.folders)
            full_history_tickers = {
                partition.ticker
                for partition in existing + incoming
                if partition.period == FULL_HISTORY_PERIOD
            }
            cleared_tickers = _filter_stored_tickers(
                vacate, existing
            ) | full_history_tickers.intersection(
                partition.ticker for partition in incoming
            )
            replaced_keys = {partition[1:] for partition in incoming}
            retained_folders = [
                partition.folder
                for partition in existing
                if partition.ticker not in cleared_tickers
                and partition[1:] not in replaced_keys
            ]
            self._versions.commit(
                base_version, staged.load, retained_folders + staged.folders
            )
        return staged.row_count

    def stage(
        self,
        df: DataFrame,
        clustered: bool = False,
        period: Column | None = None,
        tally: SeriesSizeSketch | None = None,
    ) -> StagedWrite:
        """Write ``df`` to a new load without committing it.

        Set ``clustered`` to skip the shuffle when each ticker's rows are already co-located in a few partitions. If
        given, ``tally`` counts the bars per series during the write.
        """
        configure_for_small_files(df.sparkSession)
        partition_columns = ["period", "ticker"]
        observation = Observation()
        df = df.withColumn(
            "period", lit(FULL_HISTORY_PERIOD) if period is None else period
        )
        df = df.to(schema(self.schema, period=TEXT))
        if not clustered:
            # Unlike a plain repartition, rebalancing splits a skewed ticker across several tasks.
            df = df.hint(
                "rebalance",
                max(get_shuffle_task_count(self.spark), _MIN_SHUFFLE_BLOCKS),
                *partition_columns,
            )
        if tally:
            df = tally.counting(df)
        sorted_df = df.observe(
            observation, count("*").alias("rows")
        ).sortWithinPartitions(*partition_columns, *self.order)
        load = self._versions.write(
            parquet_writer(sorted_df).partitionBy(*partition_columns)
        )
        folders = [
            folder
            for period_folder in self._versions.partitions(load)
            for folder in self._versions.partitions(period_folder)
        ]
        if not folders:
            self._versions.tidy()
        return StagedWrite(load, folders, observation.get["rows"] if folders else 0)

    def recover(self) -> list[str]:
        """See :meth:`VersionLog.recover`. The table stays consistent and writable without this cleanup."""
        return self._versions.recover()

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def _read(self, folders: list[str]) -> DataFrame:
        """Read partitions with an explicit schema, so numeric tickers remain strings and keep their leading zeros."""
        if not folders:
            return empty_frame(self.spark, self.schema)
        configure_for_small_files(self.spark)
        root = self._versions.root
        reader = self.spark.read.schema(
            schema(self.schema, **{LOAD: TEXT}, period=TEXT)
        ).option("basePath", root)
        df = reader.parquet(*(escape_glob(f"{root}/{folder}") for folder in folders))
        return df.fillna({"ticker": ""}).select(*self.schema.names)


def write_report(df: DataFrame, path: str, run_id: str) -> int:
    """Write side output, such as rejected rows, as plain Parquet to ``path/run=<run_id>`` and return the row count.

    The write is atomic. Empty input creates no report, and a rerun leaves an existing report unchanged.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    report_path = f"{path}/run={run_id}"
    with fs.temporary(f"{path}.staging-") as staging_dir:
        parquet_writer(df).save(f"{staging_dir}/rows")
        row_count = (
            df.sparkSession.read.schema(df.schema)
            .parquet(escape_glob(f"{staging_dir}/rows"))
            .count()
        )
        if row_count and not fs.exists(report_path):
            fs.make(path)
            fs.move(f"{staging_dir}/rows", report_path)
    return row_count


def _parse_partitions(folders: list[str]) -> list[_Partition]:
    def parse_value(segment: str) -> str:
        return unquote(segment.partition("=")[2].replace(_HIVE_DEFAULT_PARTITION, ""))

    return [
        _Partition(folder, *map(parse_value, folder.split("/")[1:]))
        for folder in folders
    ]


def _filter_stored_tickers(
    tickers: Targets | Iterable[str], partitions: Collection[_Partition]
) -> set[str]:
    stored_tickers = {partition.ticker for partition in partitions}
    return (
        tickers.among(stored_tickers)
        if isinstance(tickers, Targets)
        else stored_tickers.intersection(tickers)
    )
