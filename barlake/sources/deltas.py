"""Merge-on-read tables for small incremental writes, whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.scratch import parquet_writer
from barlake.sources.folders import HadoopFileSystem, escape_glob
from barlake.sources.tables import empty_frame
from barlake.sources.versions import TableVersion, VersionLog

# Fewer deltas than this are not worth compacting.
COMPACTION_THRESHOLD = 8

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


@dataclass(frozen=True, eq=False)
class MergeOnReadTable:
    """A table stored as *deltas*, one per batch, that are merged at read time.

    ``fold`` merges rows while preserving ``schema``, and must give the same result however they are batched.
    ``present`` transforms the merged rows into the output for readers. A delta is compacted with later deltas only
    once their combined size reaches its own, so both the rewrites per row and the number of deltas grow
    logarithmically.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Transform = unchanged
    present: Transform = unchanged

    def read(self) -> DataFrame:
        """Read the current version of the table. A missing table is treated as empty."""
        deltas = self._versions.current().folders
        rows = self._read(deltas)
        return self.present(
            self.fold(rows).select(*self.schema.names) if len(deltas) > 1 else rows
        )

    def unfolded(self) -> DataFrame:
        """Read all deltas without merging them, for lookups that do not need to shuffle full rows."""
        return self._read(self._versions.current().folders)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Atomically append rows, matched to ``schema`` by column name. Replaying the last ``batch_id`` is a no-op."""
        version = self._versions.current()
        if batch_id is not None and batch_id == version.notes.get("batch_id"):
            return
        self._replace_from(
            version, len(version.folders), rows.to(self.schema), batch_id
        )
        version = self._versions.current()
        sizes = version.notes["sizes"]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - start_index >= COMPACTION_THRESHOLD:
            self._replace_from(
                version,
                start_index,
                self._read(version.folders[start_index:]),
                batch_id,
            )

    def recover(self) -> list[str]:
        """See :meth:`VersionLog.recover`."""
        return self._versions.recover()

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def _replace_from(
        self,
        version: TableVersion,
        start_index: int,
        rows: DataFrame,
        batch_id: int | None,
    ) -> None:
        delta = self._versions.write(
            parquet_writer(self.fold(rows).select(*self.schema.names))
        )
        size = HadoopFileSystem(self.spark, self.path).size(
            f"{self._versions.root}/{delta}"
        )
        self._versions.commit(
            version,
            delta,
            [*version.folders[:start_index], delta],
            sizes=[*version.notes.get("sizes", [])[:start_index], size],
            batch_id=version.notes.get("batch_id") if batch_id is None else batch_id,
        )

    def _read(self, deltas: list[str]) -> DataFrame:
        if not deltas:
            return empty_frame(self.spark, self.schema)
        paths = (escape_glob(f"{self._versions.root}/{delta}") for delta in deltas)
        return self.spark.read.schema(self.schema).parquet(*paths)
