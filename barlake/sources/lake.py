"""Storage layout of the data lake's medallion layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.schemas import GOLD, SILVER, TEXT, schema
from barlake.sources.bronze import Bronze
from barlake.sources.folders import HadoopFileSystem, escape_glob
from barlake.sources.tables import Table, empty_frame, write_report
from barlake.sources.task_log import TaskLog
from barlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Lake:
    """Raw files (Bronze), cleaned bars (Silver), published bars (Gold), the task log and job reports."""

    spark: SparkSession
    bronze: Bronze
    silver: Table
    gold: Table | Warehouse
    tasks: TaskLog
    reports: str

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, warehouse: Warehouse | None = None
    ) -> Lake:
        """Return a lake with the default layout under ``root``, storing Gold in ``warehouse`` if one is given."""
        sort_columns = ("bar_interval", "ts")
        return cls(
            spark,
            Bronze(spark, f"{root}/bronze"),
            Table(spark, f"{root}/silver", SILVER, sort_columns),
            warehouse or Table(spark, f"{root}/gold", GOLD, sort_columns),
            TaskLog(spark, f"{root}/tasks"),
            f"{root}/reports",
        )

    def recover(self) -> list[str]:
        """Clean up after an interrupted job and return orphaned Silver and Gold paths left by earlier processes."""
        return self.silver.recover() + self.gold.recover()

    def report(self, name: str, run_id: str, df: DataFrame) -> int:
        """Write a run's side output as Parquet under ``reports/<name>`` and return its row count."""
        return write_report(df, f"{self.reports}/{name}", run_id)

    def read_report(self, name: str, report_schema: StructType) -> DataFrame:
        """Read all runs of a report with the given schema plus the ``run`` partition column."""
        report_dir = f"{self.reports}/{name}"
        read_schema = schema(report_schema, run=TEXT)
        if not HadoopFileSystem(self.spark, report_dir).exists(report_dir):
            return empty_frame(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(escape_glob(report_dir))
