"""Snapshot readers. A snapshot holds one day's stored data and pending requests as a folder of ``<table>.parquet``."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators.skew import repartition_small_scan
from barlake.scratch import new_folder_path
from barlake.settings import core_count
from barlake.sources.feed import RecordedFeed
from barlake.sources.folders import HadoopFileSystem
from barlake.sources.lake import Lake
from barlake.sources.tables import empty_frame
from barlake.streaming.runner import REPLAY_BATCHES, replay_as_stream, replay_in_place

# The as-of date of all snapshots, and the publish timestamp assigned to their loads.
AS_OF = date(2024, 3, 15)
LOADED_AT = datetime(2024, 3, 16)

TABLES = {
    "feed_pages": schemas.FEED_ATTEMPTS,
    "bronze_files": schemas.RAW_FILES,
    "silver_bars": schemas.SILVER,
    "gold_metrics": schemas.GOLD,
    "staged_metrics": schemas.STAGED_LOADS,
    "load_requests": schemas.LOAD_REQUESTS,
    "bar_requests": schemas.BAR_REQUESTS,
    "owners": schemas.OWNERS,
    "signups": schemas.SIGNUPS,
    "saved_analyses": schemas.SAVED_ANALYSES,
    "analysis_saves": schemas.ANALYSIS_SAVES,
    "task_patches": schemas.TASK_PATCHES,
}


def table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{snapshot}/{name}.parquet")


def table_stream(
    spark: SparkSession, snapshot: str, name: str, *columns: str
) -> DataFrame:
    """Replay a table, or selected columns, in several micro-batches. The data is copied only if it has few files."""
    df = table(spark, snapshot, name).select(*(columns or TABLES[name].names))
    if len(df.inputFiles()) >= REPLAY_BATCHES * core_count(spark):
        return replay_in_place(spark, f"{snapshot}/{name}.parquet", df.schema)
    return replay_as_stream(df, new_folder_path(spark, "inbox"))


def silver_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the cleaned Silver bars."""
    return table(spark, snapshot, "silver_bars")


def gold_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the published Gold bars. Return an empty DataFrame if no load has created the table yet."""
    if HadoopFileSystem(spark, snapshot).exists(f"{snapshot}/gold_metrics.parquet"):
        return table(spark, snapshot, "gold_metrics")
    return empty_frame(spark, schemas.GOLD)


def raw_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the archived raw files, partitioned so that parsing uses all cores."""
    return repartition_small_scan(table(spark, snapshot, "bronze_files"))


def recorded_feed(spark: SparkSession, snapshot: str) -> RecordedFeed:
    """Return a feed that replays the snapshot's recorded request attempts."""
    return RecordedFeed(repartition_small_scan(table(spark, snapshot, "feed_pages")))


def restore_lake(spark: SparkSession, snapshot: str, *layers: str) -> Lake:
    """Create a new lake and restore the given layers (``bronze``, ``silver``, ``gold``) from the snapshot."""
    lake = Lake.at(spark, new_folder_path(spark, "lake"))
    restore_fns = {
        "bronze": lambda: lake.bronze.store(raw_files(spark, snapshot)),
        "silver": lambda: lake.silver.replace_all(silver_bars(spark, snapshot)),
        "gold": lambda: lake.gold.replace_all(gold_bars(spark, snapshot)),
    }
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(restore_fns[layer]))
            for layer in layers
        ]:
            future.result()
    return lake
