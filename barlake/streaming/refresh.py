"""Incremental refresh of Silver and Gold as raw files arrive.

Each ticker is partitioned by *period*: one for its daily bars and one per year of minute bars. A new file rewrites only
the periods it has bars for and, in Gold, any later periods whose indicators depend on those bars.

Each period is a directory, whose overhead exceeds the cost of thousands of bars. A *backlog* (a batch that affects many
periods) therefore writes each of its small tickers to a single partition.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, desc, lit, when, year
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.cleaning import (
    clean_bars,
    deduplicate,
    is_json_file,
    series_files,
    find_unmatched_files,
)
from barlake.operators.indicators import INDICATOR_WINDOW_SIZE
from barlake.operators.series import cumulative_frame
from barlake.operators.skew import join_lookup
from barlake.operators.targets import Targets
from barlake.plans.transform import gold_rows, set_aside
from barlake.schemas import LONG, MINUTE, TEXT, schema
from barlake.scratch import (
    materialize,
    parquet_writer,
    scratch_scope,
    materialize_to_parquet,
)
from barlake.settings import INLINE_TARGETS, MIN_PIECE_ROWS, get_setting
from barlake.sources.bronze import Bronze
from barlake.sources.deltas import MergeOnReadTable
from barlake.sources.folders import HadoopFileSystem, escape_glob
from barlake.sources.lake import Lake
from barlake.sources.tables import FULL_HISTORY_PERIOD
from barlake.streaming.runner import StreamRun

FILES_PER_BATCH = 100_000

_PERIOD_KEY = ["ticker", "period"]
_ARRIVALS_SCHEMA = schema(disk_path=TEXT, file_path=TEXT)


def start_lake_refresh_stream(
    lake: Lake,
    run: StreamRun,
    files_per_batch: int = FILES_PER_BATCH,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Ingest each unprocessed raw file exactly once and refresh the affected tickers.

    The stream reads all of Bronze, including existing files. The first time it sees a ticker, the new bars
    therefore overwrite that ticker in Silver; later batches are merged in. A file overwritten at the same
    path is not detected; the job that refreshes open chunks rebuilds its own tickers.
    """
    seen_tickers = MergeOnReadTable(
        lake.spark, f"{run.checkpoint}/tickers", schema(ticker=TEXT, batch_id=LONG)
    )

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        set_aside(
            lake, lake.bronze.read(find_unmatched_files(new_files)), f"batch-{batch_id}"
        )
        with scratch_scope(lake.spark):
            new_bars = materialize_to_parquet(
                clean_bars(lake.bronze.read(series_files(new_files))), lake.spark
            )
            affected_periods = materialize_to_parquet(
                new_bars.select("ticker", _period_column().alias("period")).distinct()
            )
            known_tickers = seen_tickers.read().filter(col("batch_id") < batch_id)
            new_tickers = Targets.exactly(
                affected_periods.join(known_tickers, "ticker", "left_anti")
            )
            if not new_tickers.is_empty:
                seen_tickers.append(
                    new_tickers.table.withColumn("batch_id", lit(batch_id)), batch_id
                )
            existing_bars = lake.silver.read_periods(
                affected_periods.join(known_tickers, "ticker", "left_semi")
            )
            merged_bars = materialize_to_parquet(
                deduplicate(existing_bars.unionByName(new_bars))
            )
            single_partition_tickers = materialize_to_parquet(
                _find_single_partition_tickers(
                    lake, merged_bars, affected_periods, new_tickers
                )
            )
            if lake.silver.replace_partitions(
                _with_period(merged_bars, single_partition_tickers),
                new_tickers,
                period=col("period"),
            ):
                gold_updates = _recompute_gold_rows(
                    lake,
                    merged_bars,
                    affected_periods,
                    single_partition_tickers,
                    loaded_at,
                )
                lake.gold.replace_partitions(
                    gold_updates, new_tickers, clustered=True, period=col("period")
                )

    return run.start(
        stream_new_files(lake.bronze, f"{run.checkpoint}/arrivals", files_per_batch),
        process_batch,
    )


def stream_new_files(
    bronze: Bronze, manifest_dir: str, files_per_batch: int
) -> DataFrame:
    """Record Bronze's new JSON files in the Parquet manifest at ``manifest_dir`` and return the manifest as a stream.

    Spark's file source would list all of Bronze and track every path in a single process, and it skips empty files
    and certain file names. Here the listing is distributed across tasks and anti-joined against the manifest.
    """
    spark = bronze.spark
    HadoopFileSystem(spark, manifest_dir).make(manifest_dir)
    known_files = spark.read.schema(_ARRIVALS_SCHEMA).parquet(escape_glob(manifest_dir))
    listed_files = (
        bronze.listing().filter(is_json_file()).select(*_ARRIVALS_SCHEMA.names)
    )
    new_files = materialize(listed_files.join(known_files, "disk_path", "left_anti"))
    if num_batches := math.ceil(new_files.count() / files_per_batch):
        # Range-partition by path so that a backlog rewrites most tickers only once.
        parquet_writer(new_files.repartitionByRange(num_batches, "disk_path")).mode(
            "append"
        ).save(manifest_dir)
    return (
        spark.readStream.schema(_ARRIVALS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(escape_glob(manifest_dir))
    )


def _period_column() -> Column:
    interval = col("bar_interval")
    return when(interval == MINUTE, concat_ws("-", interval, year("ts"))).otherwise(
        interval
    )


def _find_single_partition_tickers(
    lake: Lake,
    merged_bars: DataFrame,
    affected_periods: DataFrame,
    new_tickers: Targets,
) -> DataFrame:
    """Return a backlog's small tickers that are not yet split by period. ``merged_bars`` holds all their bars."""
    is_backlog = affected_periods.count() > get_setting(lake.spark, INLINE_TARGETS)
    is_small = col("count") <= get_setting(lake.spark, MIN_PIECE_ROWS)
    split_tickers = (
        lake.silver.periods()
        .filter(col("period") != FULL_HISTORY_PERIOD)
        .join(new_tickers.table, "ticker", "left_anti")
    )
    small_tickers = (
        merged_bars.groupBy("ticker").count().filter(is_small & lit(is_backlog))
    )
    return small_tickers.join(split_tickers, "ticker", "left_anti").select(
        "ticker", lit(FULL_HISTORY_PERIOD).alias("period")
    )


def _with_period(bars: DataFrame, single_partition_tickers: DataFrame) -> DataFrame:
    return join_lookup(
        bars, single_partition_tickers, ["ticker"], "left", "ts"
    ).withColumn("period", coalesce("period", _period_column()))


def _recompute_gold_rows(
    lake: Lake,
    merged_bars: DataFrame,
    affected_periods: DataFrame,
    single_partition_tickers: DataFrame,
    loaded_at: datetime | None,
) -> DataFrame:
    """Return new Gold rows with their ``period``, without rereading single-partition tickers' many small files."""
    periods = materialize_to_parquet(
        _find_periods_to_read(
            lake, affected_periods.join(single_partition_tickers, "ticker", "left_anti")
        )
    )
    single_partition_bars = join_lookup(
        merged_bars,
        single_partition_tickers.select("ticker"),
        ["ticker"],
        "left_semi",
        "ts",
    )
    gold_df = _with_period(
        gold_rows(
            lake.silver.read_periods(periods).unionByName(single_partition_bars),
            loaded_at,
        ),
        single_partition_tickers,
    )
    outdated_periods = (
        periods.filter("outdated")
        .select(*_PERIOD_KEY)
        .unionByName(single_partition_tickers)
    )
    return join_lookup(gold_df, outdated_periods, _PERIOD_KEY, "left_semi", "ts")


def _find_periods_to_read(lake: Lake, affected_periods: DataFrame) -> DataFrame:
    """Return the periods that are ``outdated`` in Gold, plus the earlier ones in their indicator lookback window."""
    history = lake.silver.read(Targets.exactly(affected_periods))
    period_stats = history.groupBy(
        "ticker", "bar_interval", _period_column().alias("period")
    ).agg(count("*").alias("size"), F.min("ts").alias("start"))
    unchanged_periods = lake.gold.periods().join(
        affected_periods, _PERIOD_KEY, "left_anti"
    )
    series_window = Window.partitionBy("ticker", "bar_interval")
    asc_window = cumulative_frame(series_window.orderBy("start"))
    desc_window = cumulative_frame(series_window.orderBy(desc("start")))
    first_row = col("last") - col("size") + 1
    last_row = col("last")
    last_changed_row = F.max(when(col("folder").isNull(), last_row)).over(asc_window)
    next_outdated_row = F.min(when(col("outdated"), first_row)).over(desc_window)
    return (
        period_stats.join(unchanged_periods, _PERIOD_KEY, "left")
        .withColumn("last", F.sum("size").over(asc_window))
        .withColumn("outdated", first_row - last_changed_row < INDICATOR_WINDOW_SIZE)
        .withColumn("needed", next_outdated_row - last_row < INDICATOR_WINDOW_SIZE)
        .filter("needed")
        .select(*_PERIOD_KEY, "outdated")
    )
