"""Recovery drills that simulate a killed job and a cancelled job to inspect the resulting state."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, struct, try_divide, when

from barlake.operators.chunks import DOWNLOAD_ENDS_AT, DOWNLOAD_STARTS_AT
from barlake.operators.series import compute_series_stats
from barlake.operators.targets import Targets
from barlake.plans.backfill import Loader
from barlake.plans.transform import gold_rows, publish
from barlake.queries.layers import GOLD_REPLACE_TICKERS_SQL
from barlake.queries.snapshot import (
    AS_OF,
    LOADED_AT,
    recorded_feed,
    restore_lake,
    silver_bars,
    table,
)
from barlake.schemas import SERIES
from barlake.scratch import materialize
from barlake.sources.task_log import TaskCancelled

GOLD_PUBLISH_RECOVERY_SQL = f"""
WITH readings AS (
    SELECT unnest(['after_kill', 'overlapping']) AS reading, * FROM gold_metrics
    UNION ALL SELECT unnest(['after_publish', 'after_restart']), * FROM ({GOLD_REPLACE_TICKERS_SQL}))
SELECT reading, ticker, bar_interval, count(*) AS bar_count, max(ts) AS last_ts, max(created_at) AS last_loaded,
    avg(close_price) AS mean_close, avg(sma_20) AS mean_sma, avg(rsi_14) AS mean_rsi
FROM readings GROUP BY ALL"""


def gold_publish_recovery(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize Gold per series as readers see it across a killed full refresh, a partial publish and a restart.

    The refresh stages its output but never commits or cleans up. The ``overlapping`` reader opens Gold before
    the publish and reads its rows afterwards. Both jobs read the same Silver, so series stats are computed once.
    """
    gold = restore_lake(spark, snapshot, "gold").gold
    silver = silver_bars(spark, snapshot)
    series_stats = compute_series_stats(silver)
    gold.stage(gold_rows(silver, LOADED_AT, series_stats), clustered=True)
    summaries = [_summarize_gold_state("after_kill", gold.read())]
    old_gold = gold.read()
    targets = Targets.requested(table(spark, snapshot, "load_requests"))
    publish(silver, gold, targets, LOADED_AT, series_stats.of(targets))
    summaries += [
        _summarize_gold_state("overlapping", old_gold),
        _summarize_gold_state("after_publish", gold.read()),
    ]
    restarted_gold = replace(gold)
    restarted_gold.recover()
    return reduce(
        DataFrame.union,
        [*summaries, _summarize_gold_state("after_restart", restarted_gold.read())],
    )


def ingest_cancel_resume(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cancel a download halfway, rerun it, and return one row per planned chunk.

    Each outcome comes from the first run that completed the chunk. Chunks from the cancelled run also have their
    ``done_no`` and the task's ``progress`` at that point. ``resumed_outcome`` is the outcome in the second run.
    """
    lake = restore_lake(spark, snapshot, "bronze")
    requests = table(spark, snapshot, "load_requests")
    loader = Loader(lake, recorded_feed(spark, snapshot), AS_OF)

    def cancel_halfway(task_id: str, done: int, total: int) -> None:
        if 2 * done >= total:
            lake.tasks.cancel(task_id)

    with suppress(TaskCancelled):
        replace(loader, on_progress=cancel_halfway).download(requests)
    resumed = loader.download(requests)
    first_run = (
        loader.reported_outcomes()
        .filter(col("run") != resumed.task_id)
        .withColumn("first", struct("*"))
    )
    joined = resumed.outcomes.join(
        first_run.select("file_path", "first"), "file_path", "left"
    )
    outcome_cols = (
        when(col("first").isNull(), col(name)).otherwise(col("first")[name]).alias(name)
        for name in resumed.outcomes.columns
    )
    done_no = col("first.done_no")
    offset = floor(
        try_divide(
            (DOWNLOAD_ENDS_AT - DOWNLOAD_STARTS_AT) * done_no,
            lit(resumed.outcomes.count()),
        )
    )
    progress = (DOWNLOAD_STARTS_AT + offset).cast("int")
    return joined.select(
        *outcome_cols,
        done_no,
        progress.alias("progress"),
        col("outcome").alias("resumed_outcome"),
    )


def _summarize_gold_state(label: str, df: DataFrame) -> DataFrame:
    summary = df.groupBy(lit(label).alias("reading"), *SERIES).agg(
        count("*").alias("bar_count"),
        F.max("ts").alias("last_ts"),
        F.max("created_at").alias("last_loaded"),
        avg("close_price").alias("mean_close"),
        avg("sma_20").alias("mean_sma"),
        avg("rsi_14").alias("mean_rsi"),
    )
    return materialize(summary)
