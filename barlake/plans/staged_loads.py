"""Apply externally staged loads to Gold, each one atomically."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from barlake.functions.times import parse_timestamp, timestamp_ntz_literal
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, GOLD, LONG, schema
from barlake.scratch import materialize, unique_name
from barlake.sources.lake import Lake
from barlake.sources.tables import Table

log = logging.getLogger(__name__)


def gold_with_lineage(lake: Lake) -> Table:
    """Return the lake's Parquet Gold table with a ``run_id`` column: the staged load that wrote each row, or null."""
    return replace(lake.gold, schema=schema(GOLD, run_id=LONG))


def refused_loads(bars: DataFrame) -> DataFrame:
    """Return the loads that would violate Gold's primary key, with the ``reason`` and ``offending_rows`` count."""
    has_null_key = (
        col("ticker").isNull() | col("bar_interval").isNull() | col("ts").isNull()
    )
    reason = when(bool_or(has_null_key), "incomplete_key").otherwise("duplicate_key")
    return (
        bars.groupBy("run_id", *BAR_KEY)
        .count()
        .filter(has_null_key | (col("count") > 1))
        .groupBy("run_id")
        .agg(reason.alias("reason"), F.sum("count").alias("offending_rows"))
    )


def apply_staged_loads(
    lake: Lake, staged: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Apply the valid loads in ``run_id`` order, then report and return the rejected ones.

    A load overwrites all rows of its tickers, so only the latest valid load per ticker affects the result. A single
    partition overwrite with those rows is therefore equivalent to applying every load in sequence.
    """
    bars = staged.withColumn("ts", parse_timestamp(col("ts_text")))
    rejected_loads = materialize(refused_loads(bars))
    load_tickers = bars.select("run_id", "ticker").distinct()
    latest_loads = (
        join_lookup(
            load_tickers, rejected_loads, ["run_id"], "left_anti", spread_by="ticker"
        )
        .groupBy("ticker")
        .agg(F.max("run_id").alias("run_id"))
    )
    latest_bars = join_lookup(
        bars,
        materialize(latest_loads),
        ["ticker", "run_id"],
        "left_semi",
        spread_by="ts_text",
    )
    timestamped_bars = latest_bars.withColumn(
        "created_at", timestamp_ntz_literal(loaded_at or datetime.now())
    )
    written_count = gold_with_lineage(lake).replace_partitions(timestamped_bars)
    rejected_count = lake.report("refused_loads", unique_name(), rejected_loads)
    log.info(
        "Wrote %d staged bars to Gold and refused %d loads",
        written_count,
        rejected_count,
    )
    return rejected_loads
