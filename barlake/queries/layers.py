"""Jobs that rebuild Silver and Gold. Each returns the updated target table unless noted otherwise."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.targets import Targets
from barlake.plans import transform
from barlake.plans.backfill import Loader, NothingToResync
from barlake.plans.staged_loads import apply_staged_loads, gold_with_lineage
from barlake.queries import shared_sql as sql
from barlake.queries.ingestion import BRONZE_INVENTORY_SQL, TICKER_DISCOVERY_SQL
from barlake.queries.snapshot import (
    AS_OF,
    LOADED_AT,
    gold_bars,
    recorded_feed,
    restore_lake,
    silver_bars,
    table,
)
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark config key for the JDBC URL used by gold_database_publish.
WAREHOUSE_URL = "spark.barlake.warehouseUrl"

_NEW_FILE_RECORDS = sql.landed_records(
    "(SELECT * FROM plan ANTI JOIN bronze_files USING (file_path))"
)


def _refreshed_silver(records: str) -> str:
    return f"""
    cleaned AS ({sql.deduplicate_bars(f"{sql.usable(records)} SEMI JOIN targets USING (ticker)")}),
    silver AS (SELECT * FROM cleaned UNION ALL SELECT * FROM silver_bars ANTI JOIN cleaned USING (ticker))"""


def _replaced_gold(silver: str) -> str:
    return f"""
    fresh AS ({sql.published(f"(SELECT * FROM {silver} SEMI JOIN targets USING (ticker))")})
    SELECT * FROM fresh UNION ALL
    SELECT * FROM gold_metrics WHERE ticker NOT IN (FROM targets) OR NOT EXISTS (FROM fresh)"""


BRONZE_TO_SILVER_SQL = (
    f"WITH {sql.RAW_RECORDS} {sql.deduplicate_bars(sql.usable('records'))}"
)


def bronze_to_silver(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean and deduplicate all Bronze records into an empty Silver table."""
    lake = restore_lake(spark, snapshot, "bronze")
    transform.refresh_silver(lake)
    return lake.silver.read()


SILVER_REFRESH_TICKERS_SQL = (
    f"WITH {sql.RAW_RECORDS}, {sql.TARGETS}, {_refreshed_silver('records')} FROM silver"
)


def silver_refresh_tickers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the requested tickers in Silver from Bronze, leaving other tickers unchanged."""
    lake = restore_lake(spark, snapshot, "bronze", "silver")
    transform.refresh_silver(lake, _requested_targets(spark, snapshot))
    return lake.silver.read()


GOLD_FULL_REFRESH_SQL = sql.published("silver_bars")


def gold_full_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite all of Gold with the Silver bars and recomputed indicators."""
    gold = restore_lake(spark, snapshot, "gold").gold
    transform.publish(silver_bars(spark, snapshot), gold, loaded_at=LOADED_AT)
    return gold.read()


GOLD_REPLACE_TICKERS_SQL = f"WITH {sql.TARGETS}, {_replaced_gold('silver_bars')}"


def gold_replace_tickers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recompute and overwrite only the requested tickers in Gold."""
    gold = restore_lake(spark, snapshot, "gold").gold
    transform.publish(
        silver_bars(spark, snapshot),
        gold,
        _requested_targets(spark, snapshot),
        LOADED_AT,
    )
    return gold.read()


GOLD_DATABASE_PUBLISH_SQL = GOLD_REPLACE_TICKERS_SQL


def gold_database_publish(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the requested tickers to a copy of Gold in a SQL database, in one transaction.

    Each call reloads the ``gold_metrics_of_snapshot`` table in the database at ``spark.barlake.warehouseUrl``.
    If that is unset, it defaults to the in-memory Derby database bundled with Spark, which is visible only
    within its own process and therefore requires a local session.
    """
    url = spark.conf.get(WAREHOUSE_URL, "jdbc:derby:memory:barlake;create=true")
    warehouse = Warehouse(spark, url, "gold_metrics_of_snapshot")
    warehouse.replace(gold_bars(spark, snapshot), even_by_nothing=True)
    transform.publish(
        silver_bars(spark, snapshot),
        warehouse,
        _requested_targets(spark, snapshot),
        LOADED_AT,
    )
    return warehouse.read()


BRONZE_TO_GOLD_SQL = sql.published(f"({BRONZE_TO_SILVER_SQL})")


def bronze_to_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run an initial load from Bronze through Silver to Gold, starting with both tables empty."""
    lake = restore_lake(spark, snapshot, "bronze")
    transform.transform(lake, loaded_at=LOADED_AT)
    return lake.gold.read()


GOLD_CATCH_UP_SQL = f"""
WITH stored AS (SELECT {sql.BAR_COLUMNS} FROM gold_metrics SEMI JOIN silver_bars USING (ticker)),
behind AS ((FROM silver_bars EXCEPT FROM stored) UNION ALL (FROM stored EXCEPT FROM silver_bars))
{sql.published("(SELECT * FROM silver_bars SEMI JOIN behind USING (ticker))")}
UNION ALL SELECT * FROM gold_metrics ANTI JOIN behind USING (ticker)"""


def gold_catch_up(spark: SparkSession, snapshot: str) -> DataFrame:
    """Republish only the tickers whose bars in Gold differ from those in Silver."""
    lake = restore_lake(spark, snapshot, "gold")
    transform.republish_behind(silver_bars(spark, snapshot), lake, LOADED_AT)
    return lake.gold.read()


GOLD_STAGED_SWAP_SQL = f"""
WITH staged AS (SELECT *, {sql.parse_timestamp("ts_text")} AS ts FROM staged_metrics),
valid AS (
    SELECT run_id FROM staged GROUP BY run_id
    HAVING count(*) = count(DISTINCT (ticker, bar_interval, ts)) FILTER (ticker || bar_interval || ts IS NOT NULL)),
applied AS (
    SELECT * FROM staged SEMI JOIN valid USING (run_id) QUALIFY run_id = max(run_id) OVER (PARTITION BY ticker))
SELECT {sql.SERVED_COLUMNS}, TIMESTAMP '{LOADED_AT}' AS created_at, run_id FROM applied
UNION ALL SELECT *, NULL FROM gold_metrics ANTI JOIN applied USING (ticker)"""


def gold_staged_swap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply each valid staged load to Gold; ``run_id`` identifies the load that wrote each row."""
    lake = restore_lake(spark, snapshot, "gold")
    apply_staged_loads(lake, table(spark, snapshot, "staged_metrics"), LOADED_AT)
    return gold_with_lineage(lake).read()


BACKFILL_SQL = f"""
WITH RECURSIVE {sql.RAW_RECORDS}, {sql.TARGETS}, {sql.PLAN}, {sql.FEED_SCANS},
all_records AS (FROM records UNION ALL BY NAME SELECT *, {sql.PATH_SERIES} FROM {_NEW_FILE_RECORDS}),
{_refreshed_silver("all_records")}, {_replaced_gold("silver")}"""


def backfill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Process all load requests in a single run, from the feed through to Gold."""
    loader = _create_loader(spark, snapshot, "bronze", "silver", "gold")
    loader.serve(table(spark, snapshot, "load_requests"))
    return loader.lake.gold.read()


RESYNC_SQL = f"""
WITH load_requests AS (SELECT 1 AS request_id, list(ticker) AS tickers, 3 AS years_back FROM ({TICKER_DISCOVERY_SQL}))
SELECT * FROM ({BACKFILL_SQL})"""


def resync(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill and republish every ticker in Bronze. If there are none, log an error and make no changes."""
    loader = _create_loader(spark, snapshot, "bronze", "silver", "gold")
    try:
        loader.resync()
    except NothingToResync as error:
        log.error("%s", error)
    return loader.lake.gold.read()


REFRESH_OPEN_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.RAW_RECORDS}, {sql.PLAN}, {sql.FEED_SCANS},
running AS (SELECT * FROM plan WHERE DATE '{AS_OF}' BETWEEN date_from AND date_till),
landed AS (SELECT *, {sql.PATH_SERIES} FROM {sql.landed_records("running")}),
all_records AS (FROM landed UNION ALL BY NAME FROM records ANTI JOIN landed USING (file_path)),
rebuilt AS ({sql.deduplicate_bars(f"{sql.usable('all_records')} SEMI JOIN landed USING (ticker)")})
SELECT * FROM {sql.with_indicators("rebuilt")}"""


def refresh_open_chunks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Refetch the current month and year chunks. Gold starts empty, so the result has only the rebuilt tickers."""
    loader = _create_loader(spark, snapshot, "bronze")
    loader.refresh_open_chunks(table(spark, snapshot, "load_requests"))
    return loader.lake.gold.read().drop("created_at")


REPAIR_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.RAW_RECORDS}, {sql.FEED_SCANS},
damaged AS (
    SELECT file_path, ticker, if(chunk_month IS NULL, 24, 1) AS interval_code, {sql.CHUNK_DATES}
    FROM ({BRONZE_INVENTORY_SQL}) JOIN files USING (file_path)
    WHERE is_chunk AND ticker IS NOT NULL AND elements IS NULL)
SELECT file_path, ticker, {sql.FETCH_OUTCOME} FROM damaged LEFT JOIN scans {sql.USING_CHUNK_KEY}"""


def repair_chunks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Refetch corrupt chunks and republish their tickers. Return the outcome of each refetch."""
    return _create_loader(spark, snapshot, "bronze").repair().outcomes


def _requested_targets(spark: SparkSession, snapshot: str) -> Targets | None:
    return Targets.requested(table(spark, snapshot, "load_requests"))


def _create_loader(spark: SparkSession, snapshot: str, *layers: str) -> Loader:
    return Loader(
        restore_lake(spark, snapshot, *layers),
        recorded_feed(spark, snapshot),
        AS_OF,
        LOADED_AT,
    )
