"""Queries for download planning, feed ingestion and Bronze inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode

from barlake.operators import chunks, cleaning, pages
from barlake.plans.ingest import download_chunks, resolve_chunk_outcomes
from barlake.queries import shared_sql as sql
from barlake.queries.snapshot import AS_OF, recorded_feed, restore_lake, table
from barlake.schemas import CHUNK_KEY, RECORD_COLUMNS
from barlake.scratch import materialize

BACKFILL_PLAN_SQL = f"WITH {sql.PLAN} SELECT * FROM plan"


def backfill_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Expand the load requests into chunks, each with its date range, feed route and Bronze file path."""
    return chunks.plan_chunks(table(spark, snapshot, "load_requests"), AS_OF)


PENDING_CHUNKS_SQL = f"{BACKFILL_PLAN_SQL} ANTI JOIN bronze_files USING (file_path)"


def pending_chunks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the planned chunks that are missing from Bronze and still need to be fetched."""
    return _plan_with_stored_flag(spark, snapshot).filter(~col("stored")).drop("stored")


FEED_SCAN_SQL = f"WITH RECURSIVE {sql.FEED_SCANS} SELECT * FROM scans"


def feed_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Paginate through each recorded chunk with retries and report its status, counts and last offset."""
    scans_df = pages.scan_chunks(recorded_feed(spark, snapshot).recording)
    page_count = array_size("page_ids").alias("page_count")
    return scans_df.select(*CHUNK_KEY, "failed", page_count, "row_count", "last_offset")


FEED_FAILURES_SQL = f"""
WITH RECURSIVE {sql.FEED_SCANS}
SELECT steps.ticker, steps.interval_code, steps.date_from, steps.date_till,
    steps.start_offset::BIGINT AS discarded_rows, http_status,
    CASE WHEN response_id IS NULL THEN 'retries_exhausted' WHEN http_status = 200 THEN 'broken_page'
        ELSE 'refused' END AS cause
FROM steps LEFT JOIN feed_pages USING (response_id) WHERE broke"""


def feed_failures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the cause of each chunk failure, to distinguish retryable errors from rejected requests."""
    return pages.get_failed_chunks(recorded_feed(spark, snapshot).recording)


PAGE_DECODE_SQL = (
    f"WITH {sql.PAGE_RECORDS} SELECT * EXCLUDE (interval_code) FROM page_records"
)


def page_decode(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode the positional rows of each valid page into named, typed columns."""
    records_df = pages.decode_pages(recorded_feed(spark, snapshot).recording)
    return records_df.select(
        "response_id", "row_no", "ticker", *RECORD_COLUMNS.values()
    )


BRONZE_WRITE_SQL = f"""
WITH RECURSIVE {sql.PLAN}, {sql.FEED_SCANS}
SELECT file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY coalesce(begin_text, ''), start_offset, row_no)::INT
        AS record_no,
    * EXCLUDE (file_path, start_offset, row_no)
FROM {sql.landed_records("plan")}"""


def bronze_write(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write all planned chunks to an empty Bronze layer and read them back as one row per record."""
    bronze = restore_lake(spark, snapshot).bronze
    download_chunks(
        bronze,
        backfill_plan(spark, snapshot),
        recorded_feed(spark, snapshot),
        refetch=True,
    )
    records_df = cleaning.with_records(bronze.files()).select(
        "file_path", posexplode("records")
    )
    return records_df.select(
        "file_path",
        (col("pos") + 1).alias("record_no"),
        *cleaning.record_columns(col("col")),
    )


BRONZE_INGEST_SQL = f"""
WITH RECURSIVE {sql.PLAN}, {sql.FEED_SCANS}
SELECT file_path, ticker, 'SKIP' AS outcome, NULL::BIGINT AS row_count, false AS failed
FROM plan SEMI JOIN bronze_files USING (file_path)
UNION ALL
SELECT file_path, ticker, {sql.FETCH_OUTCOME}
FROM plan ANTI JOIN bronze_files USING (file_path) LEFT JOIN scans {sql.USING_CHUNK_KEY}"""


def bronze_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the requested chunks that are missing from Bronze and return each chunk's outcome."""
    bronze = restore_lake(spark, snapshot, "bronze").bronze
    return download_chunks(
        bronze, backfill_plan(spark, snapshot), recorded_feed(spark, snapshot)
    )


INGEST_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS processed_chunks, count(*) FILTER (outcome = 'SUCCESS') AS saved_chunks,
    count(*) FILTER (outcome = 'SKIP') AS skipped_chunks, count(*) FILTER (outcome = 'EMPTY') AS empty_chunks,
    count(*) FILTER (failed) AS failed_chunks, coalesce(sum(row_count), 0)::BIGINT AS saved_rows
FROM ({BRONZE_INGEST_SQL}) GROUP BY ticker"""


def ingest_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count an ingestion run's saved, skipped, empty and failed chunks per ticker, without writing to Bronze."""
    plan_df = materialize(_plan_with_stored_flag(spark, snapshot))
    attempts_df = recorded_feed(spark, snapshot).attempts(
        plan_df.filter(~col("stored"))
    )
    return chunks.summarize_outcomes(
        resolve_chunk_outcomes(plan_df, attempts_df), "ticker"
    )


INGEST_PROGRESS_SQL = f"""
WITH {sql.PLAN}
SELECT request_id, count(file_path) AS total_chunks, count(body) AS done_chunks,
    total_chunks - done_chunks AS pending_chunks, min(file_path) FILTER (body IS NULL) AS first_pending,
    (10 + 60 * done_chunks // nullif(total_chunks, 0))::INT AS progress
FROM (SELECT DISTINCT request_id FROM load_requests)
LEFT JOIN request_chunks USING (request_id) LEFT JOIN bronze_files USING (file_path)
GROUP BY request_id"""


def ingest_progress(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the stored and pending chunks for each load request."""
    requests_df = table(spark, snapshot, "load_requests")
    files_df = table(spark, snapshot, "bronze_files")
    return chunks.compute_request_progress(requests_df, files_df, AS_OF)


BRONZE_SCAN_SQL = f"""
WITH {sql.RAW_RECORDS}
SELECT * FROM records WHERE {" OR ".join(f"{column} IS NOT NULL" for column in RECORD_COLUMNS.values())}"""


def bronze_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw Bronze records that have at least one non-null field, with their source file and series."""
    files_df = restore_lake(spark, snapshot, "bronze").bronze.files()
    return cleaning.parse_raw_records(files_df).dropna(
        "all", subset=list(RECORD_COLUMNS.values())
    )


BRONZE_INVENTORY_SQL = r"""
SELECT file_path, parts[1] AS top_name, strlen(body) AS size_bytes,
    regexp_full_match(file_path, '[^/]+/(1d/\d{4}|1m/\d{4}/(0[1-9]|1[0-2]))\.json') AS is_chunk,
    if(is_chunk, parts[2], NULL) AS bar_interval, if(is_chunk, left(parts[3], 4), NULL)::INT AS chunk_year,
    if(is_chunk, left(parts[4], 2), NULL)::INT AS chunk_month
FROM (SELECT *, string_split(file_path, '/') AS parts FROM bronze_files)"""


def bronze_inventory(spark: SparkSession, snapshot: str) -> DataFrame:
    """List each Bronze file with its size and the chunk metadata parsed from its path."""
    return chunks.build_file_inventory(
        restore_lake(spark, snapshot, "bronze").bronze.listing()
    )


FROZEN_CHUNKS_SQL = f"""
SELECT file_path, top_name AS ticker, bar_interval, {sql.CHUNK_DATES}, modified_at::DATE AS landed_on,
    greatest(least(date_till, DATE '{AS_OF}') - greatest(landed_on, date_from - 1), 0)::INT AS missing_days,
    date_till >= DATE '{AS_OF}' AS still_open
FROM ({BRONZE_INVENTORY_SQL}) JOIN bronze_files USING (file_path) WHERE landed_on <= date_till"""


def frozen_chunks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the chunks that were ingested before their month or year ended and may therefore be incomplete."""
    return chunks.find_incomplete_chunks(table(spark, snapshot, "bronze_files"), AS_OF)


TICKER_DISCOVERY_SQL = r"""
SELECT ticker, row_number() OVER (ORDER BY ticker)::INT AS list_no, count(*) AS file_count
FROM (SELECT split_part(file_path, '/', 1) AS ticker FROM bronze_files)
WHERE length(ticker) >= 3 AND regexp_matches(ticker, '\p{Lu}') AND NOT regexp_matches(ticker, '\p{Ll}')
GROUP BY ticker"""


def ticker_discovery(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the tickers in Bronze, using the same discovery logic as a resync."""
    return chunks.discover_tickers(table(spark, snapshot, "bronze_files"))


def _plan_with_stored_flag(spark: SparkSession, snapshot: str) -> DataFrame:
    return chunks.mark_stored(
        backfill_plan(spark, snapshot), table(spark, snapshot, "bronze_files")
    )
