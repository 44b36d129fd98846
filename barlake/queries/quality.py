"""Data quality queries: dropped records, cross-layer reconciliation and validation checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.operators import outliers, quality, reconciliation
from barlake.queries import shared_sql as sql
from barlake.queries.snapshot import gold_bars, raw_files, silver_bars, table

BRONZE_QUALITY_REPORT_SQL = f"""
WITH {sql.RAW_RECORDS},
timed AS (
    SELECT file_path, 1 AS one, {sql.parse_timestamp("begin_text")} AS ts, close_price
    FROM records WHERE ticker IS NOT NULL)
SELECT file_path,
    CASE WHEN file_path NOT LIKE '%.json' THEN 'ignored' WHEN ticker IS NULL THEN 'rejected'
        WHEN elements IS NULL THEN 'unreadable' ELSE 'read' END AS verdict,
    count(one) AS record_count, count(one) FILTER (ts IS NULL) AS no_time,
    count(ts) FILTER (close_price IS NULL) AS no_close, count(ts) FILTER (close_price IS NOT NULL) AS usable
FROM bronze_files LEFT JOIN files USING (file_path) LEFT JOIN timed USING (file_path) GROUP BY ALL"""


def bronze_quality_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each Bronze file's read status and the number of records dropped during cleaning, by reason."""
    return quality.file_report(raw_files(spark, snapshot))


DUPLICATE_CONFLICTS_SQL = f"""
WITH {sql.RAW_RECORDS}
SELECT ticker, bar_interval, ts, count(*) AS copies, count(DISTINCT file_path) AS file_count,
    count(DISTINCT ({sql.MEASURES})) AS variants, min(close_price) AS min_close, max(close_price) AS max_close,
    first(close_price ORDER BY volume DESC, close_price DESC) AS kept_close,
    first(volume ORDER BY volume DESC, close_price DESC) AS kept_volume
FROM {sql.usable("records")} GROUP BY ALL HAVING count(*) > 1"""


def duplicate_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report duplicate bars in Bronze, whether their values conflict, and which record deduplication keeps."""
    return quality.duplicate_bars(raw_files(spark, snapshot))


ROW_COUNTS_SQL = f"""
WITH {sql.RAW_RECORDS}
SELECT ticker, bar_interval, count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'gold') AS gold_rows
FROM (
    SELECT ticker, bar_interval, 'bronze' AS layer FROM records WHERE ticker IS NOT NULL
    UNION ALL SELECT ticker, bar_interval, 'silver' FROM silver_bars
    UNION ALL SELECT ticker, bar_interval, 'gold' FROM gold_metrics)
GROUP BY ALL"""


def row_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the rows per series in each layer."""
    layer_dfs = (
        raw_files(spark, snapshot),
        silver_bars(spark, snapshot),
        gold_bars(spark, snapshot),
    )
    return reconciliation.count_rows(*layer_dfs)


LAYER_RECONCILIATION_SQL = f"""
SELECT ticker, bar_interval, count(*) FILTER (g IS NULL) AS silver_only, count(*) FILTER (s IS NULL) AS gold_only,
    count(*) FILTER (s = g) AS equal_bars, count(*) FILTER (s <> g) AS changed_bars,
    max(ts) FILTER (s IS NOT NULL) AS silver_last_ts, max(ts) FILTER (g IS NOT NULL) AS gold_last_ts,
    equal_bars = count(*) AS in_sync
FROM (SELECT ticker, bar_interval, ts, [{sql.MEASURES}]::TEXT AS s FROM silver_bars)
FULL JOIN (SELECT ticker, bar_interval, ts, [{sql.MEASURES}]::TEXT AS g FROM gold_metrics)
    USING (ticker, bar_interval, ts)
GROUP BY 1, 2"""


def layer_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile Silver and Gold bar by bar to find unpublished, stale or changed series."""
    return reconciliation.compare_layers(
        silver_bars(spark, snapshot), gold_bars(spark, snapshot)
    )


INDICATOR_DRIFT_SQL = f"""
WITH stored AS (
    SELECT ticker, bar_interval, ts, close_price, sma_20 AS old_sma, rsi_14 AS old_rsi FROM gold_metrics
    WHERE close_price IS NOT NULL),
judged AS (
    SELECT *, (abs(sma_20 - old_sma) <= 1e-9 * greatest(abs(sma_20), abs(old_sma))) IS NOT TRUE AS sma_off,
        (abs(rsi_14 - old_rsi) <= 1e-9 * greatest(abs(rsi_14), abs(old_rsi))) IS NOT TRUE AS rsi_off
    FROM {sql.with_indicators("stored")})
SELECT ticker, bar_interval, count(*) AS checked_bars, count(*) FILTER (sma_off) AS stale_sma_20,
    count(*) FILTER (rsi_off) AS stale_rsi_14, max(abs(sma_20 - old_sma)) AS max_error_sma_20,
    max(abs(rsi_14 - old_rsi)) AS max_error_rsi_14, min(ts) FILTER (sma_off OR rsi_off) AS first_stale_ts
FROM judged GROUP BY ALL"""


def indicator_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare the stored indicators of each Gold series with values recomputed from its close prices."""
    return reconciliation.compare_indicators(gold_bars(spark, snapshot))


IMPLAUSIBLE_BARS_SQL = f"""
SELECT * FROM (
    SELECT ticker, bar_interval, ts, unnest([
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'non_positive_price', NULL),
        if(high_price < low_price, 'high_below_low', NULL),
        if(open_price > high_price OR close_price > high_price OR open_price < low_price
            OR close_price < low_price, 'outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(previous > 0 AND (close_price > 2 * previous OR close_price < previous / 2), 'jump', NULL)
    ]) AS rule_name, close_price
    FROM (SELECT *, lag(close_price) OVER ({sql.SERIES_WINDOW}) AS previous FROM silver_bars))
WHERE rule_name IS NOT NULL"""


def implausible_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the Silver bars that fail sanity checks, with one row per violated rule."""
    return quality.implausible_bars(silver_bars(spark, snapshot))


def return_outlier_clipping(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the outlier bars removed from each series by up to ten iterations of five-sigma clipping."""
    return outliers.clip_outliers(silver_bars(spark, snapshot))


MISSING_TRADING_DAYS_SQL = f"""
WITH traded AS (SELECT DISTINCT ticker, ts::DATE AS day FROM {sql.DAILY_BARS}),
steps AS (SELECT *, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_day FROM traded)
SELECT ticker, min(missing) AS first_missing, max(missing) AS last_missing, count(*)::INT AS missing_days
FROM steps JOIN (SELECT DISTINCT day AS missing FROM traded) ON day < missing AND missing < next_day
GROUP BY ticker, day"""


def missing_trading_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the gaps in each ticker's daily history, which indicator windows silently span."""
    return quality.missing_days(silver_bars(spark, snapshot))


MINUTE_DAILY_RECONCILE_SQL = f"""
WITH minutes AS (
    SELECT ticker, ts::DATE AS trade_date, count(*) AS minute_bars, arg_max(close_price, ts) AS minute_close,
        max(high_price) AS minute_high, min(low_price) AS minute_low, sum(volume) AS minute_volume
    FROM {sql.MINUTE_BARS} GROUP BY ALL),
dailies AS (
    SELECT *, ts::DATE AS trade_date FROM {sql.DAILY_BARS}
    QUALIFY ts = max(ts) OVER (PARTITION BY ticker, trade_date))
SELECT minutes.*, close_price AS daily_close, volume AS daily_volume,
    CASE WHEN ts IS NULL THEN 'no_daily'
        WHEN list_bool_and(list_transform(
            [[minute_close, close_price], [minute_high, high_price], [minute_low, low_price], [minute_volume, volume]],
            lambda p: list_count(p) = 0 OR (abs(p[1] - p[2]) <= 1e-9 * greatest(abs(p[1]), abs(p[2]))) IS TRUE))
        THEN 'match' ELSE 'differs' END AS verdict
FROM minutes LEFT JOIN dailies USING (ticker, trade_date)"""


def minute_daily_reconcile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile the separately downloaded daily bars against the same day's aggregated minute bars."""
    return reconciliation.compare_intervals(silver_bars(spark, snapshot))


CONSTRAINT_VIOLATIONS_SQL = """
WITH checks AS (
    SELECT 'staged_metrics' AS source_table, run_id AS source_id,
        CASE WHEN ticker || bar_interval || ts_text IS NULL THEN 'not_null'
            WHEN count(*) OVER (PARTITION BY run_id, ticker, bar_interval, left(ts_text, 19)) > 1 THEN 'unique'
        END AS a,
        if(open_price + high_price + low_price + close_price + volume IS NULL, 'required_field', NULL) AS b,
        NULL AS c
    FROM staged_metrics
    UNION ALL
    SELECT 'analysis_saves', save_id, if(username || analysis_name || source_code IS NULL, 'not_null', NULL),
        if(length(analysis_name) > 100, 'too_long', NULL),
        if(username IS NOT NULL AND username NOT IN (SELECT username FROM owners), 'foreign_key', NULL)
    FROM analysis_saves
    UNION ALL
    SELECT 'signups', signup_id, if(username IS NULL, 'not_null', NULL),
        if(length(username) > 50, 'too_long', NULL),
        if(username IS NOT NULL AND (username IN (SELECT username FROM owners)
            OR signup_id > min(signup_id) OVER (PARTITION BY username)), 'unique', NULL)
    FROM signups)
SELECT source_table, rule_name, source_id, count(*) AS row_count
FROM checks, unnest([a, b, c]) rules(rule_name) WHERE rule_name IS NOT NULL GROUP BY ALL"""


def constraint_violations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report incoming rows that would violate a not-null, unique, length, foreign-key or required-field constraint."""
    owners_df = table(spark, snapshot, "owners")
    violations_by_table = {
        "staged_metrics": quality.staged_violations(
            table(spark, snapshot, "staged_metrics")
        ),
        "analysis_saves": quality.save_violations(
            table(spark, snapshot, "analysis_saves"), owners_df
        ),
        "signups": quality.signup_violations(
            table(spark, snapshot, "signups"), owners_df
        ),
    }
    labelled_dfs = (
        df.select(lit(name).alias("source_table"), "*")
        for name, df in violations_by_table.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
