"""Cross-ticker market analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import correlation, market, panel, sketches
from barlake.queries import shared_sql as sql
from barlake.queries.snapshot import gold_bars, silver_bars, table
from barlake.scratch import new_folder_path
from barlake.sources.tables import Table

_RETURNS = f"""
returns AS (
    SELECT ticker, ts, close_price / nullif(lag(close_price) OVER ({sql.SERIES_WINDOW}), 0) - 1 AS r
    FROM {sql.DAILY_BARS} QUALIFY r IS NOT NULL)"""

_CORRELATIONS = f"""{_RETURNS},
correlations AS (
    SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation, count(*) AS shared_returns
    FROM returns a JOIN returns b ON a.ts = b.ts AND a.ticker <> b.ticker
    GROUP BY ALL HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""

TOP_MOVERS_SQL = f"""
SELECT ts, if(price_change > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY ts, side ORDER BY round(abs(price_change), 9) DESC, ticker)::INT AS place,
    ticker, close_price, price_change
FROM (SELECT *, {sql.PRICE_CHANGE} AS price_change FROM {sql.DAILY_BARS})
WHERE price_change <> 0 QUALIFY place <= 5"""


def top_movers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top five gainers and top five losers for each trading day."""
    return market.top_movers(silver_bars(spark, snapshot))


MARKET_BREADTH_SQL = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY ts))::BIGINT AS advance_decline
FROM (
    SELECT ts, count(*) AS ticker_count, count(*) FILTER (close_change > 0) AS advancers,
        count(*) FILTER (close_change < 0) AS decliners,
        count(*) FILTER (close_price - sma_20 > 1e-9 * abs(sma_20)) AS above_sma
    FROM (SELECT *, {sql.sma(20)} FROM {sql.with_change(sql.DAILY_BARS)}) GROUP BY ts)"""


def market_breadth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the advancers, decliners and tickers above their SMA for each trading day."""
    return market.breadth(silver_bars(spark, snapshot))


INDEX_BETA_SQL = f"""
WITH {_RETURNS}
SELECT a.ticker, year(ts)::INT AS trade_year, count(*) AS pair_count,
    CASE WHEN count(*) >= 10 AND min(i.r) < max(i.r)
        THEN if(min(a.r) < max(a.r), regr_slope(a.r, i.r), 0) END AS beta,
    CASE WHEN beta IS NOT NULL AND min(a.r) < max(a.r) THEN corr(a.r, i.r) END AS correlation
FROM returns a JOIN returns i USING (ts) WHERE i.ticker = 'IDXALL' AND a.ticker <> 'IDXALL' GROUP BY 1, 2"""


def index_beta(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the beta and correlation of daily returns against the market index, per ticker and year."""
    return market.index_betas(silver_bars(spark, snapshot))


CORRELATED_PEERS_SQL = f"""
WITH {_CORRELATIONS}
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
    peer, correlation, shared_returns
FROM correlations QUALIFY place <= 5"""


def correlated_peers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each ticker's top five peers by correlation of daily returns."""
    return correlation.find_closest_peers(silver_bars(spark, snapshot))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS (SELECT ticker, peer FROM correlations WHERE round(correlation, 9) >= 0.55),
reach(origin, ticker) AS (
    SELECT DISTINCT ticker, ticker FROM {sql.DAILY_BARS}
    UNION SELECT origin, peer FROM reach JOIN links USING (ticker))
SELECT origin AS ticker, min(reach.ticker) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.ticker = origin) AS link_count
FROM reach GROUP BY origin"""


def comovement_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group tickers into connected components, using strongly correlated pairs as edges."""
    return correlation.find_comovement_groups(silver_bars(spark, snapshot))


def approx_return_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median and tail quantiles of percentage returns for each series."""
    return sketches.estimate_change_quantiles(silver_bars(spark, snapshot))


def approx_market_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the distinct ticker and ticker-day counts in Silver per month, per year and overall."""
    return sketches.estimate_coverage(silver_bars(spark, snapshot))


def approx_popular_tickers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the most frequently requested tickers and flag whether each is published in Gold."""
    return sketches.estimate_popular_tickers(
        table(spark, snapshot, "bar_requests"), gold_bars(spark, snapshot)
    )


DAILY_PRICE_PANEL_SQL = f"""
WITH closes AS (
    SELECT ticker, ts::DATE AS source_date, arg_max(close_price, ts) AS close_price FROM {sql.DAILY_BARS} GROUP BY ALL),
spans AS (SELECT ticker, min(source_date) AS first_date, max(source_date) AS last_date FROM closes GROUP BY ALL),
days AS (
    SELECT ticker, trade_date FROM spans
    JOIN (SELECT DISTINCT source_date AS trade_date FROM closes) ON trade_date BETWEEN first_date AND last_date)
SELECT days.ticker, trade_date, source_date, close_price,
    (row_number() OVER (PARTITION BY days.ticker, source_date ORDER BY trade_date) - 1)::INT AS stale_days,
    (close_price / nullif(lag(close_price) OVER (PARTITION BY days.ticker ORDER BY trade_date), 0) - 1) * 100
        AS price_change
FROM days ASOF JOIN closes ON days.ticker = closes.ticker AND trade_date >= source_date"""


def daily_price_panel(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the forward-filled close for each ticker and trading day to a separate table and read it back."""
    panel_df = panel.price_panel(silver_bars(spark, snapshot))
    panel_table = Table(
        spark,
        new_folder_path(spark, "panel"),
        panel_df.schema.toNullable(),
        order=["trade_date"],
    )
    panel_table.replace_all(panel_df)
    return panel_table.read()
