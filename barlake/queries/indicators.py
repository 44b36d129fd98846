"""Indicator and signal queries over the full history of each series."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import candles, indicators, serving, signals, smoothing
from barlake.queries import shared_sql as sql
from barlake.queries.snapshot import gold_bars, silver_bars
from barlake.schemas import BAR_KEY, MEASURES, MINUTE, SERVED_COLUMNS
from barlake.scratch import materialize_to_parquet

_SILVER_WITH_INDICATORS = sql.with_indicators("silver_bars")

SERIES_LATEST_INDICATORS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts)::INT AS bar_no, *
FROM (FROM {_SILVER_WITH_INDICATORS} WHERE ticker = 'ZORVA' AND bar_interval = '1m' ORDER BY ts DESC LIMIT 5000)"""


def series_latest_indicators(
    spark: SparkSession,
    snapshot: str,
    ticker: str = "zorva",
    interval: str = MINUTE,
    limit: int = 5000,
) -> DataFrame:
    """Return the latest bars of one series with recomputed indicators, in chronological order."""
    return serving.latest_with_fresh_indicators(
        silver_bars(spark, snapshot), ticker, interval, limit
    )


BAR_INDICATORS_SQL = f"SELECT * FROM {_SILVER_WITH_INDICATORS}"


def bar_indicators(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return all Silver bars with their 20-bar SMA and 14-bar RSI, without publishing to Gold."""
    return indicators.with_indicators(silver_bars(spark, snapshot))


AVG_GAIN_LOSS_SQL = f"""
SELECT ticker, bar_interval, ts, close_change, greatest(close_change, 0) AS gain,
    abs(least(close_change, 0)) AS loss, avg(gain) OVER frame AS avg_gain, avg(loss) OVER frame AS avg_loss
FROM {sql.with_change("silver_bars")} WINDOW frame AS ({sql.SERIES_WINDOW} ROWS 13 PRECEDING)"""


def avg_gain_loss(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the RSI inputs for each bar: close change, gain, loss and the 14-bar average gain and loss."""
    return indicators.with_gains_and_losses(silver_bars(spark, snapshot)).drop(
        *MEASURES
    )


INDICATOR_PERIODS_SQL = f"""
SELECT ticker, bar_interval, ts, {sql.sma(5)}, {sql.sma(50)}, {sql.sma(200)}, {sql.rsi(7)}, {sql.rsi(28)}
FROM {sql.with_change("silver_bars")}"""


def indicator_periods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the 5-, 50- and 200-bar SMAs and the 7- and 28-bar RSIs for each bar."""
    return indicators.with_indicators(
        silver_bars(spark, snapshot), (5, 50, 200), (7, 28)
    ).drop(*MEASURES)


VOLATILITY_BANDS_SQL = f"""
SELECT ticker, bar_interval, ts, avg(close_price) OVER frame AS sma_20,
    sma_20 + 2 * stddev_pop(close_price) OVER frame AS upper_band,
    sma_20 - 2 * stddev_pop(close_price) OVER frame AS lower_band,
    avg(high_price - low_price) OVER frame AS mean_range
FROM silver_bars WINDOW frame AS ({sql.SERIES_WINDOW} ROWS 19 PRECEDING)"""


def volatility_bands(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute Bollinger Bands (two standard deviations around the SMA) and the mean high-low range."""
    bands_df = indicators.with_bands(silver_bars(spark, snapshot))
    return bands_df.select(*BAR_KEY, "sma_20", "upper_band", "lower_band", "mean_range")


def exponential_averages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the recursive 12- and 26-bar exponential moving averages (EMAs) for each bar."""
    return smoothing.exponential_averages(silver_bars(spark, snapshot))


SESSION_VWAP_SQL = f"""
SELECT ticker, ts, close_price, coalesce(sum(volume) FILTER (volume > 0) OVER today, 0) AS day_volume,
    sum(close_price * volume) FILTER (volume > 0) OVER today / day_volume AS vwap
FROM {sql.MINUTE_BARS} WINDOW today AS (PARTITION BY ticker, ts::DATE ORDER BY ts)"""


def session_vwap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the session's cumulative volume and volume-weighted average price (VWAP) at each minute bar."""
    vwap_df = indicators.with_session_vwap(silver_bars(spark, snapshot))
    return vwap_df.select("ticker", "ts", "close_price", "day_volume", "vwap")


RESAMPLE_BARS_SQL = f"""
WITH candles AS (
    SELECT ticker, longer AS bar_interval, period AS ts, {sql.CANDLE}, count(*) AS bar_count
    FROM (
        SELECT *, '5m' AS longer, time_bucket(INTERVAL 5 MINUTE, ts) AS period FROM {sql.MINUTE_BARS}
        UNION ALL SELECT *, '1w', date_trunc('week', ts) FROM {sql.DAILY_BARS})
    GROUP BY ticker, longer, period)
SELECT {sql.SERVED_COLUMNS}, bar_count FROM {sql.with_indicators("candles")}"""


def resample_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resample minute bars to five-minute bars and daily bars to weekly bars, then add the default indicators."""
    resampled_df = materialize_to_parquet(
        candles.resample(silver_bars(spark, snapshot))
    )
    return indicators.with_indicators(resampled_df).select(*SERVED_COLUMNS, "bar_count")


CHART_OVERVIEW_SQL = f"""
SELECT ticker, bar_interval, (1 + i * least(n, 500) // n)::INT AS candle_no, min(ts) AS first_ts,
    max(ts) AS last_ts, count(*) AS bar_count, {sql.CANDLE}
FROM (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) - 1 AS i, count(*) OVER (PARTITION BY ticker, bar_interval) AS n
    FROM silver_bars)
GROUP BY ALL"""


def chart_overview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Downsample the full history of each series to at most 500 candles."""
    return candles.downsample(silver_bars(spark, snapshot))


MARKET_SCREENER_SQL = f"""
SELECT ticker, bar_interval, ts, close_price, sma_20, rsi_14, {sql.PRICE_CHANGE} AS price_change,
    CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought' WHEN round(rsi_14, 6) < 30 THEN 'oversold'
        ELSE 'neutral' END AS rsi_zone
FROM {_SILVER_WITH_INDICATORS} QUALIFY row_number() OVER ({sql.SERIES_WINDOW} DESC) = 1"""


def market_screener(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest bar of each series with its indicators, price change and RSI zone."""
    return signals.screen(silver_bars(spark, snapshot))


SMA_CROSSOVERS_SQL = f"""
SELECT ticker, bar_interval, ts, if(close_price > sma_20, 'above', 'below') AS new_side, close_price, sma_20
FROM {_SILVER_WITH_INDICATORS} WHERE abs(close_price - sma_20) > 1e-9 * abs(sma_20)
QUALIFY new_side <> lag(new_side) OVER ({sql.SERIES_WINDOW})"""


def sma_crossovers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the bars where the close price crosses its 20-bar SMA."""
    return signals.crossovers(silver_bars(spark, snapshot))


SMA_BACKTEST_SQL = f"""
WITH positions AS (
    SELECT *, {sql.PRICE_CHANGE} AS move,
        lag(close_price - sma_20 > 1e-9 * abs(sma_20), 1, false) OVER ({sql.SERIES_WINDOW}) AS held
    FROM {sql.with_indicators("(FROM silver_bars WHERE close_price > 0)")})
SELECT ticker, bar_interval, count(*) AS bar_count, count(*) FILTER (held) AS held_bars,
    count(*) FILTER (held AND move > 0) AS winning_bars, count(*) FILTER (held AND NOT held_before) AS entries,
    (coalesce(product(1 + move / 100) FILTER (held), 1) - 1) * 100 AS held_move,
    (coalesce(product(1 + move / 100), 1) - 1) * 100 AS total_move
FROM (SELECT *, lag(held) OVER ({sql.SERIES_WINDOW}) AS held_before FROM positions) GROUP BY ALL"""


def sma_backtest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backtest a strategy that is long each series only while its previous close is above the SMA."""
    return signals.backtest_sma_strategy(silver_bars(spark, snapshot))


RSI_ZONE_EPISODES_SQL = f"""
WITH zoned AS (
    SELECT *, CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS rsi_zone,
        row_number() OVER ({sql.SERIES_WINDOW} DESC) AS age,
        age - row_number() OVER (PARTITION BY ticker, bar_interval, rsi_zone ORDER BY ts DESC) AS episode
    FROM gold_metrics)
SELECT ticker, bar_interval, min(ts) AS start_ts, max(ts) AS end_ts, rsi_zone, count(*) AS bar_count,
    if(rsi_zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, min(age) = 1 AS still_open
FROM zoned WHERE rsi_zone IS NOT NULL GROUP BY ticker, bar_interval, rsi_zone, episode"""


def rsi_zone_episodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per run of consecutive overbought or oversold bars in each Gold series."""
    return signals.zone_episodes(gold_bars(spark, snapshot))


RSI_FORWARD_RETURNS_SQL = f"""
SELECT bar_interval, least(floor(round(rsi_14, 6) / 10) * 10, 90)::INT AS rsi_band, count(*) AS bar_count,
    avg(move) AS mean_move, avg((move > 0)::INT) AS up_share
FROM (
    SELECT *, (lead(close_price, 5) OVER ({sql.SERIES_WINDOW}) / nullif(close_price, 0) - 1) * 100 AS move
    FROM {_SILVER_WITH_INDICATORS})
WHERE move IS NOT NULL GROUP BY ALL"""


def rsi_forward_returns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate five-bar forward returns by interval and RSI bucket."""
    return signals.forward_returns_by_rsi(silver_bars(spark, snapshot))


MINUTE_DAILY_CONTEXT_SQL = f"""
SELECT m.ticker, m.ts, d.ts AS daily_ts, d.close_price AS daily_close, sma_20, rsi_14,
    (m.close_price / nullif(d.close_price, 0) - 1) * 100 AS day_change
FROM {sql.MINUTE_BARS} m ASOF LEFT JOIN {sql.with_indicators(sql.DAILY_BARS)} d
    ON m.ticker = d.ticker AND m.ts::DATE::TIMESTAMP > d.ts"""


def minute_daily_context(spark: SparkSession, snapshot: str) -> DataFrame:
    """As-of join minute bars to the last completed daily bar's close and indicators, avoiding look-ahead bias."""
    return signals.with_daily_context(silver_bars(spark, snapshot))
