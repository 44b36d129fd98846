"""Queries that fit models on Silver bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.models import autoregression, clusters, factor, forecasts, regimes
from barlake.queries import shared_sql as sql
from barlake.queries.snapshot import AS_OF, silver_bars

# Forecast models are trained on completed months and scored on the current month.
HOLDOUT_START = datetime(AS_OF.year, AS_OF.month, 1)

SERIES_AUTOREGRESSION_SQL = f"""
WITH changes AS (SELECT *, {sql.PRICE_CHANGE} AS y FROM silver_bars),
pairs AS (SELECT *, if(y IS NULL, NULL, lag(y) OVER ({sql.SERIES_WINDOW})) AS x FROM changes)
SELECT ticker, bar_interval, count(x) AS pair_count,
    if(count(x) >= 20 AND min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(count(x) >= 20 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    intercept + slope * last(y ORDER BY ts) AS next_change
FROM pairs GROUP BY 1, 2"""


def series_autoregression(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit an AR(1) model per series to distinguish momentum from mean reversion and forecast the next return."""
    return autoregression.fit_autoregressions(silver_bars(spark, snapshot))


def next_move_classifier(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict the probability that the next bar closes higher, for each minute bar in the current month."""
    return forecasts.forecast_next_moves(
        silver_bars(spark, snapshot), HOLDOUT_START
    ).scored


def range_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Forecast the high-low range of each daily bar in the current month from the preceding bars."""
    return forecasts.forecast_ranges(silver_bars(spark, snapshot), HOLDOUT_START).scored


def market_factor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit the dominant common factor in daily returns and return each ticker's loading."""
    return factor.fit_market_factor(silver_bars(spark, snapshot))


def ticker_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group tickers into four clusters by volatility, trend and volume."""
    return clusters.cluster_tickers(silver_bars(spark, snapshot))


def volatility_regimes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Label each bar's volatility regime as calm or turbulent, using a model fitted per series."""
    return regimes.label_regimes(silver_bars(spark, snapshot))
