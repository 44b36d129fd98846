"""Estimate the market factor as the leading singular vector of the daily returns matrix.

The matrix stays distributed, with one sparse row per ticker. Spark's truncated SVD iterates on vectors indexed by
trading day, which stay small regardless of the number of tickers, and none of its passes shuffles the returns.
"""

import math

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from barlake.operators.indicators import daily_returns
from barlake.operators.market import has_multiple_values
from barlake.operators.ordering import with_global_row_number
from barlake.operators.skew import join_lookup
from barlake.schemas import schema
from barlake.scratch import (
    materialize,
    new_folder_path,
    parquet_writer,
    materialize_to_parquet,
)
from barlake.sources.folders import escape_glob

# Without a dominant factor, the solver only converges when asked for this many singular vectors at once.
_NUM_SINGULAR_VECTORS = 16


def fit_market_factor(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return each ticker's factor ``loading`` and the factor's explained variance ratio, ``explained_share``.

    Tickers with constant returns or fewer than ``min_returns`` are excluded. Raises if the SVD does not converge.
    """
    returns = materialize_to_parquet(daily_returns(bars))
    ticker_stats = materialize(
        returns.groupBy("ticker")
        .agg(
            avg("daily_return").alias("mean"),
            sqrt(var_pop("daily_return") * count("*")).alias("length"),
            ((count("*") >= min_returns) & has_multiple_values("daily_return")).alias(
                "kept"
            ),
        )
        .filter("kept")
    )
    days = with_global_row_number(
        returns.select("ts").distinct(), ["ts"], "day"
    ).withColumn("day", (col("day") - 1).cast("int"))
    returns_with_stats = join_lookup(
        returns, ticker_stats, ["ticker"], "inner", spread_by="ts"
    )
    normalized_return = ((col("daily_return") - col("mean")) / col("length")).alias(
        "entry"
    )
    matrix = join_lookup(
        returns_with_stats, days, ["ts"], "inner", spread_by="ticker"
    ).select("ticker", "day", normalized_return)

    factor = (
        np.zeros(0)
        if ticker_stats.isEmpty()
        else _compute_leading_singular_vector(matrix, days.count())
    )
    factor_by_day = bars.sparkSession.createDataFrame(
        pa.table({"day": np.arange(len(factor)), "movement": factor})
    )
    weight = col("weight")
    weights = materialize(
        join_lookup(matrix, factor_by_day, ["day"], "inner", spread_by="ticker")
        .groupBy("ticker")
        .agg(
            F.sum(col("entry") * col("movement")).alias("weight"),
            count("*").alias("return_count"),
        )
    )
    num_tickers, weight_sum, sum_of_squares = weights.agg(
        count("*"), F.sum(weight), F.sum(weight * weight)
    ).first()
    return weights.select(
        "ticker",
        "return_count",
        (weight / math.copysign(math.sqrt(sum_of_squares or 1), weight_sum or 1)).alias(
            "loading"
        ),
        lit(sum_of_squares / num_tickers if num_tickers else 0.0).alias(
            "explained_share"
        ),
    )


def _compute_leading_singular_vector(matrix: DataFrame, num_days: int) -> np.ndarray:
    """Return the leading right singular vector, with one element per trading day."""
    vectors = _to_sparse_vectors(matrix, num_days).cache()
    try:
        try:
            svd = RowMatrix(vectors, numCols=num_days).computeSVD(1)
        except Py4JJavaError as error:
            if "ARPACK" not in str(error):
                raise
            svd = RowMatrix(vectors, numCols=num_days).computeSVD(
                min(_NUM_SINGULAR_VECTORS, num_days)
            )
        return svd.V.toArray()[:, 0]
    finally:
        vectors.unpersist()


def _to_sparse_vectors(matrix: DataFrame, num_days: int) -> DataFrame:
    """Build one sparse vector per ticker by writing structs in the ``VectorUDT`` layout and reading them back as vectors."""
    spark = matrix.sparkSession
    entries = sort_array(collect_list(struct("day", "entry")))
    fields = {
        "type": lit(0).cast("byte"),
        "size": lit(num_days),
        "indices": entries["day"],
        "values": entries["entry"],
    }
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    path = new_folder_path(spark, "vectors")
    parquet_writer(matrix.groupBy("ticker").agg(vector.alias("vector"))).save(path)
    return spark.read.schema(schema(vector=VectorUDT())).parquet(escape_glob(path))
