"""Skew detection and size estimation for joins and windows, where one key may hold a third of all rows."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from barlake.schemas import INT, schema
from barlake.settings import (
    BROADCAST_BYTES,
    INLINE_TARGETS,
    MIN_PIECE_ROWS,
    core_count,
    get_setting,
    get_shuffle_task_count,
)

_FIELD_BYTES = 8

# Split a skewed key into enough segments for hash partitioning to distribute them evenly.
_SEGMENTS_PER_TASK = 16


class SkewThresholds(NamedTuple):
    """A key is skewed if it has more than ``heavy_rows`` rows, and is then split into segments of ``piece_rows``.

    ``heavy_rows`` is at least half the average row count per task, so the number of skewed keys is at most
    twice the number of tasks, regardless of table size.
    """

    heavy_rows: int
    piece_rows: int


class SkewedKeys(NamedTuple):
    """A table's skew thresholds and all its skewed keys, each with its row count as ``size``."""

    shares: SkewThresholds
    keys: list[Row]


def count_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key, with its row count as ``size``."""
    return df.groupBy(*keys).agg(count("*").alias("size"))


def find_large_keys(df: DataFrame, keys: list[str], row_threshold: int) -> list[Row]:
    """Return the keys with more than ``row_threshold`` rows and their ``size``, largest first.

    A result longer than the ``INLINE_TARGETS`` setting may be truncated, and only shows that the limit was exceeded.
    """
    key_counts = count_by_key(df, keys).filter(col("size") > row_threshold)
    return key_counts.orderBy(desc("size")).take(
        get_setting(df.sparkSession, INLINE_TARGETS) + 1
    )


def find_skewed_keys(
    df: DataFrame, keys: list[str], counts: DataFrame | None = None
) -> SkewedKeys | None:
    """Return the keys that are too large for one task, or ``None`` if there are none.

    Scans the key columns once, unless precomputed ``counts`` from :func:`count_by_key` are provided.
    """
    spark = df.sparkSession
    observation = Observation()
    min_rows = get_setting(spark, MIN_PIECE_ROWS)
    num_tasks = get_shuffle_task_count(spark)
    counts = (count_by_key(df, keys) if counts is None else counts).observe(
        observation, F.sum("size").alias("rows")
    )
    candidates = (
        counts.filter(col("size") > min_rows).orderBy(desc("size")).take(2 * num_tasks)
    )
    if not candidates:
        return None
    rows_per_task = observation.get["rows"] // num_tasks
    thresholds = SkewThresholds(
        max(min_rows, rows_per_task // 2),
        max(min_rows, rows_per_task // _SEGMENTS_PER_TASK),
    )
    skewed_keys = [key for key in candidates if key["size"] > thresholds.heavy_rows]
    return SkewedKeys(thresholds, skewed_keys) if skewed_keys else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size, including nested data, is within the broadcast threshold."""
    renamed = df.toDF(*(f"field{index}" for index in range(len(df.columns))))
    total_bytes = renamed.agg(
        F.sum(_estimate_size_bytes(struct("*"), renamed.schema))
    ).first()[0]
    return (total_bytes or 0) <= get_setting(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Use for joins whose key is not skewed."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup`` without creating a hot partition.

    A small ``lookup`` is broadcast. Otherwise each skewed key's rows are salted by the column ``spread_by``
    and only the lookup rows of those keys are replicated. ``how`` is ``inner`` or one of the ``left`` joins.
    ``lookup`` is evaluated twice, so materialize it first if it is expensive. A caller that joins it repeatedly can
    call :func:`fits_broadcast` once and pass the result as ``can_broadcast``.
    """
    if can_broadcast is None:
        can_broadcast = fits_broadcast(lookup)
    if can_broadcast:
        return df.join(broadcast(lookup), keys, how)
    skewed = find_skewed_keys(df, keys)
    if skewed is None:
        return df.join(lookup, keys, how)
    salts_per_key = [
        (key[:-1], math.ceil(key["size"] / skewed.shares.piece_rows))
        for key in skewed.keys
    ]
    key_schema = StructType([StructField(key, df.schema[key].dataType) for key in keys])
    salt_counts = df.sparkSession.createDataFrame(
        salts_per_key, schema(heavy_key=key_schema, salts=INT)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        # Struct comparison is null-safe, so null keys are salted like any other key.
        joined = side.join(
            broadcast(salt_counts), struct(*keys) == col("heavy_key"), "left"
        )
        return joined.drop("heavy_key").fillna({"salts": 1})

    salted = with_salt_count(df).withColumn(
        "salt", pmod(xxhash64(spread_by), col("salts")).cast("int")
    )
    replicated = with_salt_count(lookup).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive parsing. Spark splits large files."""
    num_cores = core_count(df.sparkSession)
    is_small_scan = (
        0 < len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores) if is_small_scan else df


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes within a row: its fixed-width slot plus any variable-length data."""
    slot_bytes = lit(_FIELD_BYTES).cast("long")
    match dtype:
        case StringType() | BinaryType():
            return slot_bytes + coalesce(octet_length(value), lit(0))
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                slot_bytes,
            )
        case ArrayType():
            size = aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
            )
            return coalesce(size, slot_bytes)
        case MapType():
            return _estimate_size_bytes(
                map_entries(value),
                ArrayType(schema(key=dtype.keyType, value=dtype.valueType)),
            )
    return slot_bytes
