"""Row numbers and running totals that avoid shuffling a whole table or group into a single partition.

Rows are range-partitioned, with the partition ID in ``slice``. Each partition is computed independently and then
offset by the totals of the preceding partitions. Range bounds come from sampling, so the partitioned data is
materialized to ensure that the totals and the rows use the same boundaries.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from barlake.operators.series import cumulative_frame
from barlake.operators.skew import find_skewed_keys
from barlake.scratch import materialize

Order = list[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``: a 1-based row number over the whole DataFrame, ordered by ``order_by``."""
    partitioned = _range_partition(df, order_by)
    extents = _partition_extents(partitioned, []).collect()
    counts = _collect_partition_values({row.slice: row.size for row in extents})
    starts = _collect_partition_values({row.slice: row.start for row in extents})
    offsets = [
        first_row_number - start
        for first_row_number, start in zip(accumulate(counts, initial=1), starts)
    ]
    return partitioned.select(
        *df.columns,
        (col("position") + _lookup_partition_value(offsets)).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame, group_cols: list[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``: a 1-based row number within each group, ordered by ``order_by``. Handles skewed groups."""
    if find_skewed_keys(df, group_cols) is None:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(output_col, F.row_number().over(window).cast("long"))
    partitioned = _range_partition(df, [*group_cols, *order_by]).withColumn(
        "group", struct(*group_cols)
    )
    cumulative_size = F.sum("size").over(
        cumulative_frame(Window.partitionBy("group").orderBy("slice"))
    )
    offsets = _partition_extents(partitioned, ["group"]).select(
        "group",
        "slice",
        (cumulative_size - col("size") - col("start") + 1).alias("shift"),
    )
    row_number = col("position") + col("shift")
    return partitioned.join(offsets, ["group", "slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of the integer ``amount``, up to and including the current row."""
    partitioned = _range_partition(df, order_by)
    totals = _collect_partition_values(
        dict(partitioned.groupBy("slice").agg(F.sum(amount)).collect())
    )
    local_sum = F.sum(amount).over(
        cumulative_frame(Window.partitionBy("slice").orderBy("position"))
    )
    return partitioned.select(
        *df.columns,
        (
            local_sum + _lookup_partition_value(list(accumulate(totals, initial=0)))
        ).alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _partition_extents(partitioned: DataFrame, group_cols: list[str]) -> DataFrame:
    return partitioned.groupBy(*group_cols, "slice").agg(
        count("*").alias("size"), F.min("position").alias("start")
    )


def _collect_partition_values(values: dict[int, int | None]) -> list[int]:
    """List the values by partition ID, using 0 for empty partitions. Bounded by the shuffle partition count."""
    return [
        values.get(partition_id) or 0
        for partition_id in range(max(values, default=0) + 1)
    ]


def _lookup_partition_value(values: list[int]) -> Column:
    return get(lit(values).cast("array<bigint>"), col("slice"))
