"""Shared helpers for similarity joins: exact deduplication and clustering of linked rows into connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct

from barlake.operators.components import connected_components, find_component_roots
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize_to_parquet

# The two halves of the 128-bit content hash that identifies exact duplicates.
DIGEST_COLUMNS = ["high", "low"]

# Per-representative link statistics from comparing two blocks; see :func:`classes_of`.
LINK_STATS_SCHEMA = "id long, links long, root long"


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the largest digest for each ``id``. Rows with a null id are dropped."""
    other_columns = [
        column for column in df.columns if column not in ("id", *DIGEST_COLUMNS)
    ]
    deduplicated = df.groupBy("id").agg(
        F.max(struct(*DIGEST_COLUMNS, *other_columns)).alias("row")
    )
    return deduplicated.filter(col("id").isNotNull()).select("id", "row.*")


def select_representatives(members: DataFrame) -> DataFrame:
    """Return the row with the smallest ``id`` for each digest, with the digest's total row count as ``copies``."""
    other_columns = [
        column for column in members.columns if column not in ("id", *DIGEST_COLUMNS)
    ]
    first_row = F.min(struct("id", *other_columns)).alias("row")
    return (
        members.groupBy(*DIGEST_COLUMNS)
        .agg(first_row, count("*").alias("copies"))
        .select(*DIGEST_COLUMNS, "row.*", "copies")
    )


def classes_of(
    members: DataFrame, representatives: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id`` (the smallest id in its connected component).

    ``link_stats`` may have any number of rows per representative. Each holds its ``id``, a partial count of ``links``
    to members with other digests (summed here), and a ``root`` it is connected to.
    """
    roots = connected_components(
        link_stats.filter(col("id") != col("root")).select("id", "root")
    )
    combined = link_stats.select("id", "links", "root").unionByName(
        roots.withColumnRenamed("node", "id"), True
    )
    totals = combined.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    per_digest = representatives.join(totals, "id", "left").select(
        *DIGEST_COLUMNS,
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        least("id", "root").alias("class_id"),
    )
    linked = materialize_to_parquet(per_digest.filter(col("n_links") > 0))
    return join_lookup(
        members.select("id", *DIGEST_COLUMNS),
        linked,
        DIGEST_COLUMNS,
        "left",
        spread_by="id",
    ).select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )


def merge_link_stats(
    batches: Iterable[pa.RecordBatch], max_buffered_rows: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's link stats by id in a roughly bounded buffer, preserving link totals and components."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows > max_buffered_rows:
            buffer = [_merged(buffer)]
            if len(buffer[0]) > max_buffered_rows // 2:
                yield buffer.pop()
            buffered_rows = sum(map(len, buffer))
    if buffer:
        yield _merged(buffer)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, links, roots = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    unique_ids, inverse = np.unique(np.concatenate([ids, roots]), return_inverse=True)
    id_indices, root_indices = np.split(inverse, 2)
    totals = np.zeros(len(unique_ids), np.int64)
    np.add.at(totals, id_indices, links)
    component_ids = unique_ids[
        find_component_roots(len(unique_ids), id_indices, root_indices)
    ]
    return pa.record_batch({"id": unique_ids, "links": totals, "root": component_ids})
