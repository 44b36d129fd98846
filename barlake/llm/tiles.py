"""Exact verification of Jaccard join candidates, without materializing candidate pairs as rows.

Each candidate group (the ``crowd`` column) is partitioned into *blocks* of bounded size. Two blocks that share a trie
node form a *tile*, where one matrix product counts all their common shingles. Documents in small groups are shuffled
to their few tiles. Blocks of large groups are written once and read by their tiles, which are distributed across the
cluster.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from barlake.llm.arrays import sizes_to_segment_ids, concat_ranges
from barlake.llm.classes import LINK_STATS_SCHEMA
from barlake.llm.similarity import SimilarityConfig
from barlake.llm.words import split_words
from barlake.operators.components import find_component_roots
from barlake.operators.skew import broadcast_if_small, join_lookup
from barlake.scratch import materialize_to_parquet
from barlake.settings import get_shuffle_task_count
from barlake.sources.blocks import write_blocks

# Fixed cost per document, in shingles: even a short document takes a row and a column in a tile's matrices.
_DOCUMENT_OVERHEAD = 256

# A group is large if it fills more than this fraction of a block.
_LARGE_GROUP_FRACTION = 1 / 16

_PRODUCT_COLUMNS = 2048


class Block(NamedTuple):
    """Documents, their shingle set sizes, and an inverted index from sorted ``shingles`` to rows (``owners``)."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Return the binary document-by-shingle incidence matrix for the given shingles."""
        starts, ends = (
            np.searchsorted(self.shingles, shingles, side) for side in ("left", "right")
        )
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[
            self.owners[concat_ranges(starts, ends - starts)],
            sizes_to_segment_ids(ends - starts),
        ] = 1
        return matrix


def assign_group_partitions(candidates_df: DataFrame, block_shingles: int) -> DataFrame:
    """Add each document's partition (``part``) and its group's ``large`` flag and partition count (``parts``)."""
    loads_df = candidates_df.groupBy("crowd").agg(
        (F.sum(col("size") + _DOCUMENT_OVERHEAD) / block_shingles).alias("load")
    )
    joined_df = join_lookup(
        candidates_df,
        materialize_to_parquet(loads_df.filter(col("load") > _LARGE_GROUP_FRACTION)),
        ["crowd"],
        "left",
        "id",
    )
    num_parts = coalesce(ceil("load"), lit(1))
    partition_cols = {
        "large": col("load").isNotNull(),
        "parts": num_parts,
        "part": pmod(xxhash64("id"), num_parts),
    }
    return joined_df.withColumns(partition_cols).drop("load")


def verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id``, link count (``links``) and component ``root`` of each linked document in each tile.

    ``candidates_df`` has each candidate's ``id``, ``size``, ``nodes`` and ``crowd``, plus a ``settled`` flag for groups
    that need no within-group comparison. ``texts_df`` has each candidate's ``id``, ``copies`` and ``text``.
    """
    assigned_df = assign_group_partitions(
        candidates_df, similarity.block_shingles
    ).withColumns(
        {"block": xxhash64("crowd", "part"), "stored": col("large") | col("settled")}
    )
    build_block = partial(_build_block, width=similarity.shingle_words)
    to_store_df = texts_df.join(
        broadcast_if_small(assigned_df.filter("stored").select("id", "block")), "id"
    )
    block_store = write_blocks(
        to_store_df, "block", lambda rows: build_block(rows)._asdict()
    )

    def verify_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        blocks = []
        for block_id in sorted({scalar.as_py() for scalar in tile_key}):
            block_rows = rows.filter(pc.equal(rows["block"], block_id))
            blocks.append(
                build_block(block_rows)
                if block_rows.num_rows
                else Block(**block_store.read(block_id))
            )
        return _compute_link_stats(blocks[0], blocks[-1], similarity.threshold)

    tile_plan_df = materialize_to_parquet(_plan_tiles(assigned_df))
    shuffled_df = texts_df.join(broadcast_if_small(tile_plan_df.dropna()), "id")
    tile_inputs_df = shuffled_df.unionByName(
        tile_plan_df.filter(col("id").isNull()), allowMissingColumns=True
    )
    tiles = tile_inputs_df.repartition(
        get_shuffle_task_count(candidates_df.sparkSession), "near", "far"
    ).groupBy("near", "far")
    return tiles.applyInArrow(verify_tile, LINK_STATS_SCHEMA)


def compute_jaccard_matrix(left: Block, right: Block) -> np.ndarray:
    """Compute pairwise Jaccard similarity between two blocks; a self-comparison is filled only above the diagonal."""
    if left is right:
        shared_shingles = np.unique(
            left.shingles[1:][left.shingles[1:] == left.shingles[:-1]]
        )
    else:
        shared_shingles = np.intersect1d(left.shingles, right.shingles)
    intersection_sizes = np.zeros((len(left.ids), len(right.ids)))
    for start in range(0, len(shared_shingles), _PRODUCT_COLUMNS):
        columns = shared_shingles[start : start + _PRODUCT_COLUMNS]
        intersection_sizes += left.holds(columns) @ right.holds(columns).T
    intersection_sizes = (
        np.triu(intersection_sizes, 1) if left is right else intersection_sizes
    )
    return intersection_sizes / (left.sizes[:, None] + right.sizes - intersection_sizes)


def _plan_tiles(assigned_df: DataFrame) -> DataFrame:
    """Return tiles keyed by block pair (``near``, ``far``), with the ``id`` and ``block`` of each document to shuffle.

    A tile of two stored blocks has a single row with a null ``id``.
    """
    shuffled_id = when(~col("stored"), col("id")).alias("id")
    left_df = assigned_df.select(
        shuffled_id,
        "crowd",
        "settled",
        "block",
        "stored",
        explode("nodes.node").alias("node"),
    )
    left_df = materialize_to_parquet(left_df.distinct())
    right_df = left_df.select("node", "crowd", "block", "stored").distinct()
    right_df = materialize_to_parquet(
        right_df.toDF("node", "other_crowd", "other", "other_stored")
    )
    # Join groups before blocks, so that block pairs within a ``settled`` group are never generated.
    right_groups_df = materialize_to_parquet(
        right_df.select("node", "other_crowd").distinct()
    )
    group_pairs_df = join_lookup(
        left_df, right_groups_df, ["node"], "inner", spread_by="block"
    )
    unresolved_df = group_pairs_df.filter(
        ~col("settled") | (col("crowd") != col("other_crowd"))
    )
    block_pairs_df = join_lookup(
        unresolved_df, right_df, ["node", "other_crowd"], "inner", spread_by="block"
    )
    tile_key = least("block", "other").alias("near"), greatest("block", "other").alias(
        "far"
    )
    required_df = block_pairs_df.filter(~col("stored") | col("other_stored"))
    return required_df.select(
        *tile_key, "id", when(~col("stored"), col("block")).alias("block")
    ).distinct()


def _build_block(rows: pa.Table, width: int) -> Block:
    shingles, sizes = split_words(rows["text"].combine_chunks()).shingle_sets(width)
    order = np.argsort(shingles)
    doc_indices = sizes_to_segment_ids(sizes).astype(np.int32)[order]
    return Block(
        rows["id"].to_numpy(),
        rows["copies"].to_numpy(),
        sizes,
        shingles[order],
        doc_indices,
    )


def _compute_link_stats(left: Block, right: Block, threshold: float) -> pa.Table:
    rows, columns = np.nonzero(compute_jaccard_matrix(left, right) >= threshold)
    ids, inverse = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    src = inverse[rows]
    dst = inverse[len(left.ids) + columns]
    link_counts = np.bincount(src, right.copies[columns], len(ids)) + np.bincount(
        dst, left.copies[rows], len(ids)
    )
    stats = {
        "id": ids,
        "links": link_counts.astype(np.int64),
        "root": ids[find_component_roots(len(ids), src, dst)],
    }
    return pa.table(stats).filter(link_counts > 0)
