"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The top level of the tree is distributed across the cluster: vectors are assigned to the *cell* of their nearest pivot,
and large cells are split into *blocks* of bounded size. Each block has its own cover tree, which is written once.
Cell pairs whose balls are too far apart are pruned; for the rest, tasks run a dual-tree traversal per block pair.

A large group of near-duplicates spans many blocks, and each of its vectors has links in all of them. Blocks with nearby
pivots are therefore paired in both orders and emit link stats for the left block only, which each task aggregates
into one row per vector.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    exists,
    forall,
    lit,
    pmod,
    when,
    xxhash64,
)

from barlake.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from barlake.llm.batches import run_kernel
from barlake.llm.classes import (
    DIGEST_COLUMNS,
    LINK_STATS_SCHEMA,
    classes_of,
    merge_link_stats,
    deduplicate_by_id,
    select_representatives,
)
from barlake.llm.cover_tree import (
    CHORD_ERROR,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_nodes,
)
from barlake.operators.components import find_component_roots
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize_to_parquet
from barlake.settings import get_shuffle_task_count
from barlake.sources.blocks import BlockFolder, write_blocks

BLOCK_VECTORS = 4096

# Caps the elements in the pivot matrix, which is sent to every task. Pivots only affect which vectors share a block.
_PIVOT_NUMBERS = 2**21

# Pivots count as nearby within this multiple of the maximum link distance. Affects performance only, not recall.
_CLOSE_LINKS = 1.5

# Pivots quantized to this grid have exact dot products, so all tasks agree on which are nearby.
_PIVOT_GRID = 2**20

# Each left block's pairs are salted just enough for hash partitioning to give every task about this many keys.
_STRIPS_PER_TASK = 32


class _Block(NamedTuple):
    """The vectors in a block that have the same dimension, in cover tree order."""

    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def find_near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``; no link is missed.
    ``n_links`` counts a vector's direct neighbors, including exact duplicates. ``component_id`` is the smallest id in
    its connected component, and ``kept`` flags the vector with that id.

    Vectors that are null, empty or zero, or have a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Rows with the same id are deduplicated to one vector, chosen by content hash.
    Rows with a null id are dropped, as are all other columns.
    """
    members, distinct = _deduplicate_vectors(vectors)
    folder, block_pairs = _blocks(distinct, threshold, block_vectors)

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_link_stats(
            _compute_link_stats(*pair, threshold)
            for pair in _read_block_pairs(folder, batches)
        )

    link_stats = block_pairs.mapInArrow(compute_partition_stats, LINK_STATS_SCHEMA)
    link_totals = materialize_to_parquet(
        link_stats.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )
    components = classes_of(members, distinct, link_totals).toDF(
        "vec_id", "n_links", "component_id"
    )
    return components.withColumn("kept", col("vec_id") == col("component_id"))


def find_similar_pairs(
    vectors: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> tuple[DataFrame, DataFrame]:
    """Return the links counted by :func:`find_near_duplicates` as an edge list and a membership table.

    The edge list has a ``left_id < right_id`` row for every link between distinct vectors, each represented by its
    smallest id. The membership table maps the ``vec_id`` of every valid vector to that id (``first_id``). Note that
    the number of links is quadratic in the size of a near-duplicate group.
    """
    members, distinct = _deduplicate_vectors(vectors)
    representative_ids = distinct.select(*DIGEST_COLUMNS, col("id").alias("first_id"))
    membership = join_lookup(
        members.select("id", *DIGEST_COLUMNS),
        representative_ids,
        DIGEST_COLUMNS,
        "inner",
        spread_by="id",
    )
    folder, block_pairs = _blocks(distinct, threshold, block_vectors)

    def generate_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, _ in _read_block_pairs(folder, batches):
            yield from _pairs(left, right, threshold)

    links = block_pairs.filter(col("left") <= col("right")).mapInArrow(
        generate_links, "left_id long, right_id long"
    )
    return links, membership.select(col("id").alias("vec_id"), "first_id")


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_vector = when(
        is_finite & exists("vector", lambda value: value != 0), col("vector")
    )
    digests = {column: xxhash64(lit(column), "vector") for column in DIGEST_COLUMNS}
    members = materialize_to_parquet(
        deduplicate_by_id(df.withColumn("vector", valid_vector).withColumns(digests))
    )
    return members, materialize_to_parquet(
        select_representatives(members.filter(col("vector").isNotNull()))
    )


def _blocks(
    distinct: DataFrame, threshold: float, block_vectors: int
) -> tuple[BlockFolder, DataFrame]:
    """Write each block's cover trees and return their folder and the candidate block pairs, partitioned across tasks.

    Pairs have ``left <= right``, except ``mirrored`` pairs, which appear in both orders. Self-pairs count as mirrored.
    """
    spark = distinct.sparkSession
    pivots = _sample_pivots(distinct, block_vectors)
    nearest = run_kernel(
        partial(_find_nearest_pivots, pivots=pivots),
        "cell int, distance double",
        col("vector"),
    )
    assigned = distinct.select("id", "copies", "vector", nearest.alias("nearest"))
    assigned = materialize_to_parquet(
        assigned.select("id", "copies", "vector", "nearest.*")
    )
    block_counts = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        block_counts[cell], radii[cell] = math.ceil(size / block_vectors), radius
    layout = pa.table(
        {
            "cell": np.arange(len(pivots)),
            "first": sizes_to_offsets(block_counts)[:-1],
            "parts": block_counts,
        }
    )
    with_layout = assigned.join(broadcast(spark.createDataFrame(layout)), "cell")
    block_id = col("first") + pmod(xxhash64("id"), col("parts"))
    folder = write_blocks(
        with_layout.select("id", "copies", "vector", block_id.alias("block")),
        "block",
        _build_trees,
    )

    def generate_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = sizes_to_segment_ids(block_counts)
        quantized = np.rint(pivots * _PIVOT_GRID) / _PIVOT_GRID
        for left in (block for batch in batches for block in batch["id"].to_pylist()):
            min_distances = (
                chord_distance(pivots @ pivots[cells[left]])
                - radii[cells[left]]
                - radii
            )
            is_candidate = (
                min_distances[cells] <= chord_distance(threshold) + 3 * CHORD_ERROR
            )
            mirrored = chord_distance(quantized @ quantized[cells[left]])[
                cells
            ] <= _CLOSE_LINKS * chord_distance(threshold)
            mirrored[left] = True
            right_blocks = np.flatnonzero(
                is_candidate & (mirrored | (np.arange(len(cells)) > left))
            )
            yield pa.record_batch(
                {
                    "left": np.full(len(right_blocks), left),
                    "right": right_blocks,
                    "mirrored": mirrored[right_blocks],
                }
            )

    num_blocks = int(block_counts.sum())
    num_tasks = max(
        1, min(get_shuffle_task_count(spark), num_blocks * (num_blocks + 1) // 2)
    )
    left_blocks = spark.range(
        num_blocks, numPartitions=max(1, min(num_tasks, num_blocks))
    )
    block_pairs = left_blocks.mapInArrow(
        generate_block_pairs, "left long, right long, mirrored boolean"
    )
    salt = col("right") % math.ceil(_STRIPS_PER_TASK * num_tasks / max(num_blocks, 1))
    return folder, block_pairs.repartition(
        num_tasks, "left", salt
    ).sortWithinPartitions("left")


def _sample_pivots(distinct: DataFrame, block_vectors: int) -> np.ndarray:
    """Sample unit-length pivots at random, so dense regions get more: one per block, and enough to keep all tasks busy."""
    count, max_dim = distinct.agg(F.count("*"), F.max(array_size("vector"))).first()
    if not count:
        return np.ones((1, 1))
    target_count = max(
        math.ceil(count / block_vectors),
        math.isqrt(2 * get_shuffle_task_count(distinct.sparkSession)),
    )
    sampled = distinct.orderBy(*DIGEST_COLUMNS).limit(
        min(target_count, math.ceil(_PIVOT_NUMBERS / max_dim))
    )
    return _normalize_vectors(
        sampled.select("vector").toArrow()["vector"].combine_chunks()
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalized vectors as rows of a float64 matrix. Shorter vectors are zero-padded."""
    dims = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), dims.max()))
    points[np.arange(dims.max()) < dims[:, None]] = (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _find_nearest_pivots(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    points = _normalize_vectors(vectors)
    common_dim = min(points.shape[1], pivots.shape[1])
    cells, max_cosines = [], []
    for chunk in np.array_split(
        points[:, :common_dim], math.ceil(len(points) * len(pivots) / _PIVOT_NUMBERS)
    ):
        cosines = chunk @ pivots[:, :common_dim].T
        cells.append(cosines.argmax(axis=1).astype(np.int32))
        max_cosines.append(cosines.max(axis=1))
    return pa.StructArray.from_arrays(
        [np.concatenate(cells), chord_distance(np.concatenate(max_cosines))],
        ["cell", "distance"],
    )


def _build_trees(block: pa.Table) -> dict[str, np.ndarray]:
    block, arrays = block.sort_by("id"), {}
    dims = block["vector"].combine_chunks().value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = block.filter(dims == dim)
        tree, order = build_tree(_normalize_vectors(rows["vector"].combine_chunks()))
        fields = {
            "ids": rows["id"].to_numpy()[order],
            "copies": rows["copies"].to_numpy()[order],
            **tree._asdict(),
        }
        arrays |= {f"{dim}-{name}": values for name, values in fields.items()}
    return arrays


def _read_block(folder: BlockFolder, block: int) -> dict[str, _Block]:
    fields_by_dim = defaultdict(dict)
    for key, values in folder.read(block).items():
        dim, name = key.split("-")
        fields_by_dim[dim][name] = values
    return {
        dim: _Block(fields.pop("ids"), fields.pop("copies"), CoverTree(**fields))
        for dim, fields in fields_by_dim.items()
    }


def _read_block_pairs(
    folder: BlockFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[_Block, _Block, bool]]:
    """Yield ``(left, right, mirrored)`` for each block pair, once per vector dimension present in both blocks."""
    load_block = lru_cache(maxsize=2)(partial(_read_block, folder))
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        left = load_block(pair["left"])
        right = load_block(pair["right"])
        for dim in left.keys() & right.keys():
            yield left[dim], right[dim], pair["mirrored"]


def _compute_link_stats(
    left: _Block, right: _Block, mirrored: bool, threshold: float
) -> pa.RecordBatch:
    """Compute link counts and components for two blocks from node pairs. Mirrored pairs emit the left block only."""
    sides = (left, right)
    weights = [_sum_per_node(side.tree, side.copies) for side in sides]
    link_counts = [np.zeros_like(weight) for weight in weights]
    ids, id_indices = np.unique(
        np.concatenate([left.ids, right.ids]), return_inverse=True
    )
    id_indices = np.split(id_indices, [len(left.ids)])
    roots = np.arange(len(ids))
    for left_nodes, right_nodes, mask in find_linked_nodes(
        left.tree, right.tree, threshold
    ):
        link_counts[0][left_nodes] += np.einsum("ij,j", mask, weights[1][right_nodes])
        link_counts[1][right_nodes] += np.einsum("ij,i", mask, weights[0][left_nodes])
        src = id_indices[0][left.tree.first_point[left_nodes]]
        dst = id_indices[1][right.tree.first_point[right_nodes]]
        roots = _merge_components(roots, src, dst, mask)
    totals = np.zeros((2, len(ids)), np.int64)
    for side, node_links, side_indices, total in zip(
        sides, link_counts, id_indices, totals
    ):
        nodes = np.flatnonzero(node_links)
        starts = side.tree.first_point[nodes]
        counts = side.tree.point_count[nodes]
        points = side_indices[concat_ranges(starts, counts)]
        np.add.at(total, points, np.repeat(node_links[nodes], counts))
        roots = find_component_roots(
            len(ids), roots[points], roots[side_indices[np.repeat(starts, counts)]]
        )[roots]
    links_per_id = totals[0] if mirrored else totals.sum(axis=0)
    if left is right:
        links_per_id[id_indices[0]] -= left.copies
    return pa.record_batch(
        {"id": ids, "links": links_per_id, "root": ids[roots]}
    ).filter(links_per_id > 0)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Union ``src[i]`` and ``dst[j]`` where ``mask`` is set. If it is dense, each row's first link does most merges."""
    rows = np.flatnonzero(mask.any(axis=1))
    roots = find_component_roots(
        len(roots), roots[src[rows]], roots[dst[mask.argmax(axis=1)[rows]]]
    )[roots]
    rows, columns = np.divmod(
        np.flatnonzero(mask & (roots[src, None] != roots[dst])), len(dst)
    )
    return find_component_roots(len(roots), roots[src][rows], roots[dst][columns])[
        roots
    ]


def _sum_per_node(tree: CoverTree, values: np.ndarray) -> np.ndarray:
    prefix_sums = sizes_to_offsets(values)
    return (
        prefix_sums[tree.first_point + tree.point_count] - prefix_sums[tree.first_point]
    )


def _pairs(left: _Block, right: _Block, threshold: float) -> Iterator[pa.RecordBatch]:
    for left_nodes, right_nodes, mask in find_linked_nodes(
        left.tree, right.tree, threshold
    ):
        for node, linked in zip(
            left_nodes[mask.any(axis=1), None], mask[mask.any(axis=1)]
        ):
            left_ids = left.ids[
                concat_ranges(left.tree.first_point[node], left.tree.point_count[node])
            ]
            right_ids = right.ids[
                concat_ranges(
                    right.tree.first_point[right_nodes[linked]],
                    right.tree.point_count[right_nodes[linked]],
                )
            ]
            src = np.repeat(left_ids, len(right_ids))
            dst = np.tile(right_ids, len(left_ids))
            pairs = pa.record_batch(
                {"left_id": np.minimum(src, dst), "right_id": np.maximum(src, dst)}
            )
            yield pairs.filter(src < dst) if left is right else pairs
