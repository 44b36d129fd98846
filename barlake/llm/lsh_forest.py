"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, WWW 2005).

In each tree a document has a *label*, whose digits are MinHash values of its shingles. Two documents match on a
digit with probability equal to their Jaccard similarity. Sorted by label, a tree's entries form an implicit trie:
a node is a contiguous range of entries with a common prefix, and shortening the prefix merges adjacent ranges.

Documents that share a passage often differ in only one digit, so hash collisions on that digit must be avoided. Each
digit therefore has an equal number of extra bits in a second value, the *check*. Node keys use both label and check.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barlake.llm.arrays import sizes_to_offsets, generate_odd_multipliers, mix64
from barlake.llm.similarity import SimilarityConfig
from barlake.operators.skew import broadcast_if_small, join_lookup
from barlake.scratch import materialize_to_parquet

LABEL_DIGITS = 6

_DIGIT_BITS = 10

# For a document with more links than this, the target recall applies to finding all links in any subset of this size.
_LINKS_AT_RECALL = 10_000


def compute_lsh_labels(
    shingles: np.ndarray, counts: np.ndarray, trees: int
) -> np.ndarray:
    """Compute the labels and checks, in that order, each indexed by text and tree. Texts with no shingles get zeros."""
    starts = sizes_to_offsets(counts)[:-1][counts > 0]
    values = shingles.astype(np.uint32) | np.uint32(1)
    minhashes = np.zeros((trees * LABEL_DIGITS, len(counts)), np.uint64)
    permuted = np.empty_like(values)
    for minhash_row, multiplier in zip(
        minhashes, generate_odd_multipliers(len(minhashes)).astype(np.uint32)
    ):
        minhash_row[counts > 0] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    wide_digits = (
        (mix64(minhashes) >> 64 - 2 * _DIGIT_BITS)
        .astype(np.int64)
        .T.reshape(-1, trees, LABEL_DIGITS)
    )
    return (
        np.array(np.divmod(wide_digits, 1 << _DIGIT_BITS))
        << np.arange(LABEL_DIGITS) * _DIGIT_BITS
    ).sum(axis=3)


def common_prefix_length(label_xor: np.ndarray) -> np.ndarray:
    """Return the common prefix length of two labels, given their XOR."""
    return LABEL_DIGITS - np.searchsorted(
        1 << np.arange(LABEL_DIGITS) * _DIGIT_BITS, label_xor, "right"
    )


def miss_probability(similarity: float, prefix_length: int, trees: int) -> float:
    """Return the probability that two documents with this similarity share no prefix of this length in any tree."""
    return (1 - similarity**prefix_length) ** trees


def build_forest(signatures_df: DataFrame) -> DataFrame:
    """Materialize sorted tries from ``id``, ``labels`` and ``checks``, with one entry per document and ``tree``.

    ``reach`` is an upper bound on the prefix length an entry shares with any other, so one sort serves every prefix
    length. ``twins`` is the approximate number of other entries with the same label. The id is part of the range
    partitioning key, which spreads a skewed node across enough tasks.
    """
    entries_df = signatures_df.select(
        "id", "checks", posexplode("labels").alias("tree", "label")
    )
    entries_df = entries_df.withColumn("check", get("checks", "tree")).drop("checks")
    sorted_df = entries_df.repartitionByRange(
        "tree", "label", "id"
    ).sortWithinPartitions("tree", "label")
    schema = "id long, tree int, label long, check long, reach byte, twins long"
    return materialize_to_parquet(
        sorted_df.mapInArrow(_with_neighbour_prefixes, schema)
    )


def search_forest(forest_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``id`` of every document that has candidates, with the trie ``nodes`` that contain them.

    Each document's search starts from its full labels and shortens them one digit at a time until the target recall
    is met. Documents with many matches have more links that could be missed, so they need shorter prefixes. A node
    selected for any document applies to all documents under it, and carries their count (``holders``) and their
    minimum id (``first``).
    """
    depths = [LABEL_DIGITS]
    while (
        depths[-1] > 1
        and _max_links_at_recall(depths[-1], similarity) < _LINKS_AT_RECALL
    ):
        depths.append(depths[-1] - 1)
    entries_df = forest_df.filter(col("reach") >= depths[-1])
    doc_nodes_df = entries_df.withColumn(
        "prefix", explode(sequence(lit(depths[-1]), "reach"))
    ).select(
        "id",
        "prefix",
        _trie_node_key(col("prefix")).alias("node"),
        _trie_node_key(lit(depths[-1])).alias("top"),
    )
    matches_df = materialize_to_parquet(
        forest_df.filter(col("twins") > 0)
        .groupBy("id")
        .agg(F.sum("twins").alias("matches"))
    )
    is_target_depth = col("prefix") == _sufficient_prefix(
        zeroifnull("matches"), depths, similarity
    )
    searched_df = materialize_to_parquet(
        doc_nodes_df.join(broadcast_if_small(matches_df), "id", "left")
        .groupBy("node", "top")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("first"),
            bool_or(is_target_depth).alias("searched"),
        )
        .filter(col("searched") & (col("holders") > 1))
        .select("holders", "node", "first", nullif("top", "node").alias("above"))
    )
    # A node is redundant if an ancestor was searched, because it adds no new candidates.
    top_nodes_df = searched_df.filter(col("above").isNull())
    lower_nodes_df = join_lookup(
        searched_df.dropna(),
        top_nodes_df.select(col("node").alias("above")),
        ["above"],
        "left_anti",
        "node",
    )
    candidates_df = join_lookup(
        doc_nodes_df,
        materialize_to_parquet(top_nodes_df.unionByName(lower_nodes_df).drop("above")),
        ["node"],
        "inner",
        spread_by="id",
    )
    return candidates_df.groupBy("id").agg(
        collect_list(struct("holders", "node", "first")).alias("nodes")
    )


def _trie_node_key(prefix_length: Column) -> Column:
    """Return the key of the trie node that contains an entry at the given prefix length."""
    shift_bits = (LABEL_DIGITS - prefix_length) * _DIGIT_BITS
    digits = (
        call_function("shiftright", col(column), shift_bits)
        for column in ("label", "check")
    )
    return xxhash64("tree", prefix_length, *digits)


def _max_links_at_recall(prefix_length: int, similarity: SimilarityConfig) -> float:
    """Return the most links at the threshold a document can have for this prefix to find all at the target recall."""
    miss_prob = miss_probability(similarity.threshold, prefix_length, similarity.trees)
    return (1 - similarity.recall) / miss_prob if miss_prob else math.inf


def _sufficient_prefix(
    matches: Column, depths: list[int], similarity: SimilarityConfig
) -> Column:
    """Return the longest prefix length that meets the target recall, falling back to the shortest.

    A document's link count is estimated as the number of links at the threshold that explains its matches, plus one.
    """
    estimated_links = 1 + matches / (
        similarity.trees * similarity.threshold**LABEL_DIGITS
    )
    sufficient_depths = (
        when(estimated_links <= _max_links_at_recall(depth, similarity), depth)
        for depth in depths
    )
    return coalesce(*sufficient_depths, lit(depths[-1]))


def _with_neighbour_prefixes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        # The first and last entries have neighbours in other batches that may be equal, so assume a full match.
        prefix_lengths = np.concatenate(
            (
                [LABEL_DIGITS],
                common_prefix_length(labels[1:] ^ labels[:-1]),
                [LABEL_DIGITS],
            )
        )
        leaf_ids = np.cumsum(prefix_lengths[:-1] < LABEL_DIGITS)
        batch = batch.append_column(
            "reach",
            pa.array(
                np.maximum(prefix_lengths[1:], prefix_lengths[:-1]).astype(np.int8)
            ),
        )
        yield batch.append_column(
            "twins", pa.array(np.bincount(leaf_ids)[leaf_ids] - 1)
        )
