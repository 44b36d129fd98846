"""Prune oversized trie nodes caused by widely shared passages, without losing any near-duplicate links.

The shingles of documents in these nodes are sorted by ascending document frequency. Two documents at or above the
threshold must share a shingle in the first ``1 - threshold`` of each (the prefix filter of Chaudhuri, Ganti and
Kaushik, ICDE 2006). If a document's prefix contains only rare shingles, they replace its oversized nodes as blocking
keys. Usually no other document has them, so no comparisons remain. Documents left in an oversized node consist almost
entirely of common shingles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from barlake.llm.arrays import iter_bounded_slices, sizes_to_offsets, concat_ranges
from barlake.llm.batches import SLICE_BYTES, SLICE_ROWS, to_list_array
from barlake.llm.similarity import SimilarityConfig
from barlake.llm.words import split_words
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize_to_parquet


def prune_candidates(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return materialized candidates' ``id``, ``size`` and ``nodes``, replacing oversized nodes with rare shingles.

    Each element of ``nodes`` has a document count (``holders``), a key (``node``) and a minimum id (``first``).
    """
    max_node_size = similarity.crowded_above
    doc_nodes_df = candidates_df.select("id", "size", "nodes")
    skewed_df = candidates_df.filter(array_max("nodes.holders") > max_node_size)
    if skewed_df.isEmpty():
        return doc_nodes_df
    # Counting duplicate shingles in the size only lengthens the prefix. Shingles unique to the document fill it first.
    remaining_prefix = (
        col("size") - floor(similarity.threshold * col("size")) + 1 - zeroifnull("own")
    ).cast("int")
    rare_shingles = coalesce("rare", array())
    retained_nodes = F.filter(
        "nodes",
        lambda node: (node["holders"] <= max_node_size)
        | (array_size(rare_shingles) < remaining_prefix),
    )
    nodes = concat(
        retained_nodes, F.slice(rare_shingles, 1, greatest(remaining_prefix, lit(0)))
    )
    pruned_df = doc_nodes_df.join(
        _find_rare_shingles(skewed_df, similarity), "id", "left"
    ).select("id", "size", nodes.alias("nodes"))
    return materialize_to_parquet(pruned_df.filter(array_size("nodes") > 0))


def _find_rare_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each ``id``, count the shingles unique to it (``own``) and list its shared ``rare`` ones, rarest first."""
    count_shingles = partial(_count_shingle_frequencies, similarity=similarity)
    counts_df = materialize_to_parquet(
        docs.select("id", "text").mapInArrow(
            count_shingles, "node long, count long, ids array<long>"
        )
    )
    totals_df = counts_df.groupBy("node").agg(
        F.sum("count").alias("holders"), F.min(array_min("ids")).alias("first")
    )
    low_freq_df = materialize_to_parquet(
        totals_df.filter(col("holders") <= similarity.crowded_above)
    )
    shared_df = join_lookup(
        counts_df,
        low_freq_df.filter(col("holders") > 1),
        ["node"],
        "inner",
        spread_by="ids",
    )
    rare_df = shared_df.select(
        explode("ids").alias("id"), struct("holders", "node", "first").alias("shingle")
    )
    singletons_df = low_freq_df.filter(col("holders") == 1).select(
        col("first").alias("id")
    )
    per_document = rare_df.unionByName(singletons_df, allowMissingColumns=True).groupBy(
        "id"
    )
    return per_document.agg(
        count_if(col("shingle").isNull()).alias("own"),
        sort_array(collect_list("shingle")).alias("rare"),
    )


def _count_shingle_frequencies(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per slice, plus the document ids unless it is already too frequent."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES, SLICE_ROWS
        ):
            shingles, sizes = split_words(batch["text"][row_slice]).shingle_sets(
                similarity.shingle_words
            )
            doc_ids = np.repeat(batch["id"][row_slice].to_numpy(), sizes)[
                np.argsort(shingles)
            ]
            nodes, counts = np.unique(shingles, return_counts=True)
            n_ids = np.where(counts <= similarity.crowded_above, counts, 0)
            ids = to_list_array(
                doc_ids[concat_ranges(sizes_to_offsets(counts)[:-1], n_ids)],
                sizes_to_offsets(n_ids),
            )
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "count": counts, "ids": ids}
            )
