"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse exact duplicates into one representative.
2. Generate candidates with an LSH forest, shortening each document's prefixes as needed to reach the target recall.
3. Use rare shingles to prune candidates that only share a boilerplate passage.
4. Group documents by their smallest candidate (the ``crowd`` column), which near-duplicates almost always share. In
   large groups, find the core clique using a similarity bound, with one comparison per member.
5. Verify all remaining candidates against their full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, xxhash64
from xxhash import xxh3_128_digest

from barlake.llm.arrays import sizes_to_offsets
from barlake.llm.batches import (
    to_list_array,
    run_kernel,
    get_unused_column_name,
    whole_text,
)
from barlake.llm.classes import (
    DIGEST_COLUMNS,
    classes_of,
    deduplicate_by_id,
    select_representatives,
)
from barlake.llm.cliques import count_clique_links, find_cliques
from barlake.llm.lsh_forest import build_forest, compute_lsh_labels, search_forest
from barlake.llm.passages import prune_candidates
from barlake.llm.similarity import SimilarityConfig
from barlake.llm.tiles import verify_candidates, assign_group_partitions
from barlake.llm.words import split_words
from barlake.operators.skew import broadcast_if_small
from barlake.scratch import materialize_to_parquet

_SIGNATURE_SCHEMA = (
    "high long, low long, size long, labels array<long>, checks array<long>"
)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for each.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the threshold. ``n_links``
    counts a document's direct neighbors, including exact duplicates. ``class_id`` is the smallest id in its connected
    component, and ``kept`` flags the document with that id. Shingles are lowercased word n-grams, compared by 64-bit
    hash.

    A text shorter than the shingle size forms a single shingle. Null, empty and whitespace-only texts are duplicates
    of each other and match nothing else. Rows with the same id are deduplicated to one document, chosen by content
    hash. Rows with a null id are dropped, as are all other columns.
    """
    members = materialize_to_parquet(
        deduplicate_by_id(_compute_signatures(docs, similarity))
    )
    representatives = materialize_to_parquet(select_representatives(members))
    forest = build_forest(representatives.filter(col("size") > 0))
    candidates = search_forest(forest, similarity).join(
        representatives.drop(*DIGEST_COLUMNS, "labels", "checks"), "id"
    )
    link_stats = _find_links(
        _with_texts(materialize_to_parquet(candidates), docs), similarity
    )
    components = classes_of(members, representatives, link_stats).withColumnRenamed(
        "id", "doc_id"
    )
    return components.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the rows with the smallest id in each :func:`jaccard_join` component, plus rows with a null id."""
    join_key = get_unused_column_name(docs, "duplicate")
    duplicates = materialize_to_parquet(
        jaccard_join(docs, similarity)
        .filter(~col("kept"))
        .select(col("doc_id").alias(join_key))
    )
    return docs.join(
        broadcast_if_small(duplicates), col("doc_id") == col(join_key), "left_anti"
    )


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), whole_text().alias("text")
    )
    return texts.withColumn("text_hash", xxhash64("text"))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature = run_kernel(
        partial(_compute_signature_batch, similarity=similarity),
        _SIGNATURE_SCHEMA,
        col("text"),
    )
    return (
        _select_hashed_texts(docs)
        .withColumn("signature", signature)
        .select("id", "text_hash", "signature.*")
    )


def _compute_signature_batch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, counts = split_words(texts).shingles(similarity.shingle_words)
    digests = b"".join(
        map(xxh3_128_digest, np.split(shingles, sizes_to_offsets(counts)[1:-1]))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    offsets = np.arange(len(texts) + 1) * similarity.trees
    label_arrays = (
        to_list_array(labels.ravel(), offsets)
        for labels in compute_lsh_labels(shingles, counts, similarity.trees)
    )
    return pa.StructArray.from_arrays(
        [high, low, counts, *label_arrays],
        [*DIGEST_COLUMNS, "size", "labels", "checks"],
    )


def _with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join texts onto a materialized DataFrame. If its keys can be broadcast, only matching texts are shuffled."""
    join_keys = ["id", "text_hash"]
    matched_texts = _select_hashed_texts(docs).join(
        broadcast_if_small(df.select(*join_keys)), join_keys, "left_semi"
    )
    return materialize_to_parquet(
        df.join(matched_texts.dropDuplicates(join_keys), join_keys)
    )


def _find_links(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute link stats for :func:`classes_of` by counting links within cliques and verifying all other candidates."""
    texts = candidates.select("id", "copies", "text")
    candidate_groups = prune_candidates(candidates, similarity).withColumn(
        "crowd", array_min("nodes.first")
    )
    cliques = _materialize_cliques(candidate_groups.drop("nodes"), texts, similarity)
    # Move each clique into its own candidate group.
    in_clique = col("clique").isNotNull()
    regrouped = candidate_groups.join(
        broadcast_if_small(cliques.select("id", "clique")), "id", "left"
    ).withColumns({"settled": in_clique, "crowd": xxhash64(in_clique, "crowd")})
    return materialize_to_parquet(
        verify_candidates(regrouped, texts, similarity).unionByName(
            count_clique_links(cliques)
        )
    )


def _materialize_cliques(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    large_groups = assign_group_partitions(
        candidate_groups, similarity.block_shingles
    ).filter(col("parts") > 1)
    if large_groups.isEmpty():
        return texts.select("id", col("id").alias("clique"), "copies").limit(0)
    members = texts.join(broadcast_if_small(large_groups), "id")
    return materialize_to_parquet(
        find_cliques(members, similarity.shingle_words, similarity.threshold)
    )
