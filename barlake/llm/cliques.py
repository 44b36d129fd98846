"""Clique detection in groups of near-duplicates without pairwise comparison.

Take any set of shingles as a pivot. If one document lacks ``m`` of its ``p`` shingles and has ``e`` extra ones, and a
second lacks ``m'`` and has ``e'`` extra, their Jaccard similarity is at least ``(p - m - m') / (p + e + e')``. All
documents with ``(p - 2m) / (p + 2e)`` at or above the threshold therefore form a *clique*, verified with one
comparison per member. The bound is tightest when the pivot consists of the shingles shared by most members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sequence, xxhash64

from barlake.llm.arrays import sizes_to_offsets
from barlake.llm.words import split_words
from barlake.operators.skew import join_lookup

# Number of members sampled to build the pivot. Any pivot gives correct results; a poor one only shrinks the clique.
_CONSENSUS_SAMPLE_SIZE = 9

# Prevents floating-point error from accepting a document whose bound is just below the threshold.
_SAFETY_MARGIN = 1e-12


def find_cliques(
    candidate_groups: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find a clique in each candidate group and return its members' ``id``, ``clique`` and ``copies``.

    ``candidate_groups`` holds each document's ``id``, ``copies`` and ``text``, its group key (``crowd``), its
    partition within the group (``part``), and the group's number of size-bounded partitions (``parts``).
    """

    def compute_shingle_sets(members: pa.Table) -> list[np.ndarray]:
        shingles, counts = split_words(members["text"].combine_chunks()).shingle_sets(
            shingle_words
        )
        return np.split(shingles, sizes_to_offsets(counts)[1:-1])

    def build_pivot(sample: pa.Table) -> pa.Table:
        shingles, doc_counts = np.unique(
            np.concatenate(compute_shingle_sets(sample)), return_counts=True
        )
        pivot = pa.array([shingles[2 * doc_counts > sample.num_rows].tobytes()])
        return (
            sample.select(["crowd", "parts"]).slice(0, 1).append_column("pivot", pivot)
        )

    def filter_clique_members(members: pa.Table, pivots: pa.Table) -> pa.Table:
        result = members.select(["id", "crowd", "copies"])
        if not members.num_rows:
            return result
        pivot = np.frombuffer(pivots["pivot"][0].as_py(), np.uint64)
        shingle_sets = compute_shingle_sets(members)
        overlap = np.array(
            [
                len(np.intersect1d(shingles, pivot, assume_unique=True))
                for shingles in shingle_sets
            ]
        )
        extra = np.array([len(shingles) for shingles in shingle_sets]) - overlap
        return result.filter(
            2 * overlap - len(pivot)
            >= (threshold + _SAFETY_MARGIN) * (len(pivot) + 2 * extra)
        )

    sample_rank = row_number().over(Window.partitionBy("crowd").orderBy(xxhash64("id")))
    sampled = candidate_groups.withColumn("turn", sample_rank).filter(
        col("turn") <= _CONSENSUS_SAMPLE_SIZE
    )
    pivots = sampled.groupBy("crowd").applyInArrow(
        build_pivot, "crowd long, parts long, pivot binary"
    )
    replicated_pivots = pivots.select(
        "crowd", "pivot", explode(sequence(lit(0), col("parts") - 1)).alias("part")
    )
    cogrouped = candidate_groups.groupBy("crowd", "part").cogroup(
        replicated_pivots.groupBy("crowd", "part")
    )
    return cogrouped.applyInArrow(
        filter_clique_members, "id long, crowd long, copies long"
    ).withColumnRenamed("crowd", "clique")


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's ``id``, its number of ``links`` within the clique, and the clique's smallest id as ``root``."""
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    members = join_lookup(cliques, totals, ["clique"], "inner", spread_by="id")
    return members.select("id", (col("total") - col("copies")).alias("links"), "root")
