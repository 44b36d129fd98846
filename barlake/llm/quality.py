"""Score document quality with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from barlake.llm.batches import (
    to_list_array,
    run_kernel,
    get_unused_column_name,
    whole_text,
)
from barlake.llm.boosting import BoostingParams, Forest, fit_forest
from barlake.llm.statistics import compute_text_statistics

MAX_EXAMPLES = 50_000
MIN_QUALITY_SCORE = 0.5


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on text alone, using the ``quality`` (0 or 1) that ``labels_df`` assigns by ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id; only their labels are broadcast and
    only their statistics are collected. Null and invalid labels are ignored, duplicate rows of a document count once,
    and conflicting labels resolve to the lower value. With no training examples, every score is 0.5.
    """
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("quality")
    )
    matched_df = deduped_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    statistics = run_kernel(_compute_feature_arrays, "array<double>", whole_text())
    train_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .withColumn("statistics", statistics)
    )
    train_table = (
        train_df.groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
    )
    train_table = train_table.sort_by("doc_id")
    values = train_table["statistics"].combine_chunks().flatten().to_numpy()
    features = values.reshape(
        train_table.num_rows, len(values) // max(train_table.num_rows, 1)
    )
    return fit_forest(features, train_table["quality"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that each row's ``text`` is high quality. Null text is scored as empty."""
    score = run_kernel(
        lambda texts: pa.array(model.probabilities(_compute_feature_matrix(texts))),
        "double",
        whole_text(),
    )
    return docs.withColumn(output_col, score)


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    score_col = get_unused_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    features = _compute_feature_matrix(texts)
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
