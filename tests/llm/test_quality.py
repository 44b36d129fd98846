import math

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm.boosting import BoostingParams, fit_forest
from barlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from barlake.llm.queries import read_corpus_table, document_quality
from barlake.llm.statistics import compute_text_statistics
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, quality int"

# Transformations that deliberately corrupt a text to produce synthetic low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(12)),
]


def make_mixed_quality_docs(start_id, count):
    """Return (doc_id, text) rows with clean text for even IDs and corrupted text for odd IDs."""
    texts = {
        doc_id: generate_text(30 + doc_id % 90, doc_id)
        for doc_id in range(start_id, start_id + count)
    }
    return [
        (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 2 else text)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
        (6, 1),
    ]
    docs = with_conflicting_columns(
        corpus(
            spark, [*make_mixed_quality_docs(0, 300), *make_mixed_quality_docs(0, 5)]
        )
    )
    return train_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        max_examples=200,
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["", "Éa éa éa 12\n## éa.\n## éa.", "éa."])
    )
    assert all(np.isfinite(stat_values).all() for stat_values in stats.values())
    expected = {
        "letter_share": 10 / 25,
        "upper_share": 1 / 10,
        "digit_share": 2 / 25,
        "symbol_share": 4 / 25,
        "letterless_word_share": 3 / 8,
        "stutter_share": 2 / 8,
        "commonest_word_share": 3 / 8,
        "distinct_word_share": 4 / 8,
        "repeated_pair_share": 2 / 7,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert stats["stutter_share"][2] == 0


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000], BoostingParams(feature_share=1))
    scores = forest.probabilities(features[2000:])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.96

    def get_leaf_value(tree, row, node=0):
        if node >= forest.feature.shape[1]:
            return forest.leaf[tree, node - forest.feature.shape[1]]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                1
                if row[forest.feature[tree, node]] <= forest.threshold[tree, node]
                else 2
            ),
        )

    for row, score in zip(features[2000:2020], scores):
        log_odds = forest.prior + sum(
            get_leaf_value(tree, row) for tree in range(len(forest.leaf))
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs = with_conflicting_columns(corpus(spark, make_mixed_quality_docs(1000, 100)))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "score") == [
        (doc_id, "theirs") for doc_id in range(1000, 1100, 2)
    ]


def test_scores_edge_case_rows(spark, model):
    scores = [
        score
        for _, score in values(
            score_quality(corpus(spark, make_edge_case_rows()), model),
            "doc_id",
            "score",
        )
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[1] == scores[2] and scores[4] == scores[5]
    assert score_quality(corpus(spark, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs = corpus(spark, make_mixed_quality_docs(0, 2))
    assert values(
        score_quality(
            docs, train_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
        ),
        "score",
    ) == [0.5, 0.5]


def test_query_accuracy_on_held_out_documents(spark, snapshot):
    predictions_df = document_quality(spark, snapshot).join(
        read_corpus_table(spark, snapshot, "labels"), "doc_id"
    )
    held_out = values(predictions_df.filter("held_out"), "quality", "predicted")
    assert (
        len(held_out) > 100
        and np.mean([quality == predicted for quality, predicted in held_out]) >= 0.97
    )
