from collections import Counter

import pyarrow as pa
import pytest

from barlake.llm.fingerprints import (
    NUM_SAMPLES,
    likeness,
    compute_weighted_minhash,
    with_fingerprints,
)
from tests.llm.support import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 10, "a " * 4),
        ("a a a b", "a b b b"),
        ("a " * 1000 + "b " * 10, "a " * 700 + "c " * 300),
        ("a b c", "d e f"),
        (generate_text(400, 1), replace_random_words(generate_text(400, 1), 100, 1)),
        (generate_text(400, 1), generate_text(900, 2)),
    ],
    ids=range(6),
)
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(texts):
    left_counts, right_counts = (Counter(text.lower().split()) for text in texts)
    left_signature, right_signature = compute_weighted_minhash(pa.array(texts), 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        (left_counts & right_counts).total() / (left_counts | right_counts).total(),
        abs=0.025,
    )


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [generate_text(200, seed) for seed in range(20)]
    batch_signatures = compute_weighted_minhash(pa.array(texts), 32)
    assert all(
        (compute_weighted_minhash(pa.array([text]), 32)[0] == signature).all()
        for text, signature in zip(texts, batch_signatures)
    )


def test_with_fingerprints_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    actual = values(with_fingerprints(docs), "doc_id", "fingerprint")
    _, null, empty, blank, original, duplicate, long = (
        fingerprint for _, fingerprint in actual
    )
    assert null == empty == blank == "0000" * NUM_SAMPLES
    assert original == duplicate != long and len(long) == len(null)
    assert with_fingerprints(corpus(spark, [])).collect() == []


def test_similarity_between_fingerprint_columns(spark):
    rows = [
        (1, "a b b", "B A  b"),
        (2, "a b", "c d"),
        (3, None, ""),
        (4, "", "a"),
        (5, "a b c", "a b d"),
    ]
    pairs_df = with_fingerprints(
        make_df(spark, rows, "doc_id long, old string, new string"),
        {"old": "x", "new": "y"},
        1000,
    )
    scores = [
        score
        for _, score in values(
            pairs_df.select("doc_id", likeness("x", "y").alias("likeness"))
        )
    ]
    assert scores == [1, 0, 1, 0, pytest.approx(0.5, abs=0.05)]
