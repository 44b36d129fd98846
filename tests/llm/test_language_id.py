import numpy as np
import pytest

from barlake.llm.language_id import (
    OneVsOneClassifier,
    fit_linear_svm,
    identify_languages,
    train_language_model,
)
from barlake.llm.queries import read_corpus_table, document_languages
from tests.llm.support import (
    SYLLABLES,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(40, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(300 if lang == "en" else 15)
    ]
    examples += [(None, "xx"), ("123 !", "xx"), (generate_text(40, 1), None)]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return train_language_model(
        with_conflicting_columns(make_df(spark, rows + rows[:5], LABELLED_SCHEMA)),
        examples_per_class=40,
    )


def test_trains_pairwise_classifiers_within_each_language_family(model):
    assert model.families.entrants == ["germanic", "romance", "slavic"]
    classifiers = {
        family: (classifier.entrants, classifier.weights.shape[1])
        for family, classifier in model.languages.items()
    }
    assert classifiers == {
        "germanic": (["de", "en"], 1),
        "romance": (["es", "fr"], 1),
        "slavic": (["ru"], 0),
    }


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (seed, generate_text(15, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1020)
    ]
    predictions = values(
        identify_languages(make_df(spark, rows, LABELLED_SCHEMA), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_handles_edge_case_rows_and_classifies_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (6, "12 + ½ = 🙂"),
        (7, f"{generate_text(300, 1, 'en')} {generate_text(3000, 1, 'es')}"),
    ]
    result_df = identify_languages(with_conflicting_columns(corpus(spark, rows)), model)
    predictions = values(result_df, "doc_id", "lang_pred", "score")[1:]
    assert [predicted for _, predicted, _ in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "und",
        "es",
    ]
    assert all(
        (score == 0) == (predicted == "und") for _, predicted, score in predictions
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "Words.", "xx")], ("xx", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, rows, expected):
    trained_model = train_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert values(
        identify_languages(corpus(spark, [(1, "Anything")]), trained_model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_languages(corpus(spark, []), trained_model).collect() == []


def test_svm_minimizes_regularized_squared_hinge_loss():
    rng = np.random.default_rng(1)
    labels = np.repeat([1, -1], 30)
    features = rng.normal(size=(60, 3)) + labels[:, None] / 2
    weights = fit_linear_svm([(np.arange(3), row) for row in features], labels)[:3]

    def loss(candidate):
        return (
            candidate @ candidate / 2
            + (np.maximum(1 - labels * (features @ candidate), 0) ** 2).sum()
        )

    assert all(
        loss(weights) < loss(weights + step)
        for step in np.vstack([np.eye(3), -np.eye(3)]) / 50
    )


def test_one_vs_one_breaks_vote_ties_by_smallest_losing_margin():
    # Each class gets one vote (a over b, c over a, b over c); b has the smallest losing margin.
    classifier = OneVsOneClassifier(["a", "b", "c"], np.array([[0.1, -0.5, 0.9]]))
    assert classifier.winner(np.array([0]), np.array([1.0]))[0] == "b"


def test_query_accuracy_on_held_out_documents(spark, snapshot):
    predictions_df = document_languages(spark, snapshot).join(
        read_corpus_table(spark, snapshot, "documents"), "doc_id"
    )
    held_out = values(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(held_out) > 250
        and np.mean([lang == predicted for lang, predicted in held_out]) >= 0.98
    )
