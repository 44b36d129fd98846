"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM for two closely
related languages is trained only on their texts, so its weights focus on the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, create_map, lit, row_number, xxhash64

from barlake.llm.arrays import generate_odd_multipliers
from barlake.llm.batches import (
    classify_bytes,
    run_kernel,
    get_text_buffers,
    whole_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_SLOT_BITS = 14
_BIAS_SLOT = 0
_MAX_NGRAM_LENGTH = 4
_MAX_LANGUAGES = 256

# The dual solver has converged when no example violates its optimality condition by more than this.
_TOLERANCE = 0.01

# Slope of the sigmoid that maps a margin to a score: 0.5 at the decision boundary and 0.98 at the training margin.
_SCORE_SLOPE = 4.0

_Features = tuple[np.ndarray, np.ndarray]


class OneVsOneClassifier(NamedTuple):
    """One SVM per pair of classes in ``entrants``. Each column of ``weights`` treats its first class as positive."""

    entrants: list[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a score based on its minimum margin, which also breaks ties."""
        votes = [0] * len(self.entrants)
        min_margins = [np.inf] * len(self.entrants)
        margins = (values @ self.weights[indices]).tolist()
        for (first, second), margin in zip(
            combinations(range(len(self.entrants)), 2), margins
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best = max(range(len(votes)), key=lambda i: (votes[i], min_margins[i]))
        return (
            self.entrants[best],
            (1 + np.tanh(_SCORE_SLOPE * min_margins[best] / 2)) / 2,
        )


class LanguageModel(NamedTuple):
    """A hierarchical model with one family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict ``family``, ``lang_pred`` and ``score`` for each text."""
        results = []
        for indices, values in extract_ngram_features(texts):
            if len(indices) and self.languages:
                family, family_score = self.families.winner(indices, values)
                language, language_score = self.languages[family].winner(
                    indices, values
                )
                results.append((family, language, family_score * language_score))
            else:
                results.append((UNDETERMINED, UNDETERMINED, 0.0))
        return pa.array(
            results,
            pa.struct(
                {"family": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
            ),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1, using only each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties are broken by name in ascending order.
    """
    prediction = run_kernel(
        model.predict, "family string, lang_pred string, score double", whole_text()
    )
    return with_struct_fields(docs, prediction, ["family", "lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    examples_per_class: int = 2000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language label or no letters.

    Each SVM is trained in a separate task, on at most ``examples_per_class`` documents from each of its two
    classes. Documents are sampled by a hash of ``doc_id``, and duplicate rows count once.
    """
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        xxhash64("doc_id").alias("draw"),
        col("lang").cast("string"),
        whole_text().alias("text"),
    )
    train_df = labelled_df.filter(col("text").rlike(r"\p{L}"))
    counts = dict(train_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, which cannot all be languages"
        )
    by_family = defaultdict(list)
    for language in sorted(counts):
        by_family[family_by_language.get(language, language)].append(language)

    # For each classifier, map every class to the languages it covers.
    class_maps = [
        dict(sorted(by_family.items())),
        *({name: [name] for name in group} for group in by_family.values()),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    weights = iter(
        _train_pairwise_svms(train_df, counts, class_pairs, examples_per_class)
        if class_pairs
        else ()
    )
    classifiers = []
    for classes in class_maps:
        coefs = np.array(
            [next(weights) for _ in combinations(classes, 2)], np.float32
        ).reshape(-1, 1 << _SLOT_BITS)
        classifiers.append(
            OneVsOneClassifier(list(classes), np.ascontiguousarray(coefs.T))
        )
    return LanguageModel(classifiers[0], dict(zip(by_family, classifiers[1:])))


def extract_ngram_features(texts: pa.Array) -> Iterator[_Features]:
    """Yield the indices and values of a sparse unit vector plus bias per text; both are empty if it has no letters.

    The values are the square roots of the hashed byte n-gram frequencies of the text's lowercased letters.
    """
    pad = pa.scalar(" " * _MAX_NGRAM_LENGTH, texts.type)
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(
            pc.utf8_lower(texts), pad, pa.scalar("", texts.type)
        )
    )
    letters = data * classify_bytes(
        data, lambda code_points: np.char.isalpha(code_points.view("U1"))
    )
    ngrams = np.zeros(len(data), np.uint32)
    hashes = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.uint16)
    for length, multiplier in enumerate(
        generate_odd_multipliers(_MAX_NGRAM_LENGTH).astype(np.uint32)
    ):
        ngrams = np.roll(ngrams, 1) << 8 | letters
        hashes[length] = ngrams * multiplier >> 32 - _SLOT_BITS
    for start, end in pairwise(offsets):
        # N-grams with no letters are 0, so they hash to the slot that is overwritten by the bias term.
        counts = np.bincount(hashes[:, start:end].ravel())
        counts[_BIAS_SLOT] = _MAX_NGRAM_LENGTH * (end - start) - counts[_BIAS_SLOT]
        indices = np.flatnonzero(counts > 0)
        yield indices, np.sqrt(
            counts[indices] / max(counts[_BIAS_SLOT], 1), dtype=np.float32
        )


def fit_linear_svm(
    examples: list[_Features], labels: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., ICML 2008).

    Class weights are balanced, so both classes contribute equally regardless of their number of examples.
    """
    weights = np.zeros(1 << _SLOT_BITS)
    duals = np.zeros(len(examples))
    ridge_terms = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean()) / cost
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * (values @ weights[indices]) - 1 + ridge_terms[i] * duals[i]
            )
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / (values @ values + ridge_terms[i]), -duals[i])
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(gradient))
    return weights


def _sample_examples(
    train_df: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` feature vectors per language, each with its ``rank`` in the sample."""
    # Downsample before the shuffle so that no task has to rank all rows of a language.
    rates = create_map(
        *(
            lit(value)
            for name, count in counts.items()
            for value in (name, 1.25 * limit / count)
        )
    )
    sampled_df = train_df.filter(col("draw") / 2.0**64 + 0.5 <= rates[col("lang")])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked_df = (
        sampled_df.distinct().withColumn("rank", rank).filter(col("rank") <= limit)
    )
    # A feature vector is several times larger than a typical text, so compute it just before the final shuffle.
    dtype = pa.struct({"slots": pa.list_(pa.int16()), "values": pa.list_(pa.float32())})
    features = run_kernel(
        lambda texts: pa.array(
            (
                (indices.astype(np.int16), values)
                for indices, values in extract_ngram_features(texts)
            ),
            dtype,
        ),
        "slots array<short>, values array<float>",
        col("text"),
    )
    return ranked_df.select("lang", "rank", features.alias("features")).select(
        "lang", "rank", "features.*"
    )


def _train_pairwise_svms(
    train_df: DataFrame,
    counts: dict[str, int],
    class_pairs: list[tuple[list[str], list[str]]],
    limit: int,
) -> np.ndarray:
    """Train one row of SVM weights per class pair. A multi-language class samples equally from each language."""
    examples_df = _sample_examples(train_df, counts, limit)
    quotas = [
        {
            "contest": pair_id,
            "lang": language,
            "sign": sign,
            "quota": max(1, limit // len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]

    def fit_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        vectors = zip(table["slots"].to_numpy(), table["values"].to_numpy())
        features = [
            (indices.astype(np.intp), values.astype(np.float64))
            for indices, values in vectors
        ]
        weights = fit_linear_svm(features, table["sign"].to_numpy())
        return pa.table(
            {"contest": [key[0].as_py()], "weights": [weights.astype(np.float32)]}
        )

    quotas_df = broadcast(
        examples_df.sparkSession.createDataFrame(pa.Table.from_pylist(quotas))
    )
    assigned_df = (
        examples_df.join(quotas_df, "lang")
        .filter(col("rank") <= col("quota"))
        .repartition(len(class_pairs), "contest")
    )
    models = (
        assigned_df.groupBy("contest")
        .applyInArrow(fit_pair, "contest long, weights array<float>")
        .toArrow()
    )
    return np.stack(models.sort_by("contest")["weights"].to_numpy())
