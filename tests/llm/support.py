"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.queries import Query, equivalent_sql
from tests.support import assert_rows_equal, make_df

SYLLABLES = {
    "en": "th e an ing er ed ly ou sh wh st".split(),
    "de": "sch ei en er ung ch ge ü ä tz ie".split(),
    "fr": "eau é ou oi ai le que ment è ç ier".split(),
    "es": "ción as os ado ñ ll rr que í ez ue".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Names that operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "high",
    "size",
    "score",
    "labels",
    "line",
    "part",
    "length",
    "_record",
    "_drop",
    "a.b",
)


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(f"{language}{seed}")
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(f"{word}." if i == num_words - 1 or rng.random() < 0.1 else word)
    return " ".join(words)


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long text, a duplicate row, and a row with a null id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_text(50, 1)),
        (4, generate_text(50, 1)),
        (None, "No id."),
        (5, make_long_text()),
    ]


def make_long_text() -> str:
    """Return a text longer than the chunk size used by the kernels."""
    return "\n".join([generate_text(2000, seed, "de") for seed in range(10)] * 36)


def assert_corpus_query_matches_sql(
    query: Query, spark: SparkSession, corpus_dir: str
) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(equivalent_sql(query)).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
