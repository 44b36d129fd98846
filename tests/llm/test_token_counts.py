import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.bpe import get_tokenizer_path
from barlake.llm.queries import BYTE_VOCABULARY, read_corpus_table, section_token_counts
from barlake.llm.token_counts import (
    SPLIT_PATTERN,
    OffsetTokenizer,
    allocate_tokens,
    count_by_field,
    count_by_section,
)
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


@pytest.fixture(scope="module")
def tokenizer(vocabularies):
    return OffsetTokenizer(get_tokenizer_path(BYTE_VOCABULARY, vocabularies))


@pytest.fixture(scope="module")
def same_vocabulary(vocabularies):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json", vocabularies)
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def totals(counts_df):
    return values(counts_df.groupBy("doc_id").agg(F.sum("n_tokens").alias("tokens")))


def test_spans_match_reference_tokenizer_offsets(vocabularies, same_vocabulary):
    offset_tokenizer = OffsetTokenizer(
        get_tokenizer_path(BYTE_VOCABULARY, vocabularies)
    )
    for text in [
        "",
        "it's  中文🙂\n\n x <|endoftext|> ",
        generate_text(200, 1, "fr"),
        "a" + "\n" * 1_100_001 + " b",
    ]:
        assert (
            list(zip(*offset_tokenizer.spans(text)))
            == same_vocabulary.encode(text, add_special_tokens=False).offsets
        )


@pytest.mark.parametrize("rule", ["first", "last", "majority", "proportional"])
def test_allocation_matches_per_character_reference(rule):
    rng = random.Random(2)
    token_bounds = np.array([0, *sorted(rng.sample(range(1, 300), 70)), 300])
    part_bounds = np.array([0, *sorted(rng.choices(range(301), k=80)), 300])
    char_to_part = [
        part for part, size in enumerate(np.diff(part_bounds)) for _ in range(size)
    ]
    expected_tokens = np.zeros(len(part_bounds) - 1)
    expected_crossing = np.zeros(len(part_bounds) - 1)
    for parts in (
        char_to_part[start:end] for start, end in zip(token_bounds, token_bounds[1:])
    ):
        assigned_parts = {
            "first": parts[:1],
            "last": parts[-1:],
            "majority": [max(parts, key=parts.count)],
        }.get(rule, parts)
        np.add.at(expected_tokens, assigned_parts, 1 / len(assigned_parts))
        expected_crossing[parts] += len(set(parts)) > 1
    actual = allocate_tokens(token_bounds[:-1], token_bounds[1:], part_bounds, rule)
    assert (
        np.allclose(actual[0], expected_tokens)
        and (actual[1] == expected_crossing).all()
    )


@pytest.mark.parametrize(
    ("rule", "separator", "body"), [("first", 1, 1), ("majority", 0, 2)]
)
def test_token_spanning_separator_follows_allocation_rule(
    spark, tokenizer, rule, separator, body
):
    records_df = make_df(
        spark,
        [(1, "Hello", "world peace"), (2, None, None)],
        "doc_id long, title string, body string",
    )
    assert values(
        count_by_field(records_df, tokenizer, ["title", "body"], " ", rule)
    ) == [
        (1, 0, "title", 0, 5, 1, 0),
        (1, 1, None, 5, 6, separator, 1),
        (1, 2, "body", 6, 17, body, 1),
        (2, 0, "title", 0, 0, 0, 0),
        (2, 1, None, 0, 1, 1, 0),
        (2, 2, "body", 1, 1, 0, 0),
    ]


def test_clips_overlapping_and_out_of_bounds_sections(spark, tokenizer):
    sections = [
        ("late", 5, 11),
        ("early", 3, 7),
        ("beyond", 50, 60),
        ("unknown", None, 4),
    ]
    counts_df = count_by_section(
        corpus(spark, [(1, "one two six ten")]), tokenizer, lambda _: sections
    )
    assert values(counts_df, "start", "end", "section", "n_tokens") == [
        *[
            (0, 3, None, 1),
            (3, 7, "early", 1),
            (7, 11, "late", 1),
            (11, 15, None, 1),
            (15, 15, "beyond", 0),
        ]
    ]


def test_section_counts_sum_to_document_totals_for_edge_case_rows(
    spark, tokenizer, vocabularies
):
    lines = (
        Path(get_tokenizer_path(BYTE_VOCABULARY, vocabularies))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = dict.fromkeys((None, 1, 2, 3, 4, 5), 0)
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(reference_encoding.encode_ordinary(text or ""))
    assert (
        dict(
            totals(
                count_by_section(
                    with_conflicting_columns(corpus(spark, make_edge_case_rows())),
                    tokenizer,
                )
            )
        )
        == expected
    )
    assert count_by_section(corpus(spark, []), tokenizer).collect() == []


def test_rejects_unknown_allocation_rule(spark, tokenizer):
    with pytest.raises(ValueError, match="none of the rules"):
        count_by_section(corpus(spark, []), tokenizer, rule="middle")


def test_query_totals_match_reference_tokenizer(spark, snapshot, same_vocabulary):
    doc_ids, texts = zip(
        *values(read_corpus_table(spark, snapshot, "documents"), "doc_id", "text")
    )
    counts_df = section_token_counts(spark, snapshot)
    assert totals(counts_df) == list(
        zip(
            doc_ids,
            map(len, same_vocabulary.encode_batch(texts, add_special_tokens=False)),
        )
    )
    assert not counts_df.filter("n_crossing > 0").isEmpty()
