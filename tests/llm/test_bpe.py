import json
import random
import sys
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlake.llm.arrays import sizes_to_offsets
from barlake.llm.bpe import Codec, decode, encode, get_tokenizer_path
from barlake.llm.queries import WORD_VOCABULARY, read_corpus_table, token_round_trip
from barlake.llm.transducer import NO_TOKEN, MergeTransducer, TextDecoder
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

EDGE_CASE_FRAGMENTS = [
    *"aAs'lrtev 1٣!\n\t\x1c\x85\xa0éΣİß̧́中🙂",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def byte_vocabulary(vocabularies):
    return get_tokenizer_path("byte_bpe_50k.json", vocabularies)


def encode_texts(codec, texts):
    ids, offsets = codec.encode(texts)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def expected_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def reference_bpe_merge(word, merges):
    ranks, word = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }, list(word)
    while candidates := [
        (*ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        _, merged_id, i = min(candidates)
        word[i : i + 2] = [merged_id]
    return word


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_library(codec, library_tokenizer, texts):
    assert encode_texts(codec, texts) == expected_ids(library_tokenizer, texts)


def test_character_classes_and_lowercasing_match_library(codec, library_tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"a{chr(code_point)}!" for code_point in code_points[i : i + 16])
        for i in range(0, len(code_points), 16)
    ]
    assert encode_texts(codec, texts) == expected_ids(library_tokenizer, texts)


def test_encodes_words_much_longer_than_window(vocabularies, library_tokenizer):
    small_window_codec = Codec(
        get_tokenizer_path(WORD_VOCABULARY, vocabularies), stride=1
    )
    words = [
        "a" * 3001,
        "=" * 3000,
        "🙂" * 700,
        generate_text(600, 1).replace(" ", "").replace(".", ""),
    ]
    assert small_window_codec.transducer.window < 200
    assert encode_texts(small_window_codec, words) == expected_ids(
        library_tokenizer, words
    )


def test_lookahead_covers_merge_chain_of_increasing_rank():
    # Appending one symbol to 0 1 2 3 4 shifts every pair: 0 12 34 becomes 01 23 45.
    merges = np.array([(4 - rank, 5 - rank, 6 + rank) for rank in range(5)])
    assert MergeTransducer(merges, np.array([1] * 6 + [2] * 5), stride=1).lookahead == 5


@pytest.mark.parametrize("seed", range(25))
def test_input_beyond_lookahead_does_not_change_tokens(seed):
    rng = random.Random(seed)
    merges = []
    widths = [1, 1]
    while len(merges) < 4:
        pair = tuple(
            rng.choices(range(len(widths)), [4, 4, 1, 1, 1][: len(widths)], k=2)
        )
        if pair not in [rule[:2] for rule in merges]:
            merges.append((*pair, len(widths)))
            widths.append(widths[pair[0]] + widths[pair[1]])
    transducer = MergeTransducer(np.array(merges), np.array(widths), stride=1)
    words = [
        *product((0, 1), repeat=9),
        *(rng.choices((0, 1), k=90) for _ in range(60)),
    ]
    tokens = transducer.run(
        np.concatenate(words).astype(np.int32),
        sizes_to_offsets([len(word) for word in words]),
    )
    assert tokens[tokens != NO_TOKEN].tolist() == [
        token_id for word in words for token_id in reference_bpe_merge(word, merges)
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeTransducer(
            np.array([(2, 0, 3), (0, 1, 2)]), np.array([1, 1, 2, 3]), stride=1
        )


def test_rejects_unsupported_option_that_affects_token_ids(byte_vocabulary, tmp_path):
    config = json.loads(Path(byte_vocabulary).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Codec(str(tmp_path / "random.json"))


def test_lossless_vocabulary_round_trips_with_incremental_decoding(byte_vocabulary):
    lossless_codec = Codec(byte_vocabulary)
    reference_tokenizer = Tokenizer.from_file(byte_vocabulary)
    text = "Grüße,  中文 🙂\n\n it's <|endoftext|> done "
    (ids,) = encode_texts(lossless_codec, [text])
    assert [ids] == expected_ids(reference_tokenizer, [text])
    spellings = lossless_codec.spellings()
    for prefix_length in range(len(ids) + 1):
        decoder = TextDecoder(*spellings)
        parts = [decoder.feed(np.array([token_id])) for token_id in ids[:prefix_length]]
        assert "".join(parts) + decoder.finish() == reference_tokenizer.decode(
            ids[:prefix_length], skip_special_tokens=False
        )
    assert "".join(parts) == text and "" in parts


def test_encodes_edge_case_rows_without_truncation(spark, codec, library_tokenizer):
    result = encode(
        with_conflicting_columns(corpus(spark, make_edge_case_rows())), codec
    ).toArrow()
    texts = [text or "" for text in result["text"].to_pylist()]
    assert result["ids"].to_pylist() == expected_ids(library_tokenizer, texts)
    assert result["a.b"].to_pylist() == ["theirs"] * len(make_edge_case_rows())
    assert encode(corpus(spark, []), codec).collect() == []


def test_decode_skips_invalid_token_ids(spark, codec):
    (ids,) = encode_texts(codec, ["Héllo, World"])
    df = make_df(
        spark,
        [(1, [None, *ids, -1, 10**6]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    assert values(decode(df, codec, readable=True), "doc_id", "decoded") == [
        (1, "héllo , world "),
        (2, ""),
        (3, ""),
    ]


def test_round_trip_query_digests_match_library(spark, snapshot, library_tokenizer):
    doc_ids, texts = zip(
        *values(read_corpus_table(spark, snapshot, "documents"), "doc_id", "text")
    )
    expected = []
    for doc_id, tokens in zip(doc_ids, expected_ids(library_tokenizer, list(texts))):
        serialized_ids, decoded = " ".join(map(str, tokens)), library_tokenizer.decode(
            tokens, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                *(
                    sha256(text.encode()).hexdigest()
                    for text in (serialized_ids, decoded)
                ),
            )
        )
    assert values(token_round_trip(spark, snapshot)) == expected
