import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barlake.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    pack_sum_of_squares,
)
from barlake.llm.queries import read_corpus_table, packed_sequences
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, values

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, tokenizer, capacity):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def count_sequence_tokens(plan_df, capacity):
    """Return the token count of each sequence, asserting that it fits the capacity with no gaps or overlaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in values(
        plan_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng = 20, random.Random(3)
    lengths = [rng.randint(1, capacity) for _ in range(400)]

    def place_item(gaps, target_bin, length):
        return [
            gap - length * (bin_index == target_bin)
            for bin_index, gap in enumerate([*gaps, capacity])
        ]

    def sum_of_squares(gaps):
        return sum(
            count**2 for gap, count in Counter(gaps).items() if 0 < gap < capacity
        )

    gaps = []
    for length, chosen_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths), capacity)
    ):
        candidates = [
            place_item(gaps, bin_index, length)
            for bin_index, gap in enumerate([*gaps, capacity])
            if gap >= length
        ]
        assert place_item(gaps, chosen_bin, length) in candidates
        assert sum_of_squares(place_item(gaps, chosen_bin, length)) == min(
            map(sum_of_squares, candidates)
        )
        gaps = [gap for gap in place_item(gaps, chosen_bin, length) if gap < capacity]


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([3] * 300, 100), ([6] * 50 + [4] * 50, 50), ([10] * 3, 3), ([1], 1)],
)
def test_packs_repeated_lengths_into_minimum_number_of_sequences(lengths, fewest):
    assert len(set(pack_lengths(np.array(lengths), 10))) == fewest


def test_sharded_packing_and_assembly_handle_edge_case_rows(
    spark, codec, library_tokenizer
):
    rows = [
        *make_edge_case_rows(),
        *((10 + seed, generate_text(5 + 3 * seed, seed)) for seed in range(80)),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    plan_df = pack_documents(docs, codec, capacity=256, shard_pieces=2000).cache()
    expected = list(reference_pieces(rows, library_tokenizer, 256))
    assert_rows_equal(plan_df.select(*PIECE_COLUMNS).collect(), expected)
    sequences = assemble_sequences(docs, plan_df, codec, capacity=256).toArrow()
    assert sorted(map(len, sequences["ids"].to_numpy())) == sorted(
        count_sequence_tokens(plan_df, 256)
    )
    actual = [
        (doc_id, zlib.crc32(piece_tokens))
        for token_ids, doc_ids, offsets in zip(
            sequences["ids"].to_numpy(), *sequences.select([2, 3]).to_pydict().values()
        )
        for doc_id, piece_tokens in zip(doc_ids, np.split(token_ids, offsets[1:]))
    ]
    assert_rows_equal(actual, [(piece[0], piece[-1]) for piece in expected])


def test_assembly_fails_if_text_changed_after_planning(spark, codec):
    plan_df = pack_documents(corpus(spark, [(1, "as planned")]), codec)
    with pytest.raises(Exception, match="changed since"):
        assemble_sequences(corpus(spark, [(1, "rewritten")]), plan_df, codec).collect()


def test_empty_input_returns_no_rows(spark, codec):
    assert pack_documents(corpus(spark, []), codec).collect() == []


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, snapshot, library_tokenizer
):
    rows = values(read_corpus_table(spark, snapshot, "documents"), "doc_id", "text")
    plan_df = packed_sequences(spark, snapshot)
    assert_rows_equal(
        plan_df.select(*PIECE_COLUMNS).collect(),
        reference_pieces(rows, library_tokenizer, 2048),
    )
    token_counts = count_sequence_tokens(plan_df, 2048)
    assert len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1
