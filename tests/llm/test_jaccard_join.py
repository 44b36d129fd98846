from itertools import combinations

import pyarrow as pa
import pytest

from barlake.llm.cliques import find_cliques
from barlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from barlake.llm.lsh_forest import (
    LABEL_DIGITS,
    build_forest,
    compute_lsh_labels,
    search_forest,
    common_prefix_length,
)
from barlake.llm.passages import prune_candidates
from barlake.llm.queries import similar_documents
from barlake.llm.similarity import SimilarityConfig
from barlake.llm.words import split_words
from tests.llm.support import (
    assert_corpus_query_matches_sql,
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


def brute_force_jaccard_join(rows, threshold=0.8):
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left, right in combinations(shingles, 2):
        if (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= threshold
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return sorted(
        (
            doc_id,
            degrees[doc_id],
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    )


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_matches_brute_force_on_dense_clusters_chains_duplicates_and_threshold_ties(
    spark, any_scale
):
    base = generate_text(220, 1)
    texts = [
        *(replace_random_words(base, 1 + seed % 5, seed) for seed in range(70)),
        *[base, base.upper(), f"  {base}\n"] * 5,
        *(make_numbered_words(9 * step, 9 * step + 100) for step in range(12)),
        *(make_numbered_words(0, num_words, "tie") for num_words in (104, 84, 67)),
        *(f"{generate_text(60, 99)} {generate_text(40, seed)}" for seed in range(20)),
        "two words",
        "Two  words",
        "two words more",
        "",
        " \n",
    ]
    rows = [(doc_id * 37 % 131 - 50, text) for doc_id, text in enumerate(texts)]
    assert values(
        jaccard_join(corpus(spark, rows), SimilarityConfig(block_shingles=5000))
    ) == brute_force_jaccard_join(rows)


def test_prefix_shortening_finds_all_similar_pairs_with_few_trees(spark):
    # These pairs are exactly at the threshold; matching full labels with eight trees would miss nearly 10% of them.
    rows = list(
        enumerate(
            make_numbered_words(0, num_words, f"p{pair}x")
            for pair in range(100)
            for num_words in (54, 44)
        )
    )
    assert values(
        jaccard_join(corpus(spark, rows), SimilarityConfig(trees=8))
    ) == brute_force_jaccard_join(rows)


def test_shortens_prefixes_only_for_documents_with_many_matches(spark):
    def make_labels(group, last_digit):
        return [(tree + 1 << 50) + (group << 40) + last_digit for tree in range(32)]

    # In each group, one document differs from the rest in the last digit of every label.
    large_group = [(doc_id, make_labels(0, doc_id == 0)) for doc_id in range(20)]
    small_group = [
        (doc_id, make_labels(1, doc_id == 100)) for doc_id in range(100, 103)
    ]
    # Document 200 is a false positive: its labels collide with a group's, but its `checks` values differ.
    signature_rows = [(*row, [0] * 32) for row in large_group + small_group] + [
        (200, make_labels(1, 0), [1] * 32)
    ]
    forest = build_forest(
        make_df(
            spark, signature_rows, "id long, labels array<long>, checks array<long>"
        )
    )
    candidates_df = search_forest(forest, SimilarityConfig())
    expected_node_sizes = dict.fromkeys(range(20), [20] * 32) | dict.fromkeys(
        [101, 102], [2] * 32
    )
    assert dict(values(candidates_df, "id", "nodes.holders")) == expected_node_sizes


def test_prefix_collision_rate_matches_theoretical_probability():
    texts = pa.array(
        [
            make_numbered_words(0, num_words, f"p{pair}x")
            for pair in range(500)
            for num_words in (54, 44)
        ]
    )
    labels, _ = compute_lsh_labels(*split_words(texts).shingles(5), trees=32)
    match_lengths = common_prefix_length(labels[0::2] ^ labels[1::2])
    for prefix_length in range(1, LABEL_DIGITS + 1):
        assert (match_lengths >= prefix_length).mean() == pytest.approx(
            0.8**prefix_length, abs=0.015
        )
    # If the trees are independent, the number of matching trees has binomial variance.
    assert (match_lengths == LABEL_DIGITS).sum(axis=1).var() == pytest.approx(
        32 * 0.8**LABEL_DIGITS * (1 - 0.8**LABEL_DIGITS), rel=0.2
    )


def test_clique_contains_only_near_duplicates(spark):
    base = generate_text(150, 2)
    rows = [
        (
            seed,
            1,
            replace_random_words(base, 1 if seed < 40 else 8, seed),
            0,
            seed % 3,
            4,
        )
        for seed in range(45)
    ]
    candidates_df = make_df(
        spark,
        rows,
        "id long, copies long, text string, crowd long, part long, parts long",
    )
    assert values(find_cliques(candidates_df, 5, 0.8), "id") == list(range(40))


def test_shared_passage_pruning_preserves_all_similar_pairs(spark, any_scale):
    # Unique suffixes range from empty, where the passage alone makes a match, to so long that only near-duplicates match.
    passage = generate_text(100, 7)
    texts = [
        f"{passage} {make_numbered_words(0, num_words, f'own{num_words}x')}"
        for num_words in range(60)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(
                    replace_random_words(text, 1 + seed % 3, seed)
                    for seed, text in enumerate(texts[::2])
                ),
            ]
        )
    )
    assert values(
        jaccard_join(corpus(spark, rows), SimilarityConfig(crowded_above=3))
    ) == brute_force_jaccard_join(rows)


def test_prunes_candidates_that_share_only_a_passage(spark):
    passage = generate_text(60, 7)
    texts = [
        passage,
        *(
            f"{passage} {make_numbered_words(0, 40, f'own{seed}x')}"
            for seed in range(50)
        ),
    ]
    node = {"holders": 52, "node": 0, "first": 0}
    rows = [
        (doc_id, 96, text, [node])
        for doc_id, text in enumerate([*texts, replace_random_words(texts[9], 1, 0)])
    ]
    schema = "id long, size long, text string, nodes array<struct<holders: long, node: long, first: long>>"
    nodes_by_doc = dict(
        values(
            prune_candidates(make_df(spark, rows, schema), SimilarityConfig()),
            "id",
            "nodes.node",
        )
    )
    assert (
        set(nodes_by_doc) == {0, 9, 51}
        and nodes_by_doc[0] == [0]
        and set(nodes_by_doc[9]) & set(nodes_by_doc[51])
        and 0 not in nodes_by_doc[9]
    )


def test_keeps_one_document_per_cluster_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        corpus(
            spark,
            [*rows, (6, f"{rows[-1][1]} and an ending"), (7, rows[3][1]), (8, "")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(corpus(spark, [])).collect() == []


def test_query_matches_sql(spark, snapshot):
    assert_corpus_query_matches_sql(similar_documents, spark, snapshot)
