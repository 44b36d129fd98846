import math

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import embedding_dedup
from barlake.llm.classes import classes_of, merge_link_stats
from barlake.llm.cover_tree import build_tree, chord_distance, find_linked_nodes
from barlake.llm.embedding_dedup import find_near_duplicates, find_similar_pairs
from barlake.llm.queries import similar_embeddings
from barlake.operators.components import find_component_roots
from tests.llm.support import assert_corpus_query_matches_sql, with_conflicting_columns
from tests.support import make_df, values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_clustered_vectors(seed, dimensions, count=300):
    """Generate unit vectors that mix scattered points, clusters of varying spread, and exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(12, dimensions)))[
        rng.integers(0, 1 + np.arange(count) % 12)
    ]
    spreads = rng.choice([0, 1e-9, 0.05, 0.3, 3], (count, 1))
    return normalize_vectors(
        centres + spreads * rng.normal(size=centres.shape) / math.sqrt(dimensions)
    )


def get_node_slice(tree, node):
    return slice(
        tree.first_point[node], tree.first_point[node] + tree.point_count[node]
    )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree, order = build_tree(make_clustered_vectors(1, 5))
    assert sorted(order) == list(range(300))
    for node in np.flatnonzero(tree.radius > 1e-6):
        children = tree.children(np.array([node]))[0]
        level_radius = 2 ** math.ceil(math.log2(tree.radius[node]))
        centres = tree.points[tree.first_point[children]]
        assert tree.first_point[children[0]] == tree.first_point[node]
        assert tree.point_count[children].sum() == tree.point_count[node]
        assert tree.radius[children].max() <= level_radius / 2 + 1e-6
        assert (
            chord_distance(centres @ centres.T)[np.triu_indices(len(children), 1)].min()
            > level_radius / 2 - 1e-6
        )


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.999])
@pytest.mark.parametrize("dimensions", [1, 2, 6, 64])
def test_traversal_reports_each_link_once(dimensions, threshold):
    points = make_clustered_vectors(2, dimensions)
    left = build_tree(points[:170])[0]
    right = build_tree(points[170:])[0]
    link_counts = np.zeros((170, 130), int)
    for left_nodes, right_nodes, mask in find_linked_nodes(left, right, threshold):
        for row, column in zip(*np.nonzero(mask)):
            link_counts[
                get_node_slice(left, left_nodes[row]),
                get_node_slice(right, right_nodes[column]),
            ] += 1
    assert (link_counts == (left.points @ right.points.T >= threshold)).all()


def test_tight_clusters_are_accepted_or_pruned_at_root():
    noise = np.random.default_rng(3).normal(size=(500, 8)) / 100
    tree = build_tree(normalize_vectors(noise + np.eye(8)[0]))[0]
    distant_tree = build_tree(normalize_vectors(noise + np.eye(8)[1]))[0]
    assert [links.mask.shape for links in find_linked_nodes(tree, tree, 0.9)] == [
        (1, 1)
    ]
    assert list(find_linked_nodes(tree, distant_tree, 0.9)) == []


@pytest.mark.parametrize("dimensions", [4, 64])
def test_blocked_search_matches_brute_force(spark, any_scale, dimensions):
    points = make_clustered_vectors(4, dimensions)
    links = (points @ points.T >= 0.9) & ~np.eye(len(points), dtype=bool)
    roots = find_component_roots(len(points), *np.nonzero(links))
    vectors = make_df(spark, enumerate((3 * points).tolist()), VECTORS_SCHEMA)
    expected = [
        (i, links[i].sum(), roots[i], roots[i] == i) for i in range(len(points))
    ]
    assert values(find_near_duplicates(vectors, block_vectors=32)) == expected


def test_prunes_distant_block_pairs(spark, monkeypatch):
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    captured = []
    original_blocks = embedding_dedup._blocks
    monkeypatch.setattr(
        embedding_dedup,
        "_blocks",
        lambda *args: captured.append(original_blocks(*args)) or captured[0],
    )
    circle_vectors = make_df(
        spark,
        enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()),
        VECTORS_SCHEMA,
    )
    result = find_near_duplicates(
        circle_vectors, threshold=math.cos(2.5 * angles[1]), block_vectors=40
    )
    assert set(values(result, "n_links", "component_id")) == {(4, 0)}
    pairs = values(captured[0][1], "left", "right")
    assert len(pairs) < len({left for left, _ in pairs}) ** 2 / 10


def test_large_near_duplicate_group_emits_few_link_stats_per_vector(spark, monkeypatch):
    def spy_classes_of(members, distinct, link_stats):
        row_counts.append(link_stats.count())
        return classes_of(members, distinct, link_stats)

    points = normalize_vectors(
        1 + 0.15 * np.random.default_rng(6).normal(size=(1000, 64))
    )
    row_counts = []
    monkeypatch.setattr(embedding_dedup, "classes_of", spy_classes_of)
    result = find_near_duplicates(
        make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA), block_vectors=20
    )
    assert values(result, "n_links", "component_id") == [(999, 0)] * 1000
    assert row_counts[0] < 5 * len(points)


@pytest.mark.parametrize("held_rows", [1, 50, 10_000])
def test_merge_link_stats_preserves_sums_and_components(held_rows):
    def summarize(batches):
        ids, links, roots = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return (
            np.bincount(ids, links, 400).tolist(),
            find_component_roots(400, ids, roots).tolist(),
        )

    rng = np.random.default_rng(7)
    link_stats = [
        pa.record_batch([*rng.integers(0, 400, (3, n))], ["id", "links", "root"])
        for n in range(20)
    ]
    assert summarize(merge_link_stats(link_stats, held_rows)) == summarize(link_stats)


def test_pairs_and_membership_cover_all_links(spark):
    points = make_clustered_vectors(5, 6, count=120)
    pairs, membership = find_similar_pairs(
        make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA), block_vectors=32
    )
    canonical_ids = dict(values(membership))
    links = {
        (canonical_ids[left], canonical_ids[right])
        for left, right in zip(*np.nonzero(points @ points.T >= 0.9))
    }
    assert values(pairs) == sorted(
        (left, right) for left, right in links if left < right
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [-math.inf, 0.0, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 1.0, 0.0]),
        (20, [3.0, 1.0, 0.0]),
        (21, [3e300, 0.0, 1e300]),
        (22, [3.0, 1.0]),
        (23, [3e-300, 1e-300]),
        (24, [3.0, 1.0, 0.0, 0.0]),
        (None, [3.0, 1.0, 0.0]),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA)), block_vectors=2
    )
    assert values(result, "vec_id", "n_links", "component_id") == [
        *((i, 0, i) for i in range(len(invalid_vectors))),
        *[(20, 1, 20), (21, 1, 20), (22, 1, 22), (23, 1, 22), (24, 0, 24)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, [], VECTORS_SCHEMA)).collect() == []


def test_query_matches_equivalent_sql(spark, snapshot):
    assert_corpus_query_matches_sql(similar_embeddings, spark, snapshot)
