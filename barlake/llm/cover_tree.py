"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer et al., ICML 2006; Curtin et al., ICML 2013).

Each level covers a node's points with balls of half the radius of the level above. The centers are points more than
that radius apart, and the first is the node's own center, so the levels are nested. Levels at which a node would
have a single child are not stored. The metric is chord distance: ``distance ** 2 = 2 - 2 * cosine``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barlake.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

# A chord distance computed from a cosine is only accurate to the square root of the cosine's rounding error.
CHORD_ERROR = 1e-6

# Cosines within this rounding tolerance of the threshold count as meeting it.
_COSINE_ERROR = 1e-14

_BATCH_ROWS = 64


class CoverTree(NamedTuple):
    """An array-backed cover tree in which each node is a contiguous range of ``points``, starting with its center.

    All other fields have one entry per node. Node 0 is the root, and siblings are stored contiguously. A leaf holds
    one point and is its own only child. ``radius`` is the distance from a node's center to its farthest point.
    """

    points: np.ndarray
    first_point: np.ndarray
    point_count: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        return concat_ranges(
            self.first_child[nodes], self.child_count[nodes]
        ), sizes_to_segment_ids(self.child_count[nodes])


class LinkedNodes(NamedTuple):
    """Node pairs: if ``mask[i, j]`` is set, every point in ``left[i]`` is linked to every point in ``right[j]``."""

    left: np.ndarray
    right: np.ndarray
    mask: np.ndarray


def chord_distance(cosine: float | np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between two unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from one or more unit vectors and return it with the permutation applied to them."""
    order = np.arange(len(points))
    ranges, nodes = [(0, len(points))], []
    for start, count in ranges:
        if count == 1:
            nodes.append((start, count, 0.0, len(nodes), 1))
            continue
        indices = order[start : start + count]
        radius = float(chord_distance(points[indices] @ points[indices[0]]).max())
        assignments = (
            _build_greedy_cover(points[indices], 2.0 ** np.ceil(np.log2(radius) - 1))
            if radius > CHORD_ERROR
            else None
        )
        if assignments is None or not assignments.any():
            assignments = np.arange(count)
        order[start : start + count] = indices[np.argsort(assignments, kind="stable")]
        sizes = np.unique(assignments, return_counts=True)[1]
        nodes.append((start, count, radius, len(ranges), len(sizes)))
        ranges += zip((start + sizes_to_offsets(sizes)[:-1]).tolist(), sizes.tolist())
    return CoverTree(points[order], *map(np.array, zip(*nodes))), order


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[LinkedNodes]:
    """Yield node pairs that cover each left-right point pair with cosine similarity >= ``threshold`` exactly once.

    A node pair is pruned if its balls are too far apart to contain a match, and accepted if they are close enough that
    all points match. Otherwise the children are compared. Each step batches many pairs into one matrix product.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, np.int64)
    float32_error = np.float64(np.finfo(np.float32).eps) * (left.points.shape[1] + 2)
    stack = [LinkedNodes(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, pending = stack.pop()
        right_centers = right.points[right.first_point[right_nodes]]
        right_radii = right.radius[right_nodes]
        right_centers_f32 = np.ascontiguousarray(right_centers.T, np.float32)
        undecided = np.zeros_like(pending)
        for start in range(0, len(left_nodes), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            nodes = left_nodes[rows]
            left_centers = left.points[left.first_point[nodes]]
            # Prefilter with the same bound in float32, using the batch's largest radius. This prunes most columns.
            min_distances = chord_distance(
                (left_centers.astype(np.float32) @ right_centers_f32).max(axis=0)
                + float32_error
            )
            candidates = np.flatnonzero(
                min_distances - left.radius[nodes].max() - right_radii
                <= max_distance + CHORD_ERROR
            )
            if not len(candidates):
                continue
            cosines = left_centers @ right_centers[candidates].T
            active = pending[rows].take(candidates, axis=1)
            accepted = active & (cosines >= threshold - _COSINE_ERROR)
            is_leaf_pair = (left.point_count[nodes, None] == 1) & (
                right.point_count[right_nodes[candidates]] == 1
            )
            if len(internal_columns := np.flatnonzero(~is_leaf_pair.all(axis=0))):
                margin = max_distance - chord_distance(cosines[:, internal_columns])
                slack = (
                    left.radius[nodes, None]
                    + right_radii[candidates[internal_columns]]
                    + CHORD_ERROR
                )
                active_internal = (
                    active[:, internal_columns] & ~is_leaf_pair[:, internal_columns]
                )
                accepted[:, internal_columns] = np.where(
                    active_internal, margin >= slack, accepted[:, internal_columns]
                )
                undecided[rows, candidates[internal_columns]] = active_internal & (
                    np.abs(margin) < slack
                )
            if accepted.any():
                yield LinkedNodes(nodes, right_nodes[candidates], accepted)
        is_leaf = left.point_count[left_nodes] == 1
        for rows in (is_leaf, ~is_leaf):
            stack += _expand_child_pairs(
                left, right, LinkedNodes(left_nodes[rows], right_nodes, undecided[rows])
            )


def _expand_child_pairs(
    left: CoverTree, right: CoverTree, undecided: LinkedNodes
) -> list[LinkedNodes]:
    """Expand undecided node pairs into child pairs. Left nodes are sorted by radius to tighten per-batch bounds."""
    rows = np.flatnonzero(undecided.mask.any(axis=1))
    columns = np.flatnonzero(undecided.mask.any(axis=0))
    if not len(rows):
        return []
    left_nodes, left_parents = left.children(undecided.left[rows])
    right_nodes, right_parents = right.children(undecided.right[columns])
    by_radius = np.argsort(left.radius[left_nodes], kind="stable")
    return [
        LinkedNodes(
            left_nodes[by_radius],
            right_nodes,
            undecided.mask[:, columns[right_parents]][rows[left_parents[by_radius]]],
        )
    ]


def _build_greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily cover the points, in order, with balls of the given radius and return each point's center index."""
    centers = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centers < 0)):
        within_radius = (
            points[unassigned[:_BATCH_ROWS]] @ points[unassigned].T >= 1 - radius**2 / 2
        )
        for center, mask in zip(unassigned.tolist(), within_radius):
            if centers[center] < 0:
                covered = unassigned[mask]
                centers[covered[centers[covered] < 0]] = centers[center] = center
    return centers
