"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Both steps preserve connectivity while linking nodes to progressively smaller ones. The number of iterations
is logarithmic in the length of the longest path. Edges run from ``node`` to a smaller ``root``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barlake.operators.skew import join_lookup
from barlake.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    while True:
        edges = materialize(
            edges.distinct()
            .mapInPandas(_compute_local_components, edges.schema)
            .distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph on nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_local_components(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Compute components within each batch of edges. This saves iterations and never increases the edge count."""
    for batch in batches:
        nodes, endpoints = np.unique(batch.to_numpy().ravel(), return_inverse=True)
        roots = nodes[
            find_component_roots(len(nodes), endpoints[0::2], endpoints[1::2])
        ]
        yield pd.DataFrame({"node": nodes, "root": roots})[nodes != roots]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    node_flags = endpoints.groupBy("name").agg(
        (bool_or(col("end") == "node") & (count("*") > 1)).alias("busy")
    )
    return node_flags.where("busy").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left", spread_by="node")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges, _find_min_neighbours(edges), ["node"], "inner", spread_by="root"
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(source_node.alias("node"), col("smallest").alias("root"))
