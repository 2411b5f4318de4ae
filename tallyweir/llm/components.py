"""Connected components of a graph with 64-bit integer node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.skew import skew_join
from tallyweir.sources.scratch import materialize_with_cleanup, materialize


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _contract_stars(edges_df: DataFrame) -> DataFrame:
    """Run a large-star step, which replaces each edge's smaller endpoint with its minimum neighbour, then small-star."""
    root_min_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    large_star_df = skew_join(edges_df, root_min_df, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    node_min_df = _min_neighbours(large_star_df)
    rewired_df = (
        skew_join(large_star_df, node_min_df, ["node"])
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return node_min_df.union(rewired_df).toDF("node", "root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("downwards")).union(
        edges_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("downwards").alias("downwards"), F.count("*").alias("degree")
    )
    return degrees_df.filter("downwards = 1 and degree > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Star contraction (Kiveris et al. 2014) converges in a logarithmic number of iterations and never increases the
    edge count. Neighbours are only aggregated and joined, never collected, so there is no limit on node degree.
    """

    def contract_until_converged() -> DataFrame:
        node = F.greatest(*edges_df.columns).alias("node")
        root = F.least(*edges_df.columns).alias("root")
        current_df = materialize(
            edges_df.select(node, root).filter("node != root").distinct(), "links"
        )
        while not _is_star_forest(current_df):
            current_df = materialize(_contract_stars(current_df), "links")
        return current_df

    return materialize_with_cleanup(
        edges_df.sparkSession, "components", contract_until_converged
    )
