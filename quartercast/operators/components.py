"""Distributed connected components.

Edges are stored as `(node, root)` with `root < node`, and are rewritten until each non-root node has a single edge to
the minimum node of its component. The algorithm alternates large-star and small-star steps (Kiveris et al., 2014),
which shortens paths of any length geometrically and never increases the edge count. No step collects a node's
neighbours in one task, so even a hub with a third of all edges is not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from quartercast.functions.graphs import least_connected
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table


def _contract_within_batches(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its Arrow batch, as a map-side combine with no shuffle."""

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, node_indices = np.unique(batch.to_numpy(), return_inverse=True)
            root_indices = least_connected(node_indices.reshape(-1, 2), len(nodes))
            is_non_root = root_indices != np.arange(len(nodes))
            yield pd.DataFrame(
                {"node": nodes[is_non_root], "root": nodes[root_indices[is_non_root]]}
            )

    return edges.mapInPandas(contract_batches, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. each node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("member")
    )
    return degrees.where("member AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node (`root`), omitting the roots. Edges must have `root < node`."""
    edges = materialize_as_table(_contract_within_batches(edges.select("node", "root")))
    while not _has_converged(edges):
        edges = materialize_as_table(_large_star(edges))
        edges = materialize_as_table(_contract_within_batches(_small_star(edges)))
    return edges
