"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup_join
from wardlake.sources.folders import materialize, release_materialized


def cluster_by_shared_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Cluster rows that are transitively linked by equal non-null values in any of ``keys``.

    Returns each id with its ``cluster_id`` (the minimum id in the cluster) and ``cluster_size``.
    To avoid a pairwise self-join, each row links to the minimum id for each of its key values, and
    only those ids become graph nodes.
    """
    keys_df = materialize(df.select(id_column, *keys), "keys")
    linked_df = keys_df
    for key in keys:
        min_ids = keys_df.groupBy(key).agg(F.min(id_column).alias(f"first_{key}"))
        linked_df = lookup_join(linked_df, min_ids, [key], id_column)
    targets = F.array(*(f"first_{key}" for key in keys))
    node = F.coalesce(F.array_min(targets), F.col(id_column))
    nodes = materialize(
        linked_df.select(id_column, node.alias("node"), targets.alias("to")), "nodes"
    )

    roots = connected_components(nodes.select("node", F.explode("to")))
    members = lookup_join(nodes, roots, ["node"], id_column).select(
        id_column, F.coalesce("root", "node").alias("cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    clusters = lookup_join(members, sizes, ["cluster_id"], id_column)
    return clusters.select(id_column, "cluster_id", "cluster_size")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Root nodes are omitted. Self-loops and edges with a null endpoint are ignored. Each step releases
    the data materialized by the previous one.
    """
    endpoints = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("n_edges")
    )
    return nodes.filter("side = 0 AND n_edges > 1").isEmpty()


def _rewire_edges(
    edges: DataFrame, endpoint: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each edge to the minimum smaller neighbor (``lowest``) of its ``endpoint``, then apply ``transform``."""
    # Materialize both sides to files so adaptive query execution can split skewed partitions of high-degree nodes.
    min_neighbors = materialize(
        edges.groupBy(F.col("high").alias(endpoint)).agg(F.min("low").alias("lowest")),
        "lowest",
    )
    rewired_edges = materialize(
        transform(edges.join(min_neighbors, endpoint, "left")), "edges"
    )
    release_materialized(edges, min_neighbors)
    return rewired_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum smaller neighbor, if any."""
    return _rewire_edges(
        edges,
        "low",
        lambda df: df.select("high", F.coalesce("lowest", "low").alias("low")),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbors to its minimum neighbor."""
    needs_rewiring = F.col("low") != F.col("lowest")
    endpoints = [
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
    ]
    return _rewire_edges(edges, "high", lambda df: df.select(*endpoints).distinct())
