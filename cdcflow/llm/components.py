"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``pairs`` is a two-column edge list. Each step only aggregates a node's minimum neighbour, so
    adjacency lists are never collected. The number of steps is logarithmic in the path length.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    edges = scratch.save(pairs.select(*endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, scratch), scratch)
    return edges


def add_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. An isolated node is its own root."""
    joined = salted_join(df, components, ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").count() == 0


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = salted_join(edges, min_neighbors, ["root"], "left")
    return scratch.save(joined.selectExpr("node", "coalesce(least, root) AS root"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(edges, min_neighbors, ["node"], "inner")
    return scratch.save(
        joined.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()
    )
