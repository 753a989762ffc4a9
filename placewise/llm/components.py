"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.operators.lookup import with_group_aggregates
from placewise.workspace import materialize_as_parquet


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select("root", "node")).toDF("centre", "neighbour")


def _with_min_neighbour(adjacency: DataFrame) -> DataFrame:
    return with_group_aggregates(
        adjacency, ["centre"], F.min("neighbour").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > centre"
    )
    return adjacency.select("neighbour", F.least("centre", "least")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    adjacency = _with_min_neighbour(edges.toDF("centre", "neighbour"))
    node = F.coalesce(F.nullif("neighbour", "least"), "centre")
    return adjacency.select(node, "least").toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < centre AND links > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. The edge count never grows, a path graph converges in a
    logarithmic number of iterations, and high-degree nodes are spread across many tasks.
    """
    endpoints = edges.toDF("one", "other").filter("one != other")
    edges = endpoints.select(F.greatest("one", "other"), F.least("one", "other")).toDF(
        "node", "root"
    )
    edges = materialize_as_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)).distinct())
    return edges
