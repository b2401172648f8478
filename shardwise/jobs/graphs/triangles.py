"""Triangle counts by intersecting degree-ordered adjacency lists (Schank and Wagner, 2005)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from shardwise.jobs.graphs.adjacency import (
    drop_incomplete_edges,
    get_edge_endpoints,
    to_undirected_edges,
)
from shardwise.operators.aggregation import count_by
from shardwise.operators.joins import HotKeys, lookup_join
from shardwise.sources.tables import load_table
from shardwise.workspace import materialize


def count_triangles(directed_edges: DataFrame) -> DataFrame:
    """Count each node's neighbours and the triangles it belongs to."""
    directed_edges = drop_incomplete_edges(directed_edges)
    edges = materialize(to_undirected_edges(directed_edges))
    degrees = materialize(
        count_by(get_edge_endpoints(edges.toDF("src", "dst")), "node_id")
    )

    # Each triangle is found exactly once, at the edge between its two lowest-degree nodes.
    adjacency = materialize(_build_oriented_adjacency(edges, degrees))
    triangles = lookup_join(
        _find_triangle_candidates(adjacency),
        adjacency.toDF("second", "above"),
        "second",
    ).selectExpr("first", "second", "explode(array_intersect(thirds, above)) AS third")
    triangle_nodes = triangles.selectExpr(
        "explode(array(first, second, third))", "0L", "1L"
    )
    self_loops = directed_edges.filter("src = dst").selectExpr("src", "0L", "0L")
    return (
        degrees.selectExpr("node_id", "cnt", "0L AS triangles")
        .union(triangle_nodes)
        .union(self_loops)
        .groupBy("node_id")
        .agg(
            F.sum("cnt").alias("n_neighbours"), F.sum("triangles").alias("n_triangles")
        )
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbour and triangle counts for each node in ``link_pairs``."""
    return count_triangles(load_table(spark, data_dir, "link_pairs"))


def _build_oriented_adjacency(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Build each node's ascending list ``above`` of neighbours that rank higher by (degree, id).

    With m edges, no list exceeds sqrt(2m) entries, and a hub node's list is almost empty.
    """
    with_low_degree = lookup_join(edges, degrees.toDF("low", "low_degree"), "low")
    with_degrees = lookup_join(
        with_low_degree,
        degrees.toDF("high", "high_degree"),
        "high",
        hot_keys=HotKeys(edges, "high"),
    )
    oriented_edges = with_degrees.selectExpr(
        "IF(low_degree <= high_degree, low, high) AS node_id",
        "IF(low_degree <= high_degree, high, low) AS neighbour",
        "greatest(low_degree, high_degree) AS degree",
    )
    sorted_neighbours = sort_array(collect_list(struct("degree", "neighbour")))
    return oriented_edges.groupBy("node_id").agg(
        sorted_neighbours["neighbour"].alias("above")
    )


def _find_triangle_candidates(adjacency: DataFrame) -> DataFrame:
    """Return each edge with its candidate ``thirds``: neighbours ranked above both endpoints."""
    edges = adjacency.selectExpr(
        "node_id AS first", "above", "posexplode(above) AS (place, second)"
    )
    return edges.filter("place + 1 < size(above)").selectExpr(
        "first", "second", "slice(above, place + 2, size(above)) AS thirds"
    )
