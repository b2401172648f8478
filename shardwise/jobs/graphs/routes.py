"""Single-target shortest paths using frontier-based Bellman-Ford relaxation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, desc, expr

from shardwise.jobs.graphs.adjacency import get_edge_endpoints
from shardwise.operators.joins import lookup_join, repeated_lookup
from shardwise.sources.tables import load_table
from shardwise.workspace import AppendOnlyTable, IterationStateTable, materialize

_HOPS_PER_ITERATION = 6


def compute_shortest_paths(
    raw_edges: DataFrame, target: int | None = None
) -> DataFrame:
    """Compute each node's shortest ``distance`` to ``target`` and the fewest ``hops`` at that cost.

    Both are null if the target is unreachable. Edges with a null field or a negative weight are
    ignored. The target defaults to the node with the highest in-degree.
    """
    edges = materialize(
        raw_edges.filter("src IS NOT NULL AND dst IS NOT NULL AND weight >= 0")
        .groupBy("src", "dst")
        .agg(F.min("weight").cast("bigint").alias("cost"), expr("1L AS length"))
    )
    if target is None:
        max_in_degree_row = (
            edges.groupBy("dst").count().orderBy(desc("count"), "dst").first()
        )
        target = max_in_degree_row.dst if max_in_degree_row else 0
    distances = _relax_edges(
        _compress_chains(edges.filter(col("src") != target)), target
    )
    return get_edge_endpoints(edges).distinct().join(distances, "node_id", "left")


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from each node in ``link_pairs`` to the highest in-degree node."""
    return compute_shortest_paths(load_table(spark, data_dir, "link_pairs"))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Replace each edge in a one-way or bidirectional chain with a shortcut to the chain's end.

    Relaxation advances one edge per step, whereas pointer doubling crosses a chain in O(log n)
    steps. Once the unresolved count stops decreasing, the remaining chains are cycles with no exit.
    """
    out_edges = edges.filter("src != dst")
    chain_nodes = (
        out_edges.groupBy("src")
        .agg(count("*").alias("n"), array(F.min("dst"), F.max("dst")).alias("ways"))
        .filter("n <= 2")
        .drop("n")
    )
    state_table = IterationStateTable()
    unresolved_count_expr = count("next_link")
    shortcuts, n_unresolved = state_table.advance(
        _get_chain_edges(out_edges, chain_nodes), unresolved_count_expr
    )
    while n_unresolved:
        successors = shortcuts.selectExpr("link AS next_link", "struct(*) AS onward")
        doubled = lookup_join(shortcuts, successors, "next_link", "left").selectExpr(
            "link",
            "src",
            "coalesce(onward.dst, dst) AS dst",
            "cost + coalesce(onward.cost, 0) AS cost",
            "length + coalesce(onward.length, 0) AS length",
            "onward.next_link",
        )
        shortcuts, n_still_unresolved = state_table.advance(
            doubled, unresolved_count_expr
        )
        n_unresolved = n_still_unresolved if n_still_unresolved < n_unresolved else 0
    return lookup_join(out_edges, chain_nodes, "src", "left_anti").unionByName(
        shortcuts.select(out_edges.columns)
    )


def _get_chain_edges(out_edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Return the out-edges of chain nodes, setting ``next_link`` where the successor is unique.

    A shortest path never backtracks, so the reverse edge does not count as a successor.
    """
    chain_edges = lookup_join(out_edges, chain_nodes, "src", "left_semi")
    with_successors = lookup_join(
        chain_edges, chain_nodes.withColumnRenamed("src", "dst"), "dst", "left"
    )
    return with_successors.withColumn(
        "ways", array_distinct(expr("array_remove(ways, src)"))
    ).selectExpr(
        "concat(src, '>', dst) AS link",
        *out_edges.columns,
        "IF(size(ways) = 1, concat(dst, '>', ways[0]), NULL) AS next_link",
    )


def _relax_edges(edges: DataFrame, target: int) -> DataFrame:
    """Relax edges to convergence and return distance and hops for nodes that reach ``target``.

    Each iteration relaxes several hops in one query plan and persists only the improved paths.
    """
    path_table = AppendOnlyTable()
    improved_paths = edges.sparkSession.sql(
        "SELECT bigint(?) AS node_id, 0L AS distance, 0L AS hops, true AS open",
        [target],
    )
    with repeated_lookup(edges, "dst") as join_in_edges:
        while True:
            improved_paths, all_paths = path_table.extend(improved_paths)
            best_paths = all_paths.groupBy("node_id").agg(
                expr("min(struct(distance, hops)) AS known")
            )
            improved_paths = improved_paths.filter("open")
            if improved_paths.isEmpty():
                return best_paths.select("node_id", "known.*")
            for _ in range(_HOPS_PER_ITERATION):
                improved_paths = _relax_one_hop(
                    improved_paths, best_paths, join_in_edges
                )


def _relax_one_hop(
    improved_paths: DataFrame, best_paths: DataFrame, join_in_edges: Callable
) -> DataFrame:
    """Expand the frontier (``open`` paths) by one hop; new improvements form the next frontier."""
    paths_by_dst = improved_paths.withColumn("dst", col("node_id"))
    current_and_candidate = """stack(2,
        node_id, distance, hops, false,
        IF(open, src, NULL), distance + cost, hops + length, true
    ) AS (node_id, distance, hops, open)"""
    # The current path wins ties with a candidate, so only a strict improvement reopens a node.
    return (
        join_in_edges(paths_by_dst, "right")
        .selectExpr(current_and_candidate)
        .filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(expr("min(struct(distance, hops, open)) AS best"))
        .join(best_paths, "node_id", "left")
        .filter("known IS NULL OR struct(best.distance, best.hops) < known")
        .select("node_id", "best.*")
    )
