"""Outgoing and incoming adjacency lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from shardwise.operators.aggregation import collect_pages, collect_values
from shardwise.sources.tables import load_table


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Select ``src`` and ``dst``, dropping edges where either is null."""
    return edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge as ``node_id``, keeping duplicates."""
    return edges.select(explode(array("src", "dst")).alias("node_id"))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges as ``low`` and ``high`` node ids, excluding self-loops."""
    non_loop_edges = edges.filter("src != dst")
    return non_loop_edges.selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high"
    ).distinct()


def outgoing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's ``targets`` in ascending order, keeping nulls and duplicates."""
    adjacency = collect_values(
        load_table(spark, data_dir, "link_pairs"), ["src"], "dst"
    )
    return adjacency.withColumnRenamed("values", "targets")


def reverse_links(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Return each node's distinct ``sources`` in ascending order, paginated to handle hub nodes."""
    edges = drop_incomplete_edges(load_table(spark, data_dir, "link_pairs")).distinct()
    pages = collect_pages(edges, ["dst"], "src", page_size)
    return pages.selectExpr(
        "dst", "page_no", "values AS sources", "n_values AS n_sources"
    )
