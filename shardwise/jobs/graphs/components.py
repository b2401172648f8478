"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps rewire edges towards smaller ids while preserving connectivity, until each component is
a star centred on its smallest node. Chains are halved each time, so the step count is logarithmic
in a component's size rather than proportional to its diameter, and the edge count never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shardwise.jobs.graphs.adjacency import drop_incomplete_edges, to_undirected_edges
from shardwise.operators.joins import lookup_join
from shardwise.operators.sizing import coalesce_like
from shardwise.sources.tables import load_table
from shardwise.workspace import IterationStateTable


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the ``smallest`` node id in its component."""
    return _contract_to_stars(edges).selectExpr("high AS node", "low AS smallest")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's smallest node id and node count."""
    edges = drop_incomplete_edges(edges)
    stars = _contract_to_stars(edges)
    component_sizes = stars.groupBy("low").agg((count("*") + 1).alias("n_nodes"))
    leaves = lookup_join(stars, component_sizes, "low").select("high", "low", "n_nodes")
    roots = component_sizes.select("low", "low", "n_nodes")
    self_loops = edges.filter("src = dst").selectExpr("src", "src", "1L")
    return (
        leaves.union(roots)
        .union(self_loops)
        .groupBy(col("high").alias("node_id"))
        .agg(F.min("low").alias("component_id"), F.max("n_nodes").alias("n_nodes"))
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each node in ``link_pairs``, ignoring edge direction."""
    return label_components(load_table(spark, data_dir, "link_pairs"))


def _contract_to_stars(directed_edges: DataFrame) -> DataFrame:
    state_table = IterationStateTable()
    edges, _ = state_table.advance(
        coalesce_like(to_undirected_edges(directed_edges), directed_edges), count("*")
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        next_edges = (
            next(steps)(edges).groupBy("low", "high").agg(F.max("moved").alias("moved"))
        )
        edges, n_changed = state_table.advance(
            coalesce_like(next_edges, edges), count_if("moved")
        )
        unchanged_steps = 0 if n_changed else unchanged_steps + 1
    return edges.select("low", "high")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").selectExpr(
        "coalesce(smallest, low) AS low", "high", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _get_min_neighbours(edges), "high").selectExpr(
        "smallest AS low",
        "IF(low = smallest, high, low) AS high",
        "low != smallest AS moved",
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
