"""PageRank (Page et al., 1999), checkpointed every iteration so an interrupted run can resume.

Checkpoints store each node's out-``degree`` and ``rank`` (its score times the node count).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shardwise.filesystem import is_committed
from shardwise.jobs.graphs.adjacency import drop_incomplete_edges
from shardwise.operators.joins import repeated_lookup
from shardwise.sources.datasets import write_once
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path


def compute_pagerank(
    raw_edges: DataFrame,
    checkpoint_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each node's ``score``. Dangling nodes distribute their score across all nodes.

    Rerunning with the same edges, directory and damping resumes from the last completed iteration
    in ``checkpoint_dir``.
    """
    spark = raw_edges.sparkSession
    paths = [f"{checkpoint_dir}/iteration-{i}" for i in range(iterations + 1)]
    edges = write_once(
        drop_incomplete_edges(raw_edges).distinct(), f"{checkpoint_dir}/edges"
    )
    schema = write_once(_initial_state(edges), paths[0]).schema
    last_completed = max(i for i, path in enumerate(paths) if is_committed(spark, path))
    state = spark.read.schema(schema).parquet(paths[last_completed])
    n_nodes = state.count()
    if not n_nodes:
        return state.selectExpr("node_id", "rank AS score")

    with repeated_lookup(edges, "src") as join_out_edges:
        for path in paths[last_completed + 1 :]:
            dangling_mass = (
                state.filter("degree = 0").agg(zeroifnull(F.sum("rank"))).scalar()
            )
            non_dangling = state.filter("degree > 0")
            contributions = join_out_edges(
                non_dangling.selectExpr("node_id AS src", "rank / degree AS share")
            )
            next_state = _run_iteration(
                state,
                contributions,
                1 - damping + damping * dangling_mass / n_nodes,
                damping,
            )
            state = write_once(next_state, path)
    return state.select("node_id", (col("rank") / n_nodes).alias("score"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each node in ``link_pairs`` after ten iterations."""
    return compute_pagerank(
        load_table(spark, data_dir, "link_pairs"), new_temp_path(spark, "pagerank")
    )


def _initial_state(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (node_id, outgoing)")
    return endpoints.groupBy("node_id").agg(
        F.sum("outgoing").alias("degree"), lit(1.0).alias("rank")
    )


def _run_iteration(
    state: DataFrame, contributions: DataFrame, base_rank: Column, damping: float
) -> DataFrame:
    """Sum contributions per node, using map-side partial aggregation to avoid skew on hub nodes.

    Unioning the old state as zero shares keeps nodes with no contributions, without a second join.
    """
    return (
        contributions.selectExpr("dst AS node_id", "0L AS degree", "share")
        .unionByName(state.selectExpr("node_id", "degree", "0D AS share"))
        .groupBy("node_id")
        .agg(
            F.max("degree").alias("degree"),
            (base_rank + damping * F.sum("share")).alias("rank"),
        )
    )
