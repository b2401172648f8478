"""Sparse matrix operations on edge lists, with ``src`` as the row and ``dst`` as the column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shardwise.functions.numbers import exact_sum
from shardwise.operators.joins import tiled_join
from shardwise.sources.tables import load_table
from shardwise.workspace import materialize


def to_matrix_entries(edges: DataFrame) -> DataFrame:
    """Sum edge weights into a ``value`` per ``row_id`` and ``col_id``, keeping non-zero entries."""
    return (
        edges.filter("src IS NOT NULL AND dst IS NOT NULL")
        .groupBy(col("src").alias("row_id"), col("dst").alias("col_id"))
        .agg(exact_sum("weight").alias("value"))
        .filter("value != 0")
    )


def multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices exactly and return the non-zero ``product`` entries.

    Terms from a dense column and row are spread across tasks to limit skew; see ``tiled_join``.
    """
    terms = tiled_join(
        left.selectExpr("row_id", "col_id AS middle", "value AS factor"),
        right.selectExpr("row_id AS middle", "col_id", "value"),
        "middle",
    )
    term = expr("CAST(factor AS decimal(19, 0)) * value")
    products = terms.groupBy("row_id", "col_id").agg(exact_sum(term).alias("product"))
    return products.filter("product != 0")


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the ``link_pairs`` adjacency matrix to get the total weight of two-hop paths."""
    entries = materialize(to_matrix_entries(load_table(spark, data_dir, "link_pairs")))
    return multiply_matrices(entries, entries)
