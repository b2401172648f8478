"""Native Spark per-key aggregations with map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from shardwise.functions.numbers import exact_sum
from shardwise.operators.sequences import running_totals

_TASKS_PER_MERGE = 512


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count per key as ``cnt``."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"))


def sum_by(df: DataFrame, keys: Sequence[Column | str], value_col: str) -> DataFrame:
    """Return the row count (``cnt``) and exact sum of ``value_col`` (``total``) per key."""
    return df.groupBy(*keys).agg(
        count("*").alias("cnt"), exact_sum(value_col).alias("total")
    )


def collect_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_values`` and an ascending ``values`` array per key, keeping nulls and duplicates.

    Each array is a single row and must fit in memory. Use ``collect_pages`` for skewed keys.
    """
    # Wrap values in a struct because collect_list drops bare nulls.
    sorted_values = sort_array(collect_list(struct(value_col)))[value_col]
    return df.groupBy(*keys).agg(
        count("*").alias("n_values"), sorted_values.alias("values")
    )


def collect_pages(
    df: DataFrame, keys: Sequence[str], value_col: str, page_size: int
) -> DataFrame:
    """Like ``collect_values``, but paginate each array into rows with a 1-based ``page_no``.

    No task has to process all rows for a key, so arbitrarily skewed keys are supported.
    """
    if page_size < 1:
        raise ValueError(f"the page size must be at least 1, not {page_size}")
    one = lit(1)
    numbered_df = running_totals(
        df.select(*keys, value_col),
        keys,
        [value_col],
        {"_place": one},
        overall={"n_values": one},
    )
    paged_df = numbered_df.withColumn(
        "page_no", expr(f"(_place - 1) div {page_size:d} + 1")
    )
    page_values = sort_array(collect_list(struct(value_col)))[value_col]
    return paged_df.groupBy(*keys, "page_no", "n_values").agg(
        page_values.alias("values")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark
    applies the group limit within each input partition, so only those candidates are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def tree_merge_key() -> Column:
    """Return an extra grouping key for tree aggregation of sketches.

    Without it, one task would merge a group's sketches from every map task of the job.
    """
    return expr(f"spark_partition_id() div {_TASKS_PER_MERGE}").alias("_merge_group")
