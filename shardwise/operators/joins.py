"""Equi-joins that handle data skew in the join key.

Adaptive query execution (AQE) skips skew-join optimization when one side comes directly from an
aggregate, as it usually does here, and detects skew from a join's input size only. These joins
handle hot keys explicitly.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shardwise.operators.sizing import (
    fits_broadcast,
    approx_sample,
    estimate_partition_count,
)
from shardwise.session import shuffle_partitions

_SAMPLE_ROWS_PER_SHARE = 50
_SALT = "_salt"


class HotKeys:
    """Keys estimated by sampling to fill at least half of an average shuffle partition.

    Detection is lazy and finds at most twice as many keys as there are shuffle partitions. If
    ``df`` has one row per key, pass its row count column as ``counted`` to skip sampling.
    """

    def __init__(self, df: DataFrame, key: str, counted: str | None = None):
        self._keys = df.select(col(key).alias("key"))
        self._counts = df.select(key, counted).toDF("key", "count") if counted else None

    @cached_property
    def values(self) -> list:
        """The hot key values, which may include null."""
        num_shares = 2 * shuffle_partitions(self._keys.sparkSession)
        if (counts := self._counts) is None:
            sample_df = approx_sample(self._keys, _SAMPLE_ROWS_PER_SHARE * num_shares)
            counts = sample_df.groupBy("key").count()
        total = counts.agg(F.sum("count")).scalar()
        return [
            row.key
            for row in counts.filter(col("count") * num_shares >= total).collect()
        ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per ``key``. Null keys never match.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise only its hot-key
    rows are broadcast, so rows with hot keys are never shuffled and the rest use a regular join.

    Args:
        rows: The large side. It is scanned more than once, so materialize it if it is expensive.
        lookup_df: The lookup table, unique by key.
        key: The join key column, present on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot_keys: The hot keys of ``rows``, if already known or cheaper to compute elsewhere.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    hot_values = (hot_keys or HotKeys(rows, key)).values
    if not hot_values:
        return rows.join(lookup_df, key, how)

    values = [value for value in hot_values if value is not None]
    is_hot = col(key).isNull() | col(key).isin(values)
    hot_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(col(key).isin(values))), key, how
    )
    return rows.filter(~is_hot).join(lookup_df, key, how).unionByName(hot_df)


@contextmanager
def repeated_lookup(rows: DataFrame, key: str) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that joins successive lookup tables to ``rows``, for iterative jobs.

    ``rows`` is partitioned, sorted and cached, so each join shuffles only its lookup table. Hot
    keys are salted across all partitions, and their lookup rows are replicated for every salt.
    The lookup table appears once in the plan, so joins can be chained. Lost partitions are
    recomputed from ``rows``. The function takes the lookup table and ``how``: ``inner``, or
    ``right`` to keep unmatched lookup rows.
    """
    non_null_df = rows.filter(isnotnull(key))
    hot_values = HotKeys(non_null_df, key).values
    is_hot = col(key).isin(hot_values)
    join_keys = [key, _SALT] if hot_values else [key]
    num_partitions = estimate_partition_count(
        rows, shuffle_partitions(rows.sparkSession)
    )
    row_salt = when(is_hot, pmod(F.hash("*"), lit(num_partitions))).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    salted_df = non_null_df.withColumn(_SALT, row_salt).repartition(
        num_partitions, *join_keys
    )
    cached_df = salted_df.sortWithinPartitions(join_keys).persist()

    def join(lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        salted_lookup_df = lookup_df.withColumn(_SALT, explode(all_salts))
        return cached_df.join(salted_lookup_df, join_keys, how).drop(_SALT)

    try:
        # Materialize the cache, since the planner only sees its partitioning once it is populated.
        cached_df.count()
        yield join
    finally:
        cached_df.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated inputs, balanced by output size.

    A key with more matches than an average partition is split into a grid of tiles. Each left row
    is replicated across one grid row and each right row across one grid column, so every match
    occurs in exactly one tile. Both inputs are scanned twice, so materialize expensive ones first.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    grids_df = broadcast(_plan_grids(left, right, key, 2 * num_partitions))

    def assign_tiles(df: DataFrame, hash_axis: str, copy_axis: str) -> DataFrame:
        buckets, copies = (
            coalesce(f"{axis}s", lit(1)) for axis in (hash_axis, copy_axis)
        )
        tiled_df = df.join(grids_df, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), buckets).alias(hash_axis),
            explode(sequence(lit(0), copies - 1)).alias(copy_axis),
        )
        # An explicit count stops Spark from coalescing partitions based on the join's input size.
        return tiled_df.repartition(num_partitions, key, "_row", "_column")

    tiled_dfs = assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    )
    return (
        tiled_dfs[0]
        .join(tiled_dfs[1], [key, "_row", "_column"])
        .drop("_row", "_column")
    )


def _plan_grids(
    left: DataFrame, right: DataFrame, key: str, num_shares: int
) -> DataFrame:
    """Return grid dimensions for each key that exceeds ``1 / num_shares`` of the total join work.

    The result has fewer than ``num_shares`` rows.
    """
    union_df = left.selectExpr(key, "1 AS n_left", "0 AS n_right").unionByName(
        right.selectExpr(key, "0 AS n_left", "1 AS n_right")
    )
    # Add one to each side so that an unmatched hot key is still weighted by its row count.
    sizes_df = (
        union_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(expr("sum(n_left) + 1D AS n_left"), expr("sum(n_right) + 1D AS n_right"))
        .withColumn("work", expr("n_left * n_right"))
    )
    tile_size = sizes_df.agg(F.sum("work")).scalar() / num_shares
    hot_df = sizes_df.withColumn("tiles", ceil(col("work") / tile_size)).filter(
        "tiles > 1"
    )
    # Tiles with equal numbers of left and right rows minimize replication.
    rows_sql = "least(tiles, ceil(sqrt(tiles * n_left / n_right)))"
    return hot_df.selectExpr(
        key, f"{rows_sql} AS _rows", f"ceil(tiles / {rows_sql}) AS _columns"
    )
