"""Running totals, row numbers and lagged values over groups of any size.

A regular window processes a whole group in one task. These operators split each group into *blocks*
of consecutive rows, apply the window per block, and join in the carry-over from earlier blocks. The
rows are shuffled once; the carry-over is computed from one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shardwise.functions.sharding import range_partition_id
from shardwise.operators.sizing import sample_range_bounds, estimated_bytes
from shardwise.session import shuffle_partitions
from shardwise.workspace import materialize

_BLOCK = "_block"
_BLOCKS_PER_PARTITION = 4
_SAMPLE_ROWS_PER_BLOCK = 25
_MIN_BLOCK_BYTES = 16 << 10
_MAX_BLOCK_BYTES = 64 << 20


def file_block(df: DataFrame, position_col: str, bytes_per_unit: int = 1) -> Column:
    """Compute a block number from a file byte offset, or from a row number given the row size.

    Blocks are small enough to give every partition several, and never span more than 64 MiB.
    """
    size = estimated_bytes(df) // (
        _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    units_per_block = (
        max(_MIN_BLOCK_BYTES, min(size, _MAX_BLOCK_BYTES)) // bytes_per_unit
    )
    return shiftright(position_col, units_per_block.bit_length() - 1)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    *,
    overall: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add sums over each group of ``keys``, sorted by ``order`` ascending with nulls first.

    Args:
        df: The input rows. Rows that tie on ``order`` are consecutive within a single block.
        keys: The grouping columns. Null is treated as a regular key. Empty for one global group.
        order: The columns to sort each group by.
        running: Maps new column names to non-null expressions, summed through the current row.
        overall: Maps new column names to non-null expressions, summed over the whole group.
        block: A block number, non-decreasing in ``order``, with a bounded row count per block. If
            omitted, ``df`` is materialized and its large groups are split at sampled range bounds.
    """
    blocked_df = (
        _assign_sampled_blocks(df, keys, order)
        if block is None
        else _assign_blocks(df, keys, block)
    )
    exprs = {**running, **(overall or {})}

    def sum_over(name: str, expr: Column | str, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if name in running else Window.unboundedFollowing
        return F.sum(expr).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    block_window = _block_window()
    carry_df = (
        blocked_df.filter(f"{_BLOCK}.number IS NOT NULL")
        .groupBy(_BLOCK)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            _BLOCK,
            *(
                (sum_over(name, name, block_window) - col(name)).alias(f"_{name}")
                for name in exprs
            ),
        )
        .filter(" OR ".join(f"_{name} != 0" for name in exprs))
    )
    row_window = Window.partitionBy(_BLOCK).orderBy(*order)
    return (
        blocked_df.withColumns(
            {name: sum_over(name, exprs[name], row_window) for name in exprs}
        )
        .join(carry_df, _BLOCK, "left")
        .withColumns({name: col(name) + zeroifnull(f"_{name}") for name in exprs})
        .drop(*carry_df.columns)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    block: Column | None = None,
) -> DataFrame:
    """Add column ``name``, the 1-based row number within each group. See ``running_totals``."""
    return running_totals(df, keys, order, {name: lit(1)}, block=block)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first row.

    ``order`` must be unique and non-null within a group. For ``block``, see ``running_totals``.
    """
    blocked_df = _assign_blocks(df, keys, block)
    values = struct(*columns)
    carry_df = (
        blocked_df.groupBy(_BLOCK)
        .agg(max_by(values, order).alias("last"))
        .select(_BLOCK, lag("last").over(_block_window()).alias("_carry"))
        .filter("_carry IS NOT NULL")
    )
    row_window = Window.partitionBy(_BLOCK).orderBy(order)
    return (
        blocked_df.withColumn("previous", lag(values).over(row_window))
        .join(carry_df, _BLOCK, "left")
        .withColumn("previous", coalesce("previous", "_carry"))
        .drop(_BLOCK, "_carry")
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    column: str,
    name: str,
    block: Column,
    counted: Column | None = None,
) -> DataFrame:
    """Add column ``name``, numbering each group's runs of equal ``column`` values from 1.

    If ``counted`` is given, only runs whose first row satisfies it increment the number. For the
    other arguments, see ``with_previous``.
    """
    value = struct(column)
    row_window = Window.partitionBy(_BLOCK).orderBy(order)
    is_run_start = ~value.eqNullSafe(lag(value).over(row_window))
    if counted is not None:
        is_run_start &= counted
    flagged_df = _assign_blocks(df, keys, block).withColumn(
        "_opens", is_run_start.cast("int")
    )

    # A run that crosses a block boundary is counted twice, so the carry-over corrects for it.
    summary_df = flagged_df.groupBy(_BLOCK).agg(
        F.sum("_opens").alias("runs"),
        min_by("_opens", order).alias("first_opens"),
        min_by(value, order).alias("first"),
        max_by(value, order).alias("last"),
    )
    block_window = _block_window()
    overcount = when(col("first") == lag("last").over(block_window), col("first_opens"))
    carry_df = (
        summary_df.withColumn("new_runs", col("runs") - zeroifnull(overcount))
        .select(
            _BLOCK, (F.sum("new_runs").over(block_window) - col("runs")).alias("_carry")
        )
        .filter("_carry != 0")
    )
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_df.withColumn(name, F.sum("_opens").over(running_window))
        .join(carry_df, _BLOCK, "left")
        .withColumn(name, col(name) + zeroifnull("_carry"))
        .drop(_BLOCK, "_opens", "_carry")
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(f"{_BLOCK}.group").orderBy(f"{_BLOCK}.number")


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], block_number: Column
) -> DataFrame:
    """Add a block ID struct that serves as both the join key and the window partition key.

    This lets the join and the window share a shuffle, and makes the join null-safe.
    """
    group = struct(*keys) if keys else lit(0)
    return df.withColumn(
        _BLOCK, struct(group.alias("group"), block_number.alias("number"))
    )


def _assign_sampled_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split the rows into blocks at sampled quantiles of their global sort order.

    A group that contains no range bound is a single block. Its block number is null, which excludes
    it from the carry-over, so the carry-over has at most two rows per bound.
    """
    materialized_df = materialize(df)
    num_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sort_key = struct(*keys, *order)

    def hash_group(row: Column) -> Column:
        return xxhash64(lit(0), *(row[key] for key in keys))

    bounds_df = sample_range_bounds(
        materialized_df, sort_key, num_blocks, _SAMPLE_ROWS_PER_BLOCK * num_blocks
    )
    bounds_json, split_groups = bounds_df.select(
        to_json("cuts"), transform("cuts", hash_group)
    ).first()
    # Round-trip through JSON to embed the bounds in the plan as a single literal.
    bounds = sort_array(
        from_json(lit(bounds_json or "[]"), bounds_df.schema["cuts"].dataType)
    )
    is_split = hash_group(sort_key).isin(set(split_groups or ()))
    return _assign_blocks(
        materialized_df,
        keys,
        when(is_split, range_partition_id(sort_key, bounds, num_blocks - 1)),
    )
