"""Partitioning of keys into shards, and the sort order within each shard.

Shard *n* is partition *n* of the DataFrame and is written as part file *n*. Any later shuffle
destroys the layout, so only projections and filters may be applied before the write.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    udf,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from shardwise.functions.sharding import key_hash, range_partition_id
from shardwise.session import shuffle_partitions
from shardwise.settings import NO_SETTINGS, JobRefused, Settings

Partitioner = Callable[[Column, int, Settings], Column]
KeyOrder = Callable[[Column], Column | Sequence[Column]]

SHARD = "_shard"

# Mask for the bits of monotonically_increasing_id that hold the row number within a partition.
_ROW_NUMBER_BITS = (1 << 33) - 1


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of keyed records.

    Attributes:
        shards: The number of shards. ``None`` lets Spark size the shuffle, which is best when
            nothing depends on which shard holds a key.
        partitioner: ``(key, shards, settings) -> shard ID``. Defaults to MapReduce hash
            partitioning, so new shards align with existing ones. A composite key is a struct.
        key_order: ``key -> sort expressions``, overriding the key type's natural order. Distinct
            keys that tie under this order are still grouped separately.
        sort: Whether to sort each shard by key.
    """

    shards: int | None = None
    partitioner: Partitioner | None = None
    key_order: KeyOrder | None = None
    sort: bool = True

    def __post_init__(self):
        if self.shards is None and self.partitioner is not None:
            raise JobRefused("a partitioner needs a number of shards")
        if self.shards is not None and self.shards < 1:
            raise JobRefused(
                f"the number of shards must be at least 1, not {self.shards}"
            )

    def partitions_per_shard(self, spark: SparkSession) -> float:
        """Return the ratio of shuffle partitions to shards."""
        return 1 if self.shards is None else shuffle_partitions(spark) / self.shards

    def arrange(
        self, df: DataFrame, keys: Sequence[str], settings: Settings = NO_SETTINGS
    ) -> DataFrame:
        """Partition the records and, if sorting is enabled, sort each shard by key."""
        partitioned_df = self.place(df, keys, settings)
        return self.sort_keys(partitioned_df, keys) if self.sort else partitioned_df

    def place(
        self, df: DataFrame, keys: Sequence[str], settings: Settings = NO_SETTINGS
    ) -> DataFrame:
        """Shuffle each record to its shard. A null or out-of-range shard ID fails the job."""
        if self.shards is None:
            return df.repartition(*keys)
        assigned_df = self._number(df, keys, settings)
        if self.shards == 1 and self.partitioner is not None:
            # Force validation: Spark does not evaluate the shard ID for a single partition.
            assigned_df = assigned_df.filter(col(SHARD) == 0)
        return assigned_df.repartitionById(self.shards, SHARD).drop(SHARD)

    def sort_keys(
        self, df: DataFrame, keys: Sequence[str], then: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Sort each partition by key, with a secondary sort on ``then``."""
        return df.sortWithinPartitions(*self._order(keys), *then)

    def _number(
        self, df: DataFrame, keys: Sequence[str], settings: Settings
    ) -> DataFrame:
        key = _key_column(keys)
        if self.partitioner is not None:
            assigned_df = df.withColumn(
                SHARD, self.partitioner(key, self.shards, settings)
            )
            if not isinstance(assigned_df.schema[SHARD].dataType, IntegralType):
                raise JobRefused("a partitioner must return whole numbers")
            return assigned_df.withColumn(
                SHARD, _validate_shard(col(SHARD), self.shards)
            )
        # With one shard any hash gives the same result, and Spark's built-in hash is much cheaper.
        key_type = df.select(key).schema[0].dataType
        hash_col = F.hash(key) if self.shards == 1 else key_hash(key, key_type)
        return df.withColumn(SHARD, (hash_col % self.shards).cast("int"))

    def _order(self, keys: Sequence[str]) -> list[Column | str]:
        sort_exprs = self.key_order(_key_column(keys)) if self.key_order else []
        return (
            [sort_exprs, *keys]
            if isinstance(sort_exprs, Column)
            else [*sort_exprs, *keys]
        )


def range_partitioner(bounds: Sequence) -> Partitioner:
    """Create a partitioner that maps a key to the count of ``bounds`` <= key, and null to 0."""

    def partition(key: Column, shards: int, settings: Settings) -> Column:
        return range_partition_id(key, sort_array(lit(list(bounds))), len(bounds))

    return partition


def length_partitioner(key: Column, shards: int, settings: Settings) -> Column:
    """Partition string keys by byte length modulo ``shards``. Null keys go to shard 0."""
    return zeroifnull(octet_length(key)) % shards


def python_partitioner(func: Callable[[Any, int, Settings], int]) -> Partitioner:
    """Create a Python UDF partitioner, for logic that column expressions cannot express."""

    def partition(key: Column, shards: int, settings: Settings) -> Column:
        return udf(
            lambda value: func(value, shards, settings), "bigint", useArrow=True
        )(key)

    return partition


def with_shard(df: DataFrame) -> DataFrame:
    """Add ``shard``, each row's physical partition ID."""
    return df.withColumn("shard", spark_partition_id())


def with_position(df: DataFrame) -> DataFrame:
    """Add ``shard`` and ``pos``, the physical partition ID and the 1-based row number within it."""
    row_number = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_BITS) + 1
    return with_shard(df).withColumn("pos", row_number)


def _key_column(keys: Sequence[str]) -> Column:
    return col(keys[0]) if len(keys) == 1 else struct(*keys)


def _validate_shard(shard_id: Column, shards: int) -> Column:
    error_message = format_string(
        f"the partitioner returned %s, not 0 to {shards - 1}", shard_id
    )
    in_range = shard_id.between(0, shards - 1)
    return when(in_range, shard_id.cast("int")).otherwise(raise_error(error_message))
