"""Order-dependent jobs: key sorting within shards, secondary sort and total order sort."""

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    translate,
    zeroifnull,
)

from shardwise.functions.numbers import to_bigint_checked, to_wide_decimal
from shardwise.operators.aggregation import count_by
from shardwise.operators.callbacks import Context, Records
from shardwise.operators.layout import (
    KeyOrder,
    Layout,
    length_partitioner,
    with_position,
)
from shardwise.operators.reducing import Reducer, reduce_records
from shardwise.operators.sequences import running_totals
from shardwise.sources.datasets import write_output
from shardwise.sources.formats import PARQUET
from shardwise.sources.shards import number_across_shards, read_parquet_shards
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path


class RunningCountReducer(Reducer):
    """Keeps a running count across the keys of a shard and emits a trailer record at the end.

    The trailer lets a consumer check that it has received the whole shard.
    """

    schema = "kind string, k bigint, cnt bigint, running_cnt bigint"

    def setup(self, context: Context) -> None:
        self.n_keys = 0
        self.n_rows = 0

    def reduce(
        self, key: int | None, values: Iterator[int], context: Context
    ) -> Records:
        row_count = sum(values)
        self.n_keys += 1
        self.n_rows += row_count
        return [("key", key, row_count, self.n_rows)]

    def cleanup(self, context: Context) -> Records:
        return [("end", None, self.n_keys, self.n_rows)]


def ignoring_ascii_case(key: Column) -> Column:
    """Return a case-insensitive sort key, lowercasing ASCII letters only."""
    return translate(key, string.ascii_uppercase, string.ascii_lowercase)


def compute_running_balances(pairs: DataFrame) -> DataFrame:
    """Return each record with its per-key sequence number ``seq`` and running ``balance``."""
    # The tiebreaker column allows even a long run of identical records to be split into blocks.
    records = pairs.select(
        "k", "written_at", "pair_id", "v", monotonically_increasing_id().alias("copy")
    )
    totals = running_totals(
        records,
        keys=["k"],
        order=["written_at", "pair_id", "v", "copy"],
        running={"seq": lit(1), "balance": to_wide_decimal(zeroifnull("v"))},
    )
    balance = to_bigint_checked(col("balance")).alias("balance")
    return totals.select("k", "seq", "written_at", "pair_id", "v", balance)


def write_totally_ordered(
    df: DataFrame,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    output_path: str,
    shards: int,
) -> None:
    """Write at most ``shards`` balanced files, globally sorted by ``keys`` and ``secondary_keys``.

    Equal keys share a file. To let a hot key span files, move ``secondary_keys`` into ``keys``.
    """
    ordered = df.repartitionByRange(shards, *keys).sortWithinPartitions(
        *keys, *secondary_keys
    )
    write_output(ordered, output_path, PARQUET)


def sorted_keys(
    spark: SparkSession, data_dir: str, key_order: KeyOrder | None = None
) -> DataFrame:
    """Count ``text_pairs`` rows per key, in four key-sorted shards partitioned by key length."""
    counts = count_by(load_table(spark, data_dir, "text_pairs"), "k")
    return with_position(
        Layout(4, length_partitioner, key_order).arrange(counts, ["k"])
    )


def caseless_sorted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sorted_keys`` with an ASCII case-insensitive sort order."""
    return sorted_keys(spark, data_dir, ignoring_ascii_case)


def shard_running_counts(
    spark: SparkSession, data_dir: str, shards: int = 4
) -> DataFrame:
    """Count ``number_pairs`` rows per key, with a running count and a trailer in each shard."""
    counts = count_by(load_table(spark, data_dir, "number_pairs"), "k")
    reduced = reduce_records(
        counts, ["k"], RunningCountReducer(), layout=Layout(shards)
    )
    return reduced.select(spark_partition_id().alias("shard"), "*")


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance for each key of ``text_pairs``, ordered by write time."""
    return compute_running_balances(load_table(spark, data_dir, "text_pairs"))


def total_order_sort(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write ``text_pairs`` to globally sorted files and read them back with row numbers."""
    pairs = load_table(spark, data_dir, "text_pairs").select("k", "pair_id", "v")
    output_path = new_temp_path(spark, "total-order")
    write_totally_ordered(pairs, ["k"], ["pair_id", "v"], output_path, shards)
    numbered = number_across_shards(
        read_parquet_shards(spark, output_path, pairs.schema)
    )
    return numbered.select("row_no", "k", "pair_id", "v", "shard")
