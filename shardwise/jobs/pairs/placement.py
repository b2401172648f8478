"""Partition records into shards, and check a partitioning scheme for skew before using it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, posexplode, struct

from shardwise.functions.sharding import key_hash
from shardwise.operators.aggregation import count_by
from shardwise.operators.layout import Layout, range_partitioner, with_shard
from shardwise.operators.sizing import sample_range_bounds
from shardwise.sources.tables import load_table

ALPHABET_BOUNDS = ("A", "a", "k", "t")

# By the Dvoretzky-Kiefer-Wolfowitz inequality, this sample size keeps the probability that any
# quantile has a rank error above 1% below 1e-8, regardless of input size.
_SPLIT_SAMPLE_ROWS = 100_000


def report_shard_loads(
    df: DataFrame, key: str, shard_counts: Sequence[int]
) -> DataFrame:
    """Report each shard's load and most frequent key under the default partitioner, per shard count.

    Each distinct key is hashed once, and the hash is reused for every shard count.
    """
    hashed = count_by(df, key).withColumn(
        "hash", key_hash(col(key), df.schema[key].dataType)
    )
    exploded = hashed.withColumn("n_shards", explode(lit(sorted(set(shard_counts)))))
    return exploded.groupBy("n_shards", expr("int(hash % n_shards) AS shard")).agg(
        F.sum("cnt").alias("n_records"),
        count("*").alias("n_keys"),
        F.min(struct(-col("cnt"), key))[key].alias("top_key"),
        F.max("cnt").alias("top_records"),
    )


def choose_split_points(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return ``range_partitioner`` bounds that split ``df`` into ``num_ranges`` near-equal ranges."""
    bounds = sample_range_bounds(
        df.select(key).dropna(), col(key), num_ranges, _SPLIT_SAMPLE_ROWS
    )
    return bounds.select(posexplode("cuts")).selectExpr(
        "pos + 1 AS split_no", "col AS split_key"
    )


def hash_partition(
    spark: SparkSession, data_dir: str, num_shards: int = 5
) -> DataFrame:
    """Hash-partition ``number_pairs`` with the same shard assignment as a MapReduce job."""
    return with_shard(
        Layout(num_shards).place(load_table(spark, data_dir, "number_pairs"), ["k"])
    )


def alphabetical_shards(
    spark: SparkSession, data_dir: str, bounds: Sequence[str] = ALPHABET_BOUNDS
) -> DataFrame:
    """Range-partition ``text_pairs`` into one shard per alphabetical key range."""
    pairs = load_table(spark, data_dir, "text_pairs").select("pair_id", "k", "v")
    return with_shard(
        Layout(len(bounds) + 1, range_partitioner(bounds)).place(pairs, ["k"])
    )


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key distribution of ``text_pairs`` across 4, 7 and 64 shards."""
    return report_shard_loads(
        load_table(spark, data_dir, "text_pairs"), "k", [4, 7, 64]
    )


def approx_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Return the keys that split ``text_pairs`` into ranges of roughly equal size."""
    return choose_split_points(
        load_table(spark, data_dir, "text_pairs"), "k", num_ranges
    )
