"""Histograms of integers bucketed by remainder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from shardwise.operators.aggregation import count_by
from shardwise.operators.layout import with_shard
from shardwise.operators.mapping import key_by
from shardwise.sources.ranges import inclusive_range
from shardwise.sources.tables import load_table

DEFAULT_LAST_NUMBER = 100


def count_remainders(df: DataFrame, column: str, modulus: int = 10) -> DataFrame:
    """Count rows per ``bucket`` (``column % modulus``). Remainders keep the dividend's sign."""
    if not 0 < abs(modulus) < 1 << 31:
        raise ValueError(f"the modulus must be a non-zero 32-bit number, not {modulus}")
    return count_by(df, (col(column) % modulus).cast("int").alias("bucket"))


def count_range_remainders(
    spark: SparkSession,
    first: int = 1,
    last: int = DEFAULT_LAST_NUMBER,
    n_partitions: int = 10,
    modulus: int = 10,
) -> DataFrame:
    """Count integers in ``[first, last]`` by remainder, as a cluster smoke test needing no data."""
    return count_remainders(
        inclusive_range(spark, first, last, n_partitions), "x", modulus
    )


def mod_histogram(spark: SparkSession, data_dir: str, modulus: int = 10) -> DataFrame:
    """Count the values in ``number_pairs`` by remainder."""
    return count_remainders(load_table(spark, data_dir, "number_pairs"), "v", modulus)


def range_mod_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remainders for the default range and for 1 to the ``number_pairs`` row count."""
    upper_bounds = {
        DEFAULT_LAST_NUMBER,
        load_table(spark, data_dir, "number_pairs").count(),
    }
    histograms = (
        count_range_remainders(spark, last=last).select(
            lit(last).cast("bigint").alias("last_number"), "bucket", "cnt"
        )
        for last in sorted(upper_bounds)
    )
    return reduce(DataFrame.unionByName, histograms)


def range_source(
    spark: SparkSession, data_dir: str, n_partitions: int = 10
) -> DataFrame:
    """Count ``number_pairs`` rows per key ``x`` from 1 to the row count, including zero counts.

    The range is generated on the executors, and ``shard`` is the range partition containing ``x``.
    """
    pairs = load_table(spark, data_dir, "number_pairs")
    n_rows = pairs.count()
    counts = count_by(pairs.filter(pairs.k.between(1, n_rows)), pairs.k.alias("x"))
    all_keys = with_shard(inclusive_range(spark, 1, n_rows, n_partitions))
    return all_keys.join(counts, "x", "left").withColumn("cnt", zeroifnull("cnt"))


def key_by_remainder(
    spark: SparkSession, data_dir: str, modulus: int = 10
) -> DataFrame:
    """Rekey the ``number_pairs`` records by ``k % modulus``."""
    return key_by(
        load_table(spark, data_dir, "number_pairs"), col("k") % modulus, col("v")
    )
