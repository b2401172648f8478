"""Merging of key/value datasets into sorted shards, preserving every record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shardwise.operators.sequences import file_block, number_runs
from shardwise.plans.job import Job
from shardwise.sources.formats import SparkFormat
from shardwise.sources.shards import read_parquet_shards

PAIR_FORMAT = SparkFormat("parquet", "k string, v bigint")

_TYPICAL_RECORD_BYTES = 16


def merge_datasets(
    spark: SparkSession, input_paths: Sequence[str], output_path: str, shards: int
) -> None:
    """Write all input records to shards sorted by key, using the default partitioner."""
    job = Job(
        keys=["k"], shards=shards, input_format=PAIR_FORMAT, output_format=PAIR_FORMAT
    )
    job.run(spark, input_paths, output_path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read merged records with ``shard``, ``pos`` and ``key_no`` (the key's rank in its shard)."""
    records = read_parquet_shards(spark, path, PAIR_FORMAT.schema)
    block = file_block(records, "pos", _TYPICAL_RECORD_BYTES)
    numbered = number_runs(records, ["shard"], "pos", "k", "key_no", block)
    return numbered.select("k", "v", "shard", "key_no", "pos")
