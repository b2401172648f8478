"""Join text files to key/value files to get each key's word frequency and value totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count_if

from shardwise.functions.numbers import exact_sum
from shardwise.jobs.pairs.exports import PAIR_SEQUENCE_FORMAT
from shardwise.operators.mapping import explode_words
from shardwise.plans.job import Input, Job
from shardwise.settings import Settings
from shardwise.sources.formats import SparkFormat
from shardwise.sources.text import TextFormat

JOINED_FORMAT = SparkFormat(
    "parquet", "k string, n_uses bigint, n_pairs bigint, total bigint"
)


def join_words_to_pairs(
    spark: SparkSession,
    text_paths: str | Sequence[str],
    pair_paths: str | Sequence[str],
    output: str,
) -> None:
    """Full outer join words to SequenceFile keys, writing one ``JOINED_FORMAT`` record per key."""
    inputs = [
        Input("text", text_paths, TextFormat(), _emit_words_as_keys),
        Input("pairs", pair_paths, PAIR_SEQUENCE_FORMAT),
    ]
    Job(keys=["k"], reducer=_reduce_side_join, output_format=JOINED_FORMAT).run_joined(
        spark, inputs, output
    )


def _emit_words_as_keys(lines: DataFrame, settings: Settings) -> DataFrame:
    return explode_words(lines, "line").toDF("k")


def _reduce_side_join(grouped: GroupedData, settings: Settings) -> DataFrame:
    return grouped.agg(
        count_if(col("input") == "text").alias("n_uses"),
        count_if(col("input") == "pairs").alias("n_pairs"),
        exact_sum("v").alias("total"),
    )
