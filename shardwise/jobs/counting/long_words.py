"""A word count whose mapper, partitioner and reducer are all configured through job settings."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, length

from shardwise.jobs.counting.word_count import (
    COUNT_LINE_FORMAT,
    count_records,
    emit_words,
)
from shardwise.operators.layout import with_shard
from shardwise.plans.job import Job
from shardwise.settings import Settings
from shardwise.sources.tables import load_corpus


def _emit_long_words(lines: DataFrame, settings: Settings) -> DataFrame:
    return emit_words(lines, settings).filter(
        length("word") >= int(settings["min_length"])
    )


def _shard_by_length(word: Column, shards: int, settings: Settings) -> Column:
    return (length(word) >= int(settings["long_length"])).cast("int")


def _count_repeated_words(grouped: GroupedData, settings: Settings) -> DataFrame:
    return count_records(grouped, settings).filter(
        col("cnt") >= int(settings["min_count"])
    )


LONG_WORDS_JOB = Job(
    keys=["word"],
    mapper=_emit_long_words,
    partitioner=_shard_by_length,
    reducer=_count_repeated_words,
    shards=2,
    settings={"min_length": "8", "long_length": "12", "min_count": "2"},
    output_format=COUNT_LINE_FORMAT,
)


def repeated_long_words(
    spark: SparkSession, data_dir: str, **settings: str
) -> DataFrame:
    """Count words meeting ``min_length`` and ``min_count``; shard 1 starts at ``long_length``."""
    job = LONG_WORDS_JOB.configured(settings)
    return with_shard(job.transform(load_corpus(spark, data_dir)))
