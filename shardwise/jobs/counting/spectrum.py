"""The frequency spectrum of a corpus: how many words occur once, twice, and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shardwise.functions.lines import parse_count_line
from shardwise.jobs.counting.word_count import (
    COUNT_LINE_FORMAT,
    count_records,
    emit_words,
)
from shardwise.plans.chain import run_chain
from shardwise.plans.job import Job
from shardwise.settings import SORT_DISABLE, Settings
from shardwise.sources.datasets import read_inputs
from shardwise.sources.formats import SparkFormat

SPECTRUM_FORMAT = SparkFormat(
    "parquet", "cnt bigint, n_words bigint, first_word string"
)


def build_spectrum_steps(output_dir: str) -> list[tuple[Job, str]]:
    """Build the two (job, output path) steps: count the words, then group them by count."""
    count_job = Job(
        keys=["word"],
        mapper=emit_words,
        reducer=count_records,
        settings={SORT_DISABLE: "true"},
        output_format=COUNT_LINE_FORMAT,
    )
    spectrum_job = Job(
        keys=["cnt"],
        mapper=_parse_count_lines,
        reducer=_aggregate_spectrum,
        output_format=SPECTRUM_FORMAT,
    )
    return [
        (count_job, f"{output_dir}/word-counts"),
        (spectrum_job, f"{output_dir}/spectrum"),
    ]


def frequency_spectrum(
    spark: SparkSession, inputs: str | Sequence[str], output_dir: str
) -> DataFrame:
    """Return the number of words and the lexicographically first word for each count ``cnt``.

    Rerunning with the same ``output_dir`` resumes after the last completed job.
    """
    steps = build_spectrum_steps(output_dir)
    run_chain(spark, inputs, steps)
    _, spectrum_path = steps[-1]
    return read_inputs(spark, spectrum_path, SPECTRUM_FORMAT)


def _parse_count_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    return lines.select(*parse_count_line(col("line")))


def _aggregate_spectrum(grouped: GroupedData, settings: Settings) -> DataFrame:
    return grouped.agg(count("*").alias("n_words"), F.min("word").alias("first_word"))
