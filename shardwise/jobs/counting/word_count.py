"""Word count jobs that read text and write sorted files of unquoted ``word,count`` lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from shardwise.filesystem import common_parent, plain_path
from shardwise.functions.lines import format_record, parse_count_line
from shardwise.operators.aggregation import count_by
from shardwise.operators.mapping import explode_words
from shardwise.operators.sizing import ensure_parallelism
from shardwise.plans.job import Job
from shardwise.settings import JobRefused, Settings
from shardwise.sources.datasets import write_output
from shardwise.sources.formats import split_into_scans
from shardwise.sources.listing import resolve_paths
from shardwise.sources.shards import read_text_shards
from shardwise.sources.tables import load_corpus, load_table
from shardwise.sources.task_files import GZIP_SUFFIX
from shardwise.sources.text import TextFormat, read_lines
from shardwise.workspace import new_temp_path

# Appended to the input path to form the default output path.
OUTPUT_SUFFIX = "_counts_spark"
COUNT_LINE_FORMAT = TextFormat(separator=",")


def count_words(
    df: DataFrame, text_col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``cnt`` of each ``word`` in ``text_col``, grouped by the ``by`` columns."""
    return count_by(explode_words(df, text_col, *by), *by, "word")


def emit_words(lines: DataFrame, settings: Settings) -> DataFrame:
    """Emit one row per word (the map step of a word count)."""
    return explode_words(lines, "line")


def count_records(grouped: GroupedData, settings: Settings) -> DataFrame:
    """Count the records in each group (the reduce step of a counting job)."""
    return grouped.agg(count("*").alias("cnt"))


def build_word_count_job(shards: int = 1) -> Job:
    """Build a job that counts words in text files and writes ``shards`` files, each sorted by word.

    Counting uses the whole cluster regardless of the shard count. Each shard's distinct words are
    then sorted by a single task, so use several shards for very large vocabularies.
    """
    return Job(
        keys=["word"],
        mapper=emit_words,
        reducer=count_records,
        shards=shards,
        output_format=COUNT_LINE_FORMAT,
    )


def count_words_in_files(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    shards: int = 1,
) -> str:
    """Count the words under ``input_path``, overwrite any existing output and return its path.

    ``output_path`` defaults to the input path with ``_counts_spark`` appended.
    """
    output_path = output_path or input_path.rstrip("/") + OUTPUT_SUFFIX
    build_word_count_job(shards).run(spark, input_path, output_path, overwrite=True)
    return output_path


def count_words_per_folder(
    spark: SparkSession,
    folders: Sequence[str],
    output_path: str,
    decompress_suffixes: Sequence[str] = (GZIP_SUFFIX,),
) -> None:
    """Write each folder's word counts to one sorted file under ``output_path/folder=<name>``.

    A folder's name is its path relative to the common parent. All folders are scanned and counted
    together, then each is sorted by a single task. Existing output is overwritten.
    """
    counts = sorted_counts_per_folder(spark, folders, decompress_suffixes)
    output_format = TextFormat(separator=",", folder_by="folder")
    write_output(counts, output_path, output_format, inputs=folders, overwrite=True)


def sorted_counts_per_folder(
    spark: SparkSession,
    folders: Sequence[str],
    decompress_suffixes: Sequence[str] = (GZIP_SUFFIX,),
) -> DataFrame:
    """Return the partitioned, sorted word counts that ``count_words_per_folder`` writes."""
    paths = resolve_paths(spark, folders)
    if not paths or len(split_into_scans(paths)) > 1:
        raise JobRefused("there must be input folders, and none may lie within another")
    parent = common_parent(paths).rstrip("/")
    name_pattern = "|".join(
        re.escape(plain_path(path).removeprefix(f"{parent}/")) for path in paths
    )
    folder = regexp_extract("path", rf"^{re.escape(parent)}/({name_pattern})(/|\z)", 1)
    lines = read_lines(spark, folders, decompress_suffixes).withColumn("folder", folder)
    counts = count_words(lines, by=["folder"])
    return counts.repartition("folder").sortWithinPartitions("folder", "word")


def read_counts(
    spark: SparkSession, path: str, folder_by: str | None = None
) -> DataFrame:
    """Read word count output as ``line``, ``word``, ``cnt``, ``shard`` and ``pos`` columns."""
    return read_text_shards(spark, path, folder_by).select(
        "*", *parse_count_line(col("line"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into words, each with its line's location and its position in that line."""
    lines = load_corpus(spark, data_dir)
    return explode_words(lines, "line", "file_id", "byte_offset", numbered=True)


def format_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the corpus word counts as unquoted ``word,count`` lines, ready for any sink."""
    line = format_record(col("word"), col("cnt"), separator=",")
    return count_words(load_corpus(spark, data_dir)).select(line.alias("line"))


def word_count_sharded(
    spark: SparkSession, data_dir: str, shards: int = 4
) -> DataFrame:
    """Write the corpus word counts to sorted, MapReduce-compatible shards and read them back."""
    output_path = new_temp_path(spark, "word-count")
    build_word_count_job(shards).write(load_corpus(spark, data_dir), output_path)
    return read_counts(spark, output_path).select("word", "cnt", "shard", "pos")


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in ``documents`` by language."""
    return count_words(
        ensure_parallelism(load_table(spark, data_dir, "documents")),
        "text",
        by=["lang"],
    )
