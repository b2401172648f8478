"""Inverted index, lexicon and TF-IDF jobs."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, log

from shardwise.jobs.counting.word_count import count_words
from shardwise.operators.joins import HotKeys, lookup_join
from shardwise.operators.layout import length_partitioner
from shardwise.operators.mapping import explode_words
from shardwise.operators.sequences import number_rows
from shardwise.operators.sizing import limit_task_size
from shardwise.plans.job import Job
from shardwise.settings import Settings
from shardwise.sources.datasets import read_inputs, write_output
from shardwise.sources.formats import SparkFormat
from shardwise.sources.tables import load_corpus
from shardwise.workspace import materialize, new_temp_path

INDEX_FORMAT = SparkFormat(
    "parquet",
    "word string, file_id bigint, posting_no bigint, cnt bigint, first_offset bigint",
)
LEXICON_SCHEMA = "word string, n_files bigint, first_file bigint"


def _emit_word_and_file(lines: DataFrame, settings: Settings) -> DataFrame:
    return explode_words(lines, "line", "file_id")


def _count_files(grouped: GroupedData, settings: Settings) -> DataFrame:
    return grouped.agg(
        count_distinct("file_id").alias("n_files"), F.min("file_id").alias("first_file")
    )


def _descending_order(word: Column) -> Column:
    return word.desc()


# Document frequency and lowest file ID per word, partitioned into four shards by word length.
LEXICON_JOB = Job(
    keys=["word"],
    mapper=_emit_word_and_file,
    reducer=_count_files,
    shards=4,
    partitioner=length_partitioner,
    key_order=_descending_order,
    input_format=SparkFormat("parquet", "file_id bigint, line string"),
    output_format=SparkFormat("parquet", LEXICON_SCHEMA),
    output_schema=LEXICON_SCHEMA,
)


def write_inverted_index(lines: DataFrame, output_path: str) -> None:
    """Write one posting per ``(word, file_id)``, sorting each output file by that key.

    Postings are stored as rows instead of arrays so frequent words can be spread across tasks.
    """
    postings = (
        explode_words(lines, "line", "file_id", "byte_offset")
        .groupBy("word", "file_id")
        .agg(count("*").alias("cnt"), F.min("byte_offset").alias("first_offset"))
    )
    with limit_task_size(lines):
        index = (
            number_rows(postings, ["word"], ["file_id"], "posting_no")
            .select("word", "file_id", "posting_no", "cnt", "first_offset")
            .sortWithinPartitions("word", "file_id")
        )
        write_output(index, output_path, INDEX_FORMAT)


def compute_tf_idf(lines: DataFrame) -> DataFrame:
    """Compute the unsmoothed TF-IDF ``score`` and its underlying counts per file and word."""
    with limit_task_size(lines):
        counts = materialize(count_words(lines, by=["file_id"]))
    file_aggs = F.sum("cnt").alias("file_words"), count("*").alias("n_words")
    per_file = materialize(counts.groupBy("file_id").agg(*file_aggs))
    per_word = materialize(counts.groupBy("word").agg(count("*").alias("n_files")))
    idf = log(lit(per_file.count()) / col("n_files"))
    score = col("cnt") / col("file_words") * idf

    enriched = lookup_join(
        counts, per_file, "file_id", "inner", HotKeys(per_file, "file_id", "n_words")
    )
    joined = lookup_join(
        enriched, per_word, "word", "inner", HotKeys(per_word, "word", "n_files")
    )
    return joined.select("file_id", "word", "cnt", "n_files", score.alias("score"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of the corpus to a temporary path and read it back."""
    output_path = new_temp_path(spark, "inverted-index")
    write_inverted_index(load_corpus(spark, data_dir), output_path)
    return read_inputs(spark, output_path, INDEX_FORMAT)


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF scores for the words in each corpus file."""
    return compute_tf_idf(load_corpus(spark, data_dir))
