"""Group lines into paragraphs for mappers that process multiline records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from shardwise.functions.text import has_words
from shardwise.operators.sequences import file_block, number_runs
from shardwise.sources.tables import load_table


def group_paragraphs(lines: DataFrame) -> DataFrame:
    """Join consecutive non-blank lines in each file with LF, returning one row per paragraph.

    Large files are processed in blocks, and paragraphs may span blocks. Only a single
    paragraph has to fit in memory.
    """
    distinct_lines = lines.select("file_id", "byte_offset", "line").distinct()
    numbered = number_runs(
        distinct_lines.withColumn("is_text", has_words("line")),
        keys=["file_id"],
        order="byte_offset",
        column="is_text",
        name="para_no",
        block=file_block(lines, "byte_offset"),
        counted=col("is_text"),
    ).filter("is_text")
    sorted_lines = sort_array(collect_list(struct("byte_offset", "line")))["line"]
    return numbered.groupBy("file_id", "para_no").agg(
        F.min("byte_offset").alias("byte_offset"),
        count("*").alias("n_lines"),
        array_join(sorted_lines, "\n").alias("paragraph"),
    )


def paragraph_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus lines into paragraphs."""
    return group_paragraphs(load_table(spark, data_dir, "corpus_lines"))
