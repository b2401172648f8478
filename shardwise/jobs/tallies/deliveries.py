"""Audit, compare and merge delivered ``word,count`` files.

A delivery is the output of one ``producer`` for one batch of text, with one file per ``shard``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, isnull, lit, when

from shardwise.functions.lines import is_count_line, parse_count_line
from shardwise.functions.numbers import exact_sum
from shardwise.functions.sharding import text_hash
from shardwise.operators.sequences import file_block, with_previous
from shardwise.sources.datasets import write_output
from shardwise.sources.formats import PARQUET
from shardwise.sources.tables import load_table
from shardwise.sources.text import TextFormat
from shardwise.workspace import materialize, new_temp_path

MAX_COUNT_DIGITS = 12

_FILE_KEY_COLUMNS = ["batch_id", "producer", "shard"]


def parse_valid_counts(tally_lines: DataFrame) -> DataFrame:
    """Deduplicate the well-formed lines and parse them into ``word`` and ``cnt`` columns."""
    line = col("line")
    valid_lines = tally_lines.filter(is_count_line(line, MAX_COUNT_DIGITS))
    return valid_lines.distinct().select("*", *parse_count_line(line))


def get_invalid_lines(tally_lines: DataFrame) -> DataFrame:
    """Return the malformed lines, deduplicated."""
    return tally_lines.filter(~is_count_line(col("line"), MAX_COUNT_DIGITS)).distinct()


def audit_shards(tally_lines: DataFrame) -> DataFrame:
    """Count each file's lines, and how many are invalid, in the wrong shard or out of order."""
    block = file_block(tally_lines, "byte_offset")
    valid_lines = with_previous(
        parse_valid_counts(tally_lines),
        _FILE_KEY_COLUMNS,
        "byte_offset",
        ["word"],
        block,
    )
    expected_shard = when(
        col("n_shards") >= 1, text_hash(col("word")) % col("n_shards")
    )
    flagged_lines = valid_lines.select(
        *_FILE_KEY_COLUMNS,
        (~expected_shard.eqNullSafe(col("shard"))).alias("misplaced"),
        expr("word <= previous.word AS unordered"),
    ).unionByName(
        get_invalid_lines(tally_lines).select(
            *_FILE_KEY_COLUMNS, lit(True).alias("invalid")
        ),
        allowMissingColumns=True,
    )
    error_flags = ("invalid", "misplaced", "unordered")
    return flagged_lines.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.count("*").alias("n_lines"),
        *(count_if(flag).alias(f"n_{flag}") for flag in error_flags),
    )


def compare_producers(
    tally_lines: DataFrame, old_producer: str = "old", new_producer: str = "new"
) -> DataFrame:
    """Return each batch's words whose counts differ between two producers, with a ``verdict``.

    Both sides are summed in one aggregation to avoid a join.
    """
    producer, count = col("producer"), col("cnt")
    word_counts = (
        parse_valid_counts(
            tally_lines.filter(producer.isin(old_producer, new_producer))
        )
        .groupBy("batch_id", "word")
        .agg(
            exact_sum(when(producer == old_producer, count)).alias("old_cnt"),
            exact_sum(when(producer == new_producer, count)).alias("new_cnt"),
        )
    )
    diff_type = (
        when(isnull("new_cnt"), "only_old")
        .when(isnull("old_cnt"), "only_new")
        .otherwise("changed")
    )
    return word_counts.filter("old_cnt IS DISTINCT FROM new_cnt").withColumn(
        "verdict", diff_type
    )


def merge_deliveries(tally_lines: DataFrame, output: str) -> DataFrame:
    """Return the ``total`` count and the number of distinct batches for each producer and word.

    Also writes the totals as ``word,count`` lines under ``output/totals/producer=<name>``, and
    the invalid lines, with their source location, under ``output/quarantine``.
    """
    write_output(get_invalid_lines(tally_lines), f"{output}/quarantine", PARQUET)
    totals = materialize(
        parse_valid_counts(tally_lines)
        .groupBy("producer", "word")
        .agg(
            exact_sum("cnt").alias("total"),
            count_distinct("batch_id").alias("n_batches"),
        )
    )
    sorted_totals = totals.select("producer", "word", "total").sortWithinPartitions(
        "producer", "word"
    )
    write_output(
        sorted_totals,
        f"{output}/totals",
        TextFormat(separator=",", folder_by="producer"),
    )
    return totals


def audit_sorted_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors in each delivered file."""
    return audit_shards(load_table(spark, data_dir, "tally_lines"))


def compare_count_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count mismatches between the old and new producers."""
    return compare_producers(load_table(spark, data_dir, "tally_lines"))


def merge_count_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each producer's word counts across all its deliveries."""
    tally_lines = load_table(spark, data_dir, "tally_lines")
    return merge_deliveries(tally_lines, new_temp_path(spark, "merged-counts"))
