"""Approximate vocabulary statistics using fixed-size sketches to avoid shuffling raw words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from shardwise.jobs.corpus.catalog import load_lines_with_folder
from shardwise.operators.aggregation import tree_merge_key
from shardwise.operators.mapping import explode_words
from shardwise.sources.datasets import read_inputs, write_output
from shardwise.sources.formats import SparkFormat
from shardwise.sources.tables import load_corpus
from shardwise.workspace import new_temp_path

SUMMARY_FORMAT = SparkFormat("parquet", "folder string, n_words bigint, sketch binary")

# 2^14 HyperLogLog registers: 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch with m counters overestimates by at most 3.5 N / m. Sixteen counters per
# reportable word keep that below a quarter of the reporting threshold.
_COUNTERS_PER_WORD = 16


def build_folder_sketches(lines: DataFrame) -> DataFrame:
    """Compute the exact ``n_words`` and a mergeable HLL ``sketch`` of distinct words per folder."""
    return (
        explode_words(lines, "line", "folder")
        .groupBy("folder", tree_merge_key())
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", _HLL_LG_CONFIG_K).alias("part"),
        )
        .groupBy("folder")
        .agg(F.sum("n_words").alias("n_words"), hll_union_agg("part").alias("sketch"))
    )


def estimate_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Estimate per-folder and overall vocabulary size, merging any number of sketches per folder."""
    merged = sketches.rollup("folder").agg(
        when(grouping("folder") == 0, "folder").otherwise("all").alias("scope"),
        F.sum("n_words").alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
    )
    return merged.select("scope", "folder", "n_words", "est_distinct")


def find_frequent_words(lines: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: words whose estimated count ``est_cnt`` is at least ``n_words / k``.

    Counts are never underestimated, so there are no false negatives. Words just below the
    threshold may appear as false positives.
    """
    n_counters = _COUNTERS_PER_WORD * k
    partial_sketches = (
        explode_words(lines, "line")
        .groupBy(tree_merge_key())
        .agg(
            count("*").alias("n_words"),
            expr(f"approx_top_k_accumulate(word, {n_counters:d})").alias("part"),
        )
    )
    # A global aggregate would also run on empty partitions, where approx_top_k_combine fails.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_words").alias("n_words"),
        expr(f"approx_top_k_combine(part, {n_counters:d})").alias("sketch"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * k:d})) AS (word, est_cnt)",
        "n_words",
    )
    return candidates.filter(f"est_cnt * {k:d} >= n_words")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch for each corpus folder and estimate vocabulary sizes from the sketches."""
    path = new_temp_path(spark, "vocabulary-summaries")
    write_output(
        build_folder_sketches(load_lines_with_folder(spark, data_dir)),
        path,
        SUMMARY_FORMAT,
    )
    return estimate_vocabulary_size(read_inputs(spark, path, SUMMARY_FORMAT))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words that would be hot keys in a job over the corpus."""
    return find_frequent_words(load_corpus(spark, data_dir))
