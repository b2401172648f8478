"""Word frequency and word length statistics for a corpus."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, length, lit

from shardwise.functions.numbers import nearest_rank_percentile
from shardwise.functions.text import normalize_word
from shardwise.jobs.corpus.catalog import load_lines_with_folder
from shardwise.jobs.counting.word_count import count_words
from shardwise.operators.aggregation import count_by, top_per_group
from shardwise.operators.mapping import explode_words
from shardwise.operators.sequences import running_totals
from shardwise.sources.tables import load_corpus, load_table


def count_normalized_words(lines: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Count occurrences (``cnt``) and distinct raw forms (``n_forms``) per normalized word.

    Words are lowercased and stripped of surrounding punctuation, then dropped if empty or equal to
    a ``term`` in ``stop_terms``. Raw words are counted first, so each form is normalized once
    rather than once per occurrence.
    """
    normalized = (
        count_words(lines)
        .groupBy(normalize_word("word").alias("word"))
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_forms"))
    )
    # A plain filter or anti join would be pushed below the aggregation and run on every occurrence.
    stop_words = stop_terms.select(col("term").alias("word"), lit(True).alias("stop"))
    flagged = normalized.join(stop_words.distinct(), "word", "left")
    return flagged.filter(~coalesce("stop", col("word") == "")).drop("stop")


def rank_by_frequency(counts: DataFrame, item_col: str) -> DataFrame:
    """Add each item's rank (``place``) by descending ``cnt`` and its cumulative ``coverage``."""
    ranked = running_totals(
        counts.withColumn("rarity", -col("cnt")),
        keys=[],
        order=["rarity", item_col],
        running={"place": lit(1), "covered": col("cnt")},
        overall={"everything": col("cnt")},
    )
    return ranked.select(
        *counts.columns, "place", expr("covered / everything AS coverage")
    )


def summarize_word_lengths(lines: DataFrame, by: str) -> DataFrame:
    """Compute the word count and the mean, stddev, median and max word length per ``by`` group.

    All statistics are derived from a histogram with one row per group and distinct length.
    """
    histogram = count_by(
        explode_words(lines, "line", by), by, length("word").alias("length")
    )
    window = Window.partitionBy(by)
    cumulative = histogram.select(
        "*",
        F.sum("cnt").over(window.orderBy("length")).alias("so_far"),
        F.sum("cnt").over(window).alias("n_words"),
        (expr("sum(cnt * length)").over(window) / F.sum("cnt").over(window)).alias(
            "mean_length"
        ),
    )
    return cumulative.groupBy(by, "n_words", "mean_length").agg(
        expr("sqrt(sum(cnt * pow(length - mean_length, 2)) / n_words)").alias(
            "stddev_length"
        ),
        nearest_rank_percentile("length", "so_far", "n_words", percent=50).alias(
            "median_length"
        ),
        F.max("length").alias("max_length"),
    )


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words, ignoring case and surrounding punctuation and excluding stop words."""
    stop_terms = load_table(spark, data_dir, "side_terms").filter("list_name = 'stop'")
    return count_normalized_words(load_corpus(spark, data_dir), stop_terms)


def top_words_per_folder(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent words in each folder."""
    counts = count_words(load_lines_with_folder(spark, data_dir), by=["folder"])
    top_words = top_per_group(counts, ["folder"], [desc("cnt"), "word"], limit)
    return top_words.select("folder", "place", "word", "cnt")


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with cumulative corpus coverage."""
    return rank_by_frequency(count_words(load_corpus(spark, data_dir)), "word")


def word_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word length statistics for each folder."""
    return summarize_word_lengths(load_lines_with_folder(spark, data_dir), "folder")
