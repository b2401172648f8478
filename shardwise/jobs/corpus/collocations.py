"""N-gram and word co-occurrence counts within lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from shardwise.functions.text import sliding_windows, words
from shardwise.operators.aggregation import count_by
from shardwise.operators.joins import lookup_join
from shardwise.sources.tables import load_corpus
from shardwise.workspace import materialize


def count_ngrams(lines: DataFrame, sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Count word n-grams for every ``n`` in ``sizes`` in a single pass."""
    windows = _word_windows(lines, max(sizes))
    word_cols = windows.columns
    ngrams = [
        when(
            isnotnull(word_cols[n - 1]),
            struct(lit(n).alias("n"), concat_ws(" ", *word_cols[:n]).alias("ngram")),
        )
        for n in sorted(set(sizes))
    ]
    return count_by(windows.select(inline(array(*ngrams))).dropna(), "n", "ngram")


def count_neighbours(lines: DataFrame, max_distance: int = 2) -> DataFrame:
    """Count co-occurrences within ``max_distance`` positions, with relative frequencies per word.

    Co-occurrence is symmetric, so each pair is counted once and then emitted in both directions.
    """
    windows = _word_windows(lines, max_distance + 1)
    word_col, *context_cols = windows.columns
    pairs = windows.select(
        word_col, explode(array(*context_cols)).alias("other")
    ).dropna()
    pair_key = least(word_col, "other").alias("a"), greatest(word_col, "other").alias(
        "b"
    )
    symmetric_pairs_expr = """
        inline(CASE WHEN a = b THEN array(struct(a AS word, b AS neighbour, 2 * cnt AS cnt))
                    ELSE array(struct(a AS word, b AS neighbour, cnt),
                               struct(b AS word, a AS neighbour, cnt)) END)
    """
    counts = materialize(count_by(pairs, *pair_key)).selectExpr(symmetric_pairs_expr)
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("pairings"))
    return lookup_join(counts, totals, "word").selectExpr(
        "word", "neighbour", "cnt", "cnt / pairings AS rel_freq"
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all bigrams and trigrams in the corpus."""
    return count_ngrams(load_corpus(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word co-occurrences within two positions in the corpus, with relative frequencies."""
    return count_neighbours(load_corpus(spark, data_dir))


def _word_windows(lines: DataFrame, window_size: int) -> DataFrame:
    """Return one row per token with the window starting at it, null-padded at the end of a line."""
    windows = lines.select(words("line").alias("words")).select(
        inline(sliding_windows("words", window_size))
    )
    return windows.toDF(*(f"word_{i}" for i in range(window_size)))
