"""Regex, phrase and term list search over a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
)

from shardwise.functions.text import words
from shardwise.jobs.corpus.vocabulary import rank_by_frequency
from shardwise.jobs.counting.word_count import count_words
from shardwise.operators.joins import lookup_join
from shardwise.operators.mapping import explode_words
from shardwise.operators.sizing import fits_broadcast
from shardwise.sources.tables import load_corpus, load_table
from shardwise.workspace import materialize

TICKET_PATTERN = "[A-Z]{2,3}-[0-9]+"


def count_matches(lines: DataFrame, pattern: str) -> DataFrame:
    """Count occurrences and files for each string matching a Java regex, ranked by frequency."""
    matches = explode(regexp_extract_all("line", lit(pattern), 0)).alias("found")
    counts = (
        lines.select("file_id", matches)
        .groupBy("found")
        .agg(count("*").alias("cnt"), count_distinct("file_id").alias("n_files"))
    )
    return rank_by_frequency(counts, "found").drop("coverage")


def find_phrases(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Find every position where the words of a ``term`` appear consecutively within a line.

    Candidates are generated only where a phrase's first word occurs, once per distinct length of
    the phrases starting with that word, so the cost does not grow with the number of phrases.
    """
    phrases = (
        terms.select(words("term").alias("words")).filter("size(words) > 0").distinct()
    )
    max_phrase_length = phrases.agg(F.max(size("words"))).first()[0] or 0
    lengths_by_first_word = phrases.groupBy(col("words")[0].alias("word")).agg(
        collect_set(size("words")).alias("lengths")
    )
    start_positions = (
        lines.select("file_id", "byte_offset", words("line").alias("words"))
        # With plain posexplode, Spark infers a filter that tokenizes each line two more times.
        .select("*", posexplode_outer("words").alias("index", "word")).selectExpr(
            "file_id",
            "byte_offset",
            "index + 1 AS pos",
            "word",
            f"slice(words, index + 1, {max_phrase_length:d}) AS ahead",
        )
    )
    candidates = (
        lookup_join(start_positions, lengths_by_first_word, "word")
        .withColumn("length", explode("lengths"))
        .withColumn("phrase", expr("array_join(slice(ahead, 1, length), ' ')"))
        .select("phrase", "file_id", "byte_offset", "pos")
    )
    search_phrases = phrases.select(array_join("words", " ").alias("phrase"))
    if not fits_broadcast(search_phrases):
        candidates = materialize(candidates)
    return lookup_join(candidates, search_phrases, "phrase", "left_semi").distinct()


def count_list_hits(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count term occurrences and distinct matched terms per file and ``list_name``."""
    lists_by_word = terms.groupBy(col("term").alias("word")).agg(
        collect_set("list_name").alias("lists")
    )
    if fits_broadcast(lists_by_word):
        counts = explode_words(lines, "line", "file_id").withColumn("cnt", lit(1))
    else:
        counts = materialize(count_words(lines, by=["file_id"]))
    hits = lookup_join(counts, lists_by_word, "word").withColumn(
        "list_name", explode("lists")
    )
    return hits.groupBy("file_id", "list_name").agg(
        F.sum("cnt").alias("n_hits"), count_distinct("word").alias("n_terms")
    )


def grep_count(
    spark: SparkSession, data_dir: str, pattern: str = TICKET_PATTERN
) -> DataFrame:
    """Count the strings in the corpus that match ``pattern`` and rank them by frequency."""
    return count_matches(load_table(spark, data_dir, "corpus_lines"), pattern)


def phrase_search(
    spark: SparkSession, data_dir: str, list_name: str = "sayings"
) -> DataFrame:
    """Search the corpus for all occurrences of the phrases in a ``side_terms`` list."""
    terms = load_table(spark, data_dir, "side_terms").filter(
        col("list_name") == list_name
    )
    return find_phrases(load_corpus(spark, data_dir), terms)


def side_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word matches per file for each list in ``side_terms``."""
    return count_list_hits(
        load_corpus(spark, data_dir), load_table(spark, data_dir, "side_terms")
    )
