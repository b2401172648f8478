"""Multinomial naive Bayes with add-one smoothing.

The model is a table joined on word. MLlib uses a dense matrix that every task must hold in memory,
which would limit the vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    log,
    log1p,
    map_from_entries,
    struct,
    when,
)

from shardwise.functions.text import has_words
from shardwise.jobs.counting.word_count import count_words
from shardwise.operators.joins import lookup_join
from shardwise.operators.sizing import limit_task_size
from shardwise.sources.tables import load_corpus, load_table
from shardwise.workspace import materialize

# Round before comparing: floating-point summation order can make tied scores differ slightly.
_TIE_DECIMALS = 9


@dataclass(frozen=True)
class TopicClassifier:
    """A trained naive Bayes topic classifier.

    Attributes:
        words: Each vocabulary ``word`` with its ``boosts``: ``log(1 + count)`` per topic.
            Topics in which the word never occurs have a boost of zero and are omitted.
        topics: Each ``topic`` with its ``log_prior`` and zero-count log-likelihood ``log_unseen``.
    """

    words: DataFrame
    topics: DataFrame

    @classmethod
    def train(cls, counts: DataFrame, file_labels: DataFrame) -> "TopicClassifier":
        """Train on the ``cnt`` per ``topic`` and ``word``, and each file's ``topic`` label."""
        boost = struct("topic", log1p("cnt").alias("boost"))
        words = materialize(
            counts.groupBy("word").agg(collect_list(boost).alias("boosts"))
        )
        topic_totals = materialize(
            counts.selectExpr("topic", "0 AS files", "cnt")
            .unionByName(file_labels.selectExpr("topic", "1 AS files", "0L AS cnt"))
            .groupBy("topic")
            .agg(F.sum("files").alias("files"), F.sum("cnt").alias("cnt"))
        )
        n_files = topic_totals.agg(F.sum("files")).scalar()
        vocab_size = words.agg(count("*")).scalar()
        topics = topic_totals.select(
            "topic",
            log(col("files") / n_files).alias("log_prior"),
            (-log(col("cnt") + vocab_size)).alias("log_unseen"),
        )
        return cls(words, topics)

    def predict(self, counts: DataFrame) -> DataFrame:
        """Predict each file's best ``topic`` and ``log_score`` from ``word`` and ``cnt`` rows."""
        # A sentinel entry with a null topic counts the occurrences of in-vocabulary words.
        in_vocab_entry = (
            "named_struct('topic', string(NULL), 'boost', double(boosts IS NOT NULL))"
        )
        file_totals = (
            lookup_join(counts, self.words, "word", "left")
            .selectExpr(
                "file_id",
                "cnt",
                f"inline(array_append(ifnull(boosts, array()), {in_vocab_entry}))",
            )
            .groupBy("file_id", "topic")
            .agg(expr("sum(cnt * boost) AS total"))
            .groupBy("file_id")
            .agg(
                expr("max(total) FILTER (WHERE topic IS NULL) AS known"),
                map_from_entries(
                    expr(
                        "collect_list(struct(topic, total)) FILTER (WHERE topic IS NOT NULL)"
                    )
                ).alias("boosts"),
            )
        )
        all_topics = self.topics.agg(collect_list(struct("*"))).scalar()
        scores = (
            file_totals.withColumn("topics", all_topics)
            .select("file_id", "known", "boosts", inline("topics"))
            .selectExpr(
                "file_id",
                "topic",
                "log_prior + known * log_unseen + ifnull(boosts[topic], 0) AS log_score",
            )
        )
        best_topic = F.min(
            struct(-F.round("log_score", _TIE_DECIMALS), "topic", "log_score")
        )
        predictions = scores.groupBy("file_id").agg(best_topic.alias("best"))
        return predictions.select("file_id", "best.topic", "best.log_score")


def classify_files(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on files that have a ``topic`` in ``labels`` and predict topics for the rest."""
    labelled_files = labels.select("file_id", "topic").filter("topic IS NOT NULL")
    files_with_words = lines.filter(has_words("line")).select("file_id").distinct()
    # Training needs only per-topic counts, which shuffle far less data than per-file counts.
    lines_with_topic = lookup_join(lines, labelled_files, "file_id", "left").withColumn(
        "file_id", when(isnull("topic"), col("file_id"))
    )
    with limit_task_size(lines):
        counts = materialize(count_words(lines_with_topic, by=["topic", "file_id"]))
    model = TopicClassifier.train(
        counts.filter("topic IS NOT NULL"),
        labelled_files.join(files_with_words, "file_id"),
    )
    return model.predict(counts.filter("topic IS NULL").drop("topic"))


def naive_bayes_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each unlabelled file in the corpus."""
    return classify_files(
        load_corpus(spark, data_dir), load_table(spark, data_dir, "corpus_files")
    )
