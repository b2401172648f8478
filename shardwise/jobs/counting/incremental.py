"""A persisted word count, updated incrementally in weekly batches of files."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shardwise.functions.times import week_start
from shardwise.jobs.counting.word_count import count_words
from shardwise.operators.joins import lookup_join
from shardwise.sources.stored_table import StoredTable
from shardwise.sources.tables import load_corpus, load_table
from shardwise.workspace import new_temp_path, split_by

_SCHEMA = "word string, cnt bigint, n_loads bigint, first_week date"


class WeeklyWordCounts:
    """Stores each word's total count, the number of loads containing it and its earliest week."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, _merge)

    def load(self, week: datetime.date | None, counts: DataFrame) -> bool:
        """Merge the ``count_words`` output for the week starting on ``week`` (``None`` if undated).

        Idempotent: a week that has already been loaded is skipped and ``False`` is returned.
        """
        rows = counts.withColumns(
            {"n_loads": expr("1L"), "first_week": lit(week).cast("date")}
        )
        return self.table.apply(week.isoformat() if week else "undated", rows)


def build_weekly_loads(
    lines: DataFrame, files: DataFrame
) -> list[tuple[datetime.date | None, DataFrame]]:
    """Compute word counts per arrival week in a single pass. Undated files come last."""
    weeks = files.select("file_id", week_start(col("arrived_at")).alias("week"))
    return split_by(
        count_words(lookup_join(lines, weeks, "file_id", "left"), by=["week"]), "week"
    )


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every week, replay the first load, and return the stored word counts."""
    weekly_counts = WeeklyWordCounts(spark, new_temp_path(spark, "weekly-word-counts"))
    loads = build_weekly_loads(
        load_corpus(spark, data_dir), load_table(spark, data_dir, "corpus_files")
    )
    for week, counts in loads + loads[:1]:
        weekly_counts.load(week, counts)
    return weekly_counts.table.read()


def _merge(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("n_loads").alias("n_loads"),
        F.min("first_week").alias("first_week"),
    )
