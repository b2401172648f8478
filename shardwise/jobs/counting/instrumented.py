"""A Python word count that reports input metrics through counters."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shardwise.functions.text import split_words
from shardwise.jobs.counting.word_count import COUNT_LINE_FORMAT
from shardwise.operators.callbacks import Context, Records
from shardwise.operators.counters import Counters
from shardwise.operators.mapping import Mapper
from shardwise.operators.reducing import reducer
from shardwise.plans.job import Job
from shardwise.sources.tables import load_corpus
from shardwise.workspace import new_temp_path


class CountingWordMapper(Mapper):
    """Emits partial word counts, with counters for lines by status and words by first character."""

    schema = "word string, cnt bigint"
    max_held_words = 500_000

    def setup(self, context: Context) -> None:
        self.held = Counter()

    def map(self, record: tuple, context: Context) -> Records | None:
        words = split_words(record.line)
        context.count("lines", "read")
        if not words:
            context.count("lines", "missing" if record.line is None else "blank")
        self.held.update(words)
        return self.cleanup(context) if len(self.held) > self.max_held_words else None

    def cleanup(self, context: Context) -> Records:
        buffered_counts, self.held = self.held, Counter()
        context.count("words", "emitted", buffered_counts.total())
        for word, occurrences in buffered_counts.items():
            context.count("initial", word[0], occurrences)
        return buffered_counts.items()


@reducer("word string, cnt bigint")
def _sum_partial_counts(
    word: str, partial_counts: Iterator[int], context: Context
) -> Records:
    context.count("words", "distinct")
    return [(word, sum(partial_counts))]


INSTRUMENTED_WORD_COUNT = Job(
    keys=["word"],
    mapper=CountingWordMapper(),
    reducer=_sum_partial_counts,
    output_format=COUNT_LINE_FORMAT,
)


def word_count_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus word count and return the run's counter totals."""
    counters = Counters(spark)
    lines = load_corpus(spark, data_dir).select("line")
    INSTRUMENTED_WORD_COUNT.write(
        lines, new_temp_path(spark, "word-count"), counters=counters
    )
    return counters.totals()
