"""Line, word and byte totals per file, computed with in-mapper combining."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.text import split_words
from shardwise.operators.callbacks import Context, Records
from shardwise.operators.mapping import Mapper
from shardwise.plans.job import Job
from shardwise.settings import SORT_DISABLE, Settings
from shardwise.sources.tables import load_corpus


class FileTotalsMapper(Mapper):
    """Buffers partial totals per file, flushing early when the buffer exceeds ``max_held_files``."""

    schema = "file_id bigint, n_lines bigint, n_words bigint, n_bytes bigint, longest_line bigint"

    def __init__(self, max_held_files: int = 100_000):
        self.max_held_files = max_held_files

    def setup(self, context: Context) -> None:
        self.held = {}

    def map(self, record: tuple, context: Context) -> Records | None:
        line = record.line or ""
        line_bytes = len(line.encode())
        n_lines, n_words, n_bytes, max_line_bytes = self.held.get(
            record.file_id, (0, 0, 0, 0)
        )
        self.held[record.file_id] = (
            n_lines + 1,
            n_words + len(split_words(line)),
            n_bytes + line_bytes,
            max(max_line_bytes, line_bytes),
        )
        return self.cleanup(context) if len(self.held) > self.max_held_files else None

    def cleanup(self, context: Context) -> Records:
        buffered_totals, self.held = self.held, {}
        return [(file_id, *totals) for file_id, totals in buffered_totals.items()]


def _sum_partial_totals(grouped: GroupedData, settings: Settings) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_lines", "n_words", "n_bytes"))
    return grouped.agg(*sums, F.max("longest_line").alias("longest_line"))


FILE_TOTALS_JOB = Job(
    keys=["file_id"],
    mapper=FileTotalsMapper(),
    reducer=_sum_partial_totals,
    settings={SORT_DISABLE: "true"},
)


def file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, word and byte counts and the maximum line length for each corpus file."""
    return FILE_TOTALS_JOB.transform(
        load_corpus(spark, data_dir).select("file_id", "line")
    )
