"""Per-key aggregations: sums, checksums, paginated values and top-N values."""

import operator
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.numbers import exact_sum
from shardwise.operators.aggregation import collect_pages, sum_by
from shardwise.operators.callbacks import Context, Records
from shardwise.operators.reducing import fold_by_key, reducer
from shardwise.plans.job import Job
from shardwise.settings import SORT_DISABLE, Settings
from shardwise.sources.tables import load_table

VALUES_PER_KEY = "largest.values.per.key"


def _count_and_sum(grouped: GroupedData, settings: Settings) -> DataFrame:
    return grouped.agg(F.count("*").alias("cnt"), exact_sum("v").alias("total"))


def _emit_non_null_values(pairs: DataFrame, settings: Settings) -> DataFrame:
    return pairs.filter("v IS NOT NULL").selectExpr("k", "v", "1L AS n_times")


def _combine_top_values(
    key: str | None, values: Iterator[tuple[int, int]], context: Context
) -> list[tuple[int, int]]:
    """Return the N largest distinct values and their counts, in one pass and constant memory.

    A value in the global top N is also in the top N of every partition that contains it, so this
    function is safe to use as the combiner too.
    """
    limit = int(context.settings[VALUES_PER_KEY])
    top_values = Counter()
    for value, count in values:
        top_values[value] += count
        if len(top_values) > limit:
            del top_values[min(top_values)]
    return sorted(top_values.items(), reverse=True)


@reducer("k string, place int, v bigint, n_times bigint")
def _rank_top_values(
    key: str | None, values: Iterator[tuple[int, int]], context: Context
) -> Records:
    for rank, (value, count) in enumerate(
        _combine_top_values(key, values, context), start=1
    ):
        yield key, rank, value, count


TOTALS_JOB = Job(keys=["k"], reducer=_count_and_sum)

LARGEST_VALUES_JOB = Job(
    keys=["k"],
    mapper=_emit_non_null_values,
    combiner=_combine_top_values,
    reducer=_rank_top_values,
    settings={VALUES_PER_KEY: "3"},
)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and exact sum for each key of ``text_pairs``."""
    return sum_by(load_table(spark, data_dir, "text_pairs"), ["k"], "v")


def unsorted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and sum for each key of ``number_pairs``, avoiding the cost of a sort."""
    job = TOTALS_JOB.configured({SORT_DISABLE: "true"})
    return job.transform(load_table(spark, data_dir, "number_pairs"))


def key_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent XOR checksum of each key's values in ``number_pairs``."""
    pairs = load_table(spark, data_dir, "number_pairs")
    return fold_by_key(pairs, ["k"], operator.xor).withColumnRenamed("v", "folded")


def largest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest distinct values for each key of ``text_pairs``, with their counts."""
    return LARGEST_VALUES_JOB.transform(load_table(spark, data_dir, "text_pairs"))


def paged_values(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Collect each key's ``text_pairs`` values in ascending order, paginated to bound row size."""
    pages = collect_pages(
        load_table(spark, data_dir, "text_pairs"), ["k"], "v", page_size
    )
    return pages.selectExpr("k", "page_no", "values AS page_values", "n_values")
