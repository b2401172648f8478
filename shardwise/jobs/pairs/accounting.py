"""A sum-by-key job that tracks every record with counters defined as column expressions."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import concat, count, isnull, lit, when

from shardwise.functions.numbers import exact_sum
from shardwise.operators.counters import Count, Counted, Counters
from shardwise.plans.job import Job
from shardwise.settings import Settings
from shardwise.sources.formats import SparkFormat
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path


def _emit_complete_pairs(pairs: DataFrame, settings: Settings) -> Counted:
    group = concat(lit("map:"), "input_path")
    outcome = (
        when(isnull("k"), "no_key").when(isnull("v"), "no_value").otherwise("emitted")
    )
    return Counted(
        pairs,
        [Count(group, "read"), Count(group, outcome)],
        ["k", "v"],
        outcome == "emitted",
    )


def _emit_nonzero_sums(grouped: GroupedData, settings: Settings) -> Counted:
    sums = grouped.agg(exact_sum("v").alias("total"), count("*").alias("n_values"))
    is_nonzero = sums.total != 0
    counts = [
        Count("reduce", "keys"),
        Count("reduce", "values", sums.n_values),
        Count("reduce", when(is_nonzero, "written").otherwise("dropped")),
    ]
    return Counted(sums, counts, ["k", "total"], is_nonzero)


INSTRUMENTED_SUMS_JOB = Job(
    keys=["k"],
    mapper=_emit_complete_pairs,
    reducer=_emit_nonzero_sums,
    output_format=SparkFormat("parquet", "k string, total bigint"),
)


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the non-zero sums of ``text_pairs`` and return each stage's record counters."""
    counters = Counters(spark)
    pairs = load_table(spark, data_dir, "text_pairs")
    INSTRUMENTED_SUMS_JOB.write(
        pairs, new_temp_path(spark, "accounted-sums"), counters=counters
    )
    return counters.totals()
