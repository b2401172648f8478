"""Value distribution statistics and key overlap between datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sort_array,
    struct,
)

from shardwise.functions.numbers import nearest_rank_percentile, to_wide_decimal
from shardwise.operators.aggregation import count_by, tree_merge_key
from shardwise.operators.sequences import running_totals
from shardwise.sources.tables import load_table
from shardwise.workspace import materialize

PERCENTILES = (1, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error of about 0.07% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def summarize_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the count, min, max, mean, and exact median and p95 of an integer column per key.

    Percentiles use cumulative counts over distinct values, so no task holds all rows of a key.
    """
    histogram = count_by(df.dropna(subset=value), *keys, value)
    row_count = col("cnt")
    cumulative = running_totals(
        histogram, keys, [value], {"so_far": row_count}, overall={"n": row_count}
    )
    return cumulative.groupBy(*keys, "n").agg(
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        (F.sum(to_wide_decimal(value) * row_count).cast("double") / col("n")).alias(
            f"mean_{value}"
        ),
        nearest_rank_percentile(value, "so_far", "n", percent=50).alias(
            f"median_{value}"
        ),
        nearest_rank_percentile(value, "so_far", "n", percent=95).alias(f"p95_{value}"),
    )


def estimate_percentiles(
    df: DataFrame, key: str, value: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per key; each estimate is one of the key's ``n`` integer values.

    Unlike ``percentile_approx``, the KLL sketch stores 64-bit values without rounding to doubles.
    """
    sketches = (
        df.dropna(subset=value)
        .groupBy(key, tree_merge_key())
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE).alias("part"),
        )
        .groupBy(key)
        .agg(F.sum("n").alias("n"), kll_merge_agg_bigint("part").alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    estimates = arrays_zip(lit(list(percentiles)), quantiles)
    exploded = sketches.select(key, "n", inline(estimates).alias("pct", f"est_{value}"))
    return exploded.select(key, "pct", "n", f"est_{value}")


def compare_key_sets(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """For each pair of datasets, count the shared keys and the keys unique to each side.

    Keys are first counted by the set of datasets that contain them, so dataset pairs are generated
    once per distinct set rather than once per key.
    """
    datasets_by_key = df.groupBy(key).agg(
        sort_array(collect_set(dataset)).alias("members")
    )
    set_counts = materialize(count_by(datasets_by_key, "members"))
    overlap_counts = (
        _explode_member_pairs(set_counts)
        .groupBy("a", "b")
        .agg(F.sum("cnt").alias("shared"))
    )

    key_counts = (
        set_counts.select(explode("members").alias("name"), "cnt")
        .groupBy("name")
        .sum("cnt")
    )
    member = struct("name", col("sum(cnt)").alias("keys"))
    dataset_pairs = _explode_member_pairs(
        key_counts.agg(sort_array(collect_list(member)).alias("members"))
    )
    return (
        dataset_pairs.selectExpr(
            "a.name AS a", "b.name AS b", "a.keys AS keys_a", "b.keys AS keys_b"
        )
        .join(overlap_counts, ["a", "b"], "left")
        .selectExpr(
            "a AS path_a",
            "b AS path_b",
            "coalesce(shared, 0) AS n_both",
            "keys_a - coalesce(shared, 0) AS n_only_a",
            "keys_b - coalesce(shared, 0) AS n_only_b",
        )
    )


def value_stats_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the values of ``text_pairs`` by input path and key."""
    return summarize_values(
        load_table(spark, data_dir, "text_pairs"), ["input_path", "k"], "v"
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value percentiles for each input path of ``text_pairs``."""
    return estimate_percentiles(
        load_table(spark, data_dir, "text_pairs"), "input_path", "v"
    )


def input_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key overlap between each pair of input paths in ``text_pairs``."""
    return compare_key_sets(
        load_table(spark, data_dir, "text_pairs"), "input_path", "k"
    )


def _explode_member_pairs(df: DataFrame) -> DataFrame:
    """Explode the ``members`` array into all pairs ``(a, b)`` where ``a`` precedes ``b``."""
    exploded = df.selectExpr("*", "posexplode(members) AS (index, a)")
    return exploded.selectExpr(
        "*", "explode(slice(members, index + 2, size(members))) AS b"
    )
