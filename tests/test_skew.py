"""Tests that skew-aware operators match native Spark results and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number, struct

from shardwise.operators.aggregation import collect_pages, top_per_group
from shardwise.operators.joins import HotKeys, lookup_join, repeated_lookup, tiled_join
from shardwise.operators.sequences import (
    number_rows,
    number_runs,
    running_totals,
    with_previous,
)
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_query_plan,
    rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 50% key 0, 25% null keys and 25% spread over 50 other keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 200 END"
    return spark.range(8000).selectExpr(
        f"{key_expr} AS k", "id AS t", "hash(id) % 100 AS v"
    )


@pytest.fixture
def table(spark):
    return spark.range(100).selectExpr("id AS k", "-id AS label")


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("block", [None, "t div 100"])
def test_running_totals_match_native_window(skewed, keys, block):
    v = col("v")
    totals_df = running_totals(
        skewed,
        keys,
        ["t"],
        {"so_far": v},
        overall={"all": v},
        block=block and expr(block),
    )
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*", F.sum(v).over(window.orderBy("t")), F.sum(v).over(window)
    )
    assert_same_rows(rows(totals_df), rows(expected_df))
    assert get_max_partition_fraction(totals_df) < 0.35


def test_number_rows_handles_ties_and_null_sort_keys(skewed):
    df = skewed.selectExpr("k", "nullif(v div 10, 0) AS v")
    expected_df = df.select(
        "*", row_number().over(Window.partitionBy("k").orderBy("v"))
    )
    assert_same_rows(rows(number_rows(df, ["k"], ["v"], "place")), rows(expected_df))


def test_with_previous_matches_lag_across_blocks(skewed):
    df = skewed.withColumn("v", expr("nullif(v % 2, 0)"))
    lagged_df = with_previous(df, ["k"], "t", ["v"], expr("t div 100"))
    expected_df = df.select(
        "*", lag(struct("v")).over(Window.partitionBy("k").orderBy("t"))
    )
    assert_same_rows(rows(lagged_df), rows(expected_df))
    assert get_max_partition_fraction(lagged_df) < 0.35


@pytest.mark.parametrize("counted", ["true", "v IS NOT NULL"])
def test_runs_are_numbered_across_blocks(skewed, counted):
    df = skewed.withColumn("v", expr("nullif(t div 330 % 3, 0)"))
    runs_df = number_runs(df, ["k"], "t", "v", "run", expr("t div 100"), expr(counted))
    window = Window.partitionBy("k").orderBy("t")
    is_start = ~struct("v").eqNullSafe(lag(struct("v")).over(window)) & expr(counted)
    assert_same_rows(
        rows(runs_df), rows(df.select("*", F.sum(is_start.cast("int")).over(window)))
    )


def test_collect_pages_returns_each_value_once_in_order(skewed):
    pages = rows(
        collect_pages(skewed, ["k"], "t", 300).filter("k = 0").orderBy("page_no")
    )
    assert [len(values) for *_, values in pages] == [300] * 13 + [100]
    assert [value for *_, values in pages for value in values] == list(
        range(0, 8000, 2)
    )


def test_top_per_group_limits_rows_before_shuffle(skewed):
    reduce_side, map_side = get_query_plan(
        top_per_group(skewed, ["k"], ["t"], 3)
    ).split("Exchange")
    assert "WindowGroupLimit" in reduce_side and "WindowGroupLimit" in map_side


def test_detects_hot_keys(skewed):
    assert set(HotKeys(skewed, "k").values) == {0, None}
    assert HotKeys(skewed, "t").values == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(skewed, table, how):
    joined_df = lookup_join(skewed, table, "k", how)
    assert_same_rows(rows(joined_df), rows(skewed.join(table, "k", how)))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.2
        < get_max_partition_fraction(skewed.join(table, "k", how))
    )


def test_detects_hot_keys_from_precomputed_counts(skewed):
    hot_keys = HotKeys(skewed.groupBy("k").count(), "k", counted="count")
    assert set(hot_keys.values) == set(HotKeys(skewed, "k").values) != set()


def test_repeated_lookup_matches_native_join(skewed, table):
    with repeated_lookup(skewed, "k") as join:
        assert_same_rows(rows(join(table)), rows(skewed.join(table, "k")))


def test_repeated_lookup_does_not_reshuffle_large_side(spark, table):
    with repeated_lookup(spark.range(600_000).toDF("k"), "k") as join:
        join_subplan = get_query_plan(join(table)).split("SortMergeJoin")[1]
    assert "Exchange" not in join_subplan.split("InMemoryTableScan")[0]


def test_tiled_join_distributes_hot_key_across_partitions(skewed):
    left_df = skewed.filter("t < 600").select("k", "t")
    right_df = skewed.filter("t < 300").selectExpr("k", "t AS u")
    joined_df = tiled_join(left_df, right_df, "k")
    assert_same_rows(rows(joined_df), rows(left_df.join(right_df, "k")))
    assert get_max_partition_fraction(joined_df) < 0.35


def test_tiled_join_handles_one_sided_skew(skewed, table):
    joined_df = tiled_join(skewed, table, "k")
    assert_same_rows(rows(joined_df), rows(skewed.join(table, "k")))
    assert get_max_partition_fraction(joined_df) < 0.35
