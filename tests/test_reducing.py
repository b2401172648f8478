"""Tests for Python reducers and folds."""

import math
import operator

import pytest

from shardwise import Layout, Reducer, fold_by_key, reduce_records, reducer
from shardwise.operators.layout import with_position
from tests.support import assert_same_rows, get_query_plan, rows, session_conf


@pytest.fixture(params=["1", "2", "10000"])
def pairs(request, spark):
    """Yield a five-row DataFrame, varying the Arrow batch size so groups can span batches."""
    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        records = [("a", 2), ("b", 5), ("a", 1), (None, 7), ("a", 2)]
        yield spark.createDataFrame(records, "k string, v bigint")


def test_reducer_is_called_once_per_key(pairs):
    add = reducer("k string, v bigint")(
        lambda key, values, context: [(key, sum(values))]
    )
    assert_same_rows(
        rows(reduce_records(pairs, ["k"], add)), [(None, 7), ("a", 5), ("b", 5)]
    )


def test_reducer_state_persists_across_sorted_keys_in_shard(pairs):
    class RunningTotalReducer(Reducer):
        schema = "k string, total bigint"

        def setup(self, context):
            self.total = 0
            yield "start", self.total

        def reduce(self, key, values, context):
            self.total += sum(values)
            yield key, self.total

        def cleanup(self, context):
            yield "end", self.total

    reduced_df = reduce_records(pairs, ["k"], RunningTotalReducer(), layout=Layout(1))
    assert rows(reduced_df) == [
        ("start", 0),
        (None, 7),
        ("a", 12),
        ("b", 17),
        ("end", 17),
    ]


def test_unconsumed_values_do_not_leak_into_next_key(pairs):
    take_first = reducer("k string, v bigint")(
        lambda key, values, context: [(key, next(values))]
    )
    reduced_df = reduce_records(
        pairs, ["k"], take_first, layout=Layout(1), value_order=["v"]
    )
    assert rows(reduced_df) == [(None, 7), ("a", 1), ("b", 5)]


def test_values_iterator_is_single_pass(pairs):
    sum_twice = reducer("a bigint, b bigint")(
        lambda key, values, _: [(sum(values), sum(values))]
    )
    assert_same_rows(
        rows(reduce_records(pairs, ["k"], sum_twice)), [(7, 0), (5, 0), (5, 0)]
    )


def test_reducer_can_override_run(pairs):
    class ListKeys(Reducer):
        schema = "keys array<string>"

        def run(self, groups, context):
            yield ([key for key, _ in groups],)

    assert rows(reduce_records(pairs, ["k"], ListKeys(), layout=Layout(1))) == [
        ([None, "a", "b"],)
    ]


@pytest.mark.parametrize("key", ["x", "array(x)", "struct(x, array(x))"])
def test_key_equality_follows_spark_semantics(spark, key):
    floats = [math.nan, math.nan, 0.0, -0.0, None, None, 1.5]
    df = spark.createDataFrame([(x,) for x in floats], "x double").selectExpr(
        f"{key} k", "1L v"
    )
    folded_df = fold_by_key(df.coalesce(2), ["k"], operator.add)
    assert sorted(rows(folded_df.select("v"))) == [(1,), (2,), (2,), (2,)]


def test_timestamp_keys_stay_distinct_during_dst_overlap(spark):
    ambiguous_time_expr = "timestamp_seconds(1730622600 + id * 3600) AS k"
    df = spark.range(0, 2, numPartitions=1).selectExpr(ambiguous_time_expr, "1L AS v")
    with session_conf(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert rows(fold_by_key(df, ["k"], operator.add).select("v")) == [(1,), (1,)]


def test_reducing_before_or_after_sharding_gives_same_output(spark):
    class MinMaxReducer(Reducer):
        schema = "label string, v bigint"

        def reduce(self, key, values, context):
            sorted_values = sorted(values)
            return [
                (f"{key} high", sorted_values[-1]),
                (f"{key} low", sorted_values[0]),
            ]

    stateless_reducer = reducer(MinMaxReducer.schema)(MinMaxReducer().reduce)
    df = spark.range(200).selectExpr("id % 7 AS a", "string(id % 3) AS b", "id AS v")
    layout = Layout(
        3, lambda key, shards, _: key["a"] % shards, lambda key: key["b"].desc()
    )
    shard_first_df, reduce_first_df = (
        with_position(reduce_records(df, ["a", "b"], reducer_impl, layout=layout))
        for reducer_impl in (MinMaxReducer(), stateless_reducer)
    )
    assert get_query_plan(reduce_first_df).count("Exchange") == 2
    assert rows(reduce_first_df) == rows(shard_first_df)


def test_fold_needs_no_initial_value_and_skips_nulls(spark):
    records = [(1, 6), (1, None), (1, 3), (2, None), (None, 4), (3, 9), (3, 9)]
    folded_df = fold_by_key(
        spark.createDataFrame(records, "k bigint, v int"), ["k"], operator.xor
    )
    assert_same_rows(rows(folded_df), [(1, 5), (2, None), (None, 4), (3, 0)])


def test_multi_column_fold_matches_native_aggregates(spark):
    df = spark.range(500).selectExpr(
        "id AS low", "id % 3 AS a", "id AS high", "id % 2 AS b"
    )
    folded_df = fold_by_key(
        df, ["a", "b"], lambda x, y: (min(x[0], y[0]), max(x[1], y[1]))
    )
    expected_df = df.groupBy("a", "b").agg({"low": "min", "high": "max"})
    assert_same_rows(
        rows(folded_df), rows(expected_df.select("min(low)", "a", "max(high)", "b"))
    )
