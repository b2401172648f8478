"""Tests for partitioning and key ordering, checked against the physical row layout."""

import pytest
from pyspark.sql.functions import length, lit, lower

from shardwise import (
    JobRefused,
    Layout,
    Settings,
    python_partitioner,
    range_partitioner,
)
from shardwise.operators.layout import with_position, with_shard
from tests.support import get_query_plan, rows


def create_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "k string")


def test_default_partitioner_matches_existing_shards(spark):
    shards = {None: 0, "": 1, "a": 0, "the": 0, "é": 3, "hello,world": 3, "😀": 0}
    assert (
        dict(rows(with_shard(Layout(4).place(create_keys_df(spark, shards), ["k"]))))
        == shards
    )


def test_keys_sort_in_ascending_utf8_byte_order(spark):
    sorted_keys = [None, "10", "9", "Z", "a", "a!", "é", "～", "😀"]
    sorted_df = with_position(
        Layout(1).arrange(create_keys_df(spark, sorted_keys[::-1]), ["k"])
    )
    assert rows(sorted_df) == [
        (key, 0, pos) for pos, key in enumerate(sorted_keys, start=1)
    ]


def test_custom_key_order_does_not_interleave_tied_keys(spark):
    sorted_df = Layout(1, key_order=lower).arrange(
        create_keys_df(spark, "BaAbaA"), ["k"]
    )
    assert "".join(key for (key,) in rows(sorted_df)) == "AAaaBb"


def test_plan_has_no_sort_when_sorting_is_disabled(spark):
    assert "Sort" not in get_query_plan(
        Layout(2, sort=False).arrange(create_keys_df(spark, "ab"), ["k"])
    )


def test_range_partitioner_uses_inclusive_lower_bounds(spark):
    shards = {None: 0, "a": 0, "b": 1, "c": 1, "d": 2}
    sharded_df = Layout(3, range_partitioner(["d", "b"])).place(
        create_keys_df(spark, shards), ["k"]
    )
    assert dict(rows(with_shard(sharded_df))) == shards


def test_python_partitioner_receives_key_shard_count_and_settings(spark):
    partitioner = python_partitioner(
        lambda key, n, settings: (len(key) + int(settings["shift"])) % n
    )
    df = create_keys_df(spark, ["", "a", "bb"])
    sharded_df = Layout(3, partitioner).place(df, ["k"], Settings({"shift": "1"}))
    assert rows(with_shard(sharded_df)) == [("bb", 0), ("", 1), ("a", 2)]


@pytest.mark.parametrize(
    ("shards", "number"), [(3, -1), (3, 3), (3, None), (3, 2**32), (1, 1)]
)
def test_out_of_range_shard_id_fails_job(spark, shards, number):
    layout = Layout(shards, lambda key, *_: length(key) * lit(number).cast("bigint"))
    with pytest.raises(Exception, match="the partitioner returned"):
        layout.place(create_keys_df(spark, "a"), ["k"]).collect()


def test_rejects_invalid_layouts(spark):
    with pytest.raises(JobRefused, match="at least 1"):
        Layout(0)
    with pytest.raises(JobRefused, match="needs a number of shards"):
        Layout(partitioner=range_partitioner(["a"]))
    with pytest.raises(JobRefused, match="whole numbers"):
        Layout(2, lambda *_: lit(0.5)).place(create_keys_df(spark, "a"), ["k"])
