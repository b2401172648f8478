"""Tests for Python mappers, combiners and counters."""

import enum
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shardwise import Combine, Counters, Mapper, Settings, map_records, mapper
from tests.support import assert_same_rows, rows, session_conf


def test_mapper_emits_zero_or_more_rows_per_record(spark):
    @mapper("n bigint, copy int")
    def repeat_record(record, context):
        for copy_index in range(record.id):
            yield record.id, copy_index

    assert rows(map_records(spark.range(3), repeat_record)) == [(1, 0), (2, 0), (2, 1)]


def test_hooks_run_once_per_non_empty_partition_and_can_emit(spark):
    class LifecycleMapper(Mapper):
        schema = "event string, seen bigint"
        seen = 0

        def setup(self, context):
            yield "setup", self.seen

        def map(self, record, context):
            self.seen += 1

        def cleanup(self, context):
            return [("cleanup", self.seen)]

    uneven_df = spark.range(0, 15, numPartitions=3).filter("id < 5 OR id > 12")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = rows(map_records(uneven_df, LifecycleMapper()))
    assert actual == [("setup", 0), ("cleanup", 5), ("setup", 0), ("cleanup", 2)]


def test_mapper_can_override_run(spark):
    class PairMapper(Mapper):
        schema = "first bigint, second bigint"

        def run(self, records, context):
            return ((first.id, second.id) for first, second in zip(records, records))

    assert rows(map_records(spark.range(0, 4, numPartitions=1), PairMapper())) == [
        (0, 1),
        (2, 3),
    ]


def test_identity_mapper_preserves_values_of_all_types(spark):
    class IdentityMapper(Mapper):
        schema = (
            "n bigint, x double, s string, b binary, d date, t timestamp_ntz, m decimal(5,2), "
            "a array<bigint>, p struct<n: bigint, s: string>, e map<string, int>, f boolean"
        )

    row = (
        2**63 - 1,
        0.5,
        "é",
        b"\xff",
        date(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5, 6),
    )
    row += (Decimal("1.25"), [2**63 - 1, None], (2**63 - 1, None), {"a": None}, True)
    df = spark.createDataFrame(
        [row, (None,) * len(row)], IdentityMapper.schema
    ).coalesce(1)
    assert rows(map_records(df, IdentityMapper())) == rows(df)


def test_mutating_emitted_record_does_not_change_output(spark):
    @mapper("n int, seen array<int>")
    def reuse_row(record, context):
        output_row = [0, []]
        for i in range(3):
            output_row[0] = i
            output_row[1].append(i)
            yield output_row

    assert rows(map_records(spark.range(1), reuse_row)) == [
        (0, [0]),
        (1, [0, 1]),
        (2, [0, 1, 2]),
    ]


@pytest.mark.parametrize(
    ("schema", "record", "complaint"),
    [
        ("v bigint", (1.5,), "declared bigint"),
        ("v int", (2**31,), "too large"),
        ("v string", (b"x",), "declared string"),
        ("v array<string>", ("ab",), "declared array"),
        ("v array<struct<n: int>>", ([{"n": 0.5}],), "v.n is declared int"),
        ("v bigint NOT NULL", (None,), "got NoneType"),
        ("k string, v string", ("a", "b", "c"), "must have the fields"),
        ("k string, v string", "ab", "must be a tuple"),
    ],
)
def test_schema_mismatch_fails_job(spark, schema, record, complaint):
    with pytest.raises(Exception, match=complaint):
        map_records(
            spark.range(1), mapper(schema)(lambda _, context: [record])
        ).collect()


def test_mapper_exception_fails_job(spark):
    failing_mapper = mapper("v bigint")(lambda record, context: [(1 // record.id,)])
    with pytest.raises(Exception, match="ZeroDivisionError"):
        map_records(spark.range(1), failing_mapper).collect()


def test_mapper_reads_settings(spark):
    greet = mapper("v string")(
        lambda record, context: [(context.settings["greeting"],)]
    )
    mapped_df = map_records(
        spark.range(1), greet, settings=Settings({"greeting": "hello"})
    )
    assert rows(mapped_df) == [("hello",)]


def test_combiner_aggregates_each_buffer(spark):
    by_parity = mapper("v bigint, k bigint")(
        lambda record, context: [(1, record.id % 2)]
    )
    combiner = Combine(["k"], lambda key, values, context: [sum(values)], buffer_rows=4)
    combined_df = map_records(
        spark.range(0, 9, numPartitions=1), by_parity, combine=combiner
    )
    assert rows(combined_df) == [(2, 0), (2, 1), (2, 0), (2, 1), (1, 0)]


def test_counters_stay_exact_across_repeated_actions(spark):
    Rows = enum.Enum("Rows", ["READ"])

    @mapper("id bigint")
    def keep_odd_ids(record, context):
        context.count(Rows.READ)
        context.count("remainder", str(record.id % 3), amount=record.id)
        context.count("never", "raised", amount=0)
        return [record] if record.id % 2 else None

    counters = Counters(spark)
    assert rows(counters.totals()) == []
    filtered_df = map_records(spark.range(6), keep_odd_ids, counters=counters)
    assert rows(filtered_df) == rows(filtered_df) == [(1,), (3,), (5,)]
    remainder_totals = [
        ("remainder", "0", 3),
        ("remainder", "1", 5),
        ("remainder", "2", 7),
    ]
    assert_same_rows(rows(counters.totals()), [("Rows", "READ", 6), *remainder_totals])


def test_counter_cardinality_can_exceed_task_buffer(spark):
    @mapper("id bigint")
    def count_by_id(record, context):
        context.count("id", str(record.id))
        yield record

    counters = Counters(spark)
    map_records(spark.range(0, 30_000, numPartitions=1), count_by_id, counters=counters)
    assert rows(counters.totals().agg(count("*"), F.sum("total"))) == [(30_000, 30_000)]
