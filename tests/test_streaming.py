"""Tests for streaming jobs across restarts, including micro-batch replay."""

from datetime import datetime, timedelta

import pytest

from shardwise import mapper
from shardwise.sources.tables import SCHEMAS
from shardwise.streaming.base import read_parquet_stream
from shardwise.streaming.folding import FoldStream
from shardwise.streaming.grep import SERVER_ERROR_PATTERN, GrepStream
from shardwise.streaming.hourly import HourlyTotalsStream
from shardwise.streaming.profiles import bucket_profiles
from shardwise.streaming.sums import DistinctSumStream
from shardwise.streaming.word_count import WordCountStream
from tests.support import assert_same_rows, get_query_plan, rows

NOON = datetime(2024, 6, 3, 12)


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Run a job on two batches, simulating a crash between the first sink write and its commit."""

    def run(job_factory, schema, batch1, batch2):
        input_dir = f"{tmp_path}/inbox"
        job_dir = tmp_path / "job"
        spark.createDataFrame(batch1, schema).write.parquet(input_dir)
        job_factory(spark, str(job_dir)).catch_up(
            read_parquet_stream(spark, input_dir, schema)
        )
        for commit_file in (job_dir / "progress" / "commits").iterdir():
            commit_file.unlink()

        spark.createDataFrame(batch2, schema).write.mode("append").parquet(input_dir)
        restarted_job = job_factory(spark, str(job_dir))
        restarted_job.catch_up(read_parquet_stream(spark, input_dir, schema))
        return restarted_job

    return run


def test_words_are_counted_exactly_once(run_with_crash):
    job = run_with_crash(
        WordCountStream, "line string", [("a b a",), (None,)], [("a c",)]
    )
    assert_same_rows(rows(job.result()), [("a", 3), ("b", 1), ("c", 1)])


def test_running_job_processes_files_in_micro_batches(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    job = WordCountStream(spark, f"{tmp_path}/job")
    spark.range(0, 2, numPartitions=2).selectExpr("'a' AS line").write.parquet(
        input_dir
    )
    query = job.start(
        read_parquet_stream(spark, input_dir, "line string", batch_bytes=1), "0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress["batchId"] >= 1
    assert rows(job.result()) == [("a", 2)]


def test_records_are_deduplicated_across_restarts(run_with_crash, tmp_path):
    batch1 = [(1, "a", 2**63 - 1), (1, "a", 2**63 - 1), (2, "a", 5), (3, None, None)]
    batch2 = [(1, "a", 2**63 - 1), (2, "a", -10), (3, None, None), (3, "", None)]
    job = run_with_crash(
        DistinctSumStream, "pair_id bigint, k string, v bigint", batch1, batch2
    )
    assert_same_rows(
        rows(job.result()), [("a", 3, 2**63 - 6), (None, 1, None), ("", 1, None)]
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "job/progress/offsets/0").read_text()
    )


def test_records_are_deduplicated_without_python(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    job = DistinctSumStream(spark, f"{tmp_path}/job")
    pairs_df = spark.sql("SELECT 1L AS pair_id, 'a' AS k, 2L AS v")
    pairs_df.write.parquet(input_dir)
    query = job.start(
        read_parquet_stream(spark, input_dir, pairs_df.schema), "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert "StreamingDeduplicate" in get_query_plan(
            query
        ) and "Arrow" not in get_query_plan(query)
    finally:
        query.stop()


def test_only_late_and_null_timestamp_records_are_quarantined(run_with_crash):
    hour = timedelta(hours=1)
    next_year = NOON.replace(year=2025)
    batch1 = [(1, "/a", "k", 1, next_year, NOON), (2, "/a", "k", 2, None, NOON)]
    batch2 = [
        (3, "/a", "k", 3, NOON, NOON + hour),
        (4, "/a", "k", 4, NOON, NOON + hour + timedelta(microseconds=1)),
        (5, "/a", "k", None, NOON + hour / 2, NOON + hour),
    ]
    job = run_with_crash(HourlyTotalsStream, SCHEMAS["text_pairs"], batch1, batch2)
    assert_same_rows(rows(job.result()), [("/a", next_year, 1, 1), ("/a", NOON, 2, 3)])
    assert sorted(rows(job.spark.read.parquet(job.diverted).select("pair_id"))) == [
        (2,),
        (4,),
    ]


def test_profiles_accumulate_across_restarts(run_with_crash):
    batch1 = [(-1007, 6), (None, 1), (5, None), (-(2**63), -1)]
    job = run_with_crash(
        bucket_profiles, SCHEMAS["number_pairs"], batch1, [(-7, 3), (None, 1)]
    )
    expected = [(-7, 2, 3, 6, 5), (None, 2, 1, 1, 0), (-808, 1, -1, -1, -1)]
    assert_same_rows(rows(job.result()), expected)


def test_fold_preserves_bigint_precision_with_nulls(run_with_crash):
    schema, max_long = "k bigint, v bigint", 2**63 - 1

    def build_max_job(spark, job_dir):
        return FoldStream(
            spark, job_dir, mapper(schema)(lambda record, _: [record]), ["k"], max
        )

    batch1 = [(max_long, None), (max_long, max_long - 1), (None, None), (1, None)]
    job = run_with_crash(
        build_max_job, schema, batch1, [(max_long, 0), (None, max_long)]
    )
    assert_same_rows(
        rows(job.result()), [(max_long, max_long - 1), (None, max_long), (1, None)]
    )


def test_fold_supports_nested_types_in_state(run_with_crash):
    @mapper("k bigint, seen array<bigint>, tally struct<n: bigint>")
    def to_state(record, context):
        yield record.k, [record.v], {"n": 1}

    def merge_states(left, right):
        return sorted(left[0] + right[0]), {"n": left[1]["n"] + right[1]["n"]}

    def build_fold_job(spark, job_dir):
        return FoldStream(spark, job_dir, to_state, ["k"], merge_states)

    job = run_with_crash(
        build_fold_job, "k bigint, v bigint", [(1, 5), (1, 3)], [(1, 4)]
    )
    assert rows(job.result()) == [(1, [3, 4, 5], {"n": 3})]


def test_grep_appends_each_matching_row_exactly_once(run_with_crash):
    def build_grep_job(spark, job_dir):
        return GrepStream(spark, job_dir, "line string", SERVER_ERROR_PATTERN)

    match1, match2 = ("a\t500\t501\t",), ("\t599\t",)
    job = run_with_crash(
        build_grep_job, "line string", [match1, match1, (None,), ("a\t500",)], [match2]
    )
    assert_same_rows(rows(job.result()), [match1, match1, match2])
