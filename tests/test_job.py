"""End-to-end tests for jobs, job chains and config-driven jobs."""

import bz2
import gzip
import os
import zlib
from dataclasses import replace

import pytest

from shardwise import (
    Count,
    Counted,
    Counters,
    Input,
    Job,
    JobRefused,
    Settings,
    SparkFormat,
    TextFormat,
    mapper,
    reducer,
    run_chain,
)
from shardwise.filesystem import is_committed
from shardwise.functions.text import split_words
from shardwise.jobs.corpus.indexing import LEXICON_JOB
from shardwise.jobs.counting.spectrum import frequency_spectrum, build_spectrum_steps
from shardwise.jobs.counting.word_count import (
    count_records,
    emit_words,
    build_word_count_job,
)
from shardwise.jobs.pairs.accounting import INSTRUMENTED_SUMS_JOB
from shardwise.jobs.pairs.configured import run_configured_sum_jobs
from shardwise.jobs.pairs.totals import TOTALS_JOB
from shardwise.plans.descriptions import read_job_configs
from shardwise.session import overridden
from shardwise.settings import (
    COMPRESS,
    COMPRESSION_CODEC,
    INPUT_DIR,
    OUTPUT_DIR,
    QUARANTINE_DIR,
    REDUCE_TASKS,
    SEPARATOR,
    SORT_DISABLE,
)
from shardwise.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    list_part_files,
    read_part_files,
    get_query_plan,
    rows,
    write_files,
)


@pytest.fixture
def inputs(tmp_path):
    root = write_files(
        tmp_path / "in", {"a/f": "the é the\n", "b/f": "a é\nthe hello,world\n"}
    )
    return [f"{root}/a", f"{root}/b"]


@pytest.mark.parametrize("python_mapper", [False, True])
@pytest.mark.parametrize("python_reducer", [False, True])
def test_native_and_python_stages_write_the_same_files(
    spark, tmp_path, inputs, python_mapper, python_reducer
):
    split = mapper("word string")(
        lambda record, _: [(word,) for word in split_words(record.line)]
    )
    count = reducer("word string, cnt bigint")(
        lambda word, values, _: [(word, len(list(values)))]
    )
    job = Job(
        keys=["word"],
        mapper=split if python_mapper else emit_words,
        reducer=count if python_reducer else count_records,
        shards=4,
        key_order=lambda word: word.desc(),
    )
    job.run(spark, inputs, f"{tmp_path}/out")
    assert [file.name for file in list_part_files(tmp_path / "out")] == [
        "part-r-00000",
        "part-r-00003",
    ]
    assert read_part_files(tmp_path / "out") == [
        "the\t3\na\t1\n",
        "é\t2\nhello,world\t1\n",
    ]


@pytest.mark.parametrize(
    ("codec", "suffix", "unpack", "count"),
    [
        (None, ".deflate", zlib.decompress, 3),
        (None, ".deflate", zlib.decompress, 300_000),
        ("gzip", ".gz", gzip.decompress, 3),
        ("bzip2", ".bz2", bz2.decompress, 3),
    ],
)
def test_writes_one_compressed_stream_per_shard_at_any_size(
    spark, tmp_path, as_if_large, codec, suffix, unpack, count
):
    job = Job(["k"], shards=2, settings={COMPRESS: "true", COMPRESSION_CODEC: codec})
    job.write(spark.range(1, 2 * count, 2).toDF("k"), f"{tmp_path}/out")
    [file] = list_part_files(tmp_path / "out")
    assert file.name == f"part-r-00001{suffix}" and is_committed(
        spark, f"{tmp_path}/out"
    )
    assert unpack(file.read_bytes()).decode() == "".join(
        f"{k}\n" for k in range(1, 2 * count, 2)
    )


@pytest.mark.parametrize(
    ("condition", "texts"), [("id = 1", ["", "1\n", ""]), ("false", [""] * 3)]
)
def test_writes_files_for_empty_shards_when_enabled(spark, tmp_path, condition, texts):
    job = Job(["id"], shards=3, output_format=TextFormat(empty_files=True))
    job.write(spark.range(5).filter(condition), f"{tmp_path}/out")
    assert read_part_files(tmp_path / "out") == texts


def test_native_stage_counters_include_dropped_records(spark):
    pairs = [
        ("a", "x", 2),
        ("a", "x", -2),
        ("a", None, None),
        ("b", "y", None),
        ("b", "y", 5),
    ]
    df = spark.createDataFrame(pairs, "input_path string, k string, v bigint")
    counters = Counters(spark)
    assert rows(INSTRUMENTED_SUMS_JOB.transform(df, counters)) == [("y", 5)]
    assert rows(INSTRUMENTED_SUMS_JOB.transform(df)) == [("y", 5)]
    assert sorted(rows(counters.totals())) == [
        ("map:a", "emitted", 2),
        ("map:a", "no_key", 1),
        ("map:a", "read", 3),
        ("map:b", "emitted", 1),
        ("map:b", "no_value", 1),
        ("map:b", "read", 2),
        ("reduce", "dropped", 1),
        ("reduce", "keys", 2),
        ("reduce", "values", 3),
        ("reduce", "written", 1),
    ]


def test_counters_match_output_of_nondeterministic_stage(spark):
    def sample_records(df, settings):
        flagged_df = df.selectExpr(
            "id", "reflect('java.lang.Math', 'random') < '0.5' AS heads"
        )
        heads_count = Count("coin", "heads", flagged_df.heads.cast("int"))
        return Counted(flagged_df, [heads_count], ["id"], flagged_df.heads)

    counters = Counters(spark)
    sampled_df = Job(["id"], sample_records).transform(spark.range(100_000), counters)
    assert rows(counters.totals()) == [("coin", "heads", sampled_df.count())]
    assert "_increments" not in get_query_plan(counters.totals())


def test_increments_are_discarded_when_counters_are_disabled(spark):
    @mapper("held int")
    def count_each_id(record, context):
        context.count("ids", str(record.id))
        yield (len(context.take_counts()),)

    assert rows(Job(["held"], count_each_id).transform(spark.range(2))) == [(0,), (0,)]


def test_failed_records_are_quarantined_unchanged_only_when_enabled(spark, tmp_path):
    @mapper("k int")
    def emit_quotients(record, context):
        while record.numbers:
            yield (12 // record.numbers.pop(),)

    df = spark.createDataFrame([([3, 4],), ([0, 6],), ([],)], "numbers array<int>")
    job = Job(["k"], emit_quotients, shards=1)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        job.transform(df).collect()
    assert rows(job.configured({QUARANTINE_DIR: f"{tmp_path}/bad"}).transform(df)) == [
        (3,),
        (4,),
    ]
    [(record, error)] = rows(spark.read.parquet(f"{tmp_path}/bad"))
    assert record == {"numbers": [0, 6]} and error.startswith("ZeroDivisionError")


@pytest.mark.parametrize("order", [1, -1])
def test_reduce_side_join_supports_mixed_input_formats(spark, tmp_path, inputs, order):
    @reducer("word string, met string")
    def join_values(word, values, context):
        yield word, " ".join(sorted(f"{source}:{price}" for source, price in values))

    prices_dir = write_files(tmp_path / "prices", {"list.csv": "é,7\nz,8\n"})
    sources = [
        Input("text", inputs[0], TextFormat(), emit_words),
        Input("list", prices_dir, SparkFormat("csv", "word string, price int")),
    ]
    Job(["word"], reducer=join_values, shards=1).run_joined(
        spark, sources[::order], f"{tmp_path}/out"
    )
    assert read_part_files(tmp_path / "out") == [
        "the\ttext:None text:None\nz\tlist:8\né\tlist:7 text:None\n"
    ]


def test_run_can_be_configured_entirely_from_settings(spark, tmp_path, inputs):
    settings = {
        INPUT_DIR: ",".join([inputs[0], inputs[0]]),
        OUTPUT_DIR: f"{tmp_path}/out",
        REDUCE_TASKS: "1",
        SEPARATOR: "=",
    }
    Job(["word"], emit_words, reducer=count_records).configured(settings).run(spark)
    assert read_part_files(tmp_path / "out") == ["the=4\né=2\n"]


def test_mapper_and_reducer_default_to_identity(spark):
    records = [(None, 7), ("a", 1), ("a", 2), ("a", 2), ("b", None)]
    df = spark.createDataFrame(records[::-1], "k string, v bigint")
    assert rows(Job(["k"], shards=1, value_order=["v"]).transform(df)) == records


@pytest.mark.parametrize("keys", ["word", []])
def test_keys_must_be_a_list_of_columns(keys):
    with pytest.raises(JobRefused, match="list of column names"):
        Job(keys)


@pytest.mark.parametrize("job", [build_word_count_job(shards=2), LEXICON_JOB])
def test_native_job_uses_partial_aggregation_before_shuffle(spark, job):
    lines = spark.createDataFrame([(1, "a b")], "file_id bigint, line string")
    plan = get_query_plan(job.transform(lines))
    assert "functions=[partial_" in plan.rpartition("Exchange")[2]
    assert "Arrow" not in plan


def test_native_job_caps_input_partition_size(spark, tmp_path):
    job = Job(
        ["task"],
        lambda lines, settings: lines.selectExpr("spark_partition_id() AS task"),
        reducer=count_records,
        output_format=SparkFormat("parquet"),
    )
    input_dir = write_files(tmp_path / "in", {"text": ("x" * 999 + "\n") * 30_000})
    scan_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    with overridden(spark, scan_conf):
        job.run(spark, input_dir, f"{tmp_path}/out")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    lines_per_task = [count for _, count in rows(spark.read.parquet(f"{tmp_path}/out"))]
    assert sum(lines_per_task) == 30_000 and max(lines_per_task) < 15_000


@pytest.mark.parametrize(
    ("flag", "sorts"), [(None, True), ("TRUE", True), ("true", False)]
)
def test_only_lowercase_true_disables_sorting(spark, flag, sorts):
    df = spark.range(4).selectExpr("id % 2 AS k", "id AS v")
    totals = TOTALS_JOB.configured({SORT_DISABLE: flag}).transform(df)
    assert ("Sort" in get_query_plan(totals)) == sorts
    assert_same_rows(rows(totals), [(0, 2, 2), (1, 2, 4)])


@pytest.mark.parametrize("stage", ["mapped_schema", "output_schema"])
def test_rejects_stage_schema_mismatch(spark, tmp_path, inputs, stage):
    job = replace(build_word_count_job(), **{stage: "word string, cnt int"})
    with pytest.raises(JobRefused, match="is declared"):
        job.run(spark, inputs, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "text", ["0", "2147483648", "-1", "+1", " 1", "1\n", "1.0", "four", "٣"]
)
def test_shard_count_must_be_ascii_digits_within_range(text):
    with pytest.raises(JobRefused, match="1 to 2147483647"):
        assert Settings({REDUCE_TASKS: text}).shards
    assert Settings({REDUCE_TASKS: "0100000"}).shards == 100_000


def test_restarted_chain_reuses_committed_output_and_overwrites_partial(
    spark, tmp_path, inputs
):
    (count_job, counts_dir), (spectrum_job, spectrum_dir) = steps = (
        build_spectrum_steps(str(tmp_path))
    )

    def failing_reducer(grouped, settings):
        return spectrum_job.reducer(grouped, settings).filter(
            "assert_true(n_words < 0, 'stop') IS NULL"
        )

    with pytest.raises(Exception, match="stop"):
        run_chain(
            spark,
            inputs,
            [
                (count_job, counts_dir),
                (replace(spectrum_job, reducer=failing_reducer), spectrum_dir),
            ],
        )
    # Simulate partial output from the failed job.
    write_files(tmp_path / "spectrum", {"part-00007.parquet": "PAR1"})
    committed_files = list_part_files(counts_dir)

    assert run_chain(spark, inputs, steps) == [spectrum_dir]
    assert run_chain(spark, inputs, steps) == []
    assert list_part_files(counts_dir) == committed_files
    result = frequency_spectrum(spark, inputs, str(tmp_path))
    assert_same_rows(rows(result), [(1, 2, "a"), (2, 1, "é"), (3, 1, "the")])


def test_chain_recomputes_stale_output(spark, tmp_path, inputs):
    _, (_, spectrum_dir) = steps = build_spectrum_steps(str(tmp_path))
    run_chain(spark, inputs, steps)
    os.utime(f"{spectrum_dir}/_SUCCESS", (1, 1))
    assert run_chain(spark, inputs, steps) == [spectrum_dir]


def test_reports_reason_for_each_rejected_job(spark, odd_dir, tmp_path):
    job_configs = read_job_configs(load_table(spark, odd_dir, "job_settings"))
    pairs = load_table(spark, odd_dir, "text_pairs")
    result = run_configured_sum_jobs(job_configs, pairs, str(tmp_path))
    assert result.refusals == {
        "around": "output '/in/' overlaps input '/in/a'",
        "no input": "mapred.input.dir is not set",
        "no output": "mapred.output.dir is not set",
        "signed": "mapred.reduce.tasks must be a number from 1 to 9999, not '+2'",
        "spaced": "input ' /in/b' does not exist",
        "too many": "mapred.reduce.tasks must be a number from 1 to 9999, not '10000'",
        "trailing comma": "input '' does not exist",
        "within": "output '/in/a/out' overlaps input '/in/a'",
    }
    assert len(result.outputs) == len(list(tmp_path.iterdir())) == 3
