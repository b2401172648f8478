"""Tests for input paths, overwrite protection, stored tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shardwise import (
    HadoopFormat,
    JobRefused,
    OffsetTextFormat,
    SparkFormat,
    StoredTable,
    TextFormat,
    WholeFileFormat,
    read_inputs,
    write_output,
)
from shardwise.workspace import IterationStateTable, shared_root
from tests.support import assert_same_rows, read_part_files, rows, write_files


def snapshot_files(directory):
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize(
    "files",
    [
        TextFormat(),
        OffsetTextFormat(),
        WholeFileFormat(),
        SparkFormat("csv", "x string"),
    ],
)
def test_reads_input_path_once_per_occurrence(spark, tmp_path, files):
    root = write_files(tmp_path, {"a/one": "1\n", "b/two": "2\n"})
    paths = [f"{root}/a", f"{root}/b", f"{root}/a", f"{root}/a/one"]
    assert read_inputs(spark, paths, files).count() == 4


@pytest.mark.parametrize(
    "files",
    [
        TextFormat(),
        OffsetTextFormat(),
        WholeFileFormat(),
        SparkFormat("csv", "x string"),
    ],
)
def test_reads_partitioned_and_plain_subdirectories_recursively(spark, tmp_path, files):
    names = ["top [1].txt", "day=1/x.txt", "plain/deeper/y.txt", "_hidden/z.txt"]
    root = write_files(tmp_path, dict.fromkeys(names, "1\n"))
    assert (
        read_inputs(spark, [root, root, f"{root}/day=1", f"{root}/*"], files).count()
        == 10
    )


def test_read_fails_on_empty_input_list_or_missing_path(spark, tmp_path):
    with pytest.raises(JobRefused, match="no input"):
        read_inputs(spark, [], TextFormat())
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_inputs(spark, [str(tmp_path), f"{tmp_path}/gone"], TextFormat())


def test_overwrite_leaves_no_stale_part_files(spark, tmp_path):
    write_output(spark.range(0, 8, numPartitions=4), f"{tmp_path}/out", TextFormat())
    write_output(
        spark.sql("SELECT 'new'"), f"{tmp_path}/out", TextFormat(), overwrite=True
    )
    assert read_part_files(tmp_path / "out") == ["new\n"]


@pytest.mark.parametrize(
    ("output", "inputs", "overwrite", "reason"),
    [
        ("old", "in", False, "exists already"),
        ("in", "in", True, "overlaps"),
        ("in/inner", "in", False, "overlaps"),
        ("old/../in/", "in", True, "overlaps"),
        (".", "in", True, "overlaps"),
        ("old", "*", True, "overlaps"),
        ("papers", "in", True, "no job wrote"),
        ("papers/thesis.tex", "in", True, "no job wrote"),
        ("old/part-00000", "in", True, "no job wrote"),
    ],
)
def test_rejected_write_leaves_files_unchanged(
    spark, tmp_path, output, inputs, overwrite, reason
):
    files = {"in/part-00000": "a", "old/part-00000": "b", "papers/thesis.tex": "c"}
    root = write_files(tmp_path, files)
    before = snapshot_files(root)
    with pytest.raises(JobRefused, match=reason):
        paths = {"path": f"{root}/{output}", "inputs": f"{root}/{inputs}"}
        write_output(
            spark.range(1), output_format=TextFormat(), overwrite=overwrite, **paths
        )
    assert snapshot_files(root) == before


def test_rejects_overwriting_source_files_without_explicit_inputs(spark, tmp_path):
    path = write_files(tmp_path / "in é", {"part-00000": "a\n"})
    with pytest.raises(JobRefused, match="overlaps"):
        write_output(
            read_inputs(spark, path, TextFormat()), path, TextFormat(), overwrite=True
        )


def test_overwrites_sequence_files(spark, tmp_path):
    file_format = HadoopFormat("k int, v int")
    for value in (1, 2):
        write_output(
            spark.sql(f"SELECT 0, {value}"),
            f"{tmp_path}/out",
            file_format,
            overwrite=True,
        )
    assert rows(read_inputs(spark, f"{tmp_path}/out", file_format)) == [(0, 2)]


def test_overwrite_backs_up_previous_output_to_hidden_dir(spark, tmp_path):
    for text in ("old", "new"):
        write_output(
            spark.sql(f"SELECT '{text}'"),
            f"{tmp_path}/out",
            TextFormat(),
            overwrite=True,
        )
    [backup_dir] = tmp_path.glob("_replaced/out-*/old")
    assert read_part_files(backup_dir) == ["old\n"]
    assert rows(read_inputs(spark, f"{tmp_path}/*", TextFormat())) == [("new",)]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    write_output(spark.sql("SELECT 'old'"), f"{tmp_path}/out", TextFormat())
    failing_df = spark.range(2).filter("assert_true(id < 1, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        write_output(failing_df, f"{tmp_path}/out", TextFormat(), overwrite=True)
    assert read_part_files(tmp_path / "out") == ["old\n"]


def create_sum_table(spark, table_dir, max_parts):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    return StoredTable(
        spark, str(table_dir), "k bigint, v bigint", sum_by_key, max_parts
    )


def create_ones_df(spark, n_keys):
    return spark.range(n_keys).selectExpr("id AS k", "1L AS v")


@pytest.mark.parametrize(("max_parts", "obsolete"), [(1, 2), (2, 2), (3, 0)])
def test_each_load_is_merged_once(spark, tmp_path, max_parts, obsolete):
    table = create_sum_table(spark, tmp_path, max_parts)
    assert rows(table.read()) == []
    assert all(
        table.apply(f"load {n_keys}", create_ones_df(spark, n_keys))
        for n_keys in (1, 2, 3)
    )

    reopened = create_sum_table(spark, tmp_path, max_parts)
    assert not reopened.apply("load 1", create_ones_df(spark, 1))
    assert reopened.loads() == ["load 1", "load 2", "load 3"]
    assert_same_rows(rows(reopened.read()), [(0, 3), (1, 2), (2, 1)])
    assert len(reopened.obsolete_folders()) == obsolete


def test_failed_load_preserves_table_and_can_be_retried(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, max_parts=1)
    table.apply("first", create_ones_df(spark, 1))
    with pytest.raises(Exception, match="stopped"):
        table.apply(
            "second",
            create_ones_df(spark, 9).filter("assert_true(k < 8, 'stopped') IS NULL"),
        )
    assert rows(table.read()) == [(0, 1)]
    assert table.apply("second", create_ones_df(spark, 1))
    assert rows(table.read()) == [(0, 2)]


def test_iteration_state_table_retains_only_latest_state(spark):
    table = IterationStateTable()
    state_df = spark.range(4)
    state_dirs = []
    for expected in (10, 14, 18):
        state_df, progress = table.advance(
            state_df.selectExpr("id + 1 AS id"), F.sum("id")
        )
        assert progress == expected
        state_dirs.append(Path(urlparse(state_df.inputFiles()[0]).path).parent)
    assert [state_dir.exists() for state_dir in state_dirs] == [False, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
