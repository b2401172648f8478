"""Tests for file readers and writers. Corrupt and mis-encoded inputs are synthetic."""

import bz2
import gzip
import json
import random
import re
import zlib

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from shardwise import (
    CustomWritable,
    HadoopFormat,
    JobRefused,
    Layout,
    OffsetTextFormat,
    PythonFormat,
    Settings,
    SparkFormat,
    TextFormat,
    WholeFileFormat,
    read_inputs,
    write_output,
)
from shardwise.filesystem import is_committed
from shardwise.settings import COMPRESS, COMPRESSION_CODEC, GZIP_CODEC, SEPARATOR
from shardwise.sources.shards import read_each_shard, read_text_shards
from tests.support import (
    assert_same_rows,
    list_part_files,
    read_part_files,
    get_query_plan,
    rows,
    session_conf,
    write_files,
)

MAPREDUCE_PACKAGE = "org.apache.hadoop.mapreduce.lib"
TEXT_READERS = [TextFormat(), OffsetTextFormat()]


@pytest.mark.parametrize("text_format", TEXT_READERS)
def test_reads_text_with_mixed_line_endings_and_compression(
    spark, tmp_path, text_format
):
    files = {
        "mixed é+%20.txt": "a b \r\n\né\vc\rlast",
        "packed.gz": gzip.compress(b"zipped\n"),
        "latin": b"caf\xe9\n",
        "empty": "",
        "empty.gz": "",
        "_hidden": "no",
        ".hidden": "no",
    }
    lines = read_inputs(spark, write_files(tmp_path, files), text_format).select("line")
    expected = ["a b ", "", "é\vc", "last", "zipped", "caf�"]
    assert_same_rows(rows(lines), [(line,) for line in expected])


@pytest.mark.parametrize("text_format", TEXT_READERS)
def test_truncated_gzip_fails_despite_ignore_corrupt_files(
    spark, tmp_path, text_format
):
    input_dir = write_files(
        tmp_path, {"cut.gz": gzip.compress(b"some line\n" * 500)[:-20]}
    )
    with session_conf(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE|EOFError"):
            read_inputs(spark, input_dir, text_format).collect()


@pytest.mark.parametrize(
    "text_format", [TextFormat(unpack=[".gz"]), OffsetTextFormat()]
)
def test_handles_special_file_names_and_preserves_bom(spark, tmp_path, text_format):
    plain = ["b.txt._COPYING_", "notes.bz2", "notes.deflate", "notes.GZ", "字" * 80]
    files = {
        **{name: name for name in plain},
        **dict.fromkeys(["_a=b", "_a=b/inner", "_metadata"], "hidden"),
        "marked": "\ufeffx\n\ufeffy",
        "marked.gz": gzip.compress("\ufeffz".encode()),
    }
    dirs = [
        write_files(tmp_path / str(i), dict([file]))
        for i, file in enumerate(files.items())
    ]
    lines = rows(read_inputs(spark, dirs, text_format).select("line"))
    assert_same_rows(
        lines, [(line,) for line in [*plain, "\ufeffx", "\ufeffy", "\ufeffz"]]
    )


def test_standard_text_files_use_native_scan(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": "x", "b.bz2": bz2.compress(b"y"), "_SUCCESS": ""}
    )
    lines = read_inputs(spark, input_dir, TextFormat())
    assert sorted(rows(lines)) == [("x",), ("y",)] and "Arrow" not in get_query_plan(
        lines
    )


@pytest.mark.parametrize(
    ("suffix", "pack"), [(".deflate", zlib.compress), (".bz2", bz2.compress)]
)
def test_enabled_codecs_report_offsets_and_detect_truncation(
    spark, tmp_path, suffix, pack
):
    size = 3 << 20
    text_format = OffsetTextFormat(split_bytes=9, unpack=[suffix])
    content = pack(b"a" * size + b"\r") + pack(b"\nb")
    input_dir = write_files(
        tmp_path, {f"whole{suffix}": content, f"cut{suffix}": content[:-3]}
    )
    lines = read_inputs(spark, f"{input_dir}/whole{suffix}", text_format)
    assert rows(lines.selectExpr("byte_offset", "length(line)")) == [
        (0, size),
        (size + 2, 1),
    ]
    with pytest.raises(Exception, match="EOFError"):
        read_inputs(spark, f"{input_dir}/cut{suffix}", text_format).count()


def test_empty_first_shard_writes_no_part_file(spark, tmp_path):
    sharded_df = Layout(3).place(spark.range(2, 3), ["id"])
    write_output(sharded_df, f"{tmp_path}/out", SparkFormat("parquet"))
    assert [file.name[:10] for file in list_part_files(tmp_path / "out")] == [
        "part-00002"
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1 << 20])
def test_reads_each_line_once_for_any_split_size(spark, tmp_path, split_bytes):
    chunks = [
        b"\r",
        b"\n",
        b"\r\n",
        b"a",
        b"long stretch of text",
        "é".encode(),
        b"\xff",
    ]
    content = b"".join(random.Random(3).choices(chunks, k=120)) + b"end"
    expected = [
        (match.start(), match[1].decode(errors="replace"))
        for match in re.finditer(rb"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)", content)
    ]
    lines = read_inputs(
        spark, write_files(tmp_path, {"f": content}), OffsetTextFormat(split_bytes)
    )
    assert_same_rows(rows(lines.select("byte_offset", "line")), expected)


def test_reads_lines_longer_than_read_buffer(spark, tmp_path):
    len_a, len_b = (1 << 20) - 1, 3 << 20
    input_dir = write_files(tmp_path, {"f": "a" * len_a + "\r\n" + "b" * len_b + "\rc"})
    df = read_inputs(spark, input_dir, OffsetTextFormat()).selectExpr(
        "byte_offset", "length(line)"
    )
    assert rows(df) == [(0, len_a), (len_a + 2, len_b), (len_a + len_b + 3, 1)]


def test_text_output_drops_null_fields_with_their_separator(spark, tmp_path):
    records = [
        ("k", "v"),
        ("k", None),
        (None, "v"),
        (None, None),
        ("k", ""),
        ('"a,', " b"),
    ]
    df = spark.createDataFrame(records, "k string, v string").coalesce(1)
    write_output(df, f"{tmp_path}/out", TextFormat())
    assert read_part_files(tmp_path / "out") == ['k\tv\nk\nv\nk\t\n"a,\t b\n']


def test_text_output_applies_separator_and_compression_settings(spark, tmp_path):
    settings = Settings(
        {SEPARATOR: "|", COMPRESS: "true", COMPRESSION_CODEC: GZIP_CODEC}
    )
    write_output(
        spark.sql("SELECT 'é' AS k, 5 AS v"), f"{tmp_path}/out", TextFormat(), settings
    )
    [file] = list_part_files(tmp_path / "out")
    assert (
        file.suffix == ".gz" and gzip.decompress(file.read_bytes()).decode() == "é|5\n"
    )


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    text = "".join(f"{number}\n" for number in range(1, 501))
    input_dir = write_files(tmp_path, {"part-r-00003": text, "part-00012-x.txt": "1\n"})
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        numbered_df = read_text_shards(spark, input_dir)
    actual = rows(numbered_df)
    assert "Exchange hashpartitioning" not in get_query_plan(numbered_df)
    assert_same_rows(actual, [(str(n), 3, n) for n in range(1, 501)] + [("1", 12, 1)])


def test_whole_file_format_preserves_raw_bytes_and_empty_files(spark, tmp_path):
    files = {"a +%.gz": b"\x00\xff", "empty +%é": b"", "same._COPYING_": b"\x00\xff"}
    input_dir = write_files(
        tmp_path, {**files, "_hidden": b"", "_a=b": b"x", ".hidden": b"x"}
    )
    expected = [(f"{input_dir}/{name}", content) for name, content in files.items()]
    assert_same_rows(rows(read_inputs(spark, input_dir, WholeFileFormat())), expected)


@pytest.mark.parametrize("name", ["parquet", "orc", "json", "csv"])
def test_spark_formats_round_trip_with_explicit_schema(spark, tmp_path, name):
    file_format = SparkFormat(name, "k string, v bigint")
    records = [("a", 1), ("b,c", 2**63 - 1), ("d", None)]
    write_output(
        spark.createDataFrame(records, file_format.schema),
        f"{tmp_path}/out",
        file_format,
    )
    assert_same_rows(rows(read_inputs(spark, f"{tmp_path}/out", file_format)), records)
    with pytest.raises(JobRefused, match="declared schema"):
        read_inputs(spark, f"{tmp_path}/out", SparkFormat(name))


def test_read_fails_on_malformed_record(spark, tmp_path):
    input_dir = write_files(tmp_path, {"numbers.csv": "1\ntwo\n"})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_inputs(spark, input_dir, SparkFormat("csv", "v bigint")).collect()


def test_custom_data_source_receives_settings(spark):
    class Greetings(DataSource, DataSourceReader):
        def reader(self, schema):
            return self

        def read(self, partition):
            yield (self.options["greeting.text"],)

    spark.dataSource.register(Greetings)
    source = SparkFormat("Greetings", "v string")
    settings = Settings({"greeting.text": "hello"})
    assert rows(read_inputs(spark, "anywhere", source, settings)) == [("hello",)]


@pytest.mark.parametrize(
    ("schema", "records"),
    [
        (
            "k string, v bigint",
            [("", 1), ("a\nb", 2**31), ("a\nb", -(2**63)), ("😀", 2**63 - 1)],
        ),
        (
            "k int, v binary",
            [(-(2**31), b"long value"), (2**31 - 1, b"\xff"), (0, b"")],
        ),
        ("k double, v boolean", [(0.1, True), (-1e300, False)]),
        ("k float, v void", [(0.5, None)]),
    ],
)
@pytest.mark.parametrize("compress", ["false", "true"])
def test_sequence_files_round_trip(spark, tmp_path, schema, records, compress):
    file_format = HadoopFormat(schema)
    output_dir = f"{tmp_path}/a,b"
    df = spark.createDataFrame(records, schema).coalesce(1)
    write_output(df, output_dir, file_format, Settings({COMPRESS: compress}))
    assert rows(read_inputs(spark, output_dir, file_format)) == records
    assert (b"DefaultCodec" in list_part_files(output_dir)[0].read_bytes()) == (
        compress == "true"
    )


def test_sequence_files_use_long_writable_and_skip_empty_shards(spark, tmp_path):
    file_format = HadoopFormat("k string, v bigint")
    output_dir = f"{tmp_path}/out"
    df = spark.createDataFrame([("", 1), ("é", 2)], file_format.schema)
    write_output(Layout(4).place(df, ["k"]), output_dir, file_format)
    assert [file.name for file in list_part_files(output_dir)] == [
        "part-r-00001",
        "part-r-00003",
    ]
    assert all(
        b"io.LongWritable" in file.read_bytes() for file in list_part_files(output_dir)
    )
    assert sorted(spark.sparkContext.sequenceFile(output_dir).collect()) == [
        ("", 1),
        ("é", 2),
    ]
    assert rows(read_each_shard(spark, output_dir, file_format)) == [
        ("", 1, 1),
        ("é", 2, 3),
    ]


@pytest.mark.parametrize(
    "declared", ["k string, v bigint", "k int, v int", "k string, v void"]
)
def test_sequence_file_read_fails_on_type_mismatch(spark, tmp_path, declared):
    write_output(
        spark.sql("SELECT 'a', 1"), f"{tmp_path}/out", HadoopFormat("k string, v int")
    )
    with pytest.raises(Exception, match="ClassCastException"):
        read_inputs(spark, f"{tmp_path}/out", HadoopFormat(declared)).count()


def test_sequence_file_write_rejects_type_mismatch_and_nulls(spark, tmp_path):
    file_format = HadoopFormat("k string, v bigint")
    with pytest.raises(JobRefused, match="is not struct"):
        write_output(spark.sql("SELECT 'a', 1"), f"{tmp_path}/narrow", file_format)
    with pytest.raises(Exception, match="wrong value class"):
        write_output(
            spark.sql("SELECT 'a', bigint(NULL)"), f"{tmp_path}/null", file_format
        )
    assert not is_committed(spark, f"{tmp_path}/null")


def test_custom_hadoop_format_receives_settings(spark, tmp_path):
    file_format = HadoopFormat(
        "k string, v string",
        input_class=f"{MAPREDUCE_PACKAGE}.input.KeyValueTextInputFormat",
        output_class=f"{MAPREDUCE_PACKAGE}.output.TextOutputFormat",
    )
    settings = Settings({SEPARATOR: "=", "key.value.separator.in.input.line": "="})
    write_output(
        spark.sql("SELECT 'a', 'b=c'"), f"{tmp_path}/out", file_format, settings
    )
    assert read_part_files(tmp_path / "out") == ["a=b=c\n"]
    assert rows(read_inputs(spark, f"{tmp_path}/out", file_format, settings)) == [
        ("a", "b=c")
    ]


def test_custom_writable_and_converter_round_trip(spark, tmp_path):
    key_writable = CustomWritable(
        "org.apache.hadoop.io.IntWritable",
        write_converter="org.apache.spark.api.python.JavaToWritableConverter",
    )
    file_format = HadoopFormat("k int, v string", key=key_writable)
    write_output(spark.sql("SELECT 65, 'x'"), f"{tmp_path}/out", file_format)
    assert rows(read_inputs(spark, f"{tmp_path}/out", file_format)) == [(65, "x")]


def test_python_format_round_trips_with_settings(spark, tmp_path):
    class JsonArray(PythonFormat):
        schema = "k bigint, v array<string>"
        suffix = ".json.gz"

        def encode(self, records, stream, settings):
            stream.write(json.dumps(list(records)).encode(settings["charset"]))

        def decode(self, stream, settings):
            return json.loads(stream.read().decode(settings["charset"]))

    records = [(1, ["a", None]), (2, []), (4, None)]
    settings = Settings({"charset": "utf-16"})
    df = Layout(3).arrange(spark.createDataFrame(records, JsonArray.schema), ["k"])
    write_output(df, f"{tmp_path}/out", JsonArray(), settings)
    first, second = list_part_files(tmp_path / "out")
    assert (first.name, second.name) == ("part-00001.json.gz", "part-00002.json.gz")
    assert gzip.decompress(second.read_bytes()).decode("utf-16") == "[[2, []]]"
    assert is_committed(spark, f"{tmp_path}/out")
    assert_same_rows(
        rows(read_inputs(spark, f"{tmp_path}/out", JsonArray(), settings)), records
    )
