"""Tests for built-in jobs that read or write files. The mis-encoded text is synthetic test data."""

import bz2
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import date, datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import substring_index

from shardwise import JobRefused, Settings, TextFormat, read_inputs, write_output
from shardwise.jobs.corpus.file_totals import FileTotalsMapper
from shardwise.jobs.corpus.indexing import LEXICON_JOB, write_inverted_index
from shardwise.jobs.counting.incremental import WeeklyWordCounts
from shardwise.jobs.counting.legacy_text import FALLBACK_CHARSET, LEGACY_WORD_COUNT_JOB
from shardwise.jobs.counting.spectrum import frequency_spectrum
from shardwise.jobs.counting.word_count import (
    count_words,
    count_words_in_files,
    count_words_per_folder,
    read_counts,
    sorted_counts_per_folder,
)
from shardwise.jobs.logs.parsing import write_requests
from shardwise.jobs.pairs.exports import exported_sequence_files, write_daily_partitions
from shardwise.jobs.pairs.latest import LatestValueTable
from shardwise.jobs.pairs.merging import merge_datasets, read_merged
from shardwise.jobs.pairs.ordering import total_order_sort
from shardwise.jobs.pairs.packing import (
    pack_files,
    read_pack_manifest,
    recompress_files,
)
from shardwise.jobs.tallies.deliveries import merge_deliveries
from shardwise.operators.mapping import map_records
from shardwise.sources.tables import SCHEMAS, load_table, table_path
from tests.support import (
    assert_same_rows,
    hash_text_key,
    get_max_partition_fraction,
    list_part_files,
    read_part_files,
    run_duckdb_query,
    rows,
    write_files,
)


def read_parquet_rows(path):
    return [tuple(record.values()) for record in pq.read_table(path).to_pylist()]


def test_word_count_writes_single_file_sorted_by_word_not_line(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"text": "a a! a,\n\nZ a, é\n"})
    assert count_words_in_files(spark, input_dir + "/") == input_dir + "_counts_spark"
    assert read_part_files(input_dir + "_counts_spark") == [
        "Z,1\na,1\na!,1\na,,2\né,1\n"
    ]


def test_word_count_overwrites_previous_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"text": "the hello,world"})
    output = count_words_in_files(spark, input_dir, shards=4)
    assert read_part_files(output) == ["the,1\n", "hello,world,1\n"]
    assert read_part_files(count_words_in_files(spark, input_dir)) == [
        "hello,world,1\nthe,1\n"
    ]


def test_word_count_fails_on_missing_input_or_zero_shards(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        count_words_in_files(spark, f"{tmp_path}/gone")
    with pytest.raises(JobRefused, match="at least 1"):
        count_words_in_files(
            spark, write_files(tmp_path / "in", {"text": "a"}), shards=0
        )


def test_word_count_writes_one_sorted_file_per_folder(spark, tmp_path):
    files = {
        "007/one": b"b\xe9 a",
        "007/two": b"b\xe8\r",
        "é +/one": "z",
        "blank/one": "\n",
    }
    root = write_files(tmp_path / "in", files)
    output = f"{tmp_path}/out"
    count_words_per_folder(
        spark, [f"{root}/{name}" for name in ("007", "é +", "blank")], output
    )
    assert read_part_files(f"{output}/folder=007") == ["a,1\nb�,2\n"]
    actual = rows(read_counts(spark, output, "folder").select("folder", "word", "pos"))
    assert_same_rows(actual, [("007", "a", 1), ("007", "b�", 2), ("é +", "z", 1)])


def test_same_named_folders_are_counted_separately_and_sorted_in_parallel(
    spark, tmp_path, as_if_large
):
    root = write_files(tmp_path, {f"{n}/logs/day=1/f": f"w{n}" for n in range(12)})
    counts_df = sorted_counts_per_folder(spark, [f"{root}/{n}/logs" for n in range(12)])
    assert_same_rows(rows(counts_df), [(f"{n}/logs", f"w{n}", 1) for n in range(12)])
    assert get_max_partition_fraction(counts_df) < 0.5


def test_preserves_leading_bom_in_inputs_intermediates_and_outputs(spark, tmp_path):
    # The byte order mark (BOM) sorts before the emoji, so every output file also starts with it.
    input_dir = write_files(tmp_path / "in", {"text": "\ufeffx 😀\n\ufeffx 😀\n"})
    expected = [("\ufeffx", 2), ("😀", 2)]
    for shards in (1, 4):
        counts_df = read_counts(
            spark, count_words_in_files(spark, input_dir, shards=shards)
        )
        assert sorted(rows(counts_df.select("word", "cnt"))) == expected
    count_words_per_folder(spark, [input_dir], f"{tmp_path}/each")
    assert (
        rows(read_counts(spark, f"{tmp_path}/each", "folder").select("word", "cnt"))
        == expected
    )
    assert rows(frequency_spectrum(spark, input_dir, f"{tmp_path}/chain")) == [
        (2, 2, "\ufeffx")
    ]
    write_output(
        spark.sql("SELECT '\ufeffk' AS k, 1 AS v"), f"{tmp_path}/pairs", TextFormat()
    )
    assert rows(read_inputs(spark, f"{tmp_path}/pairs", TextFormat())) == [
        ("\ufeffk\t1",)
    ]


@pytest.mark.parametrize(
    ("charset", "decoded"), [("windows-1252", "café"), ("koi8-r", "cafИ")]
)
def test_decodes_legacy_lines_with_configured_fallback_charset(
    spark, tmp_path, charset, decoded
):
    input_dir = write_files(
        tmp_path / "in", {"text": "é\r".encode() + b"caf\xe9 x\r\nx"}
    )
    job = LEGACY_WORD_COUNT_JOB.configured({FALLBACK_CHARSET: charset})
    job.run(spark, input_dir, f"{tmp_path}/out")
    output_df = read_inputs(
        spark, f"{tmp_path}/out", job.output_format, Settings(job.settings)
    )
    expected = [("é", 1, 0), (decoded, 1, 1), ("x", 2, 1)]
    assert_same_rows(rows(output_df.select("word", "tally.*")), expected)


def test_lexicon_is_sharded_by_length_and_sorted_descending(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [(7, "a four b"), (3, "b b é")], "file_id bigint, line string"
    )
    lines_df.write.parquet(f"{tmp_path}/in")
    LEXICON_JOB.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    shards = [read_parquet_rows(file) for file in list_part_files(tmp_path / "out")]
    assert shards == [[("four", 1, 7)], [("b", 2, 3), ("a", 1, 7)], [("é", 1, 3)]]


def test_file_totals_mapper_flushes_when_buffer_is_full(spark):
    lines_df = spark.range(0, 4, numPartitions=1).selectExpr(
        "id % 2 AS file_id", "'é b' AS line"
    )
    emitted = rows(map_records(lines_df, FileTotalsMapper(max_held_files=1)))
    assert emitted == [(0, 1, 2, 4, 4), (1, 1, 2, 4, 4)] * 2


def test_every_index_file_is_sorted(spark, odd_dir, tmp_path, as_if_large):
    write_inverted_index(
        load_table(spark, odd_dir, "corpus_lines"), f"{tmp_path}/index"
    )
    files = [read_parquet_rows(file) for file in list_part_files(tmp_path / "index")]
    assert len(files) > 1 and all(postings == sorted(postings) for postings in files)


def test_merge_preserves_all_records_in_sorted_shards(spark, data_dir, tmp_path):
    merge_datasets(
        spark, [table_path(data_dir, "text_pairs")] * 2, f"{tmp_path}/out", shards=7
    )
    merged = rows(read_merged(spark, f"{tmp_path}/out").orderBy("shard", "pos"))
    pairs = run_duckdb_query(data_dir, "SELECT k, v FROM text_pairs")
    assert_same_rows([row[:2] for row in merged], pairs * 2)
    for shard, records in groupby(merged, key=lambda row: row[2]):
        keys, _, _, key_ranks, positions = zip(*records)
        sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
        rank_by_key = {
            key: rank for rank, key in enumerate(dict.fromkeys(sorted_keys), start=1)
        }
        assert list(keys) == sorted_keys
        assert list(key_ranks) == [rank_by_key[key] for key in keys]
        assert list(positions) == list(range(1, len(keys) + 1))
        assert {
            0 if key is None else hash_text_key(key) % 7 for key in rank_by_key
        } == {shard}


def test_total_order_sort_balances_shards_without_splitting_keys(spark, data_dir):
    actual = rows(total_order_sort(spark, data_dir).orderBy("row_no"))
    expected = run_duckdb_query(
        data_dir, "SELECT k, pair_id, v FROM text_pairs ORDER BY ALL NULLS FIRST"
    )
    assert [row[:4] for row in actual] == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]

    keys = [row[1] for row in actual]
    shards = [row[4] for row in actual]
    assert shards == sorted(shards) and set(shards) <= set(range(8))
    assert len(set(zip(keys, shards))) == len(set(keys))
    max_shard_size = len(actual) / 4 + max(Counter(keys).values(), default=0)
    assert all(size <= max_shard_size for size in Counter(shards).values())


def test_sequence_file_export_colocates_equal_keys(spark, data_dir):
    actual = rows(exported_sequence_files(spark, data_dir))
    expected = run_duckdb_query(
        data_dir, "SELECT k, v FROM text_pairs WHERE k IS NOT NULL AND v IS NOT NULL"
    )
    assert_same_rows([row[:2] for row in actual], expected)
    assert len({(k, shard) for k, _, shard in actual}) == len({k for k, _ in expected})


def test_partitions_by_day_without_modifying_records(spark, tmp_path):
    records = [(1, datetime(2024, 6, 3, 23, 59)), (2, datetime(2024, 6, 4)), (3, None)]
    df = spark.createDataFrame(records, "n int, at timestamp_ntz")
    write_daily_partitions(df, "at", f"{tmp_path}/out")
    for name, record in zip(["2024-06-03", "2024-06-04", "undated"], records):
        assert read_parquet_rows(f"{tmp_path}/out/output_name={name}") == [record]


def test_packing_compacts_small_files_and_preserves_content(spark, tmp_path):
    files = {f"file-{size}": bytes(range(size)) for size in range(40)}
    input_dir = write_files(tmp_path / "in", {**files, "_hidden": b"x"})
    name = substring_index("name", "/", -1)
    pack_files(
        spark,
        [input_dir],
        f"{tmp_path}/out",
        lambda df: df.withColumn("name", name),
        400,
    )
    assert len(list_part_files(tmp_path / "out")) == 2
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows(rows(read_pack_manifest(spark, f"{tmp_path}/out")), expected)


@pytest.mark.parametrize(("suffix", "codec"), [(".deflate", zlib), (".bz2", bz2)])
def test_recompression_preserves_files_and_content(spark, tmp_path, suffix, codec):
    files = {
        "a": b"\xff\r",
        "sub/empty": b"",
        "a.gz": gzip.compress(b"zipped"),
        "_hidden": b"x",
    }
    recompress_files(
        spark, [write_files(tmp_path / "in", files)], f"{tmp_path}/out", suffix
    )
    actual = {
        str(file.relative_to(tmp_path / "out").with_suffix("")): codec.decompress(
            file.read_bytes()
        )
        for file in (tmp_path / "out").rglob(f"*{suffix}")
    }
    assert actual == {"in/a": b"\xff\r", "in/sub/empty": b"", "in/a.gz": b"zipped"}


def test_merge_deliveries_writes_totals_and_quarantines_invalid_lines(spark, tmp_path):
    valid = [
        (1, "old", 0, 1, 0, "a,,2"),
        (2, "old", 0, 1, 0, "a,,3"),
        (1, "new", 0, 1, 0, "b,1"),
    ]
    invalid_row = (1, "old", 0, 1, 5, "a,")
    lines_df = spark.createDataFrame(
        [*valid, invalid_row, invalid_row], SCHEMAS["tally_lines"]
    )
    merge_deliveries(lines_df, str(tmp_path))
    assert read_part_files(tmp_path / "totals" / "producer=old") == ["a,,5\n"]
    assert read_part_files(tmp_path / "totals" / "producer=new") == ["b,1\n"]
    assert read_parquet_rows(tmp_path / "quarantine") == [invalid_row]


def test_routes_each_log_line_to_valid_or_quarantine_output(spark, odd_dir, tmp_path):
    stored = rows(
        write_requests(load_table(spark, odd_dir, "log_lines"), f"{tmp_path}/out")
    )
    valid = read_parquet_rows(f"{tmp_path}/out/outcome=valid")
    quarantined = read_parquet_rows(f"{tmp_path}/out/outcome=quarantine")
    assert_same_rows(valid + quarantined, stored)
    assert {row[-1] for row in valid} == {None}
    expected_errors = {"fields", "time", "visitor", "url", "status", "size"}
    assert {row[-1] for row in quarantined} == expected_errors


def test_weekly_load_is_idempotent(spark, tmp_path):
    counts = WeeklyWordCounts(spark, str(tmp_path))
    week = date(2024, 6, 3)
    assert counts.load(week, count_words(spark.sql("SELECT 'a a' AS line")))
    assert counts.load(None, count_words(spark.sql("SELECT 'a b' AS line")))
    assert not counts.load(week, count_words(spark.sql("SELECT 'a a' AS line")))
    assert counts.table.loads() == ["2024-06-03", "undated"]
    assert_same_rows(rows(counts.table.read()), [("a", 3, 2, week), ("b", 1, 1, None)])


def test_stale_write_does_not_overwrite_newer_value_or_tombstone(spark, tmp_path):
    table = LatestValueTable(spark, str(tmp_path))
    older_ts = datetime(2024, 6, 3)
    newer_ts = datetime(2024, 6, 4)
    schema = "k string, v bigint, written_at timestamp_ntz, pair_id bigint"
    first_batch = [
        ("kept", 1, newer_ts, 1),
        ("deleted", None, newer_ts, 2),
        (None, 3, newer_ts, 3),
    ]
    second_batch = [("kept", 9, older_ts, 4), ("deleted", 9, older_ts, 5)]
    for name, batch in [
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        table.load(name, spark.createDataFrame(batch, schema))
    assert rows(table.read()) == first_batch[:1]
    assert rows(spark.read.parquet(table.quarantine)) == [
        (None, 3, newer_ts, 3, "first")
    ]
