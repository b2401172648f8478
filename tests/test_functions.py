"""Tests for column expressions."""

import bisect
import string
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from shardwise.functions.lines import is_count_line, parse_count_line
from shardwise.functions.numbers import exact_sum
from shardwise.functions.sharding import key_hash, range_partition_id, text_hash
from shardwise.functions.text import has_words, normalize_word, split_words, words
from shardwise.functions.times import epoch_seconds, hour_start, week_start
from tests.support import hash_text_key, rows, session_conf

hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
text_list_strategy = st.lists(
    st.text() | st.text(" \t\n\r\f\v\xa0ab,!"), min_size=40, max_size=60
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in rows(df.select(expression(col("x"))))]


def test_tokenizer_splits_on_only_five_whitespace_characters(spark):
    texts = [" a\tb\r\nc\fd\ve\xa0f  A, ", "", " \t ", None]
    assert evaluate_expression(spark, words, texts) == [
        ["a", "b", "c", "d\ve\xa0f", "A,"],
        [],
        [],
        None,
    ]
    assert evaluate_expression(spark, has_words, texts) == [True, False, False, False]


@hypothesis_settings
@given(texts=text_list_strategy)
def test_python_and_spark_tokenizers_match(spark, texts):
    assert evaluate_expression(spark, words, texts) == [
        split_words(text) for text in texts
    ]


def test_normalize_word_strips_outer_punctuation_and_lowercases_unicode(spark):
    tokens = ['"Don\'t!"', "...", "«É»", "İ", "ΟΔΟΣ.", "a. ", "a" + "-" * 50_000 + "B-"]
    expected = [token.strip(string.punctuation).lower() for token in tokens]
    assert evaluate_expression(spark, normalize_word, tokens) == expected


@hypothesis_settings
@given(texts=text_list_strategy)
def test_text_hash_matches_signed_byte_reference(spark, texts):
    assert evaluate_expression(spark, text_hash, texts) == [
        hash_text_key(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("kind", "writable", "keys"),
    [
        ("string", "Text", ["", "a", "the", "é", "hello,world", "😀", "\0"]),
        ("binary", "BytesWritable", [b"", b"\xff\x00\x80"]),
        ("bigint", "LongWritable", [-1, 7, 2**32 + 1, 2**63 - 1, -(2**63)]),
        ("int", "IntWritable", [-1, 7, -(2**31)]),
        ("boolean", "BooleanWritable", [True, False]),
    ],
)
def test_key_hash_matches_hadoop(spark, kind, writable, keys):
    writable_cls = getattr(spark._jvm.org.apache.hadoop.io, writable)
    key_type = spark.createDataFrame([], f"x {kind}").schema["x"].dataType
    hashes = evaluate_expression(
        spark, lambda key: key_hash(key, key_type), [*keys, None], kind
    )
    assert hashes == [writable_cls(key).hashCode() & 0x7FFFFFFF for key in keys] + [0]


@pytest.mark.parametrize(
    "bounds", [[5], [2, 2, 9], [1, 3, 5, 7], list(range(0, 22, 2))]
)
def test_range_partition_id_matches_bisect_right(spark, bounds):
    keys = list(range(-1, 23))
    actual = evaluate_expression(
        spark,
        lambda key: range_partition_id(key, lit(bounds), len(bounds)),
        keys,
        "int",
    )
    assert actual == [bisect.bisect_right(bounds, key) for key in keys]


def test_parse_count_line_splits_on_last_comma(spark):
    lines = ["a,,2", ",,007", "😀,1", ",1", "a,1\n", "a, 1", "a,1234", None]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed_df = df.filter(is_count_line(df.line, max_digits=3)).select(
        *parse_count_line(df.line)
    )
    assert rows(parsed_df) == [("a,", 2), (",", 7), ("😀", 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_fails_only_when_final_result_overflows(spark, ansi):
    df = spark.createDataFrame([(2**63 - 1,), (5,), (-10,)], "v bigint").coalesce(1)
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert rows(df.agg(exact_sum("v"))) == [(2**63 - 6,)]
        with pytest.raises(Exception, match="does not fit in 64 bits"):
            df.filter("v > 0").agg(exact_sum("v")).collect()


def test_datetime_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = expr("TIMESTAMP_NTZ '2024-03-10 02:30:00'")
    with session_conf(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        columns = [
            func(dst_gap_timestamp) for func in (hour_start, week_start, epoch_seconds)
        ]
        actual = rows(spark.range(1).select(*columns))
    assert actual == [(datetime(2024, 3, 10, 2), date(2024, 3, 4), 1710037800)]
