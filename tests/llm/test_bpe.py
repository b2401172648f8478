"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shardwise.llm.bpe import (
    CHUNK_CHARS,
    BpeTokenizer,
    _split_into_chunks,
    _WorkerTokenizer,
)
from shardwise.llm.queries import BYTE_BPE
from shardwise.llm.tables import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, rows

FRAGMENTS = [*"a \n'sé😀汉0=", "aa", "  ", "ll", "<|endoftext|>", "<|"]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 90, 401]))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(BYTE_BPE)))


@pytest.fixture(scope="module")
def bpe(spark):
    return BpeTokenizer(spark, tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def vocabulary():
    return _WorkerTokenizer(tokenizer_path(BYTE_BPE).read_text("utf-8"))


@pytest.mark.parametrize("leaf_chars", [CHUNK_CHARS, 301])
def test_encode_matches_reference_and_round_trips(spark, bpe, library, leaf_chars):
    random_text = "".join(random.Random(0).choices(FRAGMENTS, k=3000))
    runs = ["a" * 4001, " " * 1501 + "x", "汉😀" * 999, "<|endoftext|>" * 200]
    input_rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *runs, random_text, generate_text(15_000)]
    )
    encoded = bpe.encode(documents(spark, input_rows), leaf_chars)
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in input_rows
    ]
    assert_same_rows(
        rows(encoded.withColumn("text", bpe.decode(encoded.ids))), expected
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(RUNS, min_size=1), st.integers(40, 900))
def test_concatenate_matches_reference_at_any_chunk_boundary(
    library, vocabulary, runs, chunk_chars
):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    encoded_chunks = [
        np.array(library.encode(chunk).ids)
        for chunk in _split_into_chunks(text, chunk_chars)
    ]
    assert vocabulary.concatenate(encoded_chunks).tolist() == library.encode(text).ids


def test_unicode_character_classes_match_reference(spark, bpe, library):
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    # An apostrophe starts a new pre-token only after a letter or a digit.
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch)
        for batch in np.array_split(code_points, 400)
    ]
    expected = [(doc_id, library.encode(text).ids) for doc_id, text in enumerate(texts)]
    assert sorted(rows(bpe.encode(documents(spark, enumerate(texts))))) == expected


def test_decode_handles_edge_case_token_ids(spark, bpe, library):
    partial_char_ids = library.encode("a😀").ids[:2]
    id_lists = [None, [], partial_char_ids, [64, None, -1, 10**9, 65]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [text for (text,) in rows(df.select(bpe.decode(col("ids"))))]
    assert decoded == ["", "", library.decode(partial_char_ids), "ab"]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, bpe):
    assert rows(bpe.encode(documents(spark, []))) == []
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(spark, tokenizer_path("word_bpe_49k.json"))
