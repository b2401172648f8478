"""Test token counts against the ``sentencepiece`` library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shardwise.llm.queries import PIECE_BPE
from shardwise.llm.tables import tokenizer_path
from shardwise.llm.token_counts import TokenCounter, _build_lookup_table, _TieredCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, get_query_plan, rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_BPE)))


@pytest.mark.parametrize("table_entries", [0, 7, 100_000])
def test_counts_are_independent_of_lookup_table_size(spark, library, table_entries):
    rng = random.Random(0)
    fragments = [library.id_to_piece(n) for n in range(len(library))] + [
        *" \n\r▁"
    ] * 3000
    random_texts = ["".join(rng.choices(fragments, k=200)) for _ in range(100)]
    doc_rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            " " * 999,
            "a" * 70_000,
            generate_text(100_000),
        ]
    )
    docs_df = documents(spark, doc_rows)
    counter = TokenCounter(tokenizer_path(PIECE_BPE), docs_df, table_entries)
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text in doc_rows]
    assert_same_rows(
        rows(docs_df.select("doc_id", counter.count(docs_df.text))), expected
    )


def test_encodes_only_lookup_table_misses(spark, library):
    model_bytes = tokenizer_path(PIECE_BPE).read_bytes()
    sample_df = spark.createDataFrame([("often seen often seen once",)], "text string")
    tiered_cache = _TieredCache(
        model_bytes, *_build_lookup_table(sample_df, model_bytes, 100)
    )
    text = "seen once often never"
    assert tiered_cache.count(pa.array([text])).tolist() == [len(library.encode(text))]
    assert set(tiered_cache._cache) == {b" once", b" never"}


def test_avoids_shuffles_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    counter = TokenCounter(tokenizer_path(PIECE_BPE), empty_df)
    assert rows(empty_df.select(counter.count(empty_df.text))) == []
    assert "Exchange" not in get_query_plan(
        spark.range(9).select(counter.count(F.hex("id")))
    )
