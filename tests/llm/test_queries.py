"""Test the full-table reports and the pipeline against reference implementations on sample data."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shardwise.llm import queries
from shardwise.llm.tables import load_documents, tokenizer_path
from shardwise.sources.tables import table_path
from shardwise.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_mixing import assert_follows_default_recipe, size
from tests.llm.test_neighbours import brute_force_knn, recall
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_groups
from tests.support import assert_same_rows, rows


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def read_sorted_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_sorted_rows(sample_dir, "documents", "doc_id", "text")


def test_bpe_round_trips(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_BPE)))
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert_same_rows(rows(queries.bpe_round_trips(spark, sample_dir)), expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{code % 2**64:016x}", group_id)
        for doc_id, code, group_id in reference_groups(texts)
    ]
    assert_same_rows(rows(queries.near_duplicate_groups(spark, sample_dir)), expected)


def test_predicted_languages(spark, sample_dir):
    labels = dict(read_sorted_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)


def test_source_mix(spark, sample_dir):
    assert_follows_default_recipe(queries.source_mix(spark, sample_dir).collect())


def test_secret_findings(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = reference_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join("%s:%d:%d" % x for x in spans)
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest(serialized_spans),
            )
        )
    assert_same_rows(
        rows(queries.secret_findings(spark, sample_dir).drop("spans")), expected
    )


def test_nearest_embeddings(spark, sample_dir):
    vector_rows = read_sorted_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(
        [row for row in vector_rows if row[0] % 100 == 0], vector_rows
    )
    assert recall(rows(queries.nearest_embeddings(spark, sample_dir)), expected) >= 0.95


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            digest(retained_bytes),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in reference_remove_repeats(
            texts
        )
    ]
    assert_same_rows(rows(queries.repeated_passages(spark, sample_dir)), expected)


def test_document_lengths(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(queries.PIECE_BPE))
    )
    lengths = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected = [(*row, row[2] > 4096) for row in lengths]
    assert_same_rows(rows(queries.document_lengths(spark, sample_dir)), expected)


def test_each_pipeline_stage_transforms_previous_output(spark, sample_dir):
    edge_case_rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, generate_text(20_000))
    ] * 2
    docs_df = documents(spark, edge_case_rows).unionByName(
        load_documents(spark, sample_dir), True
    )
    results = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        results.append(docs_df.collect())
    raw, filtered, deduplicated, redacted, mixed = (
        [row[:2] for row in stage_rows] for stage_rows in results[:5]
    )

    assert 0.98 * len(raw) < len(filtered) < len(raw) and all(
        text for _, text in filtered
    )
    representatives = {
        row
        for row, group in zip(filtered, reference_groups(filtered))
        if row[0] == group[2]
    }
    assert_same_rows(deduplicated, representatives)
    secret_free = {row for row in deduplicated if not reference_spans(row[1])}
    assert len(secret_free) < len(deduplicated) == len(redacted) and secret_free <= set(
        redacted
    )
    assert not any(reference_spans(text) for _, text in redacted)
    words_before, words_after = (
        sum(size(text) for _, text in stage_rows) for stage_rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=11)
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_BPE)))
    assert_same_rows(
        [(row.doc_id, tokenizer.decode(row.ids, False)) for row in results[5]], mixed
    )


def test_pipeline_handles_empty_input(spark, empty_dir):
    encoded_df = corpus_pipeline.run(spark, empty_dir)
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"] and encoded_df.isEmpty()
