"""Test suffix ranking and substring deduplication against a set-based sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shardwise.llm.repeats import remove_repeats
from shardwise.llm.suffix_ranks import OFFSET_BITS, RANK_DTYPE, rank_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, rows


def reference_remove_repeats(doc_rows, length=100):
    seen = set()
    for doc_id, text in doc_rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), removed_spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_deduplicates_documents_passages_and_periodic_text(spark):
    text = generate_text(300, lang="de")
    passage = generate_text(60, 1)
    line = generate_text(40, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(text, edits, edits) for edits in (0, 0, 1, 5, 30)),
        *(
            f"{generate_text(n % 9, n)} {passage} {generate_text(n % 7, -n)}"
            for n in range(10, 150)
        ),
        *(f"{marker}{line[: 99 + marker // 2]}{marker}" for marker in range(6)),
        line[100:160],
        line[160:],
        line[100:],
        "x" * 100,
        "y" * 101,
        "😀ab" * 30_000,
        generate_text(30_000, 3) + passage + generate_text(30_000, 3)[60_000:70_000],
    ]
    doc_rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    assert_same_rows(
        rows(remove_repeats(documents(spark, doc_rows))),
        reference_remove_repeats(doc_rows),
    )


@pytest.mark.parametrize("anchor_lengths", [(), (4,), (2, 13)])
def test_anchor_prefiltering_preserves_results(spark, as_if_large, anchor_lengths):
    rng = random.Random(0)
    doc_rows = [
        (n, "".join(rng.choices("aab", k=rng.randrange(90)))) for n in range(60)
    ]
    result_df = remove_repeats(
        documents(spark, doc_rows), 13, anchor_lengths, seed_bytes=4
    )
    assert_same_rows(rows(result_df), reference_remove_repeats(doc_rows, 13))


def test_deduplicates_high_frequency_passage(spark):
    passage = generate_text(30)[:105]
    doc_rows = [(n, f"{n % 50 or generate_text(2, n)}{passage}") for n in range(3000)]
    assert_same_rows(
        rows(remove_repeats(documents(spark, doc_rows))),
        reference_remove_repeats(doc_rows),
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    doc_rows = [
        (1, generate_text(50)),
        (1, generate_text(50, 1)),
        (2, generate_text(70)),
        (None, generate_text(80, 1)),
    ]
    expected = list(reference_remove_repeats(doc_rows))
    assert_same_rows(rows(remove_repeats(documents(spark, doc_rows * 2))), expected * 2)


def test_empty_input(spark):
    assert rows(remove_repeats(documents(spark, []))) == []


def test_ranks_follow_lexicographic_byte_order(spark):
    rng = random.Random(1)
    pieces = [bytes(rng.choices(b"\0\xff", k=150)) for _ in range(20)] + [
        b"\x80" * 2000
    ]
    pieces_df = spark.createDataFrame(
        list(enumerate(pieces)), "piece bigint, bytes binary"
    )
    packed_rows = rows(rank_windows(pieces_df, 11, seed_bytes=2))
    records = np.frombuffer(b"".join(records for _, records in packed_rows), RANK_DTYPE)
    ranked = zip(*np.divmod(records["position"], 1 << OFFSET_BITS), records["rank"])
    actual_counts = Counter(
        (rank, pieces[piece_id][offset : offset + 11])
        for piece_id, offset, rank in ranked
    )
    ranks, windows = map(list, zip(*sorted(actual_counts)))
    assert ranks == sorted(set(ranks)) and windows == sorted(set(windows))
    expected_counts = Counter(
        piece[offset : offset + 11]
        for piece in pieces
        for offset in range(len(piece) - 10)
    )
    assert {window: n for (_, window), n in actual_counts.items() if n > 1} == {
        window: n for window, n in expected_counts.items() if n > 1
    }
