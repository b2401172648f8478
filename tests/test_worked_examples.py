"""Tests for jobs on small synthetic inputs, using hand-computed results instead of SQL."""

import math
from datetime import timedelta

import pytest

from shardwise.jobs.corpus.collocations import word_cooccurrence
from shardwise.jobs.corpus.indexing import tf_idf
from shardwise.jobs.corpus.paragraphs import paragraph_records
from shardwise.jobs.corpus.search import grep_count
from shardwise.jobs.logs.traffic import log_sessions
from shardwise.jobs.pairs.exports import republished_counts
from shardwise.jobs.pairs.profiling import measurement_profile
from shardwise.jobs.pairs.totals import paged_values
from shardwise.jobs.tallies.deliveries import audit_sorted_shards
from tests.odd_tables import START, write_tables
from tests.support import assert_same_rows, rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: rows(
        job(spark, write_tables(tmp_path, tables), *args)
    )


def test_grep_finds_longest_matches_inside_words(run):
    actual = run(
        grep_count, corpus_lines=[(1, 0, "ABCD-12/XY-3"), (2, 0, "XY-3 xy-3 XY-3")]
    )
    assert_same_rows(actual, [("XY-3", 3, 2, 1), ("BCD-12", 1, 1, 2)])


def test_cooccurrence_counts_both_directions_within_two_words(run):
    actual = run(word_cooccurrence, corpus_lines=[(1, 0, "x x"), (1, 9, "a b b c")])
    assert_same_rows(
        actual,
        [("x", "x", 2, 1.0), ("a", "b", 2, 1.0), ("c", "b", 2, 1.0)]
        + [("b", neighbour, 2, 1 / 3) for neighbour in "abc"],
    )


def test_session_splits_when_gap_exceeds_1800_seconds(run):
    times = [START + timedelta(seconds=seconds) for seconds in (0, 1800, 3601)]
    lines = [
        (1, n, f"{time.isoformat()}Z\tv\t/\t200\t-", START)
        for n, time in enumerate(times)
    ]
    expected = [("v", 1, times[0], times[1], 2), ("v", 2, times[2], times[2], 1)]
    assert_same_rows(run(log_sessions, log_lines=lines), expected)


def test_tf_idf_keeps_term_in_all_documents_with_zero_score(run):
    actual = run(
        tf_idf, corpus_lines=[(1, 0, "all own own own"), (2, 0, "all"), (3, 0, " ")]
    )
    expected = [
        (1, "all", 1, 2, 0.0),
        (2, "all", 1, 2, 0.0),
        (1, "own", 3, 1, 0.75 * math.log(2)),
    ]
    assert_same_rows(actual, expected)


def test_offset_gap_does_not_split_paragraph(run):
    lines = [
        (1, 0, "a "),
        (1, 2**33, "\xa0"),
        (1, 2**33, "\xa0"),
        (1, 2**34, None),
        (1, 2**35, "b"),
    ]
    expected = [(1, 1, 0, 2, "a \n\xa0"), (1, 2, 2**35, 1, "b")]
    assert_same_rows(run(paragraph_records, corpus_lines=lines), expected)


def test_audit_counts_each_violation_type(run):
    # With four shards, keys "a", "e" and "the" map to shard 0, and "b" maps to shard 1.
    texts = ["a,1", "b,1", "the,2", "the,", None, "e,3", "e,3"]
    lines = [(1, "old", 0, 4, offset, text) for offset, text in enumerate(texts)]
    assert run(audit_sorted_shards, tally_lines=lines) == [(1, "old", 0, 7, 2, 1, 2)]


def test_duplicate_values_span_pages(run):
    pairs = [(1, "/in", None, v, None, START) for v in (5, None, 5, 7, 5)]
    expected = [(None, 1, [None, 5], 5), (None, 2, [5, 5], 5), (None, 3, [7], 5)]
    assert_same_rows(run(paged_values, 2, text_pairs=pairs), expected)


def test_profile_statistics_exclude_invalid_vectors(run):
    vectors = [[1.0, 2.0], [3.0], [], None, [99.0, math.nan], [-99.0, None]]
    actual = run(
        measurement_profile, vector_pairs=[(n, v, None) for n, v in enumerate(vectors)]
    )
    assert_same_rows(actual, [(1, 2, 1.0, 3.0, 3), (2, 1, 2.0, 2.0, 3)])


def test_republishing_removes_stale_part_files(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "shardwise.workspace.shared_root", lambda spark: f"{tmp_path}/work"
    )
    pairs = [(1, "/in", key, 0, None, START) for key in "abcd"]
    assert run(republished_counts, text_pairs=pairs) == [("/in", 4)]
    assert len(list((tmp_path / "work").rglob("part-*"))) == 1
