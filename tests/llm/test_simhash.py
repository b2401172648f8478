"""Test SimHash fingerprints, pigeonhole search and grouping against an all-pairs reference."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shardwise.llm.pigeonhole import (
    ProbeGenerator,
    _extract_bits,
    _parts,
    allocate_thresholds,
    choose_partition_count,
    group_bits,
    link_codes,
)
from shardwise.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, get_query_plan, rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = np.array(
        [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    fingerprint = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def near_pairs(codes, max_distance):
    codes = np.array(list(codes), np.int64)
    within_distance = (
        np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= max_distance
    )
    return codes[np.argwhere(within_distance)].tolist()


def find_component_roots(codes, pairs):
    parent = {code: code for code in codes}

    def find(code):
        while parent[code] != code:
            code = parent[code]
        return code

    for pair in pairs:
        low, high = sorted(map(find, pair))
        parent[high] = low
    return {code: find(code) for code in codes}


def reference_groups(doc_rows):
    codes = [reference_fingerprint(text) for _, text in doc_rows]
    roots = find_component_roots(codes, near_pairs(set(codes), 4))
    ids_by_root = {}
    for (doc_id, _), code in zip(doc_rows, codes):
        ids_by_root.setdefault(roots[code], []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (row[0], code, min(ids_by_root[roots[code]], default=None))
        for row, code in zip(doc_rows, codes)
    ]


def clustered_codes():
    """Generate pairs at small Hamming distances, a chain, and a dense cluster with a third of the codes."""
    rng = random.Random(0)

    def flip_random_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [rng.getrandbits(64) for _ in range(400)]
    codes += [flip_random_bits(code, i % 8) for i, code in enumerate(codes)]
    codes += [flip_random_bits(codes[0], rng.randint(1, 4)) for _ in range(400)]
    for _ in range(30):
        codes.append(flip_random_bits(codes[-1], 4))
    return np.unique(np.array(codes, np.uint64).view(np.int64))


@pytest.fixture(scope="module")
def table():
    near_duplicates = [
        replace_random_words(generate_text(700, seed), n % 4, n)
        for seed in range(6)
        for n in range(9)
    ]
    exact_duplicates = [generate_text(50, 99)] * 60
    return with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *exact_duplicates,
            exact_duplicates[0].upper(),
            generate_text(70_000),
            generate_text(9, 7),
        ]
    )


def test_groups_match_all_pairs_reference(spark, table):
    assert_same_rows(
        rows(group_near_duplicates(documents(spark, table))), reference_groups(table)
    )


def test_keeps_one_row_per_group_with_one_shuffle(spark, as_if_large, table):
    docs_df = documents(spark, table)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row for row, group in zip(table, reference_groups(table)) if row[0] == group[2]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*kept#", get_query_plan(deduplicated_df)
            )
        )
        == 2
    )
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("distance, tile_side", [(4, 2048), (4, 24), (2, 64)])
def test_links_preserve_connected_components_without_emitting_all_pairs(
    spark, distance, tile_side
):
    codes = clustered_codes()
    edges = rows(
        link_codes(
            spark.createDataFrame(pa.table({"code": codes})), distance, tile_side
        )
    )
    assert find_component_roots(codes.tolist(), edges) == find_component_roots(
        codes.tolist(), near_pairs(codes, distance)
    )
    assert tile_side < len(codes) or len(edges) < 6 * len(codes)


@pytest.mark.parametrize("count", [2, 3, 5])
def test_variable_thresholds_skip_skewed_partitions_and_find_all_near_pairs(count):
    partitions = [bits.tolist() for bits in np.array_split(np.arange(64), count)]
    codes = np.unique(clustered_codes() >> len(partitions[0]) << len(partitions[0]))[
        ::3
    ]
    parts = [part for bits in partitions for part in _parts(bits)]
    histograms = [
        np.bincount(_extract_bits(codes, part), minlength=1 << 16) * 10**5
        for part in parts
    ]
    probe_generator = ProbeGenerator(partitions, np.array(histograms), 4)
    thresholds = probe_generator.thresholds(codes)
    assert (thresholds.sum(axis=1) == 4 - count + 1).all() and np.median(
        thresholds[:, 0]
    ) == -1

    bucket_members, candidate_pairs = {}, set()
    for buckets, entry_codes, is_probe in probe_generator.entries(codes):
        for bucket, code in zip(buckets.tolist(), entry_codes.tolist()):
            if is_probe[0]:
                candidate_pairs.update(
                    (code, member) for member in bucket_members.get(bucket, ())
                )
            else:
                bucket_members.setdefault(bucket, []).append(code)
    assert candidate_pairs >= set(map(tuple, near_pairs(codes, 4)))


def test_threshold_allocation_is_optimal():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    valid_allocations = [
        levels for levels in product(range(6), repeat=3) if sum(levels) == 5
    ]
    for code_index, thresholds in enumerate(allocate_thresholds(costs)):
        best_allocation = min(
            valid_allocations,
            key=lambda levels: costs[range(3), code_index, levels].sum(),
        )
        assert tuple(thresholds + 1) == best_allocation


def test_correlated_bits_share_partition_and_partition_count_decreases_with_data_size():
    correlations = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.7
    groups = sorted(map(sorted, group_bits(correlations, 4)))
    assert groups == [list(range(first_bit, 64, 4)) for first_bit in range(4)]
    assert [choose_partition_count(10**power, 4) for power in (3, 8, 11)] == [5, 3, 2]
