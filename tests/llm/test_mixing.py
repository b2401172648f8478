"""Test mix targets against iterative budget redistribution and truncation against word counts."""

import re
from collections import Counter
from itertools import cycle

import pytest

from shardwise.llm.mixing import DEFAULT_MIX_CONFIG, MixConfig, mix_documents, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_query_plan,
    rows,
)

SOURCES = ["hot", "hot", "hot", "hot", "Z", "a", "é", "😀", "\uffff", "", None]
DOCUMENT_ROWS = [
    *((n, generate_text(n % 37, n), None, SOURCES[n % 11]) for n in range(440)),
    *((500 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, "no id and repeated", None, "Z")] * 3,
    (600, None, None, "wordless"),
]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_follows_default_recipe(plan):
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in sorted(plan, key=lambda row: (row.offset, row.size)):
        assert row.offset == source_sizes[row.source] and 0 <= row.taken <= 2 * row.size
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    targets = reference_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and truncated_docs[row.source] <= 1
        )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, DOCUMENT_ROWS), DEFAULT_MIX_CONFIG).collect()


def test_plan_meets_word_budgets(plan):
    assert_same_rows(
        [(x.doc_id, x.size) for x in plan], [(x[0], size(x[1])) for x in DOCUMENT_ROWS]
    )
    assert_follows_default_recipe(plan)


def test_plan_is_deterministic_and_handles_skew_without_python_udfs(
    spark, as_if_large, plan
):
    rerun_df = plan_mix(
        documents(spark, DOCUMENT_ROWS[::-1]).repartition(5), DEFAULT_MIX_CONFIG
    )
    assert_same_rows(rows(rerun_df), map(tuple, plan))
    assert get_max_partition_fraction(
        rerun_df
    ) < 0.25 and "Python" not in get_query_plan(rerun_df)


def test_mix_matches_planned_word_counts_with_one_shuffle(spark, as_if_large, plan):
    docs_df = documents(spark, DOCUMENT_ROWS)
    mixed_df = mix_documents(docs_df, DEFAULT_MIX_CONFIG)
    texts_by_id = dict(x[:2] for x in DOCUMENT_ROWS)
    word_counts = Counter()
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*range#\d+[, ]", get_query_plan(mixed_df)
            )
        )
        == 2
    )
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        word_counts[row.doc_id] += size(row.text)
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in plan), Counter()
    )


def test_applies_named_weights_and_truncates_long_text(spark):
    doc_rows = [
        (1, "w " * 299_990),
        (2, "a b c d e", None, "few"),
        (3, "x " * 5, None, ""),
    ]
    config = MixConfig({None: 1, "few": 9}, total_ratio=0.5, max_epochs=2.5)
    mixed_rows = mix_documents(documents(spark, doc_rows), config).collect()
    assert sorted((x.doc_id, size(x.text)) for x in mixed_rows) == [
        (1, 149_988),
        (2, 2),
        (2, 5),
        (2, 5),
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert rows(plan_mix(documents(spark, []), DEFAULT_MIX_CONFIG)) == []
    with pytest.raises(ValueError):
        MixConfig([1, -1])
