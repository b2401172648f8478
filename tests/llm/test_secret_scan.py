"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shardwise.llm.randomness import ENCODINGS, assess, flag_random_tokens
from shardwise.llm.secret_scan import KINDS, find_secrets, redact_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_expression,
    documents,
    generate_text,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, get_query_plan, rows

HEX_SECRET = "9f3c07b1e5a24d68c0f7d2913be48a56"
NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONS",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2",
    "some_long_snake_case_name_with_2_parts",
    "usr/local/lib/python3/site-packages/module",
    "123e4567-e89b-12d3-a456-426614174000",
    "4111111111111111",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1",
    "-" * 40,
]


def reference_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    patterns = [
        (f"""(?ai){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(KINDS[kind], start, end) for start, kind, end in matches]


def random_token(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def test_pattern_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        *"=: '\"😀\n",
        "abcde",
        "AKIA",
        "Q" * 8,
        HEX_SECRET[:12],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        f'😀 Token = "{HEX_SECRET}" AKIA{"A" * 15} AKIA{"A" * 16} {HEX_SECRET[:23]}',
        f"{generate_text(20)} é passwd:hunter22 " * 5000,
        *("".join(rng.choices(fragments, k=400)) for _ in range(50)),
    ]
    for text, spans in zip(texts, evaluate_expression(spark, texts, find_secrets)):
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == reference_spans(text)


def test_detects_random_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(0)
    keys = [
        random_token(rng, encoding, 40)
        for encoding in ENCODINGS
        if encoding != "hex"
        for _ in range(30)
    ]
    keys.append(random_token(rng, "base64", 50_002) + "==")
    findings = evaluate_expression(
        spark, [f"é {token}." for token in keys + NON_SECRET_TOKENS], find_secrets
    )
    hits = [
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, findings)
    ]
    assert sum(hits) > 0.95 * len(keys) and hits[-1]
    assert dict(zip(NON_SECRET_TOKENS, findings[len(keys) :])) == dict.fromkeys(
        NON_SECRET_TOKENS, []
    )


def test_randomness_checks_detect_skewed_sorted_and_alternating_tokens(spark):
    random_hex = random_token(random.Random(0), "hex", 32)
    tokens = [
        random_hex,
        "a" * 30 + "01",
        "".join(sorted(random_hex)),
        "0f1e2d3c4b5a6978" * 2,
    ]
    baseline, skewed, ascending, alternating = evaluate_expression(
        spark, tokens, assess
    )
    assert min(baseline[:4]) > 0.01 > baseline.ordinary
    assert skewed.uniform < 1e-6 and ascending.uniform == baseline.uniform
    assert (
        max(ascending.runs, ascending.serial, alternating.runs, alternating.serial)
        < 1e-3
    )
    assert skewed.ordinary == ascending.ordinary == alternating.ordinary == 1


def test_p_values_of_random_tokens_are_roughly_uniform(spark):
    rng = random.Random(1)
    assessments = evaluate_expression(
        spark, [random_token(rng, "base62", 400) for _ in range(600)], assess
    )
    for test_name in ("uniform", "classes", "runs", "serial"):
        assert (
            0.05
            < sum(row[test_name] < 0.1 for row in assessments) / len(assessments)
            < 0.16
        )


def test_false_discovery_control_matches_weighted_benjamini_hochberg(spark):
    rng = random.Random(2)
    tokens = [
        random_token(rng, "base62", rng.randint(10, 30)) for _ in range(60)
    ] + NON_SECRET_TOKENS
    weights = [math.log(len(token) + 2) for token in tokens]
    p_values = [
        (
            assessment.ordinary * sum(weights) / len(weights) / weight
            if assessment
            else math.inf
        )
        for assessment, weight in zip(
            evaluate_expression(spark, tokens, assess), weights
        )
    ]
    threshold = max(
        p
        for rank, p in enumerate(sorted(p_values), 1)
        if p <= 0.01 * rank / len(tokens)
    )
    flags = spark.range(1).select(flag_random_tokens(lit(tokens), 0.01)).first()[0]
    assert flags == [p <= threshold for p in p_values]
    flags_by_length = [flag for _, flag in sorted(zip(map(len, tokens[:60]), flags))]
    assert sum(flags_by_length[:15]) < sum(flags_by_length[-15:])


def test_redaction(spark):
    expected_redactions = {
        f'😀 token = "{HEX_SECRET}"\ufeff and {HEX_SECRET}': '😀 [REDACTED]"\ufeff and [REDACTED]',
        f"{HEX_SECRET}AKIA{'Z' * 16}\ufeffé": "[REDACTED]\ufeffé",
        "é passwd:hunter22\n" * 20_000: "é [REDACTED]\n" * 20_000,
    }
    doc_rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *expected_redactions])
    docs_df = documents(spark, doc_rows)
    redacted_df = redact_documents(docs_df)
    expected_texts = [
        (doc_id, expected_redactions.get(text, text)) for doc_id, text in doc_rows
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(redacted_df.select("doc_id", "text", "n_chars")),
        [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected_texts
        ],
    )


@pytest.mark.parametrize("count", [0, 3])
def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark, count):
    redacted_df = redact_documents(spark.range(count).select(F.hex("id").alias("text")))
    assert "Python" not in get_query_plan(
        redacted_df
    ) and "Exchange" not in get_query_plan(redacted_df)
    assert len(rows(redacted_df)) == count
