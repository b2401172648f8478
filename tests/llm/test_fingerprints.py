"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from shardwise.llm.fingerprints import CHARACTER_PATTERN, OrderMinHash, signature_to_hex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_expression,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import get_query_plan


def spark_hash(*parts):
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def reference_signature(text, hasher):
    """Compute the signature by sorting all occurrence-indexed k-mers for each slot."""
    symbols = [symbol.encode() for symbol in re.findall(hasher.symbol, text or "")]
    occurrences, kmers = Counter(), []
    for position in range(max(len(symbols) - hasher.k, 0) + 1):
        kmer = spark_hash(*symbols[position : position + hasher.k]) >> 28
        kmers.append(
            (
                position,
                spark_hash(
                    struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
                )
                >> 28,
            )
        )
        occurrences[kmer] += 1
    signature = []
    for slot in range(hasher.slots):
        origin = (slot << 64) // hasher.slots - 2**63
        ranked = sorted(
            kmers, key=lambda kmer: ((kmer[1] << 28) + kmer[0] - origin) % 2**64
        )
        selected = sorted((ranked * hasher.tuple_size)[: hasher.tuple_size])
        signature.append(
            spark_hash(*(struct.pack("<q", kmer) for _, kmer in selected)) % 2**64 >> 32
        )
    return signature


def compute_similarities(spark, original, candidates, hasher=OrderMinHash()):
    original_signature = hasher.signature(lit(original))
    return evaluate_expression(
        spark,
        candidates,
        lambda x: hasher.likeness(hasher.signature(x), original_signature),
    )


@pytest.mark.parametrize(
    "family", [OrderMinHash(), OrderMinHash(4, 3, 7, CHARACTER_PATTERN)]
)
def test_signatures_match_reference(spark, family):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 300,
        "x" * 5000,
        generate_text(40),
        generate_text(40),
        generate_text(8000),
    ]
    expected = [reference_signature(text, family) for text in texts]
    assert evaluate_expression(spark, texts, family.signature) == expected


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(2000)
    candidates = [
        text,
        replace_random_words(text, 50),
        replace_random_words(text, 400),
        replace_random_words(text, 1200),
        generate_text(2000, 1),
    ]
    similarities = compute_similarities(
        spark, text, candidates, OrderMinHash(slots=256)
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.15


def test_similarity_is_sensitive_to_order_and_repetition_unlike_minhash(spark):
    sentences = [generate_text(60, seed) for seed in range(40)]
    text = " ".join(sentences)
    shuffled = " ".join(random.Random(0).sample(sentences, 40))
    [unordered_score] = compute_similarities(
        spark, text, [shuffled], OrderMinHash(tuple_size=1)
    )
    ordered_score, repeated_score = compute_similarities(
        spark, text, [shuffled, " ".join([text] * 4)]
    )
    assert unordered_score > 0.9 and ordered_score < 0.8 and repeated_score < 0.5


def test_suffix_of_long_text_affects_signature(spark):
    prefix = "again and " * 50_000
    texts = [prefix + generate_text(20_000, 1), prefix + generate_text(20_000, 2)]
    first, second = evaluate_expression(
        spark, texts, lambda text: signature_to_hex(OrderMinHash().signature(text))
    )
    assert first != second and re.fullmatch("[0-9a-f]{512}", first)


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = get_query_plan(
        spark.range(9).select(OrderMinHash().signature(col("id").cast("string")))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert documents(spark, []).select(OrderMinHash().signature(col("text"))).isEmpty()
