"""Test Kneser-Ney against the textbook formula and language identification on held-out texts."""

import math
import re
import sys
from collections import Counter

import numpy as np
import pytest

from shardwise.llm.kneser_ney import KneserNey, extract_ngrams
from shardwise.llm.language import drop_rejected, fit_language_identifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    evaluate_expression,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, rows

LABELLED_DOCS = [
    (n, generate_text(3 + n % 90, n, lang), lang)
    for n, lang in enumerate([*SYLLABLES, "en"] * 150)
]


def trigrams(text):
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "en"), (1, "unlabelled", None), (2, "12 34", "digits")]
    return fit_language_identifier(
        documents(spark, [*LABELLED_DOCS, *invalid_rows, *LABELLED_DOCS[:1] * 300])
    )


def test_probabilities_match_interpolated_kneser_ney():
    train_texts = [generate_text(150), "", "Ab, c!"]
    test_texts = ["The 12 ANING zq ü", "...", generate_text(8, 5)]
    unique_ngrams, indices, _ = extract_ngrams(train_texts, 3)
    model = KneserNey.estimate(unique_ngrams, np.bincount(indices))
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    test_ngrams = [ngram for text in test_texts for ngram in trigrams(text)]

    unique_ngrams, indices, offsets = extract_ngrams(test_texts, 3)
    assert np.diff(offsets).tolist() == [len(trigrams(text)) for text in test_texts]
    expected = [
        -math.log2(reference_probability(counts, ngram)) for ngram in test_ngrams
    ]
    assert model.bits(unique_ngrams)[indices] == pytest.approx(expected, abs=1e-4)


def test_identifies_and_accepts_held_out_texts_of_varying_length(spark, identifier):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (5, 20, 500)] + [
        ("de", 300_000)
    ]
    texts = [generate_text(n_words, -7 - n_words, lang) for lang, n_words in cases]
    predictions = evaluate_expression(spark, texts, identifier.identify)
    assert identifier.languages == sorted(SYLLABLES)
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, identifier):
    texts = [None, "", " 12 ?! 😀", "это другой язык", "xqzk vjpq kkxz qqpm"]
    predictions = evaluate_expression(spark, texts, identifier.identify)
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, None, True)] * 3
    assert all(
        row.lang in SYLLABLES and row.rejected and row.score < 0.5
        for row in predictions[3:]
    )


def test_drop_rejected_preserves_accepted_rows(spark, identifier):
    valid_rows = [
        (1, generate_text(30, -1)),
        (1, generate_text(30, -1)),
        (None, generate_text(30, -2, "es")),
    ]
    docs_df = documents(spark, [*valid_rows, (2, None), (3, "汉字没有空格")])
    filtered_df = drop_rejected(docs_df, identifier)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(rows(filtered_df.select("doc_id", "text")), valid_rows)


def test_fit_limits_model_size_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, LABELLED_DOCS)
    first, second = (
        fit_language_identifier(docs_df.repartition(n), 3, 20_000, max_ngrams=300)
        for n in (1, 5)
    )
    assert first.limits == second.limits and all(map(math.isfinite, first.limits))
    assert all(
        np.array_equal(a.masses, b.masses) for a, b in zip(first.models, second.models)
    )
    assert sum(len(model.ngrams) for model in first.models) <= 3 * 300


def test_fit_handles_empty_and_minimal_training_data(spark):
    untrained_predictions = evaluate_expression(
        spark, EDGE_CASE_TEXTS, fit_language_identifier(documents(spark, [])).identify
    )
    assert {row.lang for row in untrained_predictions} == {"und"}
    single_doc_identifier = fit_language_identifier(documents(spark, [(1, "a", "en")]))
    predictions = evaluate_expression(
        spark, EDGE_CASE_TEXTS, single_doc_identifier.identify
    )
    assert [row.lang for row in predictions] == ["und"] * 3 + ["en"] * 5
    assert (
        [row.rejected for row in predictions]
        == [row.rejected for row in untrained_predictions]
        == [True] * 3 + [False] * 5
    )
