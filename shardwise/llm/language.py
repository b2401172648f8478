"""Language identification by the cross-entropy of a text under one character model per language.

Spark counts the n-grams in a bounded sample of labelled texts, from which the models are fitted
and broadcast. The remaining labelled texts are held out to calibrate each language's cross-entropy
rejection threshold. Inference requires no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
)

from shardwise.llm.batches import (
    WorkerSingleton,
    iter_text_blocks,
    lists,
    map_batches,
    map_column,
    to_object_array,
)
from shardwise.llm.expressions import draw
from shardwise.llm.kneser_ney import KneserNey, extract_ngrams

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16 << 20
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1000
FALSE_REJECTION_RATE = 0.001

_TRAIN_FRACTION = 0.9
_BLOCK_CHARS = 1 << 20
_BINS_PER_BIT = 50


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted per-language models and their rejection thresholds in bits per character."""

    order: int
    languages: Sequence[str]
    models: Sequence[KneserNey]
    limits: Sequence[float]

    def identify(self, text: Column) -> Column:
        """Return a struct ``(lang, score, cross_entropy, rejected)`` for a full text of any length.

        ``lang`` is the language with the lowest cross-entropy, with ties broken by name. The text
        is ``rejected`` if that exceeds the language's threshold. ``score``, from 0 to 1, is the
        likelihood normalized over all languages plus an unknown language at that threshold.
        Characters are highly correlated, so the score uses log2(n) as the effective text length.

        A text that is null or has no letters is ``und`` with score 0, and is rejected. If no models
        were fitted, all other texts are also ``und`` but are not rejected. The result does not
        depend on any other column or row.
        """
        compute_entropies = self._measurer()
        labels = np.array([*self.languages, UNDETERMINED])
        thresholds = np.array([*self.limits, np.inf])

        def classify(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in to_object_array(texts)], bool
            )
            is_scorable = has_letter & (len(labels) > 1)
            entropies = np.column_stack(
                [compute_entropies(texts), np.where(is_scorable, np.inf, -1.0)]
            )
            best_index = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            log_ratios = min_entropy - np.vstack([entropies.T, thresholds[best_index]])
            effective_length = np.log2(pc.utf8_length(texts).to_numpy() + 2.0)
            score = is_scorable * np.exp2(
                -np.logaddexp2.reduce(log_ratios * effective_length)
            )
            is_rejected = ~has_letter | (min_entropy > thresholds[best_index])
            return pa.StructArray.from_arrays(
                [
                    labels[best_index].tolist(),
                    score,
                    pa.array(min_entropy, mask=~is_scorable),
                    is_rejected,
                ],
                ["lang", "score", "cross_entropy", "rejected"],
            )

        schema = "lang string, score double, cross_entropy double, rejected boolean"
        return map_column(classify, text, schema)

    def cross_entropies(self, text: Column) -> Column:
        """Return a text's bits per character under each model, or zeros if it has no words."""
        compute_entropies = self._measurer()

        def compute_entropy_lists(texts: pa.Array) -> pa.Array:
            entropies = compute_entropies(texts)
            return lists(
                np.arange(len(texts) + 1) * entropies.shape[1], entropies.ravel()
            )

        return map_column(compute_entropy_lists, text, "array<double>")

    def _measurer(self):
        order = self.order
        models = WorkerSingleton(
            SparkSession.active(),
            lambda model_arrays: [KneserNey(*arrays) for arrays in model_arrays],
            [tuple(model) for model in self.models],
        )
        return lambda texts: _compute_cross_entropies(
            to_object_array(texts), models.get(), order
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = ORDER,
    sample_bytes: int = SAMPLE_BYTES,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Fit an identifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The result is independent of row order and partitioning. Training texts are deduplicated. If no
    rows qualify, the identifier has no languages.

    Args:
        docs: Labelled documents in at most ``MAX_LANGUAGES`` languages.
        order: Characters per n-gram, at least 2.
        sample_bytes: Expected size of the training sample in bytes, split equally across the
            languages.
        max_ngrams: Maximum number of n-grams across all models, which bounds the broadcast size.
            The most frequent n-grams in the sample are kept.
        false_rejection_rate: Maximum fraction of its own held-out texts that a language rejects.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labelled = docs.filter(isnotnull("lang") & docs.text.rlike(r"\p{L}")).select(
        "lang", "text", draw("text").alias("draw")
    )
    is_train = col("draw") <= _sampling_rates(labelled, sample_bytes)
    counts = _count_ngrams(
        labelled.filter(is_train).drop("draw").distinct(), order, max_ngrams
    )

    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = np.frombuffer(
            b"".join(lang_counts["ngram"].to_pylist()), np.uint32
        ).reshape(-1, order)
        models.append(KneserNey.estimate(ngrams, lang_counts["count"].to_numpy()))
    uncalibrated = LanguageIdentifier(
        order, languages, models, [math.inf] * len(languages)
    )
    if not languages:
        return uncalibrated
    held_out = labelled.filter(~is_train)
    return replace(
        uncalibrated,
        limits=_calibrate_thresholds(uncalibrated, held_out, false_rejection_rate),
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows whose ``text`` is rejected, leaving all columns unchanged."""
    return docs.filter(~identifier.identify(docs.text)["rejected"])


def _sampling_rates(labelled: DataFrame, sample_bytes: int) -> Column:
    """Return the sampling rate for each row's language, high enough to select at least one text."""
    sizes = labelled.groupBy("lang").agg(F.sum(octet_length("text")), F.min("draw"))
    lang_stats = sizes.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = [
        max(
            min_draw, min(_TRAIN_FRACTION, sample_bytes / len(lang_stats) / total_bytes)
        )
        for _, total_bytes, min_draw in lang_stats
    ]
    languages = lit([row.lang for row in lang_stats]).cast("array<string>")
    return map_from_arrays(languages, lit(rates).cast("array<double>"))[col("lang")]


def _count_ngrams(sample: DataFrame, order: int, max_ngrams: int) -> pa.Table:
    def count_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for language in pc.unique(batch["lang"]):
            texts = to_object_array(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for block in iter_text_blocks(texts, _BLOCK_CHARS):
                distinct, indices, _ = extract_ngrams(block.parts, order)
                ngram_bytes = [ngram.tobytes() for ngram in distinct]
                yield pa.repeat(language, len(ngram_bytes)), ngram_bytes, np.bincount(
                    indices
                )

    return (
        map_batches(sample, count_batch, "lang string, ngram binary, count bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "ngram", "lang")
        .limit(max_ngrams)
        .toArrow()
    )


def _compute_cross_entropies(
    texts: Sequence, models: Sequence[KneserNey], order: int
) -> np.ndarray:
    """Return a texts-by-models cross-entropy matrix, scoring each distinct n-gram once per block."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts))
    for block in iter_text_blocks(texts, _BLOCK_CHARS):
        distinct, indices, offsets = extract_ngrams(block.parts, order)
        np.add.at(lengths, block.owners, np.diff(offsets))
        non_empty = np.flatnonzero(np.diff(offsets))
        for model_index, model in enumerate(models):
            sums = np.add.reduceat(
                model.bits(distinct).take(indices), offsets[non_empty]
            )
            np.add.at(bits[:, model_index], block.owners[non_empty], sums)
    return bits / np.maximum(lengths, 1)[:, None]


def _calibrate_thresholds(
    identifier: LanguageIdentifier, held_out: DataFrame, rejection_rate: float
) -> list[float]:
    """Compute each language's threshold from in-language and out-of-language entropy histograms.

    The threshold is the midpoint of the in-language median and the out-of-language 10th percentile,
    raised if needed to reject at most ``rejection_rate`` of in-language texts. A language with too
    few held-out texts to estimate either value gets an infinite threshold and rejects nothing.
    """
    languages = lit(list(identifier.languages))
    entropies = posexplode(identifier.cross_entropies(held_out.text)).alias(
        "model", "bits"
    )
    histograms = (
        held_out.select("lang", entropies)
        .groupBy(
            "model",
            (languages[col("model")] == col("lang")).alias("own"),
            (ceil(col("bits") * _BINS_PER_BIT) / _BINS_PER_BIT).alias("bits"),
        )
        .count()
        .toArrow()
        .sort_by("bits")
    )

    def get_histogram(
        model_index: int, is_in_lang: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        bins = histograms.filter(
            (pc.field("model") == model_index) & (pc.field("own") == is_in_lang)
        )
        return bins["bits"].to_numpy(), bins["count"].to_numpy()

    def quantile(bits: np.ndarray, counts: np.ndarray, q: float) -> float:
        return float(bits[np.searchsorted(counts.cumsum(), q * counts.sum())])

    def compute_threshold(model_index: int) -> float:
        in_lang = get_histogram(model_index, True)
        out_of_lang = get_histogram(model_index, False)
        if in_lang[1].sum() and out_of_lang[1].sum():
            midpoint = (quantile(*in_lang, 0.5) + quantile(*out_of_lang, 0.1)) / 2
            return max(midpoint, quantile(*in_lang, 1 - rejection_rate))
        return (
            quantile(*in_lang, 1 - rejection_rate)
            if in_lang[1].sum() * rejection_rate >= 1
            else math.inf
        )

    return [
        compute_threshold(model_index)
        for model_index in range(len(identifier.languages))
    ]
