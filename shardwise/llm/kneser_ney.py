"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of n-gram hashes."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shardwise.llm.batches import lengths_to_offsets, concat_ranges

_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: distinct values, indices, and each text's offsets in the indices."""

    distinct: np.ndarray
    indices: np.ndarray
    bounds: np.ndarray


class KneserNey(NamedTuple):
    """A model of one language. Each pair of arrays covers all n-gram orders, sorted by hash.

    Attributes:
        ngrams, masses: N-gram hashes and their discounted probabilities given their context.
        contexts, remainders: Context hashes and their backoff weights for the next lower order.
    """

    ngrams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    remainders: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model from distinct n-grams (one row of code points each) and their counts."""
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_ids = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs.append(
                (_hash_rows(ngrams), (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                (contexts, discount * np.bincount(context_ids) / totals)
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams = ngrams[:, 1:]
            _, first_indices, counts = np.unique(
                _hash_rows(ngrams), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices]
        return cls(*_sorted_by_key(discounted_probs), *_sorted_by_key(backoff_weights))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for start in reversed(range(ngrams.shape[1])):
            discounted_prob = _look_up(self.ngrams, self.masses, ngrams[:, start:], 0.0)
            backoff_weight = _look_up(
                self.contexts, self.remainders, ngrams[:, start:-1], 1.0
            )
            probability = discounted_prob + backoff_weight * probability
        return -np.log2(probability)


def extract_ngrams(texts: Sequence[str], order: int) -> Ngrams:
    """Extract n-grams after lowercasing and collapsing each run of non-word characters to a space."""
    padding = order - 1
    padded = "".join(f"{' ' * padding}{text} " for text in texts) + " "
    offsets = lengths_to_offsets([len(text) + order for text in texts])
    code_points = _fold(np.frombuffer(padded.encode("utf-32-le"), np.uint32))

    keep_mask = code_points != _WORD_SEPARATOR
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), padding))] = True
    counts = np.add.reduceat(keep_mask[:-1], offsets[:-1], dtype=np.int64) - padding
    keep_mask[-1] = True
    windows = sliding_window_view(code_points[keep_mask], order)

    positions = concat_ranges(lengths_to_offsets(counts + padding)[:-1], counts)
    encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    distinct_positions = np.empty(len(encoded.dictionary), np.int64)
    distinct_positions[indices] = positions
    return Ngrams(windows[distinct_positions], indices, lengths_to_offsets(counts))


def _fold(code_points: np.ndarray) -> np.ndarray:
    occurrences = np.bincount(code_points)
    fold_table = np.full(len(occurrences), _WORD_SEPARATOR, np.uint32)
    for code_point in np.flatnonzero(occurrences):
        if unicodedata.category(chr(code_point))[0] in "LM":
            fold_table[code_point] = ord(chr(code_point).lower()[0])
    return fold_table[code_points]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


def _sorted_by_key(
    tables: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*tables))
    sort_order = np.argsort(keys)
    return keys[sort_order], values[sort_order].astype(np.float32)


def _look_up(
    keys: np.ndarray, values: np.ndarray, rows: np.ndarray, default: float
) -> np.ndarray:
    encoded = pa.array(_hash_rows(rows)).dictionary_encode()
    lookup_keys = encoded.dictionary.to_numpy()
    positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[positions] == lookup_keys, values[positions], default)[
        encoded.indices.to_numpy()
    ]
