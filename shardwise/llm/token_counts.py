"""Compute exact SentencePiece token counts using cached lookups, without a shuffle.

A token cannot span two bytes that are never adjacent in any vocabulary piece. Splitting a text at
these boundaries yields *pre-tokens*, roughly words, whose token counts sum to the text's count.
Counts for frequent pre-tokens come from a broadcast hash table; the rest are encoded and cached
per worker. Both tiers are only optimizations: their contents never affect the result.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from shardwise.llm.batches import (
    WorkerSingleton,
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    map_column,
    to_object_array,
    lengths_to_offsets,
)
from shardwise.operators.sizing import estimated_bytes

TABLE_ENTRIES = 1 << 19
SAMPLE_BYTES = 16 << 20

_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_BYTES = 64
_SPACE_MARK = "▁"


class TokenCounter:
    """Counts SentencePiece tokens, excluding BOS and EOS tokens.

    Args:
        path: Path to a model with byte fallback and no normalisation, readable by this process.
        docs: The corpus whose ``text`` column is sampled to find frequent pre-tokens.
        table_entries: Maximum number of pre-tokens in the broadcast table, at 18 to 36 bytes each.
        sample_bytes: Approximate number of stored corpus bytes sampled to build that table.
    """

    def __init__(
        self,
        path: str | Path,
        docs: DataFrame,
        table_entries: int = TABLE_ENTRIES,
        sample_bytes: int = SAMPLE_BYTES,
    ):
        model_proto = Path(path).read_bytes()
        _SentencePieceModel(model_proto).require_additive()
        text_df = docs.select("text")
        sample_df = text_df.sample(
            min(0.25, sample_bytes / (estimated_bytes(docs) + 1)), seed=0
        )
        lookup_table = _build_lookup_table(sample_df, model_proto, table_entries)
        self._tiers = WorkerSingleton(
            docs.sparkSession, _TieredCache, model_proto, *lookup_table
        )

    def count(self, text: Column) -> Column:
        """Return the token count of each text, without truncation; 0 if it is null or empty.

        Special token strings are treated as ordinary text. Other columns and rows have no effect.
        """
        cache = self._tiers
        return map_column(
            lambda batch: pa.array(cache.get().count(batch)), text, "bigint"
        )


class _SentencePieceModel:
    """Wraps a SentencePiece model and the byte boundaries where text can safely be split."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        vocab_pieces = (
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in range(len(processor))
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id))
        )
        # 0xFF never occurs in UTF-8 text, so byte pairs involving this separator are harmless.
        vocab_bytes = np.frombuffer(b"\xff".join(vocab_pieces), np.uint8)
        self._separable = np.ones((256, 256), bool)
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._separable[:, 0x80:0xC0] = False
        # Prepending an out-of-vocabulary character isolates a pre-token from the dummy prefix.
        self._guard = bytes([np.setdiff1d(np.arange(1, 0x80), vocab_bytes)[0]])

    def require_additive(self) -> None:
        probe = " A  ﬁ\t  "
        is_unchanged = (
            self._model.normalize(probe).replace(_SPACE_MARK, " ")
            == self._prefix + probe
        )
        if not is_unchanged or self._model.unk_id() in self._model.encode("\U0010fffd"):
            raise ValueError(
                "only models with byte fallback and no normalisation are supported"
            )

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pre-token dictionary, the index sequence, and each text's offsets into it."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARK, " "
        )
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data, offsets = to_byte_buffer(pc.binary_join_element_wise(prefixes, texts, ""))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffer(data, boundaries).dictionary_encode()
        return (
            to_object_array(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def lengths(self, pre_tokens: Sequence[bytes]) -> list[int]:
        guarded = [
            (self._guard + pre_token).decode() for pre_token in (b"", *pre_tokens)
        ]
        guard_length, *encoded_lengths = map(
            len, self._model.encode(guarded, num_threads=1)
        )
        return [length - guard_length for length in encoded_lengths]


class _TieredCache:
    """A worker's copy of the broadcast lookup table, plus a local cache for table misses."""

    def __init__(self, model_proto: bytes, keys: np.ndarray, lengths: np.ndarray):
        self._pieces = _SentencePieceModel(model_proto)
        self._keys, self._lengths = keys, lengths
        self._cache: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, indices, text_offsets = self._pieces.split(texts)
        lengths = self._from_table(_hash_pre_tokens(pre_tokens))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = [
            self._cache.get(pre_token, 0) for pre_token in pre_tokens[misses]
        ]
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._encode(pre_tokens[misses])
        return np.diff(lengths_to_offsets(lengths[indices])[text_offsets])

    def _from_table(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's token count by linear probing, returning 0 for missing keys."""
        lengths = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        step = 0
        while len(pending):
            slots = (keys[pending] + step) % len(self._keys)
            is_hit = self._keys[slots] == keys[pending]
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            pending = pending[~is_hit & (self._lengths[slots] > 0)]
            step = step + 1
        return lengths

    def _encode(self, pre_tokens: Sequence[bytes]) -> list[int]:
        lengths = self._pieces.lengths(pre_tokens)
        self._cache.update(
            entry
            for entry in zip(pre_tokens, lengths)
            if len(entry[0]) <= _MAX_CACHED_BYTES
        )
        if len(self._cache) > _CACHE_ENTRIES:
            self._cache.clear()
        return lengths


def _build_lookup_table(
    sample_df: DataFrame, model_proto: bytes, max_entries: int
) -> tuple[np.ndarray, ...]:
    """Build an open-addressing hash table of the pre-tokens most repeated within sample batches."""
    model = WorkerSingleton(sample_df.sparkSession, _SentencePieceModel, model_proto)

    def find_frequent_pre_tokens(batch: pa.RecordBatch) -> Iterator[Sequence]:
        pre_tokens, indices, _ = model.get().split(batch["text"])
        counts = np.bincount(indices)
        counts[np.fromiter(map(len, pre_tokens), int) > _MAX_CACHED_BYTES] = 0
        top_idx = np.argsort(-counts)[: min(max_entries, np.sum(counts > 1))]
        yield _hash_pre_tokens(pre_tokens[top_idx]), model.get().lengths(
            pre_tokens[top_idx]
        ), counts[top_idx]

    candidates = map_batches(
        sample_df, find_frequent_pre_tokens, "key bigint, length tinyint, count bigint"
    ).toArrow()
    totals = candidates.group_by(["key", "length"]).aggregate([("count", "sum")])
    top_entries = totals.sort_by([("count_sum", "descending")])[:max_entries]
    keys = top_entries["key"].to_numpy()
    lengths = top_entries["length"].to_numpy()

    capacity = 2 << len(keys).bit_length()
    table_keys = np.zeros(capacity, np.int64)
    table_lengths = np.zeros(capacity, np.int8)
    step = 0
    while len(keys):
        slots = (keys + step) % capacity
        is_empty = table_lengths[slots] == 0
        table_keys[slots[is_empty]] = keys[is_empty]
        is_inserted = is_empty & (table_keys[slots] == keys)
        table_lengths[slots[is_inserted]] = lengths[is_inserted]
        keys = keys[~is_inserted]
        lengths = lengths[~is_inserted]
        step = step + 1
    return table_keys, table_lengths


def _hash_pre_tokens(pre_tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, pre_tokens), np.uint64).view(np.int64)
