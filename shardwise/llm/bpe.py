"""Byte-level BPE encoding and decoding, with long texts encoded in chunks and tree-merged.

A long text is recursively split at its midpoint, ignoring word boundaries, into leaf chunks. The
chunks are encoded in parallel across the cluster and then merged pairwise. Only tokens near a chunk
boundary can be wrong, so a window around the boundary is re-encoded, doubling in size until both
its ends match the tokens they replace.

The result is exact. A token sequence is the encoding of a word if each adjacent pair is the
encoding of its own bytes, and after a splice every pair comes from one of three correct encodings
(left, right or window). Word and special-token boundaries depend on only a few characters of
context, fewer than the margin that must match.
"""

import json
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from tokenizers import Tokenizer

from shardwise.llm.batches import (
    WorkerSingleton,
    as_arrow_schema,
    to_byte_buffer,
    from_byte_buffer,
    lists,
    map_batches,
    map_column,
    to_object_array,
    lengths_to_offsets,
)

CHUNK_CHARS = 1 << 15

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The regex looks ahead at most four characters (up to four bytes each) from the start of a word.
_PATTERN_CONTEXT_CHARS = 16


class BpeTokenizer:
    """A byte-level BPE tokenizer, loaded from a ``tokenizer.json`` file readable by the driver.

    Token ids match the ``tokenizers`` library with no added special tokens, truncation or
    padding. Special token strings in the input are encoded as special tokens.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text("utf-8")
        _validate_byte_level_tokenizer(json.loads(tokenizer_json))
        self._vocabulary = WorkerSingleton(spark, _WorkerTokenizer, tokenizer_json)

    def encode(self, docs: DataFrame, leaf_chars: int = CHUNK_CHARS) -> DataFrame:
        """Tokenize ``text``, returning ``doc_id`` and the token ``ids`` for each row of ``docs``.

        Null and empty texts produce no tokens. ``doc_id`` may be null or duplicated, and other
        columns are ignored. Texts of up to ``leaf_chars`` characters are encoded without a shuffle.
        """
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
        encoded_short = texts.filter(~is_long).select(
            "doc_id", self._encode_leaf(texts.text).alias("ids")
        )
        return encoded_short.unionByName(
            self._encode_by_tree(texts.filter(is_long), leaf_chars)
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        tokenizer = self._vocabulary
        return map_column(lambda batch: tokenizer.get().decode(batch), ids, "string")

    def _encode_leaf(self, text: Column) -> Column:
        tokenizer = self._vocabulary
        return map_column(
            lambda batch: tokenizer.get().encode(batch), text, "array<int>"
        )

    def _encode_by_tree(self, texts: DataFrame, leaf_chars: int) -> DataFrame:
        tokenizer = self._vocabulary
        schema = "doc_id bigint, copies bigint, ids array<int>"
        arrow_schema = as_arrow_schema(schema)

        def split_texts(batch: pa.RecordBatch) -> Iterator[Sequence]:
            doc_chunks = [
                _split_into_chunks(text, leaf_chars)
                for text in to_object_array(batch["text"])
            ]
            positions = [
                (row, idx)
                for row, chunks in enumerate(doc_chunks)
                for idx in range(len(chunks))
            ]
            doc_keys = batch.drop_columns("text").take([row for row, _ in positions])
            all_chunks = [chunk for chunks in doc_chunks for chunk in chunks]
            yield *doc_keys.columns, [idx for _, idx in positions], all_chunks

        def merge_chunks(group: pa.Table) -> pa.Table:
            encoded_chunks = [
                chunk.values.to_numpy() for chunk in group.sort_by("leaf")["ids"]
            ]
            ids = tokenizer.get().concatenate(encoded_chunks)
            ids_column = lists(lengths_to_offsets([len(ids)]), ids)
            return pa.table(
                [group["doc_id"][:1], group["copies"][:1], ids_column],
                schema=arrow_schema,
            )

        keyed = texts.select("doc_id", xxhash64("text").alias("digest"), "text")
        # The shuffle distributes chunks across tasks and lets duplicate rows be encoded only once.
        return (
            map_batches(
                keyed,
                split_texts,
                "doc_id bigint, digest bigint, leaf int, text string",
            )
            .groupBy("doc_id", "digest", "leaf", "text")
            .agg(count("*").alias("copies"))
            .withColumn("ids", self._encode_leaf(col("text")))
            .drop("text")
            .groupBy("doc_id", "digest")
            .applyInArrow(merge_chunks, schema)
            .select("doc_id", "ids", explode(sequence(lit(1), "copies")))
            .select("doc_id", "ids")
        )


class _WorkerTokenizer:
    """The tokenizer instance used by each Python worker.

    Chunks are encoded with ``tiktoken``, which is several times faster. Boundary windows are
    re-encoded with ``tokenizers``, which handles words of any length.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._for_windows: Tokenizer | None = None
        config = json.loads(tokenizer_json)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _build_byte_decoder()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._for_leaves = tiktoken.Encoding(
            "leaves",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        # Unknown ids map to an empty sentinel entry after the highest id.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._inside_character = [b"\x80" <= token < b"\xc0" for token in token_bytes]
        self._margin = _PATTERN_CONTEXT_CHARS + max(
            (len(token.encode()) for token in special_tokens), default=0
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._for_leaves.encode_to_numpy(text, allowed_special="all")
            for text in to_object_array(texts)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded]).view(np.int32)
        return lists(lengths_to_offsets([len(tokens) for tokens in encoded]), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        data, token_offsets = self._spell(id_lists.flatten().fill_null(-1).to_numpy())
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            text.decode(errors="replace")
            for text in to_object_array(from_byte_buffer(data, text_offsets))
        ]
        return pa.array(texts, pa.string())

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ids = np.concatenate([left, right])
        margin = self._margin
        radius = 2 * margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(len(left) + radius, len(ids))
            while self._inside_character[ids[start]]:
                start -= 1
            while end < len(ids) and self._inside_character[ids[end]]:
                end += 1
            old_ids = ids[start:end]
            new_ids = self._encode_again(old_ids)
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2

    def _encode_again(self, ids: np.ndarray) -> np.ndarray:
        if self._for_windows is None:
            self._for_windows = Tokenizer.from_str(self._definition)
            self._for_windows.no_truncation()
            self._for_windows.no_padding()
        text = self._spell(ids)[0].tobytes().decode()
        return np.array(
            self._for_windows.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unk_id = len(self._spellings) - 1
        return to_byte_buffer(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )


def _split_into_chunks(text: str, max_chars: int) -> list[str]:
    if len(text) <= max_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_chunks(text[:middle], max_chars) + _split_into_chunks(
        text[middle:], max_chars
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 onward) back to unprintable bytes."""
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 0x100))


def _validate_byte_level_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` if this implementation cannot reproduce the tokenizer's ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", ())
    ]
    unsupported = (
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        merge_ids != sorted(set(merge_ids)),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    )
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE, with ids in the order of merges, is supported"
        )
