"""Deduplicate exact substrings across a corpus using suffix sorting.

A *window* is the ``length`` bytes at some position. A byte is removed if any window covering it
equals an earlier one. Equal windows are found by prefix doubling. With one record per byte, each
sort would be about thirty times the size of the corpus, so the input is losslessly prefiltered:

- A window's *anchor* is its minimizer: the smallest hash among its substrings of some shorter
  length. Equal windows have equal anchors, so windows whose anchor occurs once need no sorting.
- A *span* (or *stretch*) is a run of windows with the same anchor. Identical spans are sorted once,
  or not at all if their anchor has no other distinct span. A span is identified by its anchor and
  a 64-bit content hash.

Short anchors filter the whole corpus cheaply, then longer anchors filter the remaining candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, shiftleft, xxhash64
from xxhash import xxh3_64_intdigest

from shardwise.llm.batches import (
    iter_text_blocks,
    map_batches,
    map_rows,
    to_object_array,
    lengths_to_offsets,
)
from shardwise.llm.expressions import draw
from shardwise.llm.packing import (
    PACKED_SCHEMA,
    choose_bucket_count,
    map_buckets,
    pack,
    make_records,
)
from shardwise.llm.suffix_ranks import SEED_BYTES, find_repeated_windows, rank_windows
from shardwise.operators.layout import with_position
from shardwise.sources.shards import number_across_shards
from shardwise.workspace import materialize

MIN_REPEAT_BYTES = 100

_DOCUMENT_KEYS = ["doc", "digest"]
_MAX_ID = (1 << 63) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Spans and pieces are split at multiples of this, bounding the size of all but full-document rows.
_BLOCK_BYTES = 1 << 16
_SAMPLES_PER_BUCKET = 256
_SPAN_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "content", *_DOCUMENT_KEYS)]
    + [(name, np.int32) for name in ("origin", "first", "last")]
    + [("must_sort", bool)]
)


def remove_repeats(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    anchor_lengths: Sequence[int] | None = None,
    seed_bytes: int = SEED_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte window that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Matches may overlap but never cross documents, and all are evaluated against the original input.
    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and each gets the same result. Other
    columns are ignored.

    Args:
        docs_df: Rows with ``doc_id`` and a ``text`` of any length.
        length: Minimum length of a duplicate substring, in bytes.
        anchor_lengths: Anchor length for each prefilter pass; defaults to a third and seven eighths
            of ``length``. Affects performance only. If empty, every suffix is sorted.
        seed_bytes: Maximum number of bytes compared in the first sort.

    Returns:
        For each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as ``(start, end)``,
        and the ``kept`` bytes. Range boundaries may split a multi-byte character.
    """
    if anchor_lengths is None:
        anchor_lengths = (length + 2) // 3, length - length // 8
    if not all(
        1 <= size <= length <= _BLOCK_BYTES for size in (length, *anchor_lengths)
    ):
        raise ValueError(
            f"length must be from 1 to {_BLOCK_BYTES}, and anchors from 1 to length"
        )
    text = coalesce("text", lit(""))
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"),
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("doc"),
        xxhash64(text).alias("digest"),
        text.cast("binary").alias("bytes"),
    )

    pieces = texts_df.select(*_DOCUMENT_KEYS, lit(0).alias("origin"), "bytes")
    pieces = pieces.filter(F.length("bytes") >= length)
    duplicate_dfs = []
    for anchor_length in anchor_lengths:
        shared_df = materialize(_find_shared_spans(pieces, length, anchor_length))
        duplicate_dfs.append(
            shared_df.filter("is_copy").select(*_DOCUMENT_KEYS, "first", "last")
        )
        pieces = materialize(
            _extract_spans(pieces, shared_df.filter("NOT is_copy"), length)
        )
    if not anchor_lengths:
        all_windows_df = pieces.withColumns(
            {"first": lit(0), "last": F.length("bytes") - length}
        )
        pieces = materialize(_extract_spans(pieces, all_windows_df, length))
    duplicate_dfs.append(_find_duplicate_windows(pieces, length, seed_bytes))
    return _remove_windows(
        texts_df, reduce(DataFrame.unionByName, duplicate_dfs), length
    )


def _find_shared_spans(pieces: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the spans that duplicate earlier ones, plus those that still need suffix sorting.

    To limit skew, hot anchors are detected by sampling and salted across all buckets. Each bucket
    then forwards its own first occurrences. There are at most about four hot anchors per bucket.
    """
    spark = pieces.sparkSession
    pieces = pieces.select(*_DOCUMENT_KEYS, "origin", "bytes")
    find_spans = partial(_find_anchor_spans, length=length, anchor_length=anchor_length)
    spans_per_piece = 1 + 2 / (length - anchor_length + 2) * (
        F.length("bytes") - length
    )
    expected_spans = pieces.agg(F.sum(spans_per_piece)).first()[0] or 1
    num_buckets = choose_bucket_count(spark, expected_spans)
    sample_fraction = _SAMPLES_PER_BUCKET * num_buckets / expected_spans
    sample_df = map_batches(
        pieces.filter(draw(*_DOCUMENT_KEYS, "origin") < sample_fraction),
        lambda batch: [[find_spans(batch)["anchor"]]],
        "anchor bigint",
    )
    hot_anchors_df = (
        sample_df.groupBy("anchor")
        .count()
        .filter(col("count") > _SAMPLES_PER_BUCKET // 4)
    )
    hot_anchors = hot_anchors_df.toArrow()["anchor"].to_numpy()

    def pack_spans(batch: pa.RecordBatch) -> Iterator[Sequence]:
        spans = find_spans(batch)
        is_hot = np.isin(spans["anchor"], hot_anchors)
        spans["must_sort"] |= is_hot
        salt = (spans["doc"] + spans["digest"] + spans["first"]) * is_hot
        yield pack(spans, (spans["anchor"] + salt) % num_buckets)

    schema = (
        "doc bigint, digest bigint, origin int, first int, last int, is_copy boolean"
    )
    return map_buckets(
        map_batches(pieces, pack_spans, PACKED_SCHEMA),
        _SPAN_DTYPE,
        _compare_spans,
        schema,
    )


def _find_anchor_spans(
    pieces: pa.RecordBatch, length: int, anchor_length: int
) -> np.ndarray:
    keys = [pieces[name].to_numpy() for name in (*_DOCUMENT_KEYS, "origin")]
    buffers = []
    for block in iter_text_blocks(
        to_object_array(pieces["bytes"]), _BLOCK_BYTES, length - 1
    ):
        data = b"".join(block.parts)
        offsets = lengths_to_offsets([len(part) for part in block.parts])
        hashes = _sliding_reduce(
            np.frombuffer(data, np.uint8).astype(np.uint64),
            anchor_length,
            _combine_hashes,
        )
        hashes *= _HASH_MULTIPLIER
        anchors = _sliding_reduce(hashes, length - anchor_length + 1, np.minimum)

        # Split windows that cross into the next part into separate spans so they can be dropped.
        ends = offsets[1:] - length + 1
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        part_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[part_ids]
        firsts, lasts, part_ids = (
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] - 1,
            part_ids[in_bounds],
        )
        # If a span continues after its anchor leaves the window, the anchor occurs in it again.
        continues_past_anchor = (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        has_repeated_anchor = np.logical_or.reduceat(
            continues_past_anchor, boundaries[:-1]
        )[in_bounds]

        span_slices = map(slice, firsts.tolist(), (lasts + length).tolist())
        content_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(data.__getitem__, span_slices)), np.uint64
        )
        *doc_keys, origin = (key[block.owners[part_ids]] for key in keys)
        shift = origin + block.starts[part_ids] - offsets[part_ids]
        fields = (
            anchors[firsts],
            content_hashes,
            *doc_keys,
            origin,
            firsts + shift,
            lasts + shift,
            has_repeated_anchor,
        )
        buffers.append(make_records(_SPAN_DTYPE, *fields).view(np.uint8))
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(_SPAN_DTYPE)


def _compare_spans(stretches: np.ndarray) -> Sequence:
    _, anchor_ids, anchor_counts = np.unique(
        stretches["anchor"], return_inverse=True, return_counts=True
    )
    candidates = stretches.compress(
        (anchor_counts[anchor_ids] > 1) | stretches["must_sort"]
    )
    sort_keys = "anchor", "content", *_DOCUMENT_KEYS, "first"
    candidates = candidates.take(
        np.lexsort([candidates[name] for name in reversed(sort_keys)])
    )
    equals_previous = np.zeros((len(sort_keys), len(candidates)), bool)
    equals_previous[:, 1:] = [
        candidates[name][1:] == candidates[name][:-1] for name in sort_keys
    ]
    same_anchor, is_copy, *_, is_duplicate_row = np.logical_and.accumulate(
        equals_previous
    )

    has_distinct_spans = np.isin(
        candidates["anchor"], candidates["anchor"][same_anchor & ~is_copy]
    )
    output_mask = ~is_duplicate_row & (
        is_copy | has_distinct_spans | candidates["must_sort"]
    )
    return (
        *(candidates[name][output_mask] for name in _SPAN_DTYPE.names[2:-1]),
        is_copy[output_mask],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _extract_spans(pieces: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """Slice ``pieces`` down to the windows in ``stretches``, merging adjacent spans."""

    def slice_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, digest, origin, data, windows in rows:
            for first, end in _merge(windows, 1):
                for start in range(first - origin, end - origin, _BLOCK_BYTES):
                    stop = min(start + _BLOCK_BYTES, end - origin) + length - 1
                    yield doc, digest, origin + start, data[start:stop]

    join_keys = [*_DOCUMENT_KEYS, "origin"]
    joined_df = pieces.select(*join_keys, "bytes").join(
        _collect_windows(stretches, join_keys), join_keys
    )
    return map_rows(
        joined_df, slice_pieces, "doc bigint, digest bigint, origin int, bytes binary"
    )


def _find_duplicate_windows(
    pieces: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Find runs of windows in ``pieces`` that duplicate earlier windows, using prefix doubling."""
    sorted_df = materialize(
        with_position(pieces.distinct().orderBy(*_DOCUMENT_KEYS, "origin"))
    )
    numbered_df = number_across_shards(sorted_df).withColumnRenamed("row_no", "piece")
    duplicates_df = find_repeated_windows(
        rank_windows(numbered_df, length, seed_bytes)
    ).join(numbered_df, "piece")
    return duplicates_df.selectExpr(
        *_DOCUMENT_KEYS, "origin + first AS first", "origin + last AS last"
    )


def _remove_windows(
    texts_df: DataFrame, duplicates_df: DataFrame, length: int
) -> DataFrame:
    def remove_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, windows in rows:
            removed_ranges = _merge(windows, length) if windows else []
            bounds = [
                0,
                *(bound for byte_range in removed_ranges for bound in byte_range),
                len(data),
            ]
            kept_bytes = b"".join(
                data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            yield doc_id, len(data), removed_ranges, kept_bytes

    joined_df = texts_df.join(
        materialize(_collect_windows(duplicates_df, _DOCUMENT_KEYS)),
        _DOCUMENT_KEYS,
        "left",
    )
    return map_rows(
        joined_df.select("doc_id", "bytes", "windows"),
        remove_ranges,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )


def _collect_windows(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Collect ``windows`` per key, packing each span's first and last offsets into one long."""
    packed = shiftleft(col("first").cast("bigint"), 32) + col("last")
    return stretches.groupBy(*keys).agg(collect_list(packed).alias("windows"))


def _merge(packed_spans: Sequence[int], window_length: int) -> list[tuple[int, int]]:
    """Merge packed spans into maximal ranges, with each window covering ``window_length`` bytes."""
    firsts, lasts = np.divmod(np.sort(packed_spans), 1 << 32)
    ends = np.maximum.accumulate(lasts + window_length)
    is_range_start = np.concatenate([[True], firsts[1:] > ends[:-1]])
    return list(
        zip(firsts[is_range_start].tolist(), ends[np.roll(is_range_start, -1)].tolist())
    )
