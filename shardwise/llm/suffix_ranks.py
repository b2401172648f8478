"""Rank suffixes by prefix, using prefix doubling with discarding (Dementiev et al., 2008).

Suffixes are first sorted and ranked by a short prefix. Each rank is then paired with the rank of
the suffix one prefix length later, and sorting the pairs ranks a prefix twice as long. A suffix
is discarded once its rank or its partner's rank is unique, since it cannot have a duplicate.

Each round is a sample sort: Spark range-partitions the keys and each task sorts a range. To handle
skew, a hot key becomes a range boundary and derives its rank from that boundary. Its suffixes then
do not need to be co-located, so they are distributed across all tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from shardwise.llm.batches import (
    WorkerSingleton,
    to_byte_buffer,
    map_batches,
    concat_ranges,
    find_run_offsets,
)
from shardwise.llm.packing import (
    PACKED_SCHEMA,
    choose_bucket_count,
    map_buckets,
    pack,
    make_records,
)
from shardwise.operators.sizing import ensure_parallelism
from shardwise.workspace import IterationStateTable, materialize

SEED_BYTES = 32
# A position packs the piece ID into the high bits and the byte offset into this many low bits.
OFFSET_BITS = 20
# ``uses`` is the number of remaining sort rounds that need the position. ``later`` is set if the
# same task also assigned this rank to a smaller position.
RANK_DTYPE = np.dtype(
    [("position", np.int64), ("rank", np.int64), ("uses", np.int8), ("later", bool)]
)

_OFFSET_MASK = (1 << OFFSET_BITS) - 1
_LOCAL_RANK_BITS = 32
_BATCH_BYTES = 1 << 18
_SAMPLES_PER_RANGE = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KeyBuilder = Callable[[DataFrame, Callable[[np.ndarray], Sequence]], DataFrame]


def rank_windows(
    pieces: DataFrame, length: int, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return packed ``RANK_DTYPE`` records for all ``length``-byte windows that have a duplicate.

    Equal windows share a rank, and ranks follow byte order. A piece's records share one bucket.

    Args:
        pieces: A materialized table with consecutive ``piece`` IDs and a ``bytes`` column whose
            values are at least ``length`` and fewer than ``2 ** OFFSET_BITS`` bytes long.
        length: The prefix length to rank by.
        seed_bytes: The maximum prefix length compared in the first sort.
    """
    prefix_lengths = [length]
    while prefix_lengths[0] > max(seed_bytes, 1):
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)
    offsets = [longer - shorter for shorter, longer in pairwise(prefix_lengths)]

    num_windows = F.length("bytes") - length + 1
    count = pieces.agg(
        F.sum(least(num_windows * 2 ** len(offsets), F.length("bytes")))
    ).first()[0]
    count, state_table = count or 0, IterationStateTable()

    def rerank(
        df: DataFrame, sample_col: str, build_keys: KeyBuilder, key_width: int
    ) -> tuple[DataFrame, int]:
        ranked_df = _sample_sort(df, sample_col, build_keys, _keyed(key_width), count)
        materialized_df, total_bytes = state_table.advance(
            ranked_df, F.sum(F.length("records"))
        )
        return materialized_df, (total_bytes or 0) // RANK_DTYPE.itemsize

    ranks, count = rerank(
        pieces,
        "piece",
        partial(_key_by_prefix, prefix_lengths[0], offsets),
        prefix_lengths[0],
    )
    for offset in offsets:
        if count:
            ranks, count = rerank(
                ranks, "bucket", partial(_key_by_rank_pair, offset), 16
            )
    return ranks


def find_repeated_windows(ranks: DataFrame) -> DataFrame:
    """Return offset ranges ``(piece, first, last)`` of windows that duplicate an earlier one."""

    def unpack(records: np.ndarray) -> Sequence:
        duplicates = np.sort(records["position"][records["later"]])
        run_offsets = find_run_offsets(duplicates - np.arange(len(duplicates)))
        candidates = records[
            ~records["later"] & (records["rank"] % (1 << _LOCAL_RANK_BITS) == 0)
        ]
        first = np.concatenate([duplicates[run_offsets[:-1]], candidates["position"]])
        last = np.concatenate([duplicates[run_offsets[1:] - 1], candidates["position"]])
        rank = np.concatenate([np.full(len(run_offsets) - 1, -1), candidates["rank"]])
        return first >> OFFSET_BITS, first & _OFFSET_MASK, last & _OFFSET_MASK, rank

    # For a hot key split across tasks, only each task's first position still needs a global check.
    schema = "piece bigint, first int, last int, rank bigint"
    runs_df = materialize(map_buckets(ranks, RANK_DTYPE, unpack, schema))
    row_number = F.row_number().over(
        Window.partitionBy("rank").orderBy("piece", "first")
    )
    confirmed_df = (
        runs_df.filter("rank >= 0")
        .withColumn("place", row_number)
        .filter("place > 1")
        .drop("place")
    )
    return runs_df.filter("rank < 0").unionByName(confirmed_df).drop("rank")


def _keyed(key_width: int) -> np.dtype:
    """Return a record dtype whose raw bytes sort by key, then by position."""
    return np.dtype([("key", f"S{key_width}"), ("position", ">i8"), ("uses", np.int8)])


def _key_by_prefix(
    seed: int, offsets: list[int], pieces: DataFrame, send: Callable
) -> DataFrame:
    """Key each suffix needed to rank a full window by its first ``seed`` bytes."""

    def build_keys(batch: pa.RecordBatch) -> Iterator[Sequence]:
        data, bounds = to_byte_buffer(batch["bytes"])
        prefixes = sliding_window_view(data, seed)
        piece_ids = batch["piece"].to_numpy()
        for start, end in pairwise(find_run_offsets(bounds[:-1] // _BATCH_BYTES)):
            sizes = np.diff(bounds[start : end + 1])
            positions = concat_ranges(piece_ids[start:end] << OFFSET_BITS, sizes)
            window_counts = (
                (sizes - seed - sum(offsets) + 1).astype(np.uint32).repeat(sizes)
            )
            sort_counts = _count_required_sorts(
                (positions & _OFFSET_MASK).astype(np.uint32), window_counts, offsets
            )
            indices = np.flatnonzero(sort_counts)
            keys = prefixes[bounds[start] + indices].view(f"S{seed}").ravel()
            yield send(
                make_records(
                    _keyed(seed), keys, positions[indices], sort_counts[indices] - 1
                )
            )

    return map_batches(
        ensure_parallelism(pieces.select("piece", "bytes")), build_keys, PACKED_SCHEMA
    )


def _count_required_sorts(
    local_positions: np.ndarray, window_counts: np.ndarray, offsets: list[int]
) -> np.ndarray:
    """Count the sort rounds that need each position within a piece. Positions must be unsigned."""
    is_required = local_positions < window_counts
    shifts = [0]
    sort_counts = is_required.astype(np.int8)
    for offset in reversed(offsets):
        for shift in list(shifts):
            shifts.append(shift + offset)
            is_required |= local_positions - shifts[-1] < window_counts
        sort_counts += is_required
    return sort_counts


def _key_by_rank_pair(offset: int, ranks: DataFrame, send: Callable) -> DataFrame:
    """Key each suffix by its own rank and the rank of the suffix ``offset`` bytes later."""

    def build_keys(records: np.ndarray) -> Sequence:
        order = np.argsort(records["position"])
        positions, rank, uses = (
            records[name][order] for name in ("position", "rank", "uses")
        )
        left_idx = np.flatnonzero(uses)
        right_idx = np.searchsorted(positions, positions[left_idx] + offset) % len(
            positions
        )
        has_match = positions[right_idx] == positions[left_idx] + offset
        left_idx = left_idx[has_match]
        right_idx = right_idx[has_match]
        keys = (
            np.column_stack([rank[left_idx], rank[right_idx]])
            .astype(">i8")
            .view("S16")
            .ravel()
        )
        return send(
            make_records(_keyed(16), keys, positions[left_idx], uses[left_idx] - 1)
        )

    return map_buckets(ranks, RANK_DTYPE, build_keys, PACKED_SCHEMA)


def _sample_sort(
    df: DataFrame,
    sample_col: str,
    build_keys: KeyBuilder,
    dtype: np.dtype,
    estimated_count: int,
) -> DataFrame:
    """Rank the suffixes that ``build_keys`` generates from ``df``, discarding unique ones."""
    spark = df.sparkSession
    num_buckets = choose_bucket_count(spark, estimated_count)
    input_stride = min(num_buckets // spark.sparkContext.defaultParallelism, 100)
    downsample_factor = (
        estimated_count // (input_stride * num_buckets * _SAMPLES_PER_RANGE) + 1
    )

    def sample_records(records: np.ndarray) -> Sequence:
        sample = records[_hash_to_buckets(records["position"], downsample_factor) == 0]
        return pack(sample, np.zeros(len(sample), int))

    sample = build_keys(
        df.filter(col(sample_col) % input_stride == 0), sample_records
    ).toArrow()["records"]
    sample = np.sort(np.frombuffer(b"".join(sample.to_pylist()), dtype)["key"])
    distinct_keys, key_counts = np.unique(sample, return_counts=True)
    hot_keys = distinct_keys[key_counts > 1 + len(sample) // (2 * num_buckets)]
    boundaries = np.union1d(sample[:: len(sample) // num_buckets + 1][1:], hot_keys)
    sorter = WorkerSingleton(spark, _RangeSorter, boundaries, hot_keys, num_buckets)
    bucketed_df = build_keys(df, lambda records: sorter.get().send(records))
    return map_buckets(
        bucketed_df, dtype, lambda records: sorter.get().rank(records), PACKED_SCHEMA
    )


class _RangeSorter:
    """Map and reduce sides of a sample sort. A rank is a range ID (high bits) plus a local rank."""

    def __init__(self, boundaries: np.ndarray, hot_keys: np.ndarray, num_buckets: int):
        self._cuts = boundaries
        self._buckets = num_buckets
        self._opens_with_frequent = np.concatenate(
            [[False], np.isin(boundaries, hot_keys)]
        )

    def send(self, records: np.ndarray) -> Sequence:
        range_ids, is_hot_key = self._locate(records["key"])
        range_ids[is_hot_key] = _hash_to_buckets(
            records["position"][is_hot_key], self._buckets
        )
        return pack(records, range_ids % self._buckets)

    def rank(self, records: np.ndarray) -> Sequence:
        records.view(f"S{records.itemsize}").sort()
        run_offsets = find_run_offsets(records["key"])
        range_ids, is_hot_key = self._locate(records["key"][run_offsets[:-1]])
        ranks = range_ids << _LOCAL_RANK_BITS | np.where(is_hot_key, 0, run_offsets[1:])
        is_duplicate = np.ones(len(records), bool)
        run_lengths = np.diff(run_offsets)
        is_duplicate[run_offsets[:-1]] = False
        ranked = make_records(
            RANK_DTYPE,
            records["position"],
            ranks.repeat(run_lengths),
            records["uses"],
            is_duplicate,
        )
        ranked = ranked.compress((is_hot_key | (run_lengths > 1)).repeat(run_lengths))
        return pack(
            ranked, _hash_to_buckets(ranked["position"] >> OFFSET_BITS, self._buckets)
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_ids = np.searchsorted(self._cuts, keys, "right")
        is_hot_key = self._opens_with_frequent[range_ids]
        candidates = np.flatnonzero(is_hot_key)
        is_hot_key[candidates] = (
            keys[candidates] == self._cuts[range_ids[candidates] - 1]
        )
        return range_ids, is_hot_key


def _hash_to_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return (values.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
        np.int64
    ) % num_buckets
