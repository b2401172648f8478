"""Link 64-bit codes within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two codes within the distance are within the threshold in some partition (Qin
et al., 2018). Thresholds are chosen per code, so it can use a large search radius in sparse
partitions and skip dense ones with a threshold of -1.

Every code is indexed in one bucket per partition and probes the buckets within its thresholds.
Large buckets are split into tiles. Each task verifies the candidate pairs in its tiles and returns
only a spanning forest of the matches, so a dense cluster produces about one edge per code.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shardwise.jobs.learning.passes import sum_over_batches
from shardwise.llm.batches import (
    WorkerSingleton,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from shardwise.llm.packing import choose_bucket_count
from shardwise.operators.joins import HotKeys, lookup_join
from shardwise.operators.sizing import coalesce_like
from shardwise.session import shuffle_partitions
from shardwise.workspace import materialize

BITS = 64
TILE_SIDE = 2048

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 60
_HISTOGRAM_BITS = 16
_SAMPLES_PER_TILE_SIDE = 32
_CANDIDATE_BATCH_SIZE = 1 << 19


def link_codes(
    codes_df: DataFrame, distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect codes differing in at most ``distance`` bits.

    The edges give the same connected components as the full set of matching pairs.
    ``codes_df`` must be materialized and contain distinct, non-null ``code`` values.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    spark = codes_df.sparkSession
    num_codes = codes_df.count()
    partitions = group_bits(
        _compute_bit_correlations(codes_df, num_codes),
        choose_partition_count(num_codes, distance),
    )
    probe_generator = WorkerSingleton(
        spark,
        ProbeGenerator,
        partitions,
        _compute_histograms(codes_df, partitions),
        distance,
    )

    def generate_entries(df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("code"),
            lambda batch: probe_generator.get().entries(batch["code"].to_numpy()),
            "bucket bigint, code bigint, probes boolean",
        )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        columns = (cell[name].to_numpy() for name in ("tile", "code", "probes"))
        return pa.table(_spanning_forest(*columns, distance), ["src", "dst"])

    downsample_factor = max(1, tile_side // _SAMPLES_PER_TILE_SIDE)
    sample_df = generate_entries(
        codes_df.filter(pmod(xxhash64("code"), lit(downsample_factor)) == 0)
    )
    num_cells = choose_bucket_count(spark, sample_df.count() * downsample_factor)
    grids_df = materialize(
        coalesce_like(_plan_grids(sample_df, tile_side // downsample_factor), codes_df)
    )
    entries_df = lookup_join(
        generate_entries(codes_df),
        grids_df,
        "bucket",
        "left",
        HotKeys(sample_df, "bucket"),
    )
    return (
        _assign_tiles(entries_df)
        .withColumn("cell", pmod("tile", lit(num_cells)).cast("int"))
        .repartitionById(shuffle_partitions(spark), "cell")
        .groupBy("cell")
        .applyInArrow(verify_candidates, "src bigint, dst bigint")
    )


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed codes."""

    def estimate_cost(num_partitions: int) -> float:
        probe_counts = _probe_counts(BITS // num_partitions, distance)
        costs = probe_counts * (_PROBE_COST + num_codes / 2 ** (BITS / num_partitions))
        return costs[
            allocate_thresholds([costs[None, :]] * num_partitions)[0] + 1
        ].sum()

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    Correlated bits have poor selectivity. Grouping them keeps the other partitions selective and
    lets a code skip the partition in which its value is common.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(abs_correlations)))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            affinity = abs_correlations[np.ix_(unassigned, group or unassigned)]
            group.append(
                unassigned.pop(
                    int(
                        (
                            affinity.sum(axis=1) if group else affinity.max(axis=1)
                        ).argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the lowest-cost valid thresholds, one row per code, using dynamic programming.

    ``costs[p][code, t + 1]`` is the cost of threshold t in partition p, for t from -1 to the
    distance.
    """
    num_codes, num_levels = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(num_levels)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_codes, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_codes), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


class ProbeGenerator:
    """Chooses each code's thresholds and generates its index and probe entries."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, distance: int
    ):
        self._partitions = partitions
        self._distance = distance
        self._count = histograms[0].sum()
        frequencies = iter(histograms / max(self._count, 1))
        self._shells = [
            [_shells(next(frequencies), len(part), distance) for part in _parts(bits)]
            for bits in partitions
        ]

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of thresholds per code, minimising estimated probe and candidate cost."""
        return allocate_thresholds(
            [
                self._candidates(codes, bits, shells)
                + _PROBE_COST * _probe_counts(len(bits), self._distance)
                for bits, shells in zip(self._partitions, self._shells)
            ]
        )

    def entries(self, codes: np.ndarray) -> Iterator[Sequence]:
        """Yield ``(bucket, code, probes)`` column batches; ``probes`` is false for index entries."""
        for bits, thresholds in zip(self._partitions, self.thresholds(codes).T):
            buckets = codes | ~_bit_mask(bits)
            yield buckets, codes, np.zeros(len(codes), bool)
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [_bit_mask(flipped) for flipped in combinations(bits, radius)]
                )
                probe_indices = np.flatnonzero(thresholds >= radius)
                num_batches = math.ceil(
                    len(probe_indices) * len(flip_masks) / _CANDIDATE_BATCH_SIZE
                )
                for batch_indices in np.array_split(probe_indices, num_batches):
                    probe_buckets = (buckets[batch_indices, None] ^ flip_masks).ravel()
                    yield probe_buckets, codes[batch_indices].repeat(
                        len(flip_masks)
                    ), np.ones(len(probe_buckets), bool)

    def _candidates(
        self, codes: np.ndarray, bits: list[int], shells: list
    ) -> np.ndarray:
        """Estimate the candidate count at each threshold, assuming independent sub-partitions."""
        counts = np.zeros((len(codes), self._distance + 2))
        counts[:, 1] = self._count
        for part, shell in zip(_parts(bits), shells):
            prev_counts = counts
            counts = np.zeros_like(counts)
            for radius, fraction in enumerate(shell[_extract_bits(codes, part)].T):
                counts[:, radius:] += (
                    prev_counts[:, : prev_counts.shape[1] - radius] * fraction[:, None]
                )
        return counts.cumsum(axis=1)


def _compute_bit_correlations(codes_df: DataFrame, num_codes: int) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(float)
        return bits.T @ bits

    joint_probs = sum_over_batches(
        codes_df.select("code"), count_cooccurrences, (BITS, BITS)
    ) / max(num_codes, 1)
    mean = joint_probs.diagonal()
    stddev = np.sqrt(mean * (1 - mean)) + 1e-9
    return (joint_probs - np.outer(mean, mean)) / np.outer(stddev, stddev)


def _compute_histograms(codes_df: DataFrame, partitions: list[list[int]]) -> np.ndarray:
    """Compute a histogram of values over all codes for each sub-partition."""
    parts = [part for bits in partitions for part in _parts(bits)]
    num_bins = 1 << max(map(len, parts))

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        codes = batch["code"].to_numpy()
        return np.array(
            [
                np.bincount(_extract_bits(codes, part), minlength=num_bins)
                for part in parts
            ]
        )

    return sum_over_batches(
        codes_df.select("code"), count_values, (len(parts), num_bins)
    )


def _parts(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _shells(frequencies: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Return the fraction of codes at each Hamming distance from every ``width``-bit value."""
    values = np.arange(1 << width)
    shells = np.zeros((len(values), distance + 1))
    shells[:, 0] = frequencies[values]
    for bit in range(width):
        shells[:, 1:] += shells[values ^ 1 << bit, :-1]
    return shells


def _probe_counts(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [0.0, *(math.comb(width, radius) for radius in range(distance + 1))]
    )


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.bitwise_or.reduce(1 << np.array(bits, np.int64))


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _plan_grids(sample_df: DataFrame, samples_per_side: int) -> DataFrame:
    """Return the tile grid size (``rows``, ``columns``) of each bucket that needs multiple tiles."""
    return (
        sample_df.groupBy("bucket")
        .agg(
            ceil((count_if(sample_df.probes) + 1) / samples_per_side).alias("rows"),
            ceil((count_if(~sample_df.probes) + 1) / samples_per_side).alias("columns"),
        )
        .filter("rows > 1 OR columns > 1")
    )


def _assign_tiles(entries_df: DataFrame) -> DataFrame:
    """Replicate probes across one row of their bucket's grid, and index entries down one column."""

    def explode_axis(size_col: str, is_partitioned: Column) -> Column:
        size = coalesce(size_col, lit(1))
        hashed_index = array(pmod(F.hash("code"), size))
        return explode(
            when(is_partitioned, hashed_index).otherwise(sequence(lit(0), size - 1))
        )

    return (
        entries_df.withColumn("row", explode_axis("rows", col("probes")))
        .withColumn("column", explode_axis("columns", ~col("probes")))
        .select(xxhash64("bucket", "row", "column").alias("tile"), "code", "probes")
    )


def _spanning_forest(
    tiles: np.ndarray, codes: np.ndarray, is_probe: np.ndarray, distance: int
) -> list[np.ndarray]:
    nodes, node_ids = np.unique(codes, return_inverse=True)
    tile_order = np.argsort(tiles[~is_probe])
    member_tiles = tiles[~is_probe][tile_order]
    member_ids = node_ids[~is_probe][tile_order]
    probe_ids = node_ids[is_probe]
    starts = np.searchsorted(member_tiles, tiles[is_probe])
    counts = np.searchsorted(member_tiles, tiles[is_probe], "right") - starts

    roots = np.arange(len(nodes))
    batch_offsets = find_run_offsets(
        lengths_to_offsets(counts)[:-1] // _CANDIDATE_BATCH_SIZE
    )
    for batch in map(slice, batch_offsets, batch_offsets[1:]):
        src = probe_ids[batch].repeat(counts[batch])
        dst = member_ids[concat_ranges(starts[batch], counts[batch])]
        is_match = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and map each node to its component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
