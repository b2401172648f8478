"""Approximate nearest neighbours, using greedy beam search over a graph built with NN-descent.

NN-descent (Dong et al., 2011) starts from random neighbours and assumes that a neighbour's neighbour
is likely to be close. Each iteration joins vectors to their forward and reverse neighbours, compares
those that share a node, and keeps each vector's nearest candidates. Search maintains a beam of the
nearest nodes found and expands newly added nodes until the beam stops changing.

A single graph over all vectors is stored as a table. Nodes are hash-partitioned into blocks of
bounded size, and a vector is sent to a block once, however many of its nodes it targets. Identical
vectors share a node and in-degree is capped, so neither duplicates nor hubs cause task skew.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    reverse,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shardwise.jobs.learning.passes import cached
from shardwise.llm.batches import lists, map_batches, concat_ranges, find_run_offsets
from shardwise.llm.expressions import let
from shardwise.llm.packing import PACKED_SCHEMA, map_buckets, pack, make_records
from shardwise.operators.joins import lookup_join
from shardwise.session import shuffle_partitions
from shardwise.workspace import IterationStateTable, materialize

DEFAULT_DEGREE = 32
DEFAULT_BEAM_WIDTH = 256
CONVERGENCE_THRESHOLD = 0.15

_NEIGHBOUR_LIST_TYPE = "array<struct<distance: double, node: bigint>>"
_CANDIDATE_DTYPE = np.dtype(
    [("taker", np.int64), ("distance", np.float64), ("node", np.int64)]
)
_ELEMENTS_PER_BLOCK = 1 << 18
_PROBES_PER_BATCH = 1 << 12
_RANDOM_GROUPS = 3
_CANDIDATES_PER_LOCAL_JOIN = 4
_SHORTCUT_EDGES = 6
_ENTRY_POINTS = 32
_NODES_PER_ENTRY_POINT = 128


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index for approximate nearest neighbour search.

    Attributes:
        nodes: Each distinct ``vector``, its 64-bit hash ``node``, and its adjacency list ``links``.
        members: Maps each ``vec_id`` to its ``node``.
        dimension: The length of the vectors.
        blocks: The number of blocks that the nodes are hash-partitioned into.
    """

    nodes: DataFrame
    members: DataFrame
    dimension: int
    blocks: int

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = DEFAULT_BEAM_WIDTH
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding its own row.

        Queries have the same columns and validity rules as the indexed rows, but need not be in
        the index. A wider ``beam`` improves recall.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id``, and ``score``, the Euclidean distance in
            double precision. Ties are broken by the smaller id.
        """
        valid_queries = materialize(
            _filter_valid_vectors(queries)
            .filter(size("vector") == self.dimension)
            .distinct()
        )
        beams = self._walk(
            valid_queries.select("node", "vector").distinct(), max(beam, k + 1)
        )
        # Keep k + 1 nodes, since one may be the query itself, plus any that tie with the last.
        cutoff = coalesce(get("nearest", k)["distance"] * (1 + 1e-9), lit(math.inf))
        nearest_nodes = F.filter(
            "nearest", lambda neighbour: neighbour["distance"] <= cutoff
        )["node"]
        candidates = beams.select(
            col("node").alias("asker"),
            col("vector").alias("wanted"),
            explode(nearest_nodes).alias("node"),
        )
        member_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        top_members = self.members.withColumn("place", member_rank).filter(
            col("place") <= k + 1
        )
        hit = struct(_distance("wanted", "vector").alias("score"), "vec_id", "node")
        hits = (
            candidates.join(self.nodes, "node")
            .join(top_members, "node")
            .groupBy(col("asker").alias("node"))
            .agg(F.slice(sort_array(collect_list(hit)), 1, k + 1).alias("hits"))
        )
        non_self_hits = expr(
            "filter(hits, hit -> hit.vec_id != vec_id OR hit.node != node)"
        )
        return (
            lookup_join(valid_queries.drop("vector"), hits, "node")
            .select("vec_id", posexplode(F.slice(non_self_hits, 1, k)))
            .selectExpr(
                "vec_id AS query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
            )
        )

    def with_entries(self, queries: DataFrame) -> DataFrame:
        """Add ``entries``, the search entry points for each query, chosen by its ``node`` hash.

        A single shared entry point would route every query to the same task.
        """
        num_entry_groups = max(1, self.nodes.count() // _NODES_PER_ENTRY_POINT)
        entry_group = pmod("node", num_entry_groups).alias("entrance")
        first_nodes = F.slice(sort_array(collect_list("node")), 1, _ENTRY_POINTS)
        entry_points = self.nodes.groupBy(entry_group).agg(first_nodes.alias("entries"))
        return (
            queries.select("*", entry_group)
            .join(entry_points, "entrance")
            .drop("entrance")
        )

    def _walk(self, queries: DataFrame, beam: int) -> DataFrame:
        """Beam-search for each query's ``nearest`` nodes, from its entry points and its own node."""
        num_blocks = self.blocks

        def score_block(probe_batches: pa.Table, block_nodes: pa.Table) -> pa.Table:
            return _pack_candidates(
                _score_targets(_unpack_probes(probe_batches), block_nodes),
                beam,
                num_blocks,
            )

        state = queries.withColumn("nearest", array().cast(_NEIGHBOUR_LIST_TYPE))
        probes = _build_probes(
            self.with_entries(state), array_union("entries", array("node")), beam
        )
        nodes_with_block = self.nodes.select(
            pmod("node", num_blocks).alias("block"), "node", "vector"
        )
        state_table = IterationStateTable()
        with cached(_partition_by_block(nodes_with_block, num_blocks)) as block_nodes:
            block_nodes.count()
            while True:
                grouped_probes = _route_to_blocks(probes, num_blocks).groupBy("block")
                candidates = grouped_probes.cogroup(
                    block_nodes.groupBy("block")
                ).applyInArrow(score_block, PACKED_SCHEMA)
                state = _merge_candidates(state, candidates, beam).coalesce(num_blocks)
                state, num_updates = state_table.advance(state, F.sum(size("fresh")))
                if not num_updates:
                    return state
                probes = self._follow_links(_build_probes(state, state.fresh, beam))

    def _follow_links(self, probes: DataFrame) -> DataFrame:
        frontier = probes.withColumn("via", explode("targets")).drop("targets")
        return (
            frontier.join(self.nodes.selectExpr("node AS via", "links"), "via")
            .groupBy("node")
            .agg(
                first("vector").alias("vector"),
                first("bound").alias("bound"),
                array_distinct(flatten(collect_list("links"))).alias("targets"),
            )
        )


def build_graph(
    embeddings: DataFrame,
    degree: int = DEFAULT_DEGREE,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
) -> NeighbourGraph:
    """Index every ``(vec_id, embedding)`` row that has a non-null id and a valid vector.

    Vectors are skipped if they are null, all zero, contain a null or non-finite value, or do not
    have the most common dimension. Rows are deduplicated, and other columns are ignored.

    Args:
        embeddings: The vectors, as arrays of floats or doubles.
        degree: Number of neighbours kept per node.
        convergence_threshold: Stop once an iteration replaces at most this fraction of neighbours.
    """
    valid_rows = _filter_valid_vectors(embeddings)
    length_counts = valid_rows.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimension = most_common.length if most_common else 1
    valid_rows = valid_rows.filter(size("vector") == dimension)
    vectors = materialize(
        valid_rows.groupBy("node").agg(F.min("vector").alias("vector"))
    )
    num_nodes = vectors.count()
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_blocks = parallelism * max(
        1, math.ceil(num_nodes * dimension / _ELEMENTS_PER_BLOCK / parallelism)
    )

    def run_iteration(
        state: DataFrame, with_targets: DataFrame, top_k: int
    ) -> DataFrame:
        def join_block(probe_batches: pa.Table) -> pa.Table:
            return _pack_candidates(
                _local_join(_unpack_probes(probe_batches), top_k), degree, num_blocks
            )

        grouped_probes = _route_to_blocks(
            _build_probes(with_targets, with_targets.hosts, degree), num_blocks
        ).groupBy("block")
        return _merge_candidates(
            state, grouped_probes.applyInArrow(join_block, PACKED_SCHEMA), degree
        )

    num_groups = lit(max(1, num_nodes // degree))
    random_groups = [
        pmod(xxhash64("node", lit(i)), num_groups) for i in range(_RANDOM_GROUPS)
    ]
    state = vectors.withColumn("nearest", array().cast(_NEIGHBOUR_LIST_TYPE))
    state = run_iteration(
        state, state.withColumn("hosts", array_distinct(array(random_groups))), degree
    )
    # Keep some distant initial neighbours as long-range edges so that a search can leave a cluster.
    state = state.withColumn(
        "shortcuts", F.slice(reverse("nearest.node"), 1, _SHORTCUT_EDGES)
    )
    state_table = IterationStateTable()
    while True:
        state, num_updates = state_table.advance(
            state.coalesce(num_blocks), zeroifnull(F.sum(size("fresh")))
        )
        with_links = state.join(
            _symmetrize_edges(state, degree), "node", "left"
        ).withColumn("links", coalesce("links", array().cast("array<bigint>")))
        if num_updates <= convergence_threshold * degree * num_nodes:
            break
        with_targets = with_links.withColumn(
            "hosts", array_append("links", col("node"))
        )
        state = run_iteration(state, with_targets, _CANDIDATES_PER_LOCAL_JOIN)

    links = array_distinct(concat("nearest.node", "links", "shortcuts"))
    nodes = materialize(with_links.select("node", "vector", links.alias("links")))
    return NeighbourGraph(
        nodes, valid_rows.select("node", "vec_id").distinct(), dimension, num_blocks
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_rows.select(
        col("vec_id").cast("bigint"),
        xxhash64(col("embedding").cast("array<double>")).alias("node"),
        col("embedding").alias("vector"),
    )


def _distance(left: str, right: str) -> Column:
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _symmetrize_edges(state: DataFrame, degree: int) -> DataFrame:
    """Return each node's forward and reverse neighbours, keeping only a hub's nearest in-edges."""
    edges = state.select(col("node").alias("other"), inline("nearest"))
    edge_rank = row_number().over(
        Window.partitionBy("node").orderBy("distance", "other")
    )
    incoming = (
        edges.withColumn("place", edge_rank)
        .filter(col("place") <= 2 * degree)
        .groupBy("node")
        .agg(collect_list("other").alias("links"))
    )
    in_edges = array(struct("node", "links"))
    out_edges = transform(
        "links", lambda x: struct(x.alias("node"), array("node").alias("links"))
    )
    return (
        incoming.select(inline(concat(in_edges, out_edges)))
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("links"))).alias("links"))
    )


def _build_probes(state: DataFrame, targets: Column, max_neighbours: int) -> DataFrame:
    """Select each vector with its target nodes and the squared distance bound for new candidates."""
    bound = coalesce(get("nearest", max_neighbours - 1)["distance"], lit(math.inf))
    return state.select(
        "node", "vector", bound.alias("bound"), targets.alias("targets")
    )


def _route_to_blocks(probes: DataFrame, num_blocks: int) -> DataFrame:
    """Route each probe to the blocks that contain its targets, with only that block's targets.

    Probes going from the same batch to the same block are packed into one row.
    """

    def split_by_block(batch: pa.RecordBatch) -> Iterator[Sequence]:
        targets = batch["targets"].flatten().to_numpy()
        route_keys = (
            targets % num_blocks * len(batch)
            + batch["targets"].value_parent_indices().to_numpy()
        )
        sort_order = np.argsort(route_keys)
        offsets = find_run_offsets(route_keys[sort_order])
        block_ids, row_indices = np.divmod(
            route_keys[sort_order[offsets[:-1]]], len(batch)
        )
        route_targets = lists(offsets, targets[sort_order])
        payload = batch.drop_columns("targets")
        for start in range(0, len(row_indices), _PROBES_PER_BATCH):
            chunk = slice(start, start + _PROBES_PER_BATCH)
            chunk_probes = payload.take(row_indices[chunk]).append_column(
                "targets", route_targets[chunk]
            )
            block_offsets = find_run_offsets(block_ids[chunk])
            yield block_ids[chunk][block_offsets[:-1]], lists(
                block_offsets, chunk_probes.to_struct_array()
            )

    schema = f"block int, party array<{probes.schema.simpleString()}>"
    return _partition_by_block(map_batches(probes, split_by_block, schema), num_blocks)


def _unpack_probes(probe_batches: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(probe_batches["party"].combine_chunks().flatten())


def _partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    with_int_block = df.withColumn("block", col("block").cast("int"))
    num_partitions = min(num_blocks, shuffle_partitions(df.sparkSession))
    return with_int_block.repartitionById(num_partitions, "block").sortWithinPartitions(
        "block"
    )


def _merge_candidates(
    state: DataFrame, candidates: DataFrame, max_neighbours: int
) -> DataFrame:
    """Merge packed candidates into ``nearest`` and record the newly added nodes in ``fresh``."""

    def group_by_node(records: np.ndarray) -> Sequence:
        best = _top_candidates(records, max_neighbours)
        offsets = find_run_offsets(best["taker"])
        neighbours = pa.StructArray.from_arrays(
            [best["distance"], best["node"]], ["distance", "node"]
        )
        return best["taker"][offsets[:-1]], lists(offsets, neighbours)

    def take_top_distinct(ranked: Column) -> Column:
        return let(
            ranked["node"],
            lambda nodes: transform(
                F.slice(array_distinct(nodes), 1, max_neighbours),
                lambda node: ranked[array_position(nodes, node) - 1],
            ),
        )

    node_candidates = map_buckets(
        candidates,
        _CANDIDATE_DTYPE,
        group_by_node,
        f"node bigint, offers {_NEIGHBOUR_LIST_TYPE}",
    )
    merged = let(sort_array(concat("before", "offers")), take_top_distinct)
    return (
        state.withColumnRenamed("nearest", "before")
        .join(node_candidates, "node", "left")
        .withColumn("nearest", coalesce(merged, "before"))
        .withColumn("fresh", array_except("nearest.node", "before.node"))
        .drop("before", "offers")
    )


def _local_join(probes: pa.Table, top_k: int) -> np.ndarray:
    """Compare all pairs of vectors that share a target and emit each vector's nearest candidates."""
    probes = probes.sort_by("node")
    nodes = probes["node"].to_numpy()
    bounds = probes["bound"].to_numpy()
    vectors = _to_vector_matrix(probes)
    targets = probes["targets"].combine_chunks()
    sort_order = np.argsort(targets.flatten().to_numpy(), kind="stable")
    probe_indices = targets.value_parent_indices().to_numpy()[sort_order]
    offsets = find_run_offsets(targets.flatten().to_numpy()[sort_order])

    candidates = []
    for group in np.split(probe_indices, offsets[1:-1]):
        # Centre on one of the group's vectors so close vectors keep precision in the dot products.
        centred = vectors[group].astype(np.float64) - vectors[group[0]]
        gram = centred @ centred.T
        sq_distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
        np.fill_diagonal(sq_distances, np.inf)
        top_indices = np.argpartition(sq_distances, min(top_k, len(group)) - 1)[
            :, :top_k
        ]
        distances = np.take_along_axis(sq_distances, top_indices, axis=1)
        rows, columns = np.nonzero(distances < bounds[group, None])
        candidates.append(
            (
                group[rows] * len(nodes) + group[top_indices[rows, columns]],
                distances[rows, columns],
            )
        )
    pair_keys, distances = map(np.concatenate, zip(*candidates))
    pair_keys, first_indices = np.unique(pair_keys, return_index=True)
    src, dst = np.divmod(pair_keys, len(nodes))
    return make_records(
        _CANDIDATE_DTYPE, nodes[src], distances[first_indices], nodes[dst]
    )


def _score_targets(probes: pa.Table, block_nodes: pa.Table) -> np.ndarray:
    """Score each probe's targets and return those within its distance bound as candidates."""
    candidates = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(probes) and len(block_nodes):
        block_nodes = block_nodes.sort_by("node")
        nodes = block_nodes["node"].to_numpy()
        vectors = _to_vector_matrix(block_nodes).astype(np.float64)
        columns = (probes[name].to_numpy() for name in ("node", "bound", "targets"))
        for vector, query_node, bound, targets in zip(
            _to_vector_matrix(probes), *columns
        ):
            positions = np.searchsorted(nodes, targets) % len(nodes)
            positions = positions[nodes[positions] == targets]
            diffs = vectors[positions] - vector
            sq_distances = np.einsum("ij,ij->i", diffs, diffs)
            matches = np.flatnonzero(sq_distances <= bound)
            candidates.append(
                (
                    np.full(len(matches), query_node),
                    sq_distances[matches],
                    nodes[positions[matches]],
                )
            )
    return make_records(_CANDIDATE_DTYPE, *map(np.concatenate, zip(*candidates)))


def _pack_candidates(candidates: np.ndarray, top_k: int, num_blocks: int) -> pa.Table:
    best = _top_candidates(candidates, top_k)
    buckets, records = pack(best, (best["taker"] % num_blocks).astype(np.int32))
    return pa.table({"bucket": buckets, "records": records.cast(pa.binary())})


def _top_candidates(candidates: np.ndarray, top_k: int) -> np.ndarray:
    """Return each source node's ``top_k`` distinct candidates, sorted by ``taker`` and distance."""
    candidates = candidates.take(np.lexsort((candidates["node"], candidates["taker"])))
    candidates = candidates.take(
        np.union1d(
            find_run_offsets(candidates["taker"]), find_run_offsets(candidates["node"])
        )[:-1]
    )
    sort_order = np.lexsort((candidates["distance"], candidates["taker"]))
    offsets = find_run_offsets(candidates["taker"])
    return candidates.take(
        sort_order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), top_k))]
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
