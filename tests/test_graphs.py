"""Tests for graph cases the SQL comparisons do not cover: resuming, long chains and overflow."""

import heapq
import random
import statistics

import pytest

from shardwise import workspace
from shardwise.jobs.graphs.components import label_components
from shardwise.jobs.graphs.matrices import multiply_matrices
from shardwise.jobs.graphs.pagerank import compute_pagerank
from shardwise.jobs.graphs.routes import compute_shortest_paths
from shardwise.sources.tables import SCHEMAS, load_table
from tests.support import assert_same_rows, list_part_files, rows, write_files


@pytest.fixture
def stored_steps(monkeypatch):
    """Return a list that records the row count of each DataFrame a job materializes."""
    row_counts, original_store = [], workspace._store

    def store_and_count(*args):
        stored_df, path = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df, path

    monkeypatch.setattr(workspace, "_store", store_and_count)
    return row_counts


def dijkstra(edges, target):
    shortest, queue = {}, [(0, 0, target)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = distance, hops
            for src, dst, weight in edges:
                if dst == node:
                    heapq.heappush(queue, (distance + weight, hops + 1, src))
    return shortest


def create_chain_graph(spark, length):
    nodes = random.Random(1).sample(range(length), length)
    edges = [(src, dst, 2) for dst, src in zip(nodes, nodes[1:])]
    return nodes, spark.createDataFrame(edges, SCHEMAS["link_pairs"])


def test_resumed_pagerank_matches_uninterrupted_run(spark, odd_dir, tmp_path):
    edges = load_table(spark, odd_dir, "link_pairs")
    expected = rows(compute_pagerank(edges, f"{tmp_path}/whole", iterations=4))
    assert sum(score for _, score in expected) == pytest.approx(1)

    compute_pagerank(edges, f"{tmp_path}/stopped", iterations=2)
    committed_files = list_part_files(tmp_path / "stopped" / "iteration-2")
    # Simulate partial output from the interrupted iteration.
    write_files(tmp_path / "stopped" / "iteration-3", {"part-00000.parquet": "PAR1"})
    assert_same_rows(
        rows(compute_pagerank(edges, f"{tmp_path}/stopped", iterations=4)), expected
    )
    assert list_part_files(tmp_path / "stopped" / "iteration-2") == committed_files


def test_connected_components_converge_quickly_on_long_chain(spark, stored_steps):
    nodes, edges = create_chain_graph(spark, 1000)
    assert_same_rows(rows(label_components(edges)), [(node, 0, 1000) for node in nodes])
    assert len(stored_steps) < 30


@pytest.mark.parametrize("two_way", [False, True])
def test_shortest_paths_converge_quickly_on_long_chain(spark, stored_steps, two_way):
    nodes, edges = create_chain_graph(spark, 1000)
    if two_way:
        edges = edges.union(edges.select("dst", "src", "weight"))
    paths = rows(compute_shortest_paths(edges, target=nodes[0]))
    assert_same_rows(paths, [(node, 2 * hops, hops) for hops, node in enumerate(nodes)])
    assert len(stored_steps) < 20


@pytest.mark.parametrize(("width", "length"), [(2, 24), (12, 12)])
def test_grid_paths_converge_quickly_and_store_only_updates(
    spark, stored_steps, width, length
):
    rng = random.Random(5)
    nodes = range(width * length)
    pairs = [(n, n + 1) for n in nodes if (n + 1) % width] + [
        (n - width, n) for n in nodes[width:]
    ]
    edges = [
        (*endpoints, rng.randint(5, 9))
        for pair in pairs
        for endpoints in (pair, pair[::-1])
    ]
    paths = rows(
        compute_shortest_paths(
            spark.createDataFrame(edges, SCHEMAS["link_pairs"]), target=0
        )
    )
    assert_same_rows(
        paths, [(node, *path) for node, path in dijkstra(edges, 0).items()]
    )
    assert len(stored_steps) < (width + length) / 2
    assert sum(stored_steps[1:]) < 1.5 * len(nodes)


def test_shortest_paths_on_sparse_graph_tolerate_executor_loss(spark, losing_executors):
    rng = random.Random(4)
    edges = [
        (node, rng.randrange(300), rng.randrange(4))
        for node in [*range(300), *range(40)]
    ]
    edges += [(dst, src, rng.randrange(4)) for src, dst, _ in edges[::2]]
    target = statistics.mode(dst for _, dst, _ in edges)
    expected = dijkstra(edges, target)
    paths = compute_shortest_paths(
        spark.createDataFrame(edges, SCHEMAS["link_pairs"]), target
    )
    assert 100 < len(expected) < 300
    assert_same_rows(
        rows(paths), [(n, *expected.get(n, (None, None))) for n in range(300)]
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [
        (1, 2, 0),
        (2, 3, 0),
        (3, 0, 5),
        (1, 0, 5),
        (2, 1, 0),
        (4, 0, 9),
        (4, 2, 1),
        (0, 5, 1),
    ]
    paths = compute_shortest_paths(spark.createDataFrame(edges, SCHEMAS["link_pairs"]))
    expected = [(0, 0, 0), (1, 5, 1), (2, 5, 2), (3, 5, 1), (4, 6, 3), (5, None, None)]
    assert_same_rows(rows(paths), expected)


def test_matrix_multiplication_fails_only_when_final_result_overflows(spark):
    schema = "row_id bigint, col_id bigint, value bigint"
    left = spark.createDataFrame([(0, 1, 2**40), (0, 2, 2**40)], schema)
    right = spark.createDataFrame([(1, 0, 2**40), (2, 0, 1 - 2**40)], schema)
    assert rows(multiply_matrices(left, right)) == [(0, 0, 2**40)]
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        multiply_matrices(left, right.filter("value > 0")).collect()
