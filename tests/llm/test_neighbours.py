"""Test graph-based nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from shardwise.llm.neighbours import build_graph
from tests.llm.support import create_df
from tests.support import assert_same_rows, rows


def embeddings(spark, vector_rows):
    return create_df(
        spark, vector_rows, vec_id="int64", embedding=pa.list_(pa.float32())
    )


def brute_force_knn(queries, vector_rows, k=10):
    ids = np.array([vec_id for vec_id, _ in vector_rows])
    vectors = np.array([vector for _, vector in vector_rows], np.float32).astype(float)
    for query_id, query in queries:
        distances = np.linalg.norm(vectors - np.array(query, np.float32), axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        for rank, i in enumerate(nearest, 1):
            yield query_id, rank, int(ids[i]), float(distances[i])


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row[0], row[2]) in scores]
    assert len(actual) == len(scores)
    assert all(
        row[3] == pytest.approx(scores[row[0], row[2]], rel=1e-12) for row in hits
    )
    return len(hits) / len(scores)


def test_recall_with_clusters_hub_node_and_unindexed_queries(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24)) * 4
    cluster_ids = np.where(rng.random(3030) < 1 / 3, 0, rng.integers(12, size=3030))
    vectors = centroids[cluster_ids] + rng.normal(size=(3030, 24))
    vectors[1] = centroids[0]
    vector_rows = list(enumerate(vectors.tolist()))
    indexed_rows = vector_rows[:3000]
    queries = vector_rows[:3000:100] + vector_rows[3000:]

    graph = build_graph(embeddings(spark, indexed_rows), degree=10)
    actual = rows(graph.search(embeddings(spark, queries), beam=48))
    assert recall(actual, brute_force_knn(queries, indexed_rows)) >= 0.95
    node_count, max_degree = graph.nodes.agg(F.count("*"), F.max(size("links"))).first()
    assert node_count == len(indexed_rows) and max_degree <= 40
    entry_points_df = graph.with_entries(graph.nodes).select(
        explode("entries").alias("entry")
    )
    assert (
        entry_points_df.groupBy("entry").count().agg(F.max("count")).first()[0]
        < node_count / 10
    )


def test_handles_duplicates_ties_and_invalid_rows(spark):
    valid_rows = [(n, [1.0, 1.0]) for n in range(100, 140)]
    valid_rows += [
        (1, [5.0, 0.0]),
        (2, [5.0, 1.0]),
        (3, [5.0, -1.0]),
        (4, [3e38, -3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [5.0, 0.1]),
            *enumerate(invalid_vectors, 50),
        ],
    )
    assert_same_rows(
        rows(build_graph(embeddings_df).search(embeddings_df)),
        brute_force_knn(valid_rows, valid_rows),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_neighbours(spark, count):
    vector_rows = [(n, [n + 1.0]) for n in range(count)]
    embeddings_df = embeddings(spark, vector_rows)
    assert_same_rows(
        rows(build_graph(embeddings_df).search(embeddings_df)),
        brute_force_knn(vector_rows, vector_rows),
    )
