"""k-means using Lloyd's algorithm with deterministic initialization.

MLlib's random initial centroids depend on how the input is partitioned. Initializing from the
records with the smallest ids gives the same assignments and cluster numbers on any Spark cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardwise.jobs.learning.passes import cached, sum_over_batches
from shardwise.jobs.learning.vectors import load_vectors


def fit_centroids(
    vectors: DataFrame, n_clusters: int = 8, max_iterations: int = 10
) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, one per row. Empty clusters keep their last centroid."""
    seed_rows = vectors.orderBy("vector_id").select("v").take(n_clusters)
    centroids = np.array([row.v for row in seed_rows])
    if not seed_rows:
        return centroids
    with cached(vectors.select("v")) as points:
        for _ in range(max_iterations):
            new_centroids = _update_centroids(points, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each record's cluster number, nearest centroid and squared distance to it."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _squared_distances(_as_matrix(batch["v"]), centroids)
            assignments = pa.array(distances.argmin(axis=0), pa.int32())
            yield pa.record_batch(
                {
                    "vector_id": batch["vector_id"],
                    "cluster_no": assignments,
                    "centre": pa.array(centroids.tolist()).take(assignments),
                    "sq_dist": distances.min(axis=0),
                }
            )

    schema = "vector_id bigint, cluster_no int, centre array<double>, sq_dist double"
    return vectors.select("vector_id", "v").mapInArrow(assign_batches, schema)


def kmeans_vectors(
    spark: SparkSession, data_dir: str, n_clusters: int = 8
) -> DataFrame:
    """Assign each valid record in ``vector_pairs`` to a k-means cluster."""
    vectors = load_vectors(spark, data_dir)
    return assign_clusters(vectors, fit_centroids(vectors, n_clusters))


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    n_clusters, n_features = centroids.shape

    def compute_cluster_stats(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _as_matrix(batch["v"])
        assignments = _squared_distances(matrix, centroids).argmin(axis=0)
        weight_arrays = [np.ones(len(matrix)), *matrix.T]
        return np.column_stack(
            [np.bincount(assignments, weights, n_clusters) for weights in weight_arrays]
        )

    totals = sum_over_batches(
        points, compute_cluster_stats, (n_clusters, 1 + n_features)
    )
    cluster_sizes, sums = totals[:, :1], totals[:, 1:]
    return np.divide(sums, cluster_sizes, out=centroids.copy(), where=cluster_sizes > 0)


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centroid and one column per vector."""
    return np.array(
        [np.square(matrix - centroid).sum(axis=1) for centroid in centroids]
    )
