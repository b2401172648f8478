"""Helpers for aggregating training data into a matrix whose size depends only on the model."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for multiple passes and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def sum_over_batches(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the result of ``statistic_fn``, a matrix with few rows, over all batches of ``df``.

    Each task computes a partial sum of its batches, and Spark merges these column by column.
    """
    field_names = [f"row_{i}" for i in range(shape[0])]

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic_fn, batches), np.zeros(shape))
        nonzero_cols = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_cols, *total[:, nonzero_cols]], names=["column", *field_names]
        )

    schema = ", ".join(["column bigint", *(f"{name} double" for name in field_names)])
    nonzero_cols, *sums = (
        df.mapInArrow(partial_sum, schema)
        .groupBy("column")
        .sum(*field_names)
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total[:, nonzero_cols.to_numpy()] = [row.to_numpy() for row in sums]
    return total
