"""Exact job-wide counters.

Accumulators double-count when a task is retried or recomputed. These counters are emitted as rows
of the task's output instead, so they are committed atomically with its records. Counter names do
not need to be known in advance or fit on one machine.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from shardwise.workspace import materialize

COUNTER_SCHEMA = "counter_group string, counter_name string, total bigint"

_INCREMENT = f"struct<{COUNTER_SCHEMA}>"
_INCREMENTS, _PASSES = "_increments", "_passes"


class Count(NamedTuple):
    """A per-row counter increment. Each field is a literal or a column expression."""

    group: Column | str
    name: Column | str
    amount: Column | int = 1


class Counted(NamedTuple):
    """The output of an expression-based mapper or reducer, with its counter increments.

    Attributes:
        rows: All rows the stage processes, including those it filters out.
        counts: The counter increments applied for each of those rows.
        emit: The output columns.
        where: The output row filter; keeps all rows by default.
    """

    rows: DataFrame
    counts: Sequence[Count]
    emit: Sequence[Column | str] = ("*",)
    where: Column | bool = True


class Counters:
    """Collects counter increments from every stage it is passed to."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._increments: list[DataFrame] = []

    def add(self, increments: DataFrame) -> None:
        """Add ``COUNTER_SCHEMA`` rows to the totals, aggregating them eagerly and only once."""
        self._increments.append(materialize(_sum_increments(increments)))

    def totals(self) -> DataFrame:
        """Return one ``COUNTER_SCHEMA`` row per non-zero counter."""
        if not self._increments:
            return self._spark.createDataFrame([], COUNTER_SCHEMA)
        return _sum_increments(reduce(DataFrame.unionByName, self._increments)).filter(
            "total != 0"
        )


def resolve_stage_output(
    stage: DataFrame | Counted, counters: Counters | None
) -> DataFrame:
    """Return an expression-based stage's output, computing counts only if ``counters`` is given.

    With ``counters``, the stage is materialized eagerly with its increments in an extra column, so
    records and counts come from one execution and can be read independently.
    """
    if isinstance(stage, DataFrame):
        return stage
    if counters is None or not stage.counts:
        return stage.rows.filter(lit(stage.where)).select(*stage.emit)
    increments = [struct(*map(lit, count)).cast(_INCREMENT) for count in stage.counts]
    helper_cols = array(increments).alias(_INCREMENTS), lit(stage.where).alias(_PASSES)
    materialized_df = materialize(stage.rows.select(*stage.emit, *helper_cols))
    counters.add(materialized_df.select(inline(_INCREMENTS)))
    return materialized_df.filter(_PASSES).drop(_INCREMENTS, _PASSES)


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("counter_group", "counter_name").agg(
        F.sum("total").alias("total")
    )
