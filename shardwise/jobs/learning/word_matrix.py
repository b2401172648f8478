"""A sparse file-by-word matrix, partitioned and cached once so each pass shuffles only vectors.

Most entries belong to a bounded number of common words. These entries are partitioned by file, and
their per-word sums are broadcast. The remaining entries are hashed by word into tiles: each tile
receives the vectors of its files and computes its per-word sums locally. The partitioning does not
affect results, and it avoids concentrating a large file or a frequent word in a single task.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shardwise.jobs.learning.passes import cached, sum_over_batches
from shardwise.operators.sizing import estimate_partition_count
from shardwise.session import overridden
from shardwise.workspace import materialize

_BROADCAST_WORDS = 1 << 17
# A task holds a whole tile in memory, but streams through the entries of common words.
_ENTRIES_PER_TILE = 3_000_000
_ENTRIES_PER_STREAM = 16_000_000
# Tiles are hash-partitioned. Extra partitions reduce collisions, which make tiles run serially.
_PARTITIONS_PER_TILE = 4
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Block:
    """A matrix block in coordinate (COO) format: ``rows`` index ``files``, ``columns`` index words.

    Vectors are arrays with a row per component and a column per file or word.
    """

    files: pa.Table | pa.RecordBatch
    n_words: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    is_tile: bool

    def read(self, *names: str) -> np.ndarray:
        """Return the named columns of ``files`` as vectors."""
        return np.stack([self.files[name].to_numpy() for name in names])

    def to_words(self, file_vectors: np.ndarray) -> np.ndarray:
        """Return the weighted sum of file vectors for each word."""
        return self._sums(file_vectors, self.rows, self.columns, self.n_words)

    def to_files(self, word_vectors: np.ndarray) -> np.ndarray:
        """Return the weighted sum of word vectors for each file."""
        return self._sums(word_vectors, self.columns, self.rows, len(self.files))

    def over(self, file_vectors: np.ndarray, word_vectors: np.ndarray) -> "Block":
        """Return a copy with each weight divided by its file and word vectors' dot product."""
        dot_products = sum(
            file[self.rows] * word[self.columns]
            for file, word in zip(file_vectors, word_vectors)
        )
        return replace(self, weights=self.weights / dot_products)

    def _sums(
        self, vectors: np.ndarray, source_indices: np.ndarray, to: np.ndarray, size: int
    ) -> np.ndarray:
        sums = np.empty((len(vectors), size))
        for i, component in enumerate(vectors):
            sums[i] = np.bincount(to, component[source_indices] * self.weights, size)
        return sums


BlockFunction = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class WordSums:
    """A callable that returns the matrix-wide sums of ``step`` for the words in a block.

    Sums for a tile are recomputed on each call, so its files must still have the columns that
    ``step`` reads.
    """

    step: BlockFunction
    common: Broadcast

    def __call__(self, block: Block) -> np.ndarray:
        return self.step(block) if block.is_tile else self.common.value


class WordMatrix:
    """A matrix of ``cnt`` by ``file_id`` and ``word``, scaled by ``weight_fn(document frequency)``.

    The matrix stays valid, and overrides the session's shuffle partition count, until ``resources``
    is closed. Partitions lost by an executor are recomputed from ``counts``.

    Attributes:
        files: One row per file. Each pass takes this DataFrame, extended with the columns it reads.
    """

    def __init__(
        self,
        counts: DataFrame,
        weight_fn: Callable[[Column], Column],
        resources: ExitStack,
    ):
        self._context = counts.sparkSession.sparkContext
        self._resources = resources
        words = materialize(counts.groupBy("word").agg(F.count("*").alias("reach")))
        tile_threshold, n_common, n_rare = _choose_tile_threshold(words)
        n_streams = estimate_partition_count(counts, self._context.defaultParallelism)
        n_streams = max(n_streams, n_common // _ENTRIES_PER_STREAM + 1)
        n_tiles = n_rare // _ENTRIES_PER_TILE + 1
        # All sizes are known at this point, so adaptive query execution would only add overhead.
        n_partitions = str(max(n_streams, n_tiles))
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": n_partitions,
        }
        resources.enter_context(overridden(counts.sparkSession, conf))

        common_words = words.filter(words.reach > tile_threshold).repartition(1)
        word_no = monotonically_increasing_id().cast("int")
        self._words = materialize(common_words.withColumn("word_no", word_no))
        weights = (
            self._words.select("word_no", weight_fn(col("reach")))
            .toArrow()
            .sort_by("word_no")
        )
        self._n_words = len(weights)
        self._unpack = partial(_unpack_block, self._broadcast(weights[1].to_numpy()))

        word_index = F.broadcast(self._words.select("word", "word_no"))
        indexed = (
            counts.join(word_index, "word").select("file_id", "word_no", "cnt").dropna()
        )
        self._id_field = f"file_id {counts.schema['file_id'].dataType.simpleString()}"
        packed = indexed.mapInArrow(
            _pack_file_entries, f"{self._id_field}, words array<int>, cnt array<bigint>"
        )
        by_file = packed.repartition(n_streams, "file_id").sortWithinPartitions(
            "file_id"
        )
        self._common = resources.enter_context(cached(by_file))

        rare_counts = counts.join(word_index, "word", "left_anti")
        tiled = rare_counts.withColumn(
            "tile", pmod(xxhash64("word"), lit(n_tiles)).cast("int")
        )
        tiled = tiled.repartition(_PARTITIONS_PER_TILE * n_tiles, "tile")
        weight = col("cnt") * weight_fn(
            F.count("*").over(Window.partitionBy("tile", "word"))
        )
        weighted = (
            tiled.withColumn("weight", weight).drop("cnt").filter(isnotnull("file_id"))
        )
        self._tiles = resources.enter_context(cached(weighted))

        file_tiles = self._tiles.select("file_id", "tile").distinct()
        file_tiles = file_tiles.unionByName(
            self._common.select("file_id"), allowMissingColumns=True
        )
        tile_ids = collect_set("tile").alias("tiles")
        self.files = materialize(file_tiles.groupBy("file_id").agg(tile_ids))

    def by_word(
        self, files: DataFrame, block_fn: BlockFunction, n_dims: int
    ) -> WordSums:
        """Sum ``block_fn`` over all blocks. It must return a length-``n_dims`` vector per word."""
        unpack = self._unpack
        shape = (n_dims, self._n_words)
        sums = sum_over_batches(
            self._joined(files), lambda batch: block_fn(unpack(batch)), shape
        )
        return WordSums(block_fn, self._broadcast(sums))

    def by_file(
        self, files: DataFrame, block_fn: BlockFunction, names: Sequence[str]
    ) -> DataFrame:
        """Return ``files`` with the per-file vector sums of ``block_fn`` in columns ``names``."""
        unpack = self._unpack
        schema = ", ".join([self._id_field, *(f"{name} double" for name in names)])

        def sum_block(block: Block) -> pa.Table:
            return pa.table(
                [block.files["file_id"], *block_fn(block)], names=["file_id", *names]
            )

        def sum_common_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from sum_block(unpack(batch)).to_batches()

        partial_sums = self._per_tile(files, sum_block, schema)
        partial_sums = partial_sums.union(
            self._joined(files).mapInArrow(sum_common_batches, schema)
        )
        # A task has about one row per file, so map-side aggregation would only waste memory.
        sums = (
            partial_sums.repartition("file_id")
            .groupBy("file_id")
            .sum(*names)
            .toDF("file_id", *names)
        )
        return materialize(sums.join(files.drop(*names), "file_id"))

    def summarize(
        self,
        files: DataFrame,
        word_sums: WordSums,
        summary_fn: Callable[[pa.Array, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``summary_fn(words, sums)`` to disjoint groups that cover the whole vocabulary."""

        def summarize_common_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = word_sums.common.value[:, batch["word_no"].to_numpy()]
                yield from summary_fn(batch["word"], vectors).to_batches()

        def summarize_tile(entries: pa.Table, tile_files: pa.Table) -> pa.Table:
            words, block = _build_tile(entries, tile_files)
            return summary_fn(words, word_sums(block))

        tile_summaries = self._cogrouped(files).applyInArrow(summarize_tile, schema)
        return tile_summaries.union(
            self._words.mapInArrow(summarize_common_batches, schema)
        )

    def _joined(self, files: DataFrame) -> DataFrame:
        return self._common.join(files.drop("tiles").hint("merge"), "file_id")

    def _cogrouped(self, files: DataFrame):
        tile_files = files.withColumn("tile", explode("tiles")).drop("tiles")
        return self._tiles.groupBy("tile").cogroup(tile_files.groupBy("tile"))

    def _per_tile(
        self, files: DataFrame, block_fn: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        def process_tile(entries: pa.Table, tile_files: pa.Table) -> pa.Table:
            _, block = _build_tile(entries, tile_files)
            return pa.Table.from_batches(block_fn(block).to_batches(_ROWS_PER_BATCH))

        return self._cogrouped(files).applyInArrow(process_tile, schema)

    def _broadcast(self, vectors: np.ndarray) -> Broadcast:
        broadcast = self._context.broadcast(vectors)
        self._resources.callback(broadcast.destroy)
        return broadcast


def _choose_tile_threshold(words: DataFrame) -> tuple[int, int, int]:
    """Return tiled words' maximum document frequency, and the entry counts above and up to it."""
    histogram = sorted(words.groupBy("reach").count().collect(), reverse=True)
    n_words = n_common = threshold = 0
    for doc_freq, count in histogram:
        n_words += count
        if doc_freq == 1 or n_words > _BROADCAST_WORDS:
            threshold = doc_freq
            break
        n_common += doc_freq * count
    return (
        threshold,
        n_common,
        sum(doc_freq * count for doc_freq, count in histogram) - n_common,
    )


def _pack_file_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each run of consecutive entries with the same ``file_id`` into one row."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_id"])
        offsets = pa.array(np.append(0, runs.run_ends), pa.int32())
        list_arrays = (
            pa.ListArray.from_arrays(offsets, batch[name])
            for name in ("word_no", "cnt")
        )
        yield pa.record_batch(
            [runs.values, *list_arrays], names=["file_id", "words", "cnt"]
        )


def _unpack_block(word_weights: Broadcast, batch: pa.RecordBatch) -> Block:
    rows = pc.list_parent_indices(batch["words"]).to_numpy()
    columns = batch["words"].flatten().to_numpy().astype(np.intp)
    weights = batch["cnt"].flatten().to_numpy() * word_weights.value[columns]
    return Block(
        batch, len(word_weights.value), rows.astype(np.intp), columns, weights, False
    )


def _build_tile(entries: pa.Table, files: pa.Table) -> tuple[pa.Array, Block]:
    words = entries["word"].combine_chunks().dictionary_encode()
    rows = pc.index_in(entries["file_id"], files["file_id"]).to_numpy().astype(np.intp)
    columns = words.indices.to_numpy().astype(np.intp)
    weights = entries["weight"].to_numpy()
    return words.dictionary, Block(
        files, len(words.dictionary), rows, columns, weights, True
    )
