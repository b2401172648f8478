"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before the search, so any number of exact copies costs only one row.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from shardwise.jobs.graphs.components import find_component_roots
from shardwise.llm.batches import map_column, to_object_array
from shardwise.llm.pigeonhole import BITS, link_codes
from shardwise.operators.joins import lookup_join
from shardwise.operators.sizing import coalesce_like
from shardwise.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, of any length, as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hashes of more than half of the shingles, counting duplicates. Text shorter than a
    shingle is treated as a single shingle. Text without words, including null, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = to_object_array(texts.cast(pa.large_binary()))
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text or b"", shingle_words) for text in encoded
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return map_column(compute_fingerprints, text, "bigint")


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs_df``.

    Fingerprints within ``max_distance`` bits are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Texts without words form one
    group. Duplicate rows and ids are allowed, and other columns are ignored.
    """
    grouped_df, representatives_df = _assign_groups(
        docs_df, shingle_words, max_distance
    )
    return lookup_join(grouped_df, representatives_df, "root").select(
        "doc_id",
        col("code").alias("fingerprint"),
        col("kept.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text, and duplicate rows count as one.
    """
    _, representatives_df = _assign_groups(docs_df, shingle_words, max_distance)
    keyed_df = docs_df.select(
        _dedup_sort_key(xxhash64("text")).alias("kept"), struct("*").alias("row")
    )
    # Spark also applies this window group limit before the shuffle, and the join reuses the shuffle.
    row_number = F.row_number().over(Window.partitionBy("kept").orderBy("kept"))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(representatives_df, "kept", "left_semi").select("row.*")


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their group's ``root`` code, and each root's representative key (``kept``)."""
    code = simhash(docs_df.text, shingle_words).alias("code")
    hashed_df = materialize(
        docs_df.select("doc_id", xxhash64("text").alias("digest"), code)
    )
    codes_df = materialize(
        coalesce_like(hashed_df.select("code").distinct(), hashed_df)
    )
    roots_df = find_component_roots(
        materialize(link_codes(codes_df, max_distance))
    ).toDF("code", "root")
    grouped_df = lookup_join(hashed_df, roots_df, "code", "left").withColumn(
        "root", coalesce("root", "code")
    )
    grouped_df = materialize(coalesce_like(grouped_df, hashed_df))
    return grouped_df, grouped_df.groupBy("root").agg(
        F.min(_dedup_sort_key(grouped_df.digest)).alias("kept")
    )


def _dedup_sort_key(digest: Column) -> Column:
    # Match the materialized type; otherwise the join would cast the key and shuffle the rows again.
    sort_key = struct(isnull("doc_id"), "doc_id", digest)
    return sort_key.cast("struct<unnamed: boolean, doc_id: bigint, digest: bigint>")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
