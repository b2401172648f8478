"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

MinHash treats a text as a set, so it cannot distinguish a duplicate from a reordering. Order MinHash
tags each k-mer with its occurrence index, selects the first few under a random permutation, and
hashes them in text order. Two texts match in a signature slot if they share those k-mers in the
same relative order.

Each slot's permutation is a rotation of a single hash ring. Every slot therefore has the collision
probability derived in the paper, and all slots share one sort. The implementation uses only native
column expressions, so it needs no shuffle and runs entirely in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shardwise.llm.expressions import count_below, let

# Match words, splitting long ones so that a text without spaces still yields many tokens.
WORD_CHUNK_PATTERN = r"[^\x20\x09-\x0D]{1,16}"
CHARACTER_PATTERN = r"(?s)."

# A k-mer is packed into one long (hash in the high bits, position in the low) to sort by both.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. Signatures are comparable only if their parameters match.

    Attributes:
        k: Tokens per k-mer.
        tuple_size: K-mers per slot. 1 gives weighted MinHash; larger is more sensitive to order.
        slots: Hashes per signature.
        symbol: Regular expression that matches one token.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    symbol: str = WORD_CHUNK_PATTERN

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be positive")

    def signature(self, text: Column) -> Column:
        """Compute the signature of a full text of any length as an array of ``slots`` 32-bit hashes.

        The signature depends only on the text. A text with fewer than ``k`` tokens is treated as a
        single k-mer, so null, empty and blank texts have the same signature.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0)
        by_kmer = sort_array(let(tokens, self._kmers))
        return let(
            sort_array(let(by_kmer, _rehash_with_occurrence_index)), self._select_tuples
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Compute the similarity of two signatures, from 0 to 1.

        If the shared k-mers appear in the same order in both texts, this estimates the weighted
        Jaccard similarity of their k-mers. Reordering lowers it.
        """
        num_matches = size(
            array_remove(zip_with(left, right, lambda a, b: a == b), False)
        )
        return F.pow(num_matches / self.slots, 1 / self.tuple_size)

    def _kmers(self, tokens: Column) -> Column:
        def build_kmer(pos: Column) -> Column:
            return _pack_kmer(
                xxhash64(*(get(tokens, pos + i) for i in range(self.k))), pos
            )

        last_start = greatest(size(tokens) - self.k, lit(0))
        return transform(sequence(lit(0), last_start), build_kmer)

    def _select_tuples(self, ring: Column) -> Column:
        def hash_in_text_order(start: Column) -> Column:
            selected = array(
                *(ring[(start + i) % size(ring)] for i in range(self.tuple_size))
            )
            unpacked = transform(
                selected,
                lambda x: struct(_unpack_position(x), _unpack_hash(x).alias("hash")),
            )
            return shiftrightunsigned(xxhash64(sort_array(unpacked)["hash"]), 32)

        origins = [(slot << 64) // self.slots - (1 << 63) for slot in range(self.slots)]
        return transform(
            lit(origins),
            lambda origin: let(count_below(ring, origin), hash_in_text_order),
        )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    return lower(array_join(transform(signature, lambda x: lpad(F.hex(x), 8, "0")), ""))


def _rehash_with_occurrence_index(by_kmer: Column) -> Column:
    """Rehash each k-mer with the number of times it occurs earlier in the text."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = _unpack_hash(get(by_kmer, index - 1)) == _unpack_hash(kmer)
        prior_count = index - count_below(by_kmer, _pack_kmer(kmer, lit(0)))
        occurrence = when(is_repeat, prior_count).otherwise(0)
        return _pack_kmer(
            xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    return transform(by_kmer, rehash)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~_POSITION_MASK) + position


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)
