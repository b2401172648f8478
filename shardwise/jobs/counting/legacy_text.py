"""A word count over mixed-encoding text, with custom input and output formats.

Reading such text as UTF-8 replaces legacy characters with U+FFFD, merging words that differ only in
those. This job decodes such lines with a fallback charset and reports which words are affected.
"""

import struct
from collections.abc import Iterator
from io import TextIOWrapper
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from shardwise.operators.callbacks import Records
from shardwise.operators.mapping import explode_words
from shardwise.plans.job import Job
from shardwise.settings import Settings
from shardwise.sources.codecs import PythonFormat

FALLBACK_CHARSET = "text.fallback.charset"
BYTE_ORDER = "tally.byte.order"


class DecodedLine(NamedTuple):
    """A decoded line and whether it required the fallback charset."""

    line: str
    legacy: bool


class OccurrenceCounts(NamedTuple):
    """A word's total count and its count in legacy-encoded lines."""

    cnt: int
    n_legacy: int


class MixedEncodingTextFormat(PythonFormat):
    """Decodes each line as UTF-8, falling back to the charset in ``text.fallback.charset``."""

    schema = "line string, legacy boolean"

    def decode(self, stream: BinaryIO, settings: Settings) -> Records:
        fallback_charset = settings[FALLBACK_CHARSET]
        # Latin-1 round-trips every byte, so the wrapper can split lines without corrupting them.
        for line in TextIOWrapper(stream, encoding="latin-1"):
            raw_bytes = line.removesuffix("\n").encode("latin-1")
            try:
                yield DecodedLine(raw_bytes.decode(), legacy=False)
            except UnicodeDecodeError:
                yield DecodedLine(
                    raw_bytes.decode(fallback_charset, errors="replace"), legacy=True
                )


class BinaryCountFormat(PythonFormat):
    """Binary record format: two 64-bit counts, the word's 32-bit length, then its UTF-8 bytes."""

    schema = "word string, tally struct<cnt: bigint, n_legacy: bigint>"
    suffix = ".frames"

    def encode(
        self, records: Iterator[tuple], stream: BinaryIO, settings: Settings
    ) -> None:
        header = self._header(settings)
        for word, counts in records:
            encoded = word.encode()
            stream.write(
                header.pack(*OccurrenceCounts(**counts), len(encoded)) + encoded
            )

    def decode(self, stream: BinaryIO, settings: Settings) -> Records:
        header = self._header(settings)
        while header_bytes := stream.read(header.size):
            *counts, length = header.unpack(header_bytes)
            encoded = stream.read(length)
            if len(encoded) < length:
                raise EOFError("the file ends inside a record")
            yield encoded.decode(), OccurrenceCounts(*counts)

    @staticmethod
    def _header(settings: Settings) -> struct.Struct:
        return struct.Struct({"big": ">", "little": "<"}[settings[BYTE_ORDER]] + "qqI")


def _emit_words(lines: DataFrame, settings: Settings) -> DataFrame:
    return explode_words(lines, "line", "legacy")


def _count_occurrences(grouped: GroupedData, settings: Settings) -> DataFrame:
    counts = count("*").alias("cnt"), count_if("legacy").alias("n_legacy")
    return grouped.agg(F.struct(*counts).alias("tally"))


LEGACY_WORD_COUNT_JOB = Job(
    keys=["word"],
    mapper=_emit_words,
    reducer=_count_occurrences,
    settings={FALLBACK_CHARSET: "windows-1252", BYTE_ORDER: "big"},
    input_format=MixedEncodingTextFormat(),
    output_format=BinaryCountFormat(),
)
