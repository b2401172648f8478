"""Group rows into keys and values for Python tasks.

A single-column key or value is a plain Python value; a multi-column one is a tuple.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.records import RecordType

Groups = Iterator[tuple[Any, Iterator]]
Combiner = Callable[[Any, Iterator, Context], Iterable]

# For these types, Python equality and hashing match Spark's grouping semantics.
_PLAIN_KEY_TYPES = (StringType, IntegralType, BooleanType, DateType, DecimalType)


@dataclass(frozen=True)
class Combine:
    """Configures a map-side combine, which reduces hot keys in every map task before the shuffle.

    ``combiner(key, values, context)`` yields fewer, equivalent values. It receives a key's values
    within a buffer of ``buffer_rows`` consecutive records, and is skipped if there is only one.
    """

    keys: Sequence[str]
    combiner: Combiner
    buffer_rows: int = 200_000


class KeyedRecords:
    """Converts records of a given schema to and from key-value pairs."""

    def __init__(self, schema: StructType | str, keys: Sequence[str]):
        self._type = RecordType(schema)
        field_names = self._type.schema.names
        key_indices = [field_names.index(key) for key in keys]
        value_indices = [i for i, name in enumerate(field_names) if name not in keys]
        self.key_of = itemgetter(*key_indices)
        self.value_of = itemgetter(*value_indices) if value_indices else lambda _: None
        self._single_key = len(key_indices) == 1
        self._single_value = len(value_indices) == 1
        self._plain = all(
            isinstance(self._type.schema[key].dataType, _PLAIN_KEY_TYPES)
            for key in keys
        )
        order = [
            (key_indices + value_indices).index(i) for i in range(len(field_names))
        ]
        self._in_schema_order = tuple if order == sorted(order) else itemgetter(*order)

    def record(self, key: Any, value: Any) -> tuple:
        """Build a record in schema order from a key and a value."""
        key_fields = (key,) if self._single_key else key
        value_fields = (value,) if self._single_value else value or ()
        return self._in_schema_order((*key_fields, *value_fields))

    def groups(self, rows: Iterator[tuple]) -> Groups:
        """Group consecutive rows by key, yielding each key with a single-pass value iterator.

        Groups are never buffered in memory, and unconsumed values are skipped.
        """
        for _, group in groupby(rows, self._identity_of()):
            first_row = next(group)
            yield self.key_of(first_row), map(self.value_of, chain([first_row], group))

    def combine(self, records: Records, config: Combine, context: Context) -> Records:
        """Apply the combiner to ``records`` by key, one bounded buffer at a time."""
        captured = self._type.capture(records)
        get_grouping_key = self._identity_of()
        while buffer := list(islice(captured, config.buffer_rows)):
            # Validate first, since combining could hide records that do not match the schema.
            self._type.checked_columns(buffer)
            groups = defaultdict(list)
            for record in buffer:
                groups[get_grouping_key(record)].append(record)
            for group in groups.values():
                if len(group) == 1:
                    yield group[0]
                    continue
                key = self.key_of(group[0])
                for value in config.combiner(key, map(self.value_of, group), context):
                    yield self.record(key, value)

    def _identity_of(self) -> Callable[[tuple], Any]:
        return (
            self.key_of
            if self._plain
            else lambda row: _to_hashable_key(self.key_of(row))
        )


def _to_hashable_key(key: Any) -> Any:
    """Convert a key to a hashable form in which NaN equals NaN, as it does in Spark."""
    if isinstance(key, (list, tuple)):
        return tuple(map(_to_hashable_key, key))
    if isinstance(key, dict):
        return tuple((name, _to_hashable_key(key[name])) for name in sorted(key))
    if isinstance(key, bytearray):
        return bytes(key)
    return "NaN" if key != key else key
