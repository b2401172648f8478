"""Conversion between Arrow batches and the Python tuples that user code reads and emits."""

import datetime
import decimal
import numbers
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from operator import itemgetter
from types import NoneType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

_FIRST_BATCH_ROWS = 16
_MAX_BATCH_ROWS = 20_000
_TARGET_BATCH_BYTES = 16 << 20

# The Python types accepted for each Spark type. Without validation, Arrow would coerce 1.5 to the
# integer 1, or a string to a list of characters.
_PYTHON_TYPES = (
    (BooleanType, (bool, np.bool_)),
    (IntegralType, numbers.Integral),
    (DecimalType, (decimal.Decimal, int)),
    (FractionalType, numbers.Real),
    (StringType, str),
    (BinaryType, (bytes, bytearray)),
    (DateType, datetime.date),
    ((TimestampType, TimestampNTZType), datetime.datetime),
    (ArrayType, (list, tuple, np.ndarray)),
    (MapType, dict),
    (StructType, (tuple, dict)),
    (DataType, object),
)
_MUTABLE_TYPES = (BinaryType, ArrayType, MapType, StructType)


def as_struct(schema: StructType | str) -> StructType:
    """``schema`` as a ``StructType``, parsed if it is text such as ``"k string, v bigint"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class RecordType:
    """The declared schema of a Python stage's input or output records."""

    def __init__(self, schema: StructType | str):
        self.schema = as_struct(schema)
        self._arrow_schema = to_arrow_schema(self.schema.toNullable())
        self._mutable = any(
            isinstance(field.dataType, _MUTABLE_TYPES) for field in self.schema
        )

    def from_batches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the rows of ``batches`` as tuples, holding one batch in memory at a time."""
        for batch in batches:
            columns = zip(batch.columns, self._arrow_schema.types)
            yield from zip(
                *(_to_list(column.cast(arrow_type)) for column, arrow_type in columns)
            )

    def capture(self, records: Iterable[Sequence]) -> Iterator[tuple]:
        """Snapshot each record as it is emitted, so user code can safely mutate it afterwards."""
        if self._mutable:
            return (_snapshot(_as_tuple(record)) for record in records)
        return (
            record if type(record) is tuple else _as_tuple(record) for record in records
        )

    def checked_columns(self, records: Sequence[tuple]) -> list[list]:
        """Transpose captured records into columns, raising an error on a schema mismatch."""
        if set(map(len, records)) != {len(self.schema)}:
            raise TypeError(f"every record must have the fields {self.schema.names}")
        columns = [list(map(itemgetter(i), records)) for i in range(len(self.schema))]
        for values, field in zip(columns, self.schema):
            _validate_values(values, field.name, field.dataType, field.nullable)
        return columns

    def to_batches(self, records: Iterable[Sequence]) -> Iterator[pa.RecordBatch]:
        """Convert records to Arrow batches, adapting the batch size to the record size."""
        snapshots = self.capture(records)
        batch_size = _FIRST_BATCH_ROWS
        while chunk := list(islice(snapshots, batch_size)):
            arrays = map(
                pa.array, self.checked_columns(chunk), self._arrow_schema.types
            )
            batch = pa.record_batch(list(arrays), schema=self._arrow_schema)
            target_rows = len(chunk) * _TARGET_BATCH_BYTES // max(batch.nbytes, 1)
            batch_size = max(1, min(target_rows, 8 * batch_size, _MAX_BATCH_ROWS))
            yield batch


def _as_tuple(record: Sequence) -> tuple:
    if not isinstance(record, (tuple, list)):
        raise TypeError(f"a record must be a tuple or a list, not {record!r}")
    return tuple(record)


def _snapshot(value: Any) -> Any:
    """Recursively copy the mutable parts of ``value``. Much cheaper than ``copy.deepcopy``."""
    if isinstance(value, tuple):
        return tuple(map(_snapshot, value))
    if isinstance(value, (list, np.ndarray)):
        return list(map(_snapshot, value))
    if isinstance(value, dict):
        return {key: _snapshot(item) for key, item in value.items()}
    return bytes(value) if isinstance(value, bytearray) else value


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist(maps_as_pydicts="strict")


def _validate_values(
    values: Sequence, name: str, data_type: DataType, nullable: bool
) -> None:
    accepted = next(
        types
        for spark_type, types in _PYTHON_TYPES
        if isinstance(data_type, spark_type)
    )
    for cls in set(map(type, values)):
        if not (nullable if cls is NoneType else issubclass(cls, accepted)):
            raise TypeError(
                f"{name} is declared {data_type.simpleString()}, got {cls.__name__}"
            )
    if not isinstance(data_type, (ArrayType, MapType, StructType)):
        return

    non_null = [value for value in values if value is not None]
    if isinstance(data_type, ArrayType):
        _validate_values(
            list(chain(*non_null)), name, data_type.elementType, data_type.containsNull
        )
    elif isinstance(data_type, MapType):
        map_values = [item for value in non_null for item in value.values()]
        _validate_values(list(chain(*non_null)), name, data_type.keyType, False)
        _validate_values(
            map_values, name, data_type.valueType, data_type.valueContainsNull
        )
    else:
        for i, field in enumerate(data_type):
            field_values = [
                row[field.name if isinstance(row, dict) else i] for row in non_null
            ]
            _validate_values(
                field_values, f"{name}.{field.name}", field.dataType, field.nullable
            )
