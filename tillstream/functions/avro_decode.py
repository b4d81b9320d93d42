"""Avro binary decoding as a vectorized Arrow UDF.

Spark's ``from_avro`` requires an extra package and accepts one writer schema, while a topic can contain several.
This module decodes all records that share a schema in an Arrow batch together, field by field, with one NumPy
cursor per record to avoid per-row Python code. Fields outside the reader schema are validated but not materialized.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from tillstream.functions.avro_schema import AvroType, can_read, spark_type
from tillstream.functions.avro_skip import build_skip_fn, scan_value_bounds

# One vectorized pass costs about as much as scanning this many values sequentially.
_VECTORIZE_THRESHOLD = 256


def decode(
    body: Column,
    schema_id: Column,
    writers: dict[int, AvroType],
    reader_type: StructType,
) -> Column:
    """Decode the record at the start of ``body`` into ``reader_type``, using writer schema ``writers[schema_id]``.

    Fields are matched by name; those missing from the writer schema use the ``default`` in their metadata, or null.
    Returns null if the schema ID is unknown, the writer schema is incompatible with ``reader_type``, or the body
    does not begin with a complete, valid record.
    """
    writers = {
        writer_id: writer
        for writer_id, writer in writers.items()
        if can_read(reader_type, spark_type(writer))
    }

    def decode_avro(bodies: pa.Array, ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(-1).to_numpy()
        chunks = [pa.nulls(1, to_arrow_type(reader_type))]
        take_indices = np.zeros(len(ids), np.int64)
        offset = 1
        for writer_id in writers.keys() & np.unique(ids).tolist():
            rows = np.flatnonzero(ids == writer_id)
            cursors = _Cursors.over(bodies.take(rows))
            chunks.append(
                _cast_to_reader_type(
                    _read_values(writers[writer_id], cursors, reader_type), reader_type
                )
            )
            take_indices[rows] = np.where(
                cursors.broken, 0, offset + np.arange(len(rows))
            )
            offset += len(rows)
        return pa.concat_arrays(chunks).take(take_indices)

    type_without_metadata = from_arrow_type(to_arrow_type(reader_type))
    return F.arrow_udf(decode_avro, type_without_metadata)(body, schema_id)


class _Cursors:
    """Read positions for a batch of records. A cursor that hits invalid data is marked broken and stops advancing."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, start, end
        self.broken = np.zeros(len(start), bool)

    @classmethod
    def over(cls, bodies: pa.Array) -> "_Cursors":
        _, offsets, data = bodies.fill_null(b"").cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        # Pad the buffer so a broken cursor at the end cannot read out of bounds.
        return cls(
            np.pad(np.frombuffer(data, np.uint8), (0, 8)),
            offsets[:-1].copy(),
            offsets[1:],
        )

    def on(self, rows: np.ndarray, read_fn):
        """Apply ``read_fn`` only to the records indexed by ``rows``."""
        subset = _Cursors(self.data, self.at[rows], self.end[rows])
        result = read_fn(subset)
        self.at[rows] = subset.at
        self.broken[rows] |= subset.broken
        return result

    def skip(self, size) -> np.ndarray:
        """Advance by ``size`` bytes and return the previous positions."""
        start = self.at
        self.broken |= (size < 0) | (size > self.end - start)
        self.at = start + np.where(self.broken, 0, size)
        return start

    def long(self) -> np.ndarray:
        zigzag = self._varint(bytes_left=10)
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def within(self, values: np.ndarray, low: int, high: int) -> np.ndarray:
        """Mark cursors with values outside ``[low, high]`` as broken. Return ``values``, with 0 for broken cursors."""
        self.broken |= (values < low) | (values > high)
        return np.where(self.broken, 0, values)

    def binary(self, size) -> pa.Array:
        # The offsets split the buffer into alternating values and gaps, and Arrow copies only the values.
        offsets = np.append(np.column_stack([self.skip(size), self.at]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(np.arange(0, len(slices), 2))

    def _varint(self, bytes_left: int) -> np.ndarray:
        byte = self.data[self.skip(1)].astype(np.uint64)
        if bytes_left == 1:
            self.broken |= byte > 1
        continuation_rows = np.flatnonzero((byte > 127) & ~self.broken)
        value = byte & np.uint64(127)
        if len(continuation_rows):
            value[continuation_rows] |= self.on(
                continuation_rows, lambda subset: subset._varint(bytes_left - 1)
            ) << np.uint64(7)
        return value


def _read_values(
    schema: AvroType, cursors: _Cursors, reader_type: DataType | None
) -> pa.Array:
    """Read one value per record. Data outside ``reader_type`` is only validated and may be returned as null."""
    match schema.kind:
        case "record":
            reader_fields = {field.name: field.dataType for field in reader_type or []}
            columns = [
                _read_values(field_type, cursors, reader_fields.get(name))
                for name, field_type in schema.fields.items()
            ]
            return pa.StructArray.from_arrays(columns, list(schema.fields))
        case "array" | "map" if reader_type is None:
            deque(_iter_array_chunks(schema.inner, cursors, None), maxlen=0)
            return pa.nulls(len(cursors.at))
        case "float" | "double" | "bytes" if reader_type is None:
            cursors.skip({"float": 4, "double": 8}.get(schema.kind) or cursors.long())
            return pa.nulls(len(cursors.at))
        case "array":
            return pa.ListArray.from_arrays(
                *_read_arrays(schema.inner, cursors, reader_type.elementType)
            )
        case "map":
            entry_type = (
                StructType()
                .add("key", reader_type.keyType)
                .add("value", reader_type.valueType)
            )
            offsets, entries = _read_arrays(schema.inner, cursors, entry_type)
            return pa.MapArray.from_arrays(offsets, *entries.flatten())
        case "optional":
            present = cursors.within(cursors.long(), 0, 1) != schema.null_branch
            values = cursors.on(
                np.flatnonzero(present),
                lambda subset: _read_values(schema.inner, subset, reader_type),
            )
            return values.take(pa.array(np.cumsum(present) - 1, mask=~present))
        case "string":
            return _decode_utf8(cursors.binary(cursors.long()), cursors)
        case "bytes":
            return cursors.binary(cursors.long())
        case "int":
            return pa.array(
                cursors.within(cursors.long(), -(2**31), 2**31 - 1).astype(np.int32)
            )
        case "long":
            return pa.array(cursors.long())
        case "float" | "double":
            size = 4 if schema.kind == "float" else 8
            return pa.array(
                cursors.data[cursors.skip(size)[:, None] + np.arange(size)]
                .ravel()
                .view(f"<f{size}")
            )
        case "boolean":
            return pa.array(cursors.within(cursors.data[cursors.skip(1)], 0, 1) == 1)
        case "enum":
            return pa.array(schema.symbols).take(
                cursors.within(cursors.long(), 0, len(schema.symbols) - 1)
            )
        case _:
            return cursors.binary(schema.size)


def _read_arrays(
    schema: AvroType, cursors: _Cursors, reader_type: DataType
) -> tuple[pa.Array, pa.Array]:
    """Read one array per record and return the list offsets and flattened values."""
    parent_indices, values = zip(*_iter_array_chunks(schema, cursors, reader_type))
    parent_indices = np.concatenate(parent_indices)
    offsets = np.append(
        0, np.cumsum(np.bincount(parent_indices, minlength=len(cursors.at)))
    )
    return pa.array(offsets, pa.int32()), pa.concat_arrays(values).take(
        np.argsort(parent_indices, kind="stable")
    )


def _iter_array_chunks(
    schema: AvroType, cursors: _Cursors, reader_type: DataType | None
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Read one array per record, yielding chunks of (parent record indices, values).

    While many arrays are unfinished, each pass reads the next value from each. The last few are scanned sequentially
    and their remaining values decoded in one pass, so an unusually long array does not add extra passes.
    """
    rows = np.arange(len(cursors.at))
    left_in_block = np.zeros(len(rows), np.int64)
    while len(rows) > _VECTORIZE_THRESHOLD:
        block_start_rows = rows[left_in_block[rows] == 0]
        if len(block_start_rows):
            left_in_block[block_start_rows] = cursors.on(
                block_start_rows, _read_block_count
            )
        rows = rows[(left_in_block[rows] > 0) & ~cursors.broken[rows]]
        yield rows, cursors.on(
            rows, lambda subset: _read_values(schema, subset, reader_type)
        )
        left_in_block[rows] -= 1
    parent_indices, value_cursors = _scan_remaining_values(
        schema, cursors, rows[~cursors.broken[rows]], left_in_block
    )
    yield parent_indices, _read_values(schema, value_cursors, reader_type)
    cursors.broken[parent_indices[value_cursors.broken]] = True


def _scan_remaining_values(
    schema: AvroType, cursors: _Cursors, rows: np.ndarray, left_in_block: np.ndarray
) -> tuple[np.ndarray, _Cursors]:
    """Advance the cursors of ``rows`` past their arrays. Return a parent record index and cursor per skipped value."""
    data = memoryview(cursors.data)
    skip_fn = build_skip_fn(schema)
    parent_indices = []
    bounds = []
    for row in rows:
        try:
            row_bounds, end = scan_value_bounds(
                data[: cursors.end[row]],
                int(cursors.at[row]),
                left_in_block[row],
                skip_fn,
            )
        except IndexError:
            cursors.broken[row] = True
        else:
            cursors.at[row] = end
            parent_indices += [row] * len(row_bounds)
            bounds += row_bounds
    return np.array(parent_indices, np.int64), _Cursors(
        cursors.data, *np.array(bounds, np.int64).reshape(-1, 2).T
    )


def _read_block_count(cursors: _Cursors) -> np.ndarray:
    """Read each block's item count. A negative count is followed by a byte size, which is only useful for skipping."""
    count = cursors.long()
    cursors.on(np.flatnonzero(count < 0), _Cursors.long)
    return cursors.within(np.abs(count), 0, cursors.end - cursors.at)


def _decode_utf8(values: pa.Array, cursors: _Cursors) -> pa.Array:
    """Decode UTF-8 values. Arrow validates a whole array at once, so bisect to find the rare invalid values."""

    def decode_slice(start: int, count: int) -> pa.Array:
        try:
            return values.slice(start, count).cast(pa.large_string())
        except pa.ArrowInvalid:
            if count > 1:
                return pa.concat_arrays(
                    [
                        decode_slice(start, count // 2),
                        decode_slice(start + count // 2, count - count // 2),
                    ]
                )
            cursors.broken[start] = True
            return pa.array([""], pa.large_string())

    return decode_slice(0, len(values))


def _cast_to_reader_type(values: pa.Array, reader_type: DataType) -> pa.Array:
    """Cast values from the writer schema to the reader type, filling missing fields with their defaults."""
    if isinstance(reader_type, StructType):
        columns = [
            (
                _cast_to_reader_type(values.field(field.name), field.dataType)
                if values.type.get_field_index(field.name) >= 0
                else pa.repeat(
                    pa.scalar(
                        field.metadata.get("default"), to_arrow_type(field.dataType)
                    ),
                    len(values),
                )
            )
            for field in reader_type
        ]
        values = pa.StructArray.from_arrays(
            columns, reader_type.names, mask=values.is_null()
        )
    elif isinstance(reader_type, ArrayType):
        elements = _cast_to_reader_type(values.values, reader_type.elementType)
        values = pa.ListArray.from_arrays(
            values.offsets, elements, mask=values.is_null()
        )
    elif isinstance(reader_type, MapType):
        # Cast the keys separately, because Arrow aborts when casting them as part of the map.
        entries = values.keys.cast(pa.string()), _cast_to_reader_type(
            values.items, reader_type.valueType
        )
        values = pa.MapArray.from_arrays(
            values.offsets, *entries, mask=values.is_null()
        )
    return values.cast(to_arrow_type(reader_type), safe=False)
