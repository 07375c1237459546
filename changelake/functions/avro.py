"""Decode Avro data to JSON, so that both wire formats share one set of Spark expressions.

``from_avro`` needs an extra package and one schema per column, whereas a topic mixes schema
versions. This Arrow UDF looks up the schema by ID and decodes all messages with that schema
together, field by field, using vectorized operations.
"""

import base64
import json
import sys
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value with the UDF, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_TYPE = pa.large_binary()


def avro_to_json(
    datum: Column,
    schema_id: Column,
    schemas: Mapping[int, str],
    truncation_suffix: str | None = None,
) -> Column:
    """Decode a binary Avro datum to JSON bytes. ``schemas`` maps schema IDs to schema JSON strings.

    Bytes become base64 strings, and decimals become ``{logicalType, scale, value}``. The result is null
    if the datum is truncated or corrupt, if its schema is unknown or invalid, or if it contains an array
    or a map, which no captured column produces. If ``truncation_suffix`` is set, a truncated datum keeps
    its complete fields instead, and its incomplete records are closed with that suffix.
    """

    @arrow_udf("binary")
    def render_avro(data: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_batch_to_json(data, schema_ids, schemas, truncation_suffix)

    return render_avro(datum, schema_id)


def decode_batch_to_json(
    data: pa.Array,
    schema_ids: pa.Array,
    schemas: Mapping[int, str],
    truncation_suffix: str | None = None,
) -> pa.Array:
    """Decode one Arrow batch of Avro data to JSON. See :func:`avro_to_json`."""
    ids = schema_ids.fill_null(-1).to_numpy()
    groups = []
    for schema_id in schemas.keys() & set(np.unique(ids).tolist()):
        rows = np.flatnonzero(ids == schema_id)
        reader = _BatchReader(
            data.take(rows).fill_null(b"").cast(_BINARY_TYPE), truncation_suffix
        )
        try:
            json_values = _decode_value(
                _resolve_schema(json.loads(schemas[schema_id]), {}, ""),
                reader,
                np.arange(len(rows)),
            )
        except (ValueError, KeyError, TypeError, RecursionError):
            continue
        groups.append(
            (rows, json_values)
            if truncation_suffix
            else (rows[~reader.broken], json_values.filter(~reader.broken))
        )
    return _scatter(groups, len(data)).cast(data.type)


class _BatchReader:
    """Vectorized reader with one offset per message. An out-of-bounds read flags that message in ``broken``."""

    def __init__(self, data: pa.Array, truncation_suffix: str | None):
        self.cut_ending = truncation_suffix
        _, offsets_buffer, self.buffer = data.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(data) + 1)
        self.bytes = np.append(np.frombuffer(self.buffer, np.uint8), np.uint8(0))
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.broken = np.zeros(len(data), bool)

    def integers(self, rows: np.ndarray) -> np.ndarray:
        """Read a variable-length zigzag integer from each of ``rows``."""
        position = self.position[rows]
        end = self.end[rows]
        value = np.zeros(len(rows), np.uint64)
        has_more = np.ones(len(rows), bool)
        for shift in range(0, 64, 7):
            byte = self.bytes[np.minimum(position, end)] * has_more
            value |= (byte & 0x7F).astype(np.uint64) << shift
            position += has_more
            has_more = byte > 0x7F
            if not has_more.any():
                break
        self.broken[rows] |= has_more | (position > end)
        self.position[rows] = np.minimum(position, end)
        return (value >> 1).astype(np.int64) ^ -(value & 1).astype(np.int64)

    def chunks(self, rows: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """Read ``sizes`` bytes from each of ``rows``."""
        start = self.position[rows]
        in_bounds = (sizes >= 0) & (sizes <= self.end[rows] - start)
        self.broken[rows] |= ~in_bounds
        self.position[rows] = stop = start + sizes * in_bounds
        offsets_buffer = pa.py_buffer(np.column_stack([start, stop]).ravel())
        chunks_and_gaps = pa.Array.from_buffers(
            _BINARY_TYPE, 2 * len(rows) - 1, [None, offsets_buffer, self.buffer]
        )
        return chunks_and_gaps[::2]


def _resolve_schema(
    schema: str | list | dict, named_types: dict, namespace: str
) -> dict:
    """Normalize every type to a dict and resolve named type references to their definitions."""
    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [
                _resolve_schema(branch, named_types, namespace) for branch in schema
            ],
        }
    if isinstance(schema, str):
        return (
            named_types.get(f"{namespace}.{schema}")
            or named_types.get(schema)
            or {"type": schema}
        )
    if "name" in schema:
        qualifier, _, name = schema["name"].rpartition(".")
        namespace = qualifier or schema.get("namespace", namespace)
        named_types[f"{namespace}.{name}"] = schema
    if schema["type"] == "record":
        for field in schema["fields"]:
            field["type"] = _resolve_schema(field["type"], named_types, namespace)
    return schema


def _decode_value(schema: dict, reader: _BatchReader, rows: np.ndarray) -> pa.Array:
    """Decode the next value in each of ``rows`` to JSON."""
    json_values = _decode_by_type(schema, reader, rows)
    null_if_malformed = reader.cut_ending and schema["type"] not in ("record", "union")
    return (
        pc.if_else(reader.broken[rows], None, json_values)
        if null_if_malformed
        else json_values
    )


def _decode_by_type(schema: dict, reader: _BatchReader, rows: np.ndarray) -> pa.Array:
    match schema["type"]:
        case "null":
            return _concat(len(rows), b"null")
        case "boolean":
            return _concat(
                len(rows), pa.array(reader.integers(rows) != 0).cast(pa.string())
            )
        case "int" | "long":
            return _concat(len(rows), pa.array(reader.integers(rows)).cast(pa.string()))
        case "float" | "double":
            dtype = np.dtype("<f4" if schema["type"] == "float" else "<f8")
            return _decode_floats(reader.chunks(rows, dtype.itemsize), dtype)
        case "string":
            return _concat(
                len(rows),
                b'"',
                _escape_json(reader.chunks(rows, reader.integers(rows))),
                b'"',
            )
        case "bytes" | "fixed":
            sizes = (
                schema["size"] if schema["type"] == "fixed" else reader.integers(rows)
            )
            return _decode_bytes(reader.chunks(rows, sizes), schema)
        case "enum":
            symbols = pa.array(
                [json.dumps(symbol) for symbol in schema["symbols"]], _BINARY_TYPE
            )
            return symbols.take(
                _read_choice_indices(reader, rows, len(symbols)).clip(0)
            )
        case "union":
            branch_indices = _read_choice_indices(reader, rows, len(schema["branches"]))
            groups = [
                (positions, _decode_value(branch, reader, rows[positions]))
                for index, branch in enumerate(schema["branches"])
                if len(positions := np.flatnonzero(branch_indices == index))
            ]
            return _scatter(groups, len(rows))
        case "record":
            members = []
            for field in schema["fields"]:
                key_prefix = ("," if members else "") + json.dumps(field["name"]) + ":"
                members.append(
                    (key_prefix.encode(), _decode_value(field["type"], reader, rows))
                )
            if not (reader.cut_ending and members):
                return _concat(len(rows), b"{", *chain(*members), b"}")
            first, *rest = (_concat(len(rows), *member) for member in members)
            suffix = pc.if_else(reader.broken[rows], reader.cut_ending, "}")
            return _concat(
                len(rows),
                b"{",
                first,
                *(member.fill_null(b"") for member in rest),
                suffix,
            )
        case _:
            reader.broken[rows] = True
            return pa.nulls(len(rows), _BINARY_TYPE)


def _read_choice_indices(
    reader: _BatchReader, rows: np.ndarray, num_choices: int
) -> np.ndarray:
    """Read a union branch or enum symbol index from each of ``rows``; -1 for malformed messages."""
    indices = reader.integers(rows)
    reader.broken[rows] |= (indices < 0) | (indices >= num_choices)
    return np.where(reader.broken[rows], -1, indices)


def _decode_floats(chunks: pa.Array, dtype: np.dtype) -> pa.Array:
    """Decode floats to JSON numbers. Infinity and NaN become null because JSON can't represent them."""
    values = np.array(chunks.to_pylist(), f"S{dtype.itemsize}").view(dtype)
    return _concat(
        len(values), pa.array(np.where(np.isfinite(values), values.astype(str), "null"))
    )


def _decode_bytes(chunks: pa.Array, schema: dict) -> pa.Array:
    """Convert bytes to base64 JSON values, padding each to a multiple of three bytes to encode the batch in one call."""
    pad_lengths = -pc.binary_length(chunks).to_numpy() % 3
    _, offsets_buffer, data = _concat(
        len(chunks), chunks, pc.binary_repeat(b"\0", pad_lengths)
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(chunks) + 1)
    base64_bytes = np.frombuffer(
        bytearray(base64.b64encode(data[: offsets[-1]])), np.uint8
    )
    offsets = offsets // 3 * 4
    for pad_position in (1, 2):
        base64_bytes[offsets[1:][pad_lengths >= pad_position] - pad_position] = ord("=")
    encoded = pa.Array.from_buffers(
        _BINARY_TYPE,
        len(chunks),
        [None, pa.py_buffer(offsets), pa.py_buffer(base64_bytes)],
    )
    if schema.get("logicalType") == "decimal":
        prefix = b'{"logicalType":"decimal","scale":%d,"value":"' % schema.get(
            "scale", 0
        )
        return _concat(len(chunks), prefix, encoded, b'"}')
    return _concat(len(chunks), b'"', encoded, b'"')


def _escape_json(strings: pa.Array) -> pa.Array:
    """Escape special characters in JSON strings: backslashes first, then quotes and control bytes."""
    raw_bytes = np.frombuffer(strings.buffers()[2], np.uint8)
    special_bytes = raw_bytes[
        (raw_bytes == ord("\\")) | (raw_bytes == ord('"')) | (raw_bytes < ord(" "))
    ]
    for byte in np.unique(special_bytes)[::-1]:
        strings = pc.replace_substring(strings, bytes([byte]), b"\\u%04x" % byte)
    return strings


def _concat(num_rows: int, *parts: bytes | pa.Array) -> pa.Array:
    binary_parts = [
        (
            pa.scalar(part, _BINARY_TYPE)
            if isinstance(part, bytes)
            else part.cast(_BINARY_TYPE)
        )
        for part in parts
    ]
    return pc.binary_join_element_wise(
        *binary_parts, pa.repeat(pa.scalar(b"", _BINARY_TYPE), num_rows)
    )


def _scatter(groups: list[tuple[np.ndarray, pa.Array]], num_rows: int) -> pa.Array:
    """Scatter (indices, values) groups into one array, leaving all other positions null."""
    if not groups:
        return pa.nulls(num_rows, _BINARY_TYPE)
    target_indices = np.concatenate([target_indices for target_indices, _ in groups])
    source_indices = np.full(num_rows, -1)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays([values for _, values in groups]).take(
        pa.array(source_indices, mask=source_indices < 0)
    )
