"""Helpers for building small test inputs. All names, addresses and malformed payloads are synthetic."""

import base64
import itertools
import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from changelake.functions.wire import REASON_HEADER
from changelake.tables import (
    CUSTOMERS,
    ENTITIES,
    ID_TYPE,
    ORDERS,
    PRICE_TYPE,
    QUANTITY,
    TABLES,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    Table,
)

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2024, 12, 20, 12)

_ARROW_TYPES = {
    ID_TYPE: pa.int64(),
    QUANTITY: pa.int32(),
    TEXT_TYPE: pa.string(),
    PRICE_TYPE: pa.decimal128(10, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
_MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_timestamp": pa.timestamp("us"),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "headers": pa.list_(pa.struct({"key": pa.string(), "value": pa.binary()})),
    }
)


def _arrow_schema(fields) -> pa.Schema:
    return pa.schema({field.name: _ARROW_TYPES[field.type] for field in fields})


SCHEMAS = {
    "cdc_messages": _MESSAGE_SCHEMA,
    "dlq_messages": _MESSAGE_SCHEMA,
    "schema_registry": pa.schema(
        {
            "schema_id": pa.int64(),
            "subject": pa.string(),
            "schema_version": pa.int32(),
            "schema_text": pa.string(),
        }
    ),
    "source_customers_prior": _arrow_schema(CUSTOMERS.fields),
    **{f"source_{table.name}": _arrow_schema(table.fields) for table in ENTITIES},
    **{f"bronze_{table.name}": _arrow_schema(table.bronze_fields) for table in TABLES},
}

_AVRO_TYPES = {
    ID_TYPE: "long",
    QUANTITY: "int",
    TEXT_TYPE: "string",
    TIMESTAMP_TYPE: "long",
    PRICE_TYPE: {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 10,
        "scale": 2,
    },
}


def avro_record(name: str, **fields) -> dict:
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


def envelope_schema(table: Table) -> dict:
    row_schema = avro_record(
        "Value",
        **{
            field.name.upper(): ["null", _AVRO_TYPES[field.type]]
            for field in table.fields
        },
    )
    source_schema = avro_record("Source", txId=["null", "string"])
    return avro_record(
        "Envelope",
        before=["null", row_schema],
        after=["null", "Value"],
        source=source_schema,
        op="string",
    )


SCHEMA_IDS = {table: 500 + i for i, table in enumerate(TABLES)}
REGISTRY = [
    {
        "schema_id": schema_id,
        "subject": f"{table.topic}-value",
        "schema_version": 1,
        "schema_text": json.dumps(envelope_schema(table)),
    }
    for table, schema_id in SCHEMA_IDS.items()
]


def encode_signed_int(number: int) -> bytes:
    return number.to_bytes(number.bit_length() // 8 + 1, "big", signed=True)


def encode_variable_scale_decimal(unscaled: int, scale: int = 0) -> dict:
    return {
        "scale": scale,
        "value": base64.b64encode(encode_signed_int(unscaled)).decode(),
    }


def encode_avro_long(number: int) -> bytes:
    remaining_bits = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining_bits > 0x7F:
        encoded = encoded + bytes([remaining_bits & 0x7F | 0x80])
        remaining_bits = remaining_bits >> 7
    return encoded + bytes([remaining_bits])


def encode_avro_bytes(content: bytes) -> bytes:
    return encode_avro_long(len(content)) + content


def _encode_avro_optional(value) -> bytes:
    match value:
        case None:
            return encode_avro_long(0)
        case dict():
            return encode_avro_long(1) + b"".join(
                map(_encode_avro_optional, value.values())
            )
        case int():
            return encode_avro_long(1) + encode_avro_long(value)
        case Decimal():
            return encode_avro_long(1) + encode_avro_bytes(
                encode_signed_int(int(value * 100))
            )
    return encode_avro_long(1) + encode_avro_bytes(value.encode())


def encode_wire_format(schema_id: int, datum: bytes) -> bytes:
    return schema_id.to_bytes(5, "big") + datum


def image(table: Table, row: dict | None) -> dict | None:
    """Build a CDC row image with all columns, uppercase names and timestamps as epoch microseconds."""

    def serialize_value(value):
        return (
            (value - EPOCH) // timedelta.resolution
            if isinstance(value, datetime)
            else value
        )

    return (
        None
        if row is None
        else {
            column.upper(): serialize_value(row.get(column)) for column in table.columns
        }
    )


def json_value(
    table: Table,
    op: str,
    before: dict | None,
    after: dict | None,
    tx_id: str | None = "t1",
) -> bytes:
    envelope = {
        "before": image(table, before),
        "after": image(table, after),
        "source": {"txId": tx_id},
        "op": op,
    }
    return json.dumps(envelope, default=float, ensure_ascii=False).encode()


def avro_value(
    table: Table,
    op: str,
    before: dict | None,
    after: dict | None,
    tx_id: str | None = "t1",
) -> bytes:
    optional_fields = [image(table, before), image(table, after), tx_id]
    return encode_wire_format(
        SCHEMA_IDS[table],
        b"".join(map(_encode_avro_optional, optional_fields))
        + encode_avro_bytes(op.encode()),
    )


def message(
    value: bytes | str | None,
    offset: int,
    topic: str = ORDERS.topic,
    at: datetime = NOON,
    **overrides,
) -> dict:
    value_bytes = value.encode() if isinstance(value, str) else value
    position = {"topic": topic, "msg_partition": 0, "msg_offset": offset}
    return position | {"msg_timestamp": at, "msg_value": value_bytes} | overrides


def make_dead_letter(
    value: bytes | str | None,
    offset: int,
    reason: str | None = None,
    table: Table = ORDERS,
    **overrides,
) -> dict:
    headers = (
        None if reason is None else [{"key": REASON_HEADER, "value": reason.encode()}]
    )
    return message(
        value, offset, table.dead_letter_topic, **({"headers": headers} | overrides)
    )


def change(
    op: str, offset: int, at: datetime | None = None, partition: int = 0, **row
) -> dict:
    """Build a bronze row. The ingestion time defaults to ``offset`` minutes after ``NOON``."""
    ingested_at = at or NOON + timedelta(minutes=offset)
    return row | {
        "_op": op,
        "_ingested_at": ingested_at,
        "_partition": partition,
        "_offset": offset,
    }


def to_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[name]), schema=_ddl(name)
    )


def _ddl(name: str):
    arrow_to_sql = {
        arrow_type: sql_type for sql_type, arrow_type in _ARROW_TYPES.items()
    } | {pa.binary(): "binary"}
    headers_type = "array<struct<key: string, value: binary>>"
    return ", ".join(
        f"{field.name} {arrow_to_sql.get(field.type, headers_type)}"
        for field in SCHEMAS[name]
    )


_file_counter = itertools.count()


def append_parquet_file(directory: Path, name: str, rows: list[dict]) -> str:
    """Add a Parquet file with the schema of input ``name`` to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = directory / f".{next(_file_counter):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), temp_path)
    temp_path.rename(directory / temp_path.name[1:])
    return str(directory)


def write_dataset(directory: Path, **tables: list[dict]) -> str:
    """Write a dataset with three files per table. The registry defaults to ``REGISTRY``, other tables to empty."""
    tables.setdefault("schema_registry", REGISTRY)
    for name, file_index in itertools.product(SCHEMAS, range(3)):
        append_parquet_file(
            directory / f"{name}.parquet", name, tables.get(name, [])[file_index::3]
        )
    return str(directory)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
