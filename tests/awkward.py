"""Generate a small random dataset with a high proportion of edge cases.

Low-cardinality keys and timestamps make ties, duplicates and re-inserts frequent. Any column may be
null, IDs require 64 bits, and one timestamp falls in a DST gap in the test session's time zone. All
data, including the corrupted messages, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from changelake.functions.wire import REASON_HEADER
from changelake.tables import (
    CUSTOMERS,
    ENTITIES,
    ID_TYPE,
    PRICE_TYPE,
    QUANTITY,
    STATUSES,
    TABLES,
    TIMESTAMP_TYPE,
    Table,
)
from tests.building import (
    avro_value,
    encode_wire_format,
    json_value,
    message,
    encode_variable_scale_decimal,
)

_IDS = [1, 1, 1, 1, 0, -4, 2**53 + 1, 2**62, *range(2, 14)]
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 16),
    datetime(2024, 12, 19, 12),
    datetime(2024, 12, 21),
    datetime(2024, 12, 23),
    datetime(2024, 12, 25),
]
_DELAYS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, -1, 1, 1_500_000, 300_000_000, 600_000_001)
]
_TEXTS = [
    "a",
    "a",
    "A",
    " a",
    "",
    "b|c",
    'say "hi"\\\t\r\n',
    "é" * 20,
    "😀" * 21,
    "x" * 501,
]
_VALUES_BY_TYPE = {
    ID_TYPE: _IDS,
    QUANTITY: [0, 1, 2, 5, -3, 99_999, 100_000, 2**31 - 1, -(2**31)],
    PRICE_TYPE: [
        Decimal(text) for text in ("0.00", "0.01", "19.99", "-2.50", "99999999.99")
    ],
}
_VALUES_BY_COLUMN = {
    "order_id": [*_IDS, *range(14, 60)],
    "order_status": [*STATUSES * 4, "pending", "SHIPPED ", ""],
    "email": ["", " ", " ANN@mail.example ", "ann@mail.example", "É@mail.example"]
    + [f"u{i}@mail.example" for i in range(90)],
    "mobile": ["", "n/a", "+1 555-0100", "15550100", *map(str, range(300))],
}
_MALFORMED_PAYLOADS = [
    None,
    None,
    None,
    b"",
    b"ping",
    b"[1]",
    b"1.0",
    b'{"op":"d","before":{}}',
    b'{"op":"c","after":"x"}',
    b'{"after":{"a":"\xff"}}',
    b"\x00\x01",
    encode_wire_format(2**32 - 1, b"\x02"),
]
_INVALID_FIELD_VALUES = [
    "12",
    "n/a",
    1.5,
    2.0,
    True,
    [1],
    {},
    10**20,
    encode_variable_scale_decimal(1200, 2),
    encode_variable_scale_decimal(5, 1),
    encode_variable_scale_decimal(7),
]
_ERROR_REASONS = [
    b"ParseError: at 7",
    b"ParseError: at 9",
    b"null message value",
    b"",
    b"bad \xed\xa0\x80: \xf0\x9f",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        f"bronze_{table.name}": _generate_bronze_rows(rng, table) for table in TABLES
    }
    for table in ENTITIES:
        tables[f"source_{table.name}"] = _generate_extract_rows(
            rng, table, tables[f"bronze_{table.name}"]
        )
    tables["source_customers_prior"] = _generate_extract_rows(
        rng, CUSTOMERS, tables["bronze_customers"]
    )
    tables["cdc_messages"] = [
        *_generate_messages(rng),
        message(b'{"after":{"beat":1}}', 0, "heartbeat"),
    ]
    tables["dlq_messages"] = [
        msg | {"topic": f"dlq.{msg['topic']}", "headers": _generate_headers(rng)}
        for msg in (*_generate_messages(rng), message(b"?", 0, "cdc.OTHER.ORDERS"))
    ]
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_TIMESTAMPS) + rng.choice(_DELAYS)


def _row(rng: random.Random, table: Table) -> dict:
    def generate_value(field):
        if rng.random() < 0.08:
            return None
        if field.type == TIMESTAMP_TYPE:
            return _random_timestamp(rng)
        return rng.choice(
            _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE.get(field.type, _TEXTS)
        )

    return {field.name: generate_value(field) for field in table.fields}


def _generate_bronze_rows(rng: random.Random, table: Table) -> list[dict]:
    num_rows = 400 if table.name == "orders" else 70
    rows_by_position = {}
    for _ in range(num_rows):
        position = {"_partition": rng.randrange(2)}
        position["_offset"] = rng.randrange(num_rows) + rng.choice([0, 0, 0, 2**40])
        row = (
            _row(rng, table)
            | position
            | {"_op": rng.choice(["c", "c", "u", "u", "u", "r", "delete", "D"])}
        )
        if rows_by_position and rng.random() < 0.3:
            row = rng.choice(list(rows_by_position.values())) | rng.choice(
                [{}, position]
            )
        row["_ingested_at"] = _random_timestamp(rng)
        rows_by_position[row["_ingested_at"], row["_offset"], row["_partition"]] = row
    rows = list(rows_by_position.values())
    return rows + rng.choices(rows, k=num_rows // 10)


def _generate_extract_rows(
    rng: random.Random, table: Table, bronze_rows: list[dict]
) -> list[dict]:
    valid_rows = [
        row
        for row in bronze_rows
        if all(row[field.name] is not None for field in table.fields if field.required)
    ]
    return list(
        {
            row[table.id_column]: row
            for row in rng.sample(valid_rows, len(valid_rows) // 2)
        }.values()
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for table in TABLES:
        value, last_row = None, _row(rng, table)
        for i in range(160 if table.name == "orders" else 40):
            if rng.random() < 0.25:
                value = rng.choice(_MALFORMED_PAYLOADS)
            elif rng.random() < 0.9:
                op = rng.choice(["c", "u", "u", "u", "d", "d", "", "delete"])
                before = rng.choice([last_row, last_row, _row(rng, table), None])
                last_row = last_row | dict(
                    rng.sample(list(_row(rng, table).items()), 2)
                )
                encode = rng.choice([json_value, avro_value])
                value = encode(
                    table,
                    op,
                    before,
                    None if op == "d" else last_row,
                    rng.choice(["a", "A", "", None]),
                )
                if encode is json_value and rng.random() < 0.4:
                    value = _corrupt_payload(rng, value)
            metadata = {
                "msg_partition": rng.randrange(2),
                "msg_key": rng.choice([b"1", b"2", b"", None]),
            }
            messages.append(
                message(
                    value, i * 3000, table.topic, _random_timestamp(rng), **metadata
                )
            )
    return messages


def _corrupt_payload(rng: random.Random, value: bytes) -> bytes:
    envelope = json.loads(value)
    for row in filter(None, (envelope["before"], envelope["after"])):
        field_to_corrupt, field_to_rename = rng.sample(list(row), 2)
        row[field_to_corrupt] = rng.choice(_INVALID_FIELD_VALUES)
        row[rng.choice([field_to_rename.lower(), "Extra.Field", "_op"])] = row.pop(
            field_to_rename
        )
    return json.dumps(envelope).encode()


def _generate_headers(rng: random.Random) -> list[dict] | None:
    keys = rng.choices(
        [REASON_HEADER, REASON_HEADER, REASON_HEADER.upper()], k=rng.randrange(3)
    )
    return [
        {"key": key, "value": rng.choice(_ERROR_REASONS)} for key in keys
    ] or rng.choice([None, []])
