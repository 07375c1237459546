"""Row-by-row Python reference implementations of the queries that can't be expressed in SQL."""

import base64
import io
import json
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from changelake.functions.wire import REASON_HEADER
from changelake.tables import (
    CATEGORIES,
    CUSTOMERS,
    ID_TYPE,
    LINKS,
    ORDERS,
    PRICE_TYPE,
    PRODUCTS,
    QUANTITY,
    TABLES,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    Table,
)
from tests.building import EPOCH, read_input

UNDECODABLE = object()


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def position(row: dict) -> tuple:
    return (
        row["_ingested_at"],
        row["_offset"],
        row["_partition"],
        row.get("is_new", False),
    )


def get_latest_rows(rows, keys) -> list[dict]:
    return [
        max(group, key=position)
        for group in group_by(
            rows, lambda row: tuple(row[key] for key in keys)
        ).values()
    ]


def silver_rows(rows, table: Table) -> list[dict]:
    if table is ORDERS:
        return get_latest_rows(
            [row for row in rows if row["_op"] != "delete"],
            ["order_id", "order_status"],
        )
    return [row for row in get_latest_rows(rows, table.key) if row["_op"] != "delete"]


def read_avro(schema_text: str, datum: bytes):
    stream, record_schemas = io.BytesIO(datum), {}

    def register_record_schema(node: dict) -> dict:
        return (
            record_schemas.setdefault(node["name"], node)
            if node["type"] == "record"
            else node
        )

    def read_bytes(size: int) -> bytes:
        if len(content := stream.read(size)) != size:
            raise ValueError("cut off")
        return content

    def read_long(shift: int = 0, low_bits: int = 0) -> int:
        (byte,) = read_bytes(1)
        bits = low_bits | (byte & 0x7F) << shift
        return read_long(shift + 7, bits) if byte > 0x7F else (bits >> 1) ^ -(bits & 1)

    def read_value(schema):
        match schema:
            case list():
                return read_value(dict(enumerate(schema))[read_long()])
            case {"type": "record"}:
                return {
                    field["name"]: read_value(field["type"])
                    for field in schema["fields"]
                }
            case {"logicalType": "decimal"}:
                return Decimal(
                    int.from_bytes(read_bytes(read_long()), signed=True)
                ).scaleb(-schema["scale"])
            case "null":
                return None
            case "int" | "long":
                return read_long()
            case "string":
                return read_bytes(read_long()).decode()
            case "bytes":
                return base64.b64encode(read_bytes(read_long())).decode()
        return read_value(record_schemas[schema])

    return read_value(json.loads(schema_text, object_hook=register_record_schema))


def coerce_value(value, column_type: str):
    def decode_unscaled(encoded: str) -> int:
        content = base64.b64decode(encoded, validate=True)
        return int.from_bytes(content or None, signed=True)

    try:
        if (
            column_type == ID_TYPE
            and type(value) is dict
            and type(value["scale"]) is int
        ):
            exact_value = (
                decode_unscaled(value["value"]) / Fraction(10) ** value["scale"]
            )
            value = int(exact_value) if exact_value.denominator == 1 else None
        if column_type == PRICE_TYPE and type(value) in (int, Decimal, str):
            price = (
                Decimal(decode_unscaled(value)) / 100
                if type(value) is str
                else Decimal(value)
            )
            price = price.quantize(Decimal("0.01"), ROUND_HALF_UP)
            return price if abs(price) < 10**8 else None
        if column_type == TIMESTAMP_TYPE and type(value) is int:
            return EPOCH + timedelta(microseconds=value)
    except (ArithmeticError, KeyError, TypeError, ValueError):
        return None
    if column_type in (ID_TYPE, QUANTITY) and type(value) is int:
        bound = 2**63 if column_type == ID_TYPE else 2**31
        return value if -bound <= value < bound else None
    return value if column_type == TEXT_TYPE and type(value) is str else None


def get_field(image: dict, name: str):
    return image.get(name.upper(), image.get(name))


def is_row_image(image) -> bool:
    return type(image) is dict and len(image) > 0


@dataclass
class DecodedMessage:
    """A topic message and its decoded value."""

    table: Table | None
    topic: str
    partition: int
    offset: int
    time: datetime
    key: bytes | None
    value: bytes | None
    headers: list | None
    content: object

    def __getitem__(self, name: str):
        return self.content.get(name) if type(self.content) is dict else None

    @property
    def payload(self):
        return self["before" if self["op"] == "d" else "after"]

    @property
    def operation(self) -> str | None:
        return (
            {"d": "delete", "": "r", None: "r"}.get(self["op"], self["op"])
            if is_row_image(self.payload)
            else None
        )

    @property
    def rejection(self) -> str | None:
        def get_type_name(value) -> str:
            return "float" if type(value) is Decimal else type(value).__name__

        rules = [
            (self.operation, None),
            (self.value is None, "null message value"),
            (self.content is UNDECODABLE, "ParseError"),
            (
                type(self.content) is not dict,
                f"envelope is not a dict (got {get_type_name(self.content)})",
            ),
            (
                self.payload,
                f"payload is not a dict (got {get_type_name(self.payload)})",
            ),
            (self["op"] == "d", "delete op missing 'before' payload"),
            (True, f"no 'after' payload for op='{self['op']}'"),
        ]
        return next(reason for condition, reason in rules if condition)

    @property
    def stated_reason(self) -> str:
        values = [None] + [
            header["value"]
            for header in self.headers or []
            if header["key"] == REASON_HEADER
        ]
        return "unknown" if values[-1] is None else values[-1].decode(errors="replace")

    def row(self, image: dict | None = None) -> dict:
        image = image or self.payload
        return {
            field.name: coerce_value(get_field(image, field.name), field.type)
            for field in self.table.fields
        }

    def bronze_row(self) -> dict:
        metadata = {
            "_ingested_at": self.time,
            "_partition": self.partition,
            "_offset": self.offset,
        }
        return self.row() | {"_op": self.operation} | metadata


@cache
def all_sent(data_dir: str, name: str = "cdc_messages") -> list[DecodedMessage]:
    schemas = {
        row["schema_id"]: row["schema_text"]
        for row in read_input(data_dir, "schema_registry")
    }
    tables_by_topic = {
        table.topic if name == "cdc_messages" else table.dead_letter_topic: table
        for table in TABLES
    }

    def decode_value(value: bytes | None):
        try:
            if value and len(value) >= 5 and value.startswith(b"\0"):
                return read_avro(schemas[int.from_bytes(value[:5])], value[5:])
            return json.loads((value or b"").decode(), parse_float=Decimal)
        except (KeyError, OverflowError, ValueError):
            return UNDECODABLE

    rows = read_input(data_dir, name)
    return [
        DecodedMessage(
            tables_by_topic.get(row["topic"]),
            *row.values(),
            decode_value(row["msg_value"]),
        )
        for row in rows
    ]


def changes(data_dir: str, *tables: Table) -> list[DecodedMessage]:
    return [msg for msg in all_sent(data_dir) if msg.table in (tables or TABLES)]


def read_valid_messages(data_dir: str, *tables: Table) -> list[DecodedMessage]:
    return [msg for msg in changes(data_dir, *tables) if msg.operation]


def letters(data_dir: str) -> list[DecodedMessage]:
    return [msg for msg in all_sent(data_dir, "dlq_messages") if msg.table]


def build_updated_silver_rows(data_dir: str, table: Table) -> list[dict]:
    new_rows = [
        msg.bronze_row() | {"is_new": True}
        for msg in read_valid_messages(data_dir, table)
    ]
    return silver_rows(read_input(data_dir, f"bronze_{table.name}") + new_rows, table)


def bronze_ingest_stream(data_dir):
    for msg in changes(data_dir):
        bronze_outcome = (
            "bronze",
            msg.operation,
            f"{msg.time:year=%Y/month=%m/day=%d/hour=%H}",
        )
        outcome = bronze_outcome if msg.operation else ("dead_letter", None, None)
        yield msg.topic, msg.partition, msg.offset, msg.table.name, *outcome


def ingest_progress(data_dir):
    for key, group in group_by(
        changes(data_dir), lambda msg: (msg.topic, msg.partition)
    ).items():
        valid_count = sum(bool(msg.operation) for msg in group)
        offsets = [msg.offset for msg in group]
        yield *key, valid_count, len(group) - valid_count, min(offsets), max(
            offsets
        ) + 1


def bronze_load_orders(data_dir):
    return [msg.bronze_row().values() for msg in read_valid_messages(data_dir, ORDERS)]


def bronze_load_customers(data_dir):
    return [
        msg.bronze_row().values() for msg in read_valid_messages(data_dir, CUSTOMERS)
    ]


def bronze_load_products(data_dir):
    return [
        msg.bronze_row().values() for msg in read_valid_messages(data_dir, PRODUCTS)
    ]


def bronze_load_category_tables(data_dir):
    for msg in read_valid_messages(data_dir, CATEGORIES, LINKS):
        yield msg.table.name, *map(
            msg.bronze_row().get, ["item_id", *CATEGORIES.bronze_columns]
        )


def dead_letter_publish(data_dir):
    for msg in changes(data_dir):
        if msg.rejection:
            yield f"dlq.{msg.topic}", msg.partition, msg.offset, msg.value or b"", msg.rejection


def dead_letter_replay(data_dir):
    for msg in letters(data_dir):
        outcome = False, None, None, None
        if msg.operation:
            outcome = True, msg.operation, msg.row()[msg.table.id_column], msg.time
        yield msg.table.name, msg.partition, msg.offset, *outcome


def archived_letters(data_dir):
    for msg in letters(data_dir):
        text = (msg.value or b"").decode(errors="replace") or None
        yield msg.topic, msg.partition, msg.offset, msg.table.name, msg.stated_reason, text


def dead_letter_reason_summary(data_dir):
    dlq_messages = all_sent(data_dir, "dlq_messages")
    groups = group_by(
        dlq_messages,
        lambda msg: (msg.time.date(), msg.topic, msg.stated_reason.split(":")[0]),
    )
    for key, group in groups.items():
        values = [msg.value for msg in group if msg.value]
        timestamps = [msg.time for msg in group]
        yield *key, len(group), len(set(values)), len(group) - len(values), min(
            timestamps
        ), max(timestamps)


def payload_schema_drift(data_dir):
    timestamps_by_finding = defaultdict(list)
    for msg in read_valid_messages(data_dir):
        payload_fields, row = {name.lower() for name in msg.payload}, msg.row()
        invalid_fields = {
            name
            for name in row
            if row[name] is None and get_field(msg.payload, name) is not None
        }
        for finding, fields in {
            "undeclared": payload_fields - set(row),
            "missing": set(row) - payload_fields,
            "bad_value": invalid_fields,
        }.items():
            for field in fields:
                timestamps_by_finding[msg.table.name, field, finding].append(msg.time)
    return [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in timestamps_by_finding.items()
    ]


def update_changed_columns(data_dir):
    for msg in read_valid_messages(data_dir):
        if msg["op"] == "u" and is_row_image(msg["before"]):
            before, after = msg.row(msg["before"]), msg.row()
            changed_columns = [
                name
                for name in after
                if before[name] != after[name] and not name.startswith("modified_")
            ]
            yield msg.table.name, msg.partition, msg.offset, after[
                msg.table.id_column
            ], ",".join(changed_columns)


def before_image_breaks(data_dir):
    sorted_messages = sorted(
        read_valid_messages(data_dir, ORDERS), key=lambda msg: msg.offset
    )
    deduplicated = [
        group[0]
        for group in group_by(
            sorted_messages, lambda msg: (msg.partition, msg.value)
        ).values()
    ]
    histories = group_by(
        deduplicated, lambda msg: (msg.partition, msg.row()["order_id"])
    )
    for (partition, order_id), history in histories.items():
        for prev, curr in pairwise(history):
            expected = {} if prev["op"] == "d" else prev.row()
            if (
                order_id is not None
                and is_row_image(curr["before"])
                and expected != (actual := curr.row(curr["before"]))
            ):
                yield partition, curr.offset, order_id, prev.offset, expected.get(
                    "order_status"
                ), actual["order_status"]


def tombstone_audit(data_dir):
    sorted_messages = sorted(changes(data_dir), key=lambda msg: msg.offset)
    histories = group_by(
        sorted_messages, lambda msg: (msg.topic, msg.partition, msg.key)
    )
    for (topic, partition, key), history in histories.items():
        for prev, msg in pairwise([None, *history]):
            if msg.value is None and (prev is None or key is None):
                yield topic, partition, msg.offset, None, False
            elif msg.value is None:
                yield topic, partition, msg.offset, prev.offset, prev[
                    "op"
                ] == "d" and is_row_image(prev["before"])


def source_transaction_summary(data_dir):
    messages_by_tx_id = group_by(
        read_valid_messages(data_dir), lambda msg: (msg["source"] or {}).get("txId")
    )
    for tx_id, group in messages_by_tx_id.items():
        duplicate_groups = group_by(group, lambda msg: (msg.topic, msg.value)).values()
        timestamps = [
            min(msg.time for msg in duplicates) for duplicates in duplicate_groups
        ]
        if tx_id is not None:
            delete_count = sum(
                duplicates[0]["op"] == "d" for duplicates in duplicate_groups
            )
            yield tx_id, len(timestamps), delete_count, len(
                {msg.topic for msg in group}
            ), min(timestamps), max(timestamps)


def silver_customers_upsert(data_dir):
    existing_ids = {
        row["customer_id"]
        for row in silver_rows(read_input(data_dir, "bronze_customers"), CUSTOMERS)
    }
    for row in build_updated_silver_rows(data_dir, CUSTOMERS):
        action = (
            "unchanged"
            if "is_new" not in row
            else "updated" if row["customer_id"] in existing_ids else "inserted"
        )
        yield *map(row.get, CUSTOMERS.columns), row["_ingested_at"], action


def stream_topic_to_silver_orders(data_dir):
    history = silver_rows(
        [msg.bronze_row() for msg in read_valid_messages(data_dir, ORDERS)], ORDERS
    )
    for rows in group_by(history, lambda row: row["order_id"]).values():
        first_created_at = min(
            (row["created_at"] for row in rows if row["created_at"]), default=None
        )
        yield from (
            (*map(row.get, ORDERS.columns), row["_ingested_at"], first_created_at)
            for row in rows
        )


def stream_topic_health(data_dir):
    window_duration = timedelta(minutes=15)
    windows = group_by(
        changes(data_dir),
        lambda msg: (msg.topic, msg.time - (msg.time - EPOCH) % window_duration),
    )
    for key, group in windows.items():
        rejected_count = sum(not msg.operation for msg in group)
        yield *key, len(group), rejected_count, rejected_count / len(group), sum(
            len(msg.value or b"") for msg in group
        )


def topics_to_silver_refresh(data_dir):
    for table in TABLES:
        rows, ingested_count = build_updated_silver_rows(data_dir, table), len(
            read_valid_messages(data_dir, table)
        )
        last_ingested_at = max((row["_ingested_at"] for row in rows), default=None)
        rejected_count = len(changes(data_dir, table)) - ingested_count
        refreshed_count = sum("is_new" in row for row in rows)
        yield table.silver_name, ingested_count, rejected_count, len(
            rows
        ), refreshed_count, last_ingested_at


def silver_key(row: dict, table: Table) -> tuple:
    link_category = row["category_id"] if table is LINKS else None
    status = row.get("order_status")
    return table.silver_name, row[table.id_column], link_category, status


def compute_recovery_changes(data_dir, ingested_at):
    """Yield the effects on silver of applying changes with a schema version above 1 on top of all other changes."""
    late_schema_ids = {
        row["schema_id"]
        for row in read_input(data_dir, "schema_registry")
        if row["schema_version"] > 1
    }
    for table in TABLES:
        rows = read_input(data_dir, f"bronze_{table.name}") + [
            msg.bronze_row()
            | {
                "_ingested_at": ingested_at,
                "is_new": True,
                "is_late": int.from_bytes(msg.value[:5]) in late_schema_ids,
            }
            for msg in read_valid_messages(data_dir, table)
        ]
        existing_keys = {
            silver_key(row, table)
            for row in silver_rows(
                [row for row in rows if not row.get("is_late")], table
            )
        }
        for row in (
            silver_rows(rows, table)
            if table is ORDERS
            else get_latest_rows(rows, table.key)
        ):
            existed = silver_key(row, table) in existing_keys
            is_live = row["_op"] != "delete"
            effect = (
                ("replaced" if is_live else "removed")
                if existed
                else ("added" if is_live else None)
            )
            if effect and row.get("is_late"):
                yield *silver_key(row, table), effect, row["_partition"], row["_offset"]


def silver_schema_evolution(data_dir):
    versions = sorted(
        read_input(data_dir, "schema_registry"), key=lambda row: row["schema_version"]
    )
    latest_schemas = {
        row["subject"]: json.loads(row["schema_text"]) for row in versions
    }
    for table in TABLES:
        declared_columns = [
            field["name"].lower()
            for field in latest_schemas[f"{table.topic}-value"]["fields"][0]["type"][1][
                "fields"
            ]
        ]
        new_rows = [
            msg.bronze_row() | {"is_new": True, "payload": msg.payload}
            for msg in read_valid_messages(data_dir, table)
        ]
        for row in silver_rows(
            read_input(data_dir, f"bronze_{table.name}") + new_rows, table
        ):
            for name in set(declared_columns) - set(table.columns):
                yield *silver_key(row, table), name, coerce_value(
                    get_field(row.get("payload", {}), name), TEXT_TYPE
                )


def ingest_backlog(data_dir):
    for (table, partition), messages in group_by(
        changes(data_dir), lambda msg: (msg.table, msg.partition)
    ).items():
        bronze_rows = read_input(data_dir, f"bronze_{table.name}")
        offsets = [
            row["_offset"] for row in bronze_rows if row["_partition"] == partition
        ]
        last_ingested_offset = max(offsets, default=None)
        backlog = [
            msg
            for msg in messages
            if last_ingested_offset is None or msg.offset > last_ingested_offset
        ]
        timestamps = [msg.time for msg in backlog if msg.operation]
        latest_offset = max(msg.offset for msg in messages)
        yield table.topic, partition, last_ingested_offset, latest_offset, len(
            timestamps
        ), min(timestamps, default=None), len(backlog) - len(timestamps)


def customer_identity_clusters(data_dir):
    rows = [
        row
        for row in read_input(data_dir, "bronze_customers")
        if row["customer_id"] is not None
    ]
    clusters = {row["customer_id"]: {row["customer_id"]} for row in rows}
    rows_by_email = group_by(
        rows, lambda row: (row["email"] or "").strip(" ").encode().lower()
    )
    rows_by_mobile = group_by(
        rows,
        lambda row: "".join(filter("0123456789".__contains__, row["mobile"] or "")),
    )
    for contact, matching_rows in (rows_by_email | rows_by_mobile).items():
        if contact:
            merged = set().union(
                *(clusters[row["customer_id"]] for row in matching_rows)
            )
            clusters |= dict.fromkeys(merged, merged)
    return [
        (customer_id, min(members), len(members))
        for customer_id, members in clusters.items()
    ]


def order_outcome_chances(data_dir):
    statuses = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
    sorted_rows = sorted(read_input(data_dir, "bronze_orders"), key=position)
    duplicate_groups = group_by(
        sorted_rows, lambda row: (row["_partition"], row["_offset"])
    )
    valid_rows = [
        row
        for row, *_ in duplicate_groups.values()
        if row["_op"] != "delete" and row["order_status"] in statuses
        if None not in (row["order_id"], row["product_item_id"])
    ]
    transition_counts = defaultdict(lambda: np.zeros((5, 5)))
    for history in group_by(valid_rows, lambda row: row["order_id"]).values():
        for prev, curr in pairwise(history):
            from_state = statuses.index(prev["order_status"])
            to_state = statuses.index(curr["order_status"])
            transition_counts[prev["product_item_id"]][from_state, to_state] += (
                from_state < 3 and from_state != to_state
            )
    for product_id, counts in transition_counts.items():
        outgoing_counts = counts.sum(axis=1)
        transition_matrix = (counts + np.diag(outgoing_counts == 0)) / np.maximum(
            outgoing_counts, 1
        )[:, None]
        absorption_probs = np.linalg.matrix_power(transition_matrix, 4096)
        for from_state in np.flatnonzero(outgoing_counts):
            yield product_id, statuses[from_state], int(
                outgoing_counts[from_state]
            ), *absorption_probs[from_state, 3:]
