"""Tests for decoding single batches of Avro records. The corrupt payloads are synthetic."""

import base64
import json
import struct
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.functions.avro import decode_batch_to_json
from changelake.tables import PRODUCTS
from tests.building import (
    encode_avro_bytes,
    encode_avro_long,
    avro_record,
    avro_value,
    envelope_schema,
    image,
)

ENVELOPE_SCHEMA = envelope_schema(PRODUCTS)

products = st.none() | st.fixed_dictionaries(
    {
        "item_id": st.none() | st.integers(-(2**63), 2**63 - 1),
        "product_name": st.none() | st.text(),
        "unit_price": st.none() | st.decimals(-(10**8) + 1, 10**8 - 1, places=2),
    }
)


def with_decimals(value):
    if value.get("logicalType") != "decimal":
        return value
    return Decimal(
        int.from_bytes(base64.b64decode(value["value"], validate=True), signed=True)
    ).scaleb(-value["scale"])


def decode_avro_records(schema, *payloads):
    json_texts = decode_batch_to_json(
        pa.array(payloads, pa.binary()),
        pa.array([1] * len(payloads)),
        {1: json.dumps(schema)},
    )
    parser = json.JSONDecoder(parse_float=Decimal, object_hook=with_decimals)
    return [
        text and parser.decode(text.decode(errors="replace"))
        for text in json_texts.to_pylist()
    ]


@given(st.lists(st.tuples(products, products), min_size=1, max_size=8))
@settings(deadline=None, database=None)
def test_envelope_batch_round_trips(changes):
    decoded = decode_avro_records(
        ENVELOPE_SCHEMA,
        *[avro_value(PRODUCTS, "u", before, after)[5:] for before, after in changes]
    )
    assert decoded == [
        {
            "before": image(PRODUCTS, before),
            "after": image(PRODUCTS, after),
            "source": {"txId": "t1"},
            "op": "u",
        }
        for before, after in changes
    ]


def test_truncated_records_decode_to_null_without_affecting_others():
    datum = avro_value(
        PRODUCTS,
        "c",
        None,
        {"item_id": 2**40, "product_name": "Lamp", "unit_price": Decimal(5)},
    )[5:]
    *truncated, complete = decode_avro_records(
        ENVELOPE_SCHEMA, *[datum[:length] for length in range(len(datum) + 1)]
    )
    assert truncated == [None] * len(datum)
    assert complete["after"]["PRODUCT_NAME"] == "Lamp"


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=20))
@settings(deadline=None, database=None)
def test_arbitrary_bytes_decode_to_envelope_or_null(payloads):
    assert all(
        record is None or set(record) == {"before", "after", "source", "op"}
        for record in decode_avro_records(ENVELOPE_SCHEMA, *payloads)
    )


def test_decodes_boolean_floating_point_enum_and_fixed_types():
    schema = avro_record(
        "shop.Row",
        flag="boolean",
        weight="float",
        ratio="double",
        unknown="double",
        size={"type": "enum", "name": "Size", "symbols": ["S", "L"]},
        other_size="shop.Size",
        code={"type": "fixed", "name": "Code", "size": 2},
    )
    datum = (
        b"\x01"
        + struct.pack("<fdd", 0.0, -2.5e300, float("nan"))
        + encode_avro_long(1)
        + encode_avro_long(0)
        + b"\xff\x00"
    )
    expected = {
        "flag": True,
        "weight": 0,
        "ratio": Decimal("-2.5e300"),
        "unknown": None,
    }
    assert decode_avro_records(schema, datum, datum[:7]) == [
        expected | {"size": "L", "other_size": "S", "code": "/wA="},
        None,
    ]


def test_invalid_lengths_and_union_indexes_decode_to_null():
    string_branch = encode_avro_long(1)
    payloads = [
        string_branch + encode_avro_long(-1),
        string_branch + encode_avro_long(2**62),
        encode_avro_long(2),
        encode_avro_long(-1),
        b"\x80" * 12,
    ]
    assert decode_avro_records(
        ["null", "string"], *payloads, string_branch + encode_avro_bytes(b"ok")
    ) == [None] * 5 + ["ok"]


def test_each_message_is_decoded_with_its_writer_schema():
    schemas = {1: '"long"', 2: '"string"', 3: "not a schema"}
    decoded = decode_batch_to_json(
        pa.array([b"\x02a"] * 4 + [None]), pa.array([2, 1, 3, 4, None]), schemas
    )
    assert decoded.to_pylist() == [b'"a"', b"1", None, None, None]
