"""Tests for CDC envelope validation and rejection reasons. All malformed payloads are synthetic."""

import random
from decimal import Decimal

from changelake.functions.wire import ORIGIN_HEADER, REASON_HEADER
from changelake.operators import envelopes
from changelake.operators.envelopes import decode
from changelake.operators.routing import bronze_rows, dead_letters, route
from changelake.sources.dataset import Dataset
from changelake.tables import ORDERS, PRODUCTS
from tests import brute_force
from tests.building import (
    NOON,
    SCHEMA_IDS,
    encode_avro_bytes,
    avro_value,
    encode_wire_format,
    json_value,
    message,
    to_dataframe,
    write_dataset,
)
from tests.comparing import assert_same_rows

OPERATION_CASES = {
    '{"op":"r","after":{"id":1},"before":null}': "r",
    '{"op":"c","after":{"id":1},"before":null}': "c",
    '{"op":"u","after":{"id":1}}': "u",
    '{"op":"u","after":{"id":1},"before":[1]}': "u",
    '{"op":"d","after":null,"before":{"id":1}}': "delete",
    '{"after":{"id":1}}': "r",
    '{"op":null,"after":{"id":1}}': "r",
    '{"op":"","after":{"id":1}}': "r",
    '{"op":"D","after":{"id":1}}': "D",
    '{"op":"c","after":{"_op":"z"}}': "c",
    '{"op":"c","after":{"id":null}}': "c",
    ' \n{ "op" : "c", "after" : {"id": 1} }\t\r\n': "c",
}

REJECTION_CASES = {
    None: "null message value",
    b"": "ParseError: empty value",
    b"  ": "ParseError: not exactly one JSON value",
    b"plain words": "ParseError: not exactly one JSON value",
    b'{"op":"c","after":{"id":1}': "ParseError: not exactly one JSON value",
    b'{"op":"c","after":{"id":1}} x': "ParseError: not exactly one JSON value",
    b'{"op":"c","after":{"id":1}}] x': "ParseError: not exactly one JSON value",
    b'{"op":"c","after":{"id":1}},2': "ParseError: not exactly one JSON value",
    b"{'op':'c','after':{'id':1}}": "ParseError: not exactly one JSON value",
    b'{"op":"c","after":{"v":"\xff"}}': "ParseError: invalid UTF-8",
    b"\x00\x01": "ParseError: short frame",
    encode_wire_format(2**32 - 1, b"\x02"): "ParseError: unknown schema 4294967295",
    encode_wire_format(
        SCHEMA_IDS[ORDERS], b"\x02\x02"
    ): f"ParseError: unreadable Avro data of schema {SCHEMA_IDS[ORDERS]}",
    b'[{"op":"c","after":{"id":1}}]': "envelope is not a dict (got list)",
    b'"x"': "envelope is not a dict (got str)",
    b"5": "envelope is not a dict (got int)",
    b"5" * 50: "envelope is not a dict (got int)",
    b"5.0": "envelope is not a dict (got float)",
    b"true": "envelope is not a dict (got bool)",
    b"null": "envelope is not a dict (got NoneType)",
    b"{}": "no 'after' payload for op='None'",
    b'{"op":"","after":0}': "no 'after' payload for op=''",
    b'{"op":"x","after":null}': "no 'after' payload for op='x'",
    b'{"op":"c","AFTER":{"id":1}}': "no 'after' payload for op='c'",
    b'{"op":"c","after":{}}': "no 'after' payload for op='c'",
    b'{"op":"c","after":[]}': "no 'after' payload for op='c'",
    b'{"op":"c","after":""}': "no 'after' payload for op='c'",
    b'{"op":"c","after":0.00}': "no 'after' payload for op='c'",
    b'{"op":"c","after":false}': "no 'after' payload for op='c'",
    avro_value(ORDERS, "t", None, None): "no 'after' payload for op='t'",
    b'{"op":"d","after":{"id":1}}': "delete op missing 'before' payload",
    b'{"op":"d","before":{}}': "delete op missing 'before' payload",
    b'{"op":"c","after":[1]}': "payload is not a dict (got list)",
    b'{"op":"c","after":"0"}': "payload is not a dict (got str)",
    b'{"op":"c","after":2.0}': "payload is not a dict (got float)",
    b'{"op":"d","before":7}': "payload is not a dict (got int)",
    b'{"op":"d","before":true}': "payload is not a dict (got bool)",
}

PRODUCT = {
    "item_id": 2**53 + 1,
    "product_name": 'Lamp "é"\n',
    "unit_price": Decimal("-19.99"),
    "created_at": NOON,
}


def make_messages_df(spark, values, topic=ORDERS.topic):
    return to_dataframe(
        spark,
        "cdc_messages",
        [message(value, offset, topic) for offset, value in enumerate(values)],
    )


def verdicts(messages, registry):
    return [
        tuple(row)
        for row in decode(messages, registry)
        .orderBy("msg_offset")["_op", "error_reason"]
        .collect()
    ]


def test_accepted_messages_decode_to_expected_operation(spark, registry):
    actual = verdicts(make_messages_df(spark, OPERATION_CASES), registry)
    assert dict(zip(OPERATION_CASES, actual)) == {
        value: (operation, None) for value, operation in OPERATION_CASES.items()
    }


def test_rejected_messages_report_first_matching_error_reason(spark, registry):
    actual = verdicts(make_messages_df(spark, REJECTION_CASES), registry)
    assert dict(zip(REJECTION_CASES, actual)) == {
        value: (None, reason) for value, reason in REJECTION_CASES.items()
    }


def test_fuzzed_messages_match_reference_decoder(spark, tmp_path):
    rng = random.Random(5)
    valid_values = [
        encode(PRODUCTS, op, PRODUCT, PRODUCT)
        for encode in (json_value, avro_value)
        for op in "ud"
    ]
    values = []
    for value in valid_values * 500:
        position = rng.randrange(len(value) + 1)
        noise = bytes(rng.choices(b'{}[]",:\\ 0-.x\x00\x02\n\xc3', k=rng.randrange(3)))
        values.append(
            value[:position] + noise + value[position + rng.choice([0, 1, 2, 1000]) :]
        )
    rows = [
        message(value, offset, PRODUCTS.topic) for offset, value in enumerate(values)
    ]
    dataset = Dataset(spark, write_dataset(tmp_path, cdc_messages=rows))

    actual = [
        (op, reason and reason.partition(": ")[0])
        for op, reason in verdicts(dataset.messages(), dataset.registry())
    ]
    expected = sorted(brute_force.changes(dataset.folder), key=lambda msg: msg.offset)
    assert actual == [(msg.operation, msg.rejection) for msg in expected]


def test_json_and_avro_produce_the_same_bronze_row(spark, registry):
    values = [
        encode(PRODUCTS, "d", PRODUCT, None) for encode in (json_value, avro_value)
    ]
    bronze_df = bronze_rows(
        route(make_messages_df(spark, values, PRODUCTS.topic), registry), PRODUCTS
    )
    metadata = {
        "_op": "delete",
        "_ingested_at": NOON,
        "_partition": 0,
        "_topic": PRODUCTS.topic,
        "_extra": None,
    }
    expected = dict.fromkeys(PRODUCTS.columns) | PRODUCT | metadata
    assert [row.asDict() for row in bronze_df.drop("_offset").collect()] == [
        expected,
        expected,
    ]


def test_oversized_numbers_affect_only_their_own_field(spark, registry):
    valid_value = avro_value(
        PRODUCTS, "c", None, {"item_id": 1, "unit_price": Decimal("1.27")}
    )
    digits = "9" * 1001
    template = (
        '{"after":{"ITEM_ID":1,"PRODUCT_NAME":"%s","QUANTITY":%s,"UNIT_PRICE":%s}}'
    )
    cases = {
        valid_value.replace(
            encode_avro_bytes(b"\x7f"), encode_avro_bytes(b"\x7f" * 430_000)
        ): (None, None, None),
        valid_value: (None, None, Decimal("1.27")),
        template % (digits, digits, f"1.{digits}"): (digits, None, Decimal("2.00")),
        template % ("", 3, f"-{digits}e-999"): ("", 3, Decimal("-100.00")),
        template % ("", f"-{digits}", f"1e{digits}"): ("", None, None),
    }
    malformed = template % ("", f"0{digits}", 1)
    bronze_df = bronze_rows(
        route(make_messages_df(spark, [*cases, malformed], PRODUCTS.topic), registry),
        PRODUCTS,
    )
    actual = bronze_df["_offset", "item_id", "product_name", "quantity", "unit_price"]
    assert_same_rows(
        actual, [(offset, 1, *fields) for offset, fields in enumerate(cases.values())]
    )


def test_dead_letters_preserve_payload_and_set_reason_and_origin_headers(
    spark, registry
):
    dlq_df = dead_letters(
        route(make_messages_df(spark, [None, b"\xff", *OPERATION_CASES]), registry)
    ).orderBy("msg_offset")
    origin_headers = [
        (ORIGIN_HEADER, b"0:%d:1734696000000000" % offset) for offset in (0, 1)
    ]
    assert [(row.topic, row.msg_value, row.headers) for row in dlq_df.collect()] == [
        (
            "dlq.cdc.APP.ORDERS",
            b"",
            [(REASON_HEADER, b"null message value"), origin_headers[0]],
        ),
        (
            "dlq.cdc.APP.ORDERS",
            b"\xff",
            [(REASON_HEADER, b"ParseError: invalid UTF-8"), origin_headers[1]],
        ),
    ]


def test_referenced_schemas_resolve_when_registry_exceeds_size_limit(
    spark, registry, monkeypatch
):
    monkeypatch.setattr(envelopes, "MAX_SHIPPED_SCHEMAS", 1)
    messages = make_messages_df(
        spark,
        [avro_value(PRODUCTS, "c", None, PRODUCT), encode_wire_format(9, b"\x00")],
    )
    assert verdicts(messages, registry) == [
        ("c", None),
        (None, "ParseError: unknown schema 9"),
    ]
