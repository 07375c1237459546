"""Tests for dead-letter replay, repair and clustering. All corrupt payloads and error reasons are synthetic."""

import json
from datetime import timedelta
from itertools import groupby

import pytest

from changelake.plans.dead_letters.repair import dead_letter_repair, repair
from changelake.plans.dead_letters.replay import replay, read_replay_outcomes
from changelake.plans.dead_letters.triage import (
    dead_letter_failure_clusters,
    failure_clusters,
)
from changelake.plans.silver.models import build_current_state
from changelake.sources.bronze import read_bronze
from changelake.sources.topics import FileTopics
from changelake.tables import DEAD_LETTER_TOPICS, ORDERS
from tests import brute_force
from tests.building import (
    NOON,
    avro_value,
    change,
    encode_wire_format,
    json_value,
    make_dead_letter,
    read_input,
    to_dataframe,
)
from tests.comparing import assert_same_rows

STREET = 'None\'s "Way", {1}\\'
ORDER = dict.fromkeys(ORDERS.columns) | {
    "order_id": 7,
    "city": "Rome",
    "street": STREET,
    "created_at": NOON,
}
SOUND = json_value(ORDERS, "c", None, ORDER)
SOUND_FRAME = avro_value(ORDERS, "c", None, ORDER)
ENVELOPE = json.loads(SOUND)

RECOVERABLE_PAYLOADS = {
    SOUND + b" and more": "trailing_text",
    SOUND.replace(b"t1", b"t\xff"): "bad_encoding",
    b"[" + SOUND + b"]": "wrapped_envelope",
    json.dumps(SOUND.decode()): "wrapped_envelope",
    json.dumps({"schema": {}, "payload": ENVELOPE}): "wrapped_envelope",
    json.dumps(ENVELOPE | {"after": json.dumps(ENVELOPE["after"])}): "wrapped_row",
    repr(ENVELOPE): "wrong_quotes",
    SOUND[:-20]: "cut_off_text",
    SOUND_FRAME[:-2]: "cut_off_frame",
    encode_wire_format(77, SOUND_FRAME[5:]): "other_schema",
}
OTHER_PAYLOADS = {
    SOUND[: SOUND.index(b"CREATED_AT") + 18]: "partial",
    SOUND.replace(b"Rome", b"R\xf3ma"): "partial",
    SOUND_FRAME[:12]: "partial",
    SOUND_FRAME[:7]: "lost",
    b"plain words": "lost",
    b'{"op":"c","after":null}': "lost",
}


def make_dead_letters_df(spark, values):
    return to_dataframe(
        spark,
        "dlq_messages",
        [make_dead_letter(value, offset) for offset, value in enumerate(values)],
    )


def test_replay_recovers_dead_letter_exactly_once_after_schema_is_registered(
    spark, registry, lake
):
    dlq_df = make_dead_letters_df(spark, [SOUND_FRAME, b"junk"])
    replay(dlq_df, registry.limit(0), lake)
    assert_same_rows(
        read_replay_outcomes(spark, lake)["msg_offset", "recovered"],
        [(0, False), (1, False)],
    )
    for _ in range(2):
        replay(dlq_df, registry, lake)
    assert_same_rows(
        read_replay_outcomes(spark, lake)["msg_offset", "recovered"],
        [(0, True), (1, False)],
    )

    update_df = to_dataframe(
        spark,
        "bronze_orders",
        [change("u", 0, NOON + timedelta(seconds=1), order_id=7, city="Oslo")],
    )
    assert (
        build_current_state(
            read_bronze(spark, lake.bronze(ORDERS), ORDERS).union(update_df), ORDERS
        )
        .first()
        .city
        == "Oslo"
    )


def test_only_fully_repaired_rows_are_replayed_and_match_the_original(
    spark, registry, lake
):
    repair_df = repair(
        make_dead_letters_df(
            spark,
            [*RECOVERABLE_PAYLOADS, *OTHER_PAYLOADS, SOUND, SOUND_FRAME, None, b""],
        ),
        registry,
        lake,
    )
    results = repair_df.orderBy("msg_offset").collect()
    assert [row.outcome for row in results] == ["repaired"] * len(
        RECOVERABLE_PAYLOADS
    ) + list(OTHER_PAYLOADS.values())
    assert [row.method for row in results[: len(RECOVERABLE_PAYLOADS)]] == list(
        RECOVERABLE_PAYLOADS.values()
    )
    assert (
        results[len(RECOVERABLE_PAYLOADS)].missing_columns
        == "created_at,created_by,modified_at,modified_by"
    )

    replay(FileTopics(lake.repaired).read(spark, DEAD_LETTER_TOPICS), registry, lake)
    bronze_df = read_bronze(spark, lake.bronze(ORDERS), ORDERS).select(
        *ORDERS.columns, "_op"
    )
    assert_same_rows(bronze_df, [(*ORDER.values(), "c")] * len(RECOVERABLE_PAYLOADS))


def test_truncated_op_is_inferred_from_before_and_after_images(spark, registry, lake):
    changes = [("u", ORDER, ORDER), ("d", ORDER, None)]
    values = [json_value(ORDERS, *event)[:-5] for event in changes] + [
        json_value(ORDERS, "r", None, ORDER)[:-1] + b", "
    ]
    repair_df = repair(make_dead_letters_df(spark, values), registry, lake)
    assert_same_rows(
        repair_df["msg_offset", "_op"], [(0, "u"), (1, "delete"), (2, "r")]
    )


@pytest.mark.parametrize("encode", [json_value, avro_value])
def test_truncation_never_yields_repaired_row_with_corrupt_op_or_values(
    spark, registry, lake, encode
):
    updated_order = ORDER | {
        "order_status": "SHIPPED",
        "modified_at": NOON,
        "modified_by": "clerk",
    }
    changes = {
        "r": (None, updated_order),
        "c": (None, ORDER),
        "u": (ORDER, updated_order),
        "d": (updated_order, None),
    }
    payloads = {op: encode(ORDERS, op, *images) for op, images in changes.items()}
    truncated = [
        (op, value[:length])
        for op, value in payloads.items()
        for length in range(1, len(value))
    ]
    repair_df = repair(
        make_dead_letters_df(spark, [value for _, value in truncated]), registry, lake
    )
    outcomes = dict(repair_df["msg_offset", "outcome"].collect())
    for op in changes:
        op_outcomes = [
            outcomes[offset]
            for offset, (source_op, _) in enumerate(truncated)
            if source_op == op
        ]
        assert [outcome for outcome, _ in groupby(op_outcomes)] == [
            "lost",
            "partial",
            "repaired",
        ]

    replay(FileTopics(lake.repaired).read(spark, DEAD_LETTER_TOPICS), registry, lake)
    expected = {
        op: (*(after or before).values(), "delete" if op == "d" else op)
        for op, (before, after) in changes.items()
    }
    bronze_df = read_bronze(spark, lake.bronze(ORDERS), ORDERS).select(
        "_offset", *ORDERS.columns, "_op"
    )
    # Without its op, a snapshot row is indistinguishable from an insert.
    expected["r without its op"] = (*updated_order.values(), "c")
    case_keys = [
        "r without its op" if op == "r" and not value.endswith(b'"r"') else op
        for op, value in truncated
    ]
    assert_same_rows(
        bronze_df,
        [
            (i, *expected[key])
            for i, key in enumerate(case_keys)
            if outcomes[i] == "repaired"
        ],
    )


def test_every_malformed_dead_letter_has_one_repair_outcome(spark, data_dir):
    malformed = [
        msg for msg in brute_force.letters(data_dir) if msg.value and msg.rejection
    ]
    actual = dead_letter_repair(spark, data_dir)["topic", "msg_partition", "msg_offset"]
    assert_same_rows(
        actual, [(msg.topic, msg.partition, msg.offset) for msg in malformed]
    )


def test_dead_letters_are_clustered_by_root_cause(spark, tmp_path):
    failures = [
        *[
            (SOUND_FRAME, f"ParseError: no answer in {delay} ms")
            for delay in (5, 60, 700, 8000)
        ],
        (SOUND_FRAME, None),
        *[
            (b"1", f"envelope is not a dict (got {type_name})")
            for type_name in ("int", "int", "bool")
        ],
        *[(SOUND_FRAME[:9], "ParseError: the record ends much too early")] * 2,
        (b"words", "ParseError: no answer in 5 ms"),
    ]
    rows = [
        make_dead_letter(value, offset, reason)
        for offset, (value, reason) in enumerate(failures)
    ]
    clusters = failure_clusters(
        to_dataframe(spark, "dlq_messages", rows), str(tmp_path)
    )
    assert [
        tuple(row)
        for row in clusters["typical_reason", "payload_shape", "letters"].collect()
    ] == [
        ("ParseError: no answer in N ms", "Avro frame", 5),
        ("envelope is not a dict (got int)", "JSON scalar", 3),
        ("ParseError: the record ends much too early", "Avro frame", 2),
        ("ParseError: no answer in N ms", "plain text", 1),
    ]


def test_every_dead_letter_is_assigned_to_a_cluster(spark, data_dir):
    clusters = dead_letter_failure_clusters(spark, data_dir).collect()
    assert sum(cluster.letters for cluster in clusters) == len(
        read_input(data_dir, "dlq_messages")
    )


def test_trailing_text_variants_form_one_cluster_excluding_valid_payloads(
    spark, tmp_path
):
    failures = [
        (SOUND + suffix, "ParseError: text goes on")
        for suffix in (b" x", b",1", b"]", b"}")
    ] + [(SOUND, None)] * 3
    rows = [
        make_dead_letter(value, offset, reason)
        for offset, (value, reason) in enumerate(failures)
    ]
    clusters = failure_clusters(
        to_dataframe(spark, "dlq_messages", rows), str(tmp_path)
    )
    assert_same_rows(
        clusters["typical_reason", "letters"],
        [("ParseError: text goes on", 4), ("unknown", 3)],
    )
