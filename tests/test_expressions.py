"""Tests for wire format, header and timestamp expressions. The malformed bytes are synthetic."""

import itertools
from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql.functions import concat_ws

from changelake.functions import times, wire
from tests.building import encode_wire_format, make_dead_letter, message, to_dataframe

# This local time doesn't exist in the test session's time zone, where DST skips from 02:00 to 03:00 that night.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def collect_values(df, *columns):
    return [tuple(row) for row in df.orderBy("msg_offset").select(*columns).collect()]


def test_detects_wire_format_and_schema_id_from_leading_bytes(spark):
    values = [
        None,
        b"",
        b"{",
        b"\x00\x00\x00\x01",
        encode_wire_format(500, b""),
        encode_wire_format(2**32 - 1, b"ab"),
    ]
    df = to_dataframe(
        spark,
        "cdc_messages",
        [message(value, offset) for offset, value in enumerate(values)],
    )
    assert collect_values(
        df, wire.wire_format(), wire.extract_schema_id(), wire.value_length()
    ) == [
        ("null", None, 0),
        ("empty", None, 0),
        ("json", None, 1),
        ("short_frame", None, 4),
        ("avro", 500, 5),
        ("avro", 2**32 - 1, 7),
    ]


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
    values = [
        bytes(value)
        for length in range(1, 5)
        for value in itertools.product(boundary_bytes, repeat=length)
    ]
    df = to_dataframe(
        spark,
        "cdc_messages",
        [message(value, offset) for offset, value in enumerate(values)],
    )
    actual = collect_values(df, wire.decode_utf8_lossy("msg_value").cast("binary"))
    assert actual == [(value.decode(errors="replace").encode(),) for value in values]


def test_last_reason_header_takes_precedence(spark):
    def make_headers(*values, key=wire.REASON_HEADER):
        return [{"key": key, "value": value} for value in values]

    cases = [
        None,
        [],
        make_headers(b"x", key="other"),
        make_headers(b"a", b"b"),
        make_headers(b"a", None),
        make_headers(b""),
    ]
    df = to_dataframe(
        spark,
        "dlq_messages",
        [
            make_dead_letter(b"", offset, headers=headers)
            for offset, headers in enumerate(cases)
        ],
    )
    actual = [reason for (reason,) in collect_values(df, wire.stated_reason())]
    assert actual == ["unknown", "unknown", "unknown", "b", "unknown", ""]


def test_time_arithmetic_ignores_session_time_zone(spark):
    end_time = DST_GAP_TIMESTAMP + timedelta(hours=25, microseconds=500)
    df = spark.range(1).select(
        times.timestamp_literal(DST_GAP_TIMESTAMP).alias("start"),
        times.timestamp_literal(end_time).alias("end"),
    )
    assert df.select(
        times.seconds_between("start", "end"),
        times.elapsed("HOUR", "start", "end"),
        times.hour_start("date(start)", "hour(start)"),
        times.from_epoch_micros(times.to_epoch_micros("start")),
        times.format_iso_timestamp("start"),
        concat_ws("/", *times.hourly_partition_columns("start").values()),
    ).first() == (
        90_000.0005,
        25,
        datetime(2024, 3, 10, 2),
        DST_GAP_TIMESTAMP,
        "2024-03-10T02:30:00+00:00",
        "2024/03/10/02",
    )


def test_current_timestamp_and_timezone_aware_literals_use_utc(spark):
    tokyo_time = datetime(2024, 12, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    now, midnight = (
        spark.range(1)
        .select(times.current_utc_timestamp(), times.timestamp_literal(tokyo_time))
        .first()
    )
    assert abs(datetime.now(UTC) - now.replace(tzinfo=UTC)) < timedelta(minutes=5)
    assert midnight == datetime(2024, 12, 1)
