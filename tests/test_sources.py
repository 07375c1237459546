"""Tests for source readers and their configuration. All hosts and credentials are fake."""

import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from changelake import files
from changelake.session import (
    configured,
    object_store_settings,
    run_concurrently,
    configure_shuffle_partitions,
)
from changelake.sources import registry as registries
from changelake.sources.bronze import read_all_bronze, read_bronze
from changelake.sources.extracts import read_extract
from changelake.sources.mixed_schemas import (
    read_mixed_bronze,
    find_uniform_schema_paths,
)
from changelake.sources.parquet import SourceUnavailable
from changelake.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
)
from changelake.tables import CHANGE_TOPICS, LINKS, ORDERS, PRODUCTS
from changelake.workspace import new_workspace
from tests.building import (
    NOON,
    append_parquet_file,
    change,
    message,
    encode_signed_int,
    to_dataframe,
)
from tests.comparing import assert_same_rows


def test_time_range_read_prunes_hourly_partitions(spark, tmp_path):
    rows = [change("c", minute) for minute in (0, 10, 20)]
    append_parquet_file(
        tmp_path / "year=2024/month=12/day=20/hour=12", "bronze_orders", rows
    )
    for hour in (11, 13):
        partition_dir = tmp_path / f"year=2024/month=12/day=20/hour={hour}"
        partition_dir.mkdir()
        (partition_dir / "unreadable.parquet").write_text(
            "made up, to fail any scan that opens it"
        )
    bronze_df = read_bronze(
        spark, str(tmp_path), ORDERS, rows[1]["_ingested_at"], rows[2]["_ingested_at"]
    )
    assert_same_rows(bronze_df.select("_offset"), [(10,)])


def test_time_range_read_lists_only_matching_partitions(spark, tmp_path):
    times = [
        datetime(2024, 12, 31) + timedelta(hours=9 * step) for step in range(-6, 9)
    ]
    for offset, ts in enumerate(times):
        append_parquet_file(
            tmp_path / f"{ts:year=%Y/month=%m/day=%d/hour=%H}",
            "bronze_orders",
            [change("c", offset, ts)],
        )
    append_parquet_file(tmp_path, "bronze_orders", [change("c", 99, times[5])])
    cases = [
        (times[3], times[12], range(3, 12)),
        (None, times[6], range(6)),
        (times[5], None, range(5, 15)),
    ]
    for since, before, offsets in cases:
        bronze_df = read_bronze(spark, str(tmp_path), ORDERS, since, before)
        assert_same_rows(
            bronze_df.select("_offset"), [(offset,) for offset in (*offsets, 99)]
        )
        assert len(bronze_df.inputFiles()) <= len(offsets) + 2


def test_table_without_files_is_empty_but_missing_bronze_root_raises(spark, tmp_path):
    assert read_all_bronze(spark, str(tmp_path))[ORDERS].isEmpty()
    with pytest.raises(FileNotFoundError):
        read_all_bronze(spark, str(tmp_path / "mistyped"))


def test_mixed_schema_files_are_cast_to_table_schema(spark, tmp_path):
    cdc_metadata = {"_op": "c", "_ingested_at": "2024-12-20T13:00:00.000001+01:00"}
    rows_by_file = {
        "a.parquet": {
            "ITEM_ID": {"scale": 0, "value": encode_signed_int(300)},
            "UNIT_PRICE": Decimal("1.50"),
        },
        "deep er/b.parquet": {
            "item_id": 2,
            "UNIT_PRICE": 2.345,
            "QUANTITY": 2**40,
            "CREATED_AT": 1,
            "NOTE": "x",
        },
        "deep er/still/c.parquet": {
            "ITEM_ID": "three",
            "QUANTITY": 4,
            "MODIFIED_AT": None,
            "PRODUCT_NAME": None,
        },
    }
    for name, row in rows_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.Table.from_pylist([row | cdc_metadata]), tmp_path / name)

    bronze_df = read_mixed_bronze(spark, str(tmp_path), PRODUCTS)
    assert bronze_df.dtypes == [
        (field.name, field.type) for field in PRODUCTS.bronze_fields
    ]
    ingested_at = NOON.replace(microsecond=1)
    assert_same_rows(
        bronze_df.select(
            "item_id", "unit_price", "quantity", "created_at", "_ingested_at"
        ),
        [
            (300, Decimal("1.50"), None, None, ingested_at),
            (
                2,
                Decimal("2.35"),
                None,
                datetime(1970, 1, 1, microsecond=1),
                ingested_at,
            ),
            (None, None, 4, None, ingested_at),
        ],
    )


def test_files_are_listed_individually_only_in_mixed_schema_directories(
    spark, tmp_path
):
    columns = {
        "old/a/1": "x",
        "old/a/2": "x",
        "old/b/1": "x",
        "new[1]/1": "y",
        "mixed/1": "x",
        "mixed/2": "y",
    }
    for name, column in columns.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({column: [1]}), tmp_path / f"{name}.parquet")
    paths = sorted(
        row.found.removeprefix(f"file:{tmp_path}/")
        for row in find_uniform_schema_paths(spark, str(tmp_path))
    )
    assert paths == ["mixed/1.parquet", "mixed/2.parquet", "new[1]", "old"]
    assert read_mixed_bronze(spark, str(tmp_path), PRODUCTS).count() == 6


def test_registry_client_supports_lookup_by_id_and_pagination(spark, monkeypatch):
    subject = "cdc.APP.ORDERS-value"
    entries = [
        {"subject": subject, "version": n, "id": 6 + n, "schema": f'"type {n}"'}
        for n in (1, 2, 3)
    ]
    page_path = "schemas?subjectPrefix=cdc.APP.&deleted=true&offset={}&limit=2"
    responses = {page_path.format(i): entries[i : i + 2] for i in (0, 2, 3)} | {
        "schemas/ids/7": entries[0]
    }

    def fake_urlopen(url, timeout):
        if (resource := url.removeprefix("http://registry.example/")) not in responses:
            raise HTTPError(url, 404, "not found", None, None)
        return io.StringIO(json.dumps(responses[resource]))

    monkeypatch.setattr(registries, "urlopen", fake_urlopen)
    monkeypatch.setattr(registries, "_PAGE_SCHEMAS", 2)
    client = registries.open_registry(spark, "http://registry.example/")
    assert (client.schema(7), client.schema(99)) == ('"type 1"', None)
    registry_df = registries.read_registry(spark, "http://registry.example/")
    assert_same_rows(
        registry_df,
        [(6 + n, "cdc.APP.ORDERS-value", n, f'"type {n}"') for n in (1, 2, 3)],
    )


def test_unreachable_registry_raises_source_unavailable(spark, monkeypatch):
    def refuse_connection(url, timeout):
        raise URLError("refused")

    monkeypatch.setattr(registries, "urlopen", refuse_connection)
    with pytest.raises(SourceUnavailable):
        registries.read_registry(spark, "https://registry.example")


def test_jdbc_read_is_partitioned_by_id_and_cast_to_declared_types(spark, monkeypatch):
    calls = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        calls.append((table, *partition_args, properties["user"]))
        return spark.sql("SELECT 3.0 AS ITEM_ID, 90.0 AS CATEGORY_ID")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    monkeypatch.setenv("SOURCE_DB_USER", "reader")
    assert read_extract(spark, "jdbc:any://db.example", LINKS).dtypes == [
        (name, "bigint") for name in LINKS.key
    ]
    assert calls[-1] == ("APP.PRODUCTS_X_CATEGORY", "ITEM_ID", 3, 90, 16, "reader")


def test_kafka_read_options_include_earliest_offsets_headers_and_env_credentials(
    monkeypatch,
):
    monkeypatch.setenv("KAFKA_SASL_MECHANISM", "PLAIN")
    topics = open_topics("kafka://a.example:9092,b.example:9092")
    assert topics == KafkaTopics("a.example:9092,b.example:9092")
    expected = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.sasl.mechanism": "PLAIN",
        "subscribe": "cdc.APP.CUSTOMERS,cdc.APP.ORDERS",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topics.read_options(CHANGE_TOPICS[:2], batch_size=500).items()
        >= expected.items()
    )
    assert (
        open_topics("kafka://a.example", fail_on_data_loss=False).read_options([])[
            "failOnDataLoss"
        ]
        == "false"
    )


def test_kafka_records_convert_to_messages_and_back(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", ORDERS.topic, 2, 9, NOON.replace(tzinfo=UTC), None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    assert_same_rows(
        from_kafka(kafka_df), [(ORDERS.topic, 2, 9, NOON, b"k", b"v", None)]
    )
    assert_same_rows(to_kafka(from_kafka(kafka_df)), [(ORDERS.topic, b"k", b"v", None)])


def test_publish_assigns_increasing_offsets(spark, tmp_path):
    topics = FileTopics(str(tmp_path / "topics"))
    for value in (b"first", b"second"):
        topics.publish(
            to_dataframe(spark, "cdc_messages", [message(value, 0)] * 2).coalesce(1)
        )
    messages_df = topics.read(spark, CHANGE_TOPICS).select("msg_offset", "msg_value")
    assert_same_rows(
        messages_df, [(0, b"first"), (1, b"first"), (2, b"second"), (3, b"second")]
    )


def test_object_store_is_configured_from_environment():
    assert object_store_settings({}) == {}
    assert object_store_settings(
        {"AWS_ACCESS_KEY_ID": "made-up", "AWS_ENDPOINT_URL": "http://store.example"}
    ) == {
        "spark.hadoop.fs.s3a.access.key": "made-up",
        "spark.hadoop.fs.s3a.endpoint": "http://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }


def test_cluster_workspace_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_workspace(configured_session, "job").startswith(
        "hdfs:///shared/changelake/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_workspace(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(files, "size_of", lambda *_: 2**40)
    configure_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(conf_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(conf_key) == "8192"


def test_config_is_restored_and_all_jobs_finish_before_failure_propagates(spark):
    results = []
    with pytest.raises(ZeroDivisionError), configured(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
