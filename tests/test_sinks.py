"""Tests that sink writes are idempotent and safe to interrupt."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from changelake.session import configured
from changelake.sinks.appends import append_bronze
from changelake.sinks.catalog import Schema
from changelake.sinks.keyed import KeyedTable
from changelake.sinks.stored import HighWaterMark, VersionedTable
from changelake.sources.bronze import read_bronze_with_metadata
from changelake.tables import ORDERS
from changelake.workspace import new_workspace
from tests.building import change, to_dataframe
from tests.comparing import assert_same_rows


def make_bronze_orders_df(spark, *offsets):
    rows = [
        change("c", offset, datetime(2024, 1, 2, offset), order_id=offset)
        for offset in offsets
    ]
    return to_dataframe(spark, "bronze_orders", rows).withColumn(
        "_topic", lit(ORDERS.topic)
    )


def make_key_value_df(spark, values: dict):
    return spark.createDataFrame(
        list(values.items()), "id bigint, value string"
    ).coalesce(1)


def inject_write_failure(df):
    """Return ``df`` with extra rows that raise on evaluation, so a write fails after it has started."""
    return df.union(df.withColumn("id", raise_error(lit("interrupted")).cast("bigint")))


def test_append_bronze_writes_compressed_parquet_to_zero_padded_hourly_partitions(
    spark, tmp_path
):
    append_bronze(make_bronze_orders_df(spark, 3, 3, 15), str(tmp_path / "orders"))
    parquet_files = sorted((tmp_path / "orders").rglob("*.parquet"))
    assert [str(file.parent.relative_to(tmp_path)) for file in parquet_files] == [
        "orders/year=2024/month=01/day=02/hour=03",
        "orders/year=2024/month=01/day=02/hour=15",
    ]
    column = pq.read_metadata(parquet_files[0]).row_group(0).column(0)
    assert (column.compression, column.statistics.max) == ("SNAPPY", 3)


def test_append_bronze_skips_existing_rows(spark, tmp_path):
    for offsets in [(1,), (1, 2), (1, 2)]:
        append_bronze(make_bronze_orders_df(spark, *offsets), str(tmp_path))
    assert_same_rows(
        read_bronze_with_metadata(spark, str(tmp_path), ORDERS).select("_offset"),
        [(1,), (2,)],
    )


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    first_version_df = table.replace(make_key_value_df(spark, {1: "old"}))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(inject_write_failure(make_key_value_df(spark, {1: "half"})))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(1, "old")])

    table.replace(make_key_value_df(spark, {2: "new"}))
    assert_same_rows(table.read(), [(2, "new")])
    assert_same_rows(first_version_df, [(1, "old")])
    assert len(table.superseded()) == 2


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedTable, "KEPT_VERSIONS", 1)
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    assert sorted(int(version_dir.name[:10]) for version_dir in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]
    assert table.read().count() == 5


@pytest.mark.parametrize(
    "base_rows", [1, 20_000], ids=["large patches", "small patches"]
)
def test_upserts_survive_compaction_and_interruption(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(KeyedTable, "MAX_PATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(base_rows).selectExpr("id", "string(id) AS value"))
    expected = {row_id: str(row_id) for row_id in range(base_rows)}
    for patch in [
        {0: "a", None: "a"},
        {0: "b", -1: "b"},
        {None: "c"},
        {-1: "d", 2**62: "d"},
    ]:
        table.upsert(make_key_value_df(spark, patch))
        expected |= patch
    with pytest.raises(Exception, match="interrupted"):
        table.upsert(inject_write_failure(make_key_value_df(spark, {0: "half"})))

    assert_same_rows(KeyedTable(spark, str(tmp_path), ["id"]).read(), expected.items())
    assert len(table.folders()) <= 3
    assert Path(table.location()).name.startswith("0000000001") == (base_rows > 1)


@pytest.mark.parametrize("ranges", [1, KeyedTable.MAX_ID_RANGES])
def test_version_lookup_returns_only_changed_ids(spark, tmp_path, monkeypatch, ranges):
    monkeypatch.setattr(KeyedTable, "MAX_ID_RANGES", ranges)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(make_key_value_df(spark, {None: "a", 1: "a", 2**40: "a", 2**50: "a"}))
    table.upsert(make_key_value_df(spark, {1: "b"}))
    versions_df = table.versions_of(
        make_key_value_df(spark, dict.fromkeys([None, 1, 2**50, 2**60], "new"))
    )
    assert_same_rows(
        versions_df.drop("_file"), [(None, "a"), (1, "a"), (1, "b"), (2**50, "a")]
    )


def test_large_batch_lookup_excludes_unchanged_ids_and_base_files_have_disjoint_ranges(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(spark.range(600_000).repartition(4))
    assert table.versions_of(spark.range(0, 600_000, 2)).count() == 300_000
    stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert len(stats) > 1 and all(prev.max < curr.min for prev, curr in pairwise(stats))


def test_high_water_mark_is_monotonic(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path / "mark"))
    assert high_water_mark.read() is None
    for day in (2, 11, 3):
        high_water_mark.advance(datetime(2024, 1, day))
    assert high_water_mark.read() == datetime(2024, 1, 11)


def test_publish_overwrites_rows_and_updates_schema_when_changed(spark, tmp_path):
    schema = Schema(spark, str(tmp_path), "published")
    for df in (
        make_key_value_df(spark, {1: "a"}),
        make_key_value_df(spark, {2: "b"}),
        spark.range(3),
    ):
        schema.publish("things", df)
        assert_same_rows(spark.table("published.things"), df)


def test_publish_does_not_drop_managed_table(spark, tmp_path):
    schema = Schema(spark, str(tmp_path), "shared")
    spark.range(2).write.saveAsTable("shared.theirs")
    with pytest.raises(ValueError, match="other columns"):
        Schema(spark, str(tmp_path / "ours"), schema.name).publish(
            "theirs", make_key_value_df(spark, {1: "a"})
        )
    assert spark.table("shared.theirs").count() == 2


def test_publish_succeeds_when_table_location_is_missing(spark, tmp_path):
    schema = Schema(spark, str(tmp_path), "restored")
    spark.sql(
        f"CREATE TABLE restored.things (id bigint) USING parquet LOCATION '{tmp_path}/gone'"
    )
    schema.publish("things", spark.range(3))
    assert spark.table("restored.things").count() == 3


def test_persistent_catalog_rejects_scratch_location(spark, tmp_path, monkeypatch):
    original_get = type(spark.conf).get

    def get_with_hive_catalog(conf, key, *default):
        return (
            "hive"
            if key == "spark.sql.catalogImplementation"
            else original_get(conf, key, *default)
        )

    monkeypatch.setattr(type(spark.conf), "get", get_with_hive_catalog)
    Schema(spark, str(tmp_path), "lasting")
    with pytest.raises(ValueError, match="scratch"):
        Schema(spark, new_workspace(spark, "silver"), "lasting")
