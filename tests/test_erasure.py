"""Tests that erasure removes personal data from every file. All customer data is synthetic."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from changelake.plans.bronze.erasure import erase
from changelake.plans.silver.models import rebuild
from changelake.sinks.catalog import Schema
from changelake.sinks.stored import VersionedTable
from changelake.tables import CUSTOMERS, ORDERS
from tests.building import change, to_dataframe

CHANGES = {
    CUSTOMERS: [
        change("c", 0, customer_id=1, email="secret"),
        change("delete", 1, customer_id=1, email="secret"),
        change("delete", 2, customer_id=2, email="came back"),
        change("c", 3, customer_id=2, email="came back"),
    ],
    ORDERS: [
        change(
            "c", 0, order_id=7, customer_id=1, street="secret", order_status="PENDING"
        ),
        change(
            "u",
            1,
            order_id=7,
            customer_id=None,
            street="secret",
            order_status="SHIPPED",
        ),
    ],
}


def places(spark, root):
    bronze_tables = {
        table: VersionedTable(spark, f"{root}/bronze/{table.name}") for table in CHANGES
    }
    return bronze_tables, Schema(spark, f"{root}/silver", "erased")


@pytest.fixture
def filled(spark, tmp_path):
    bronze_tables, schema = places(spark, tmp_path)
    bronze_dfs = {
        table: to_dataframe(spark, f"bronze_{table.name}", rows)
        for table, rows in CHANGES.items()
    }
    rebuild(bronze_dfs, schema)
    return (
        {
            table: bronze_tables[table].replace_hourly(df)
            for table, df in bronze_dfs.items()
        },
        bronze_tables,
        schema,
    )


def find_files_containing(root, value):
    return [
        file
        for file in Path(root).rglob("*.parquet")
        if value in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_interrupted_erasure_loses_no_rows_and_completes_on_rerun(
    spark, filled, tmp_path
):
    source_paths, bronze_tables, _ = filled
    with mock.patch.object(
        Schema, "publish", side_effect=OSError("full")
    ), pytest.raises(OSError, match="full"):
        erase(*filled)
    assert [spark.read.parquet(path).count() for path in source_paths.values()] == [
        4,
        2,
    ]

    assert erase(*filled) == []
    assert [table.read().count() for table in bronze_tables.values()] == [4, 2]
    assert spark.table("erased.stg_orders").count() == 2
    assert find_files_containing(tmp_path, "came back") and not find_files_containing(
        tmp_path, "secret"
    )


def test_files_from_other_runs_are_reported_but_not_deleted(spark, filled, tmp_path):
    files_before = find_files_containing(tmp_path, "secret")
    remaining_dirs = [
        directory.removeprefix("file:")
        for directory in erase(filled[0], *places(spark, tmp_path))
    ]
    assert sorted(find_files_containing(tmp_path, "secret")) == sorted(files_before)
    assert all(str(file).startswith(tuple(remaining_dirs)) for file in files_before)
