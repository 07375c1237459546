"""Tests that compaction and pruning shrink bronze without changing the silver tables built from it."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

from changelake.plans.bronze.upkeep import compact, prune
from changelake.plans.silver.models import build_current_state, order_history
from changelake.sinks.stored import VersionedTable
from changelake.sources.bronze import read_bronze
from changelake.sources.dataset import Dataset
from changelake.tables import ORDERS, PRODUCTS
from tests.comparing import assert_same_rows


def max_files_per_partition(location):
    return max(
        Counter(file.parent for file in Path(location).rglob("*.parquet")).values()
    )


def test_compaction_preserves_silver_and_recompaction_changes_only_file_layout(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    target = VersionedTable(spark, str(tmp_path))
    compacted_path = compact(dataset.bronze_path(ORDERS), ORDERS, target)
    recompacted_path = compact(compacted_path, ORDERS, target, file_bytes=2000)

    compacted_df = read_bronze(spark, compacted_path, ORDERS)
    assert compacted_df.count() < dataset.bronze(ORDERS).count()
    assert_same_rows(order_history(compacted_df), order_history(dataset.bronze(ORDERS)))
    assert_same_rows(read_bronze(spark, recompacted_path, ORDERS), compacted_df)
    assert (
        max_files_per_partition(compacted_path)
        == 1
        < max_files_per_partition(recompacted_path)
    )
    assert target.location() == recompacted_path


def test_pruning_preserves_point_in_time_state_from_cutoff_onward(
    spark, awkward, tmp_path
):
    source_path = Dataset(spark, awkward).bronze_path(PRODUCTS)
    target = VersionedTable(spark, str(tmp_path))
    cutoff = datetime(2024, 12, 21)
    pruned_path = prune(source_path, PRODUCTS, target, cutoff)
    repruned_path = prune(pruned_path, PRODUCTS, target, cutoff)

    for as_of in (cutoff, cutoff + timedelta(days=2), None):
        pruned_df, full_df = (
            read_bronze(spark, path, PRODUCTS, before=as_of)
            for path in (pruned_path, source_path)
        )
        assert_same_rows(
            build_current_state(pruned_df, PRODUCTS),
            build_current_state(full_df, PRODUCTS),
        )
    assert_same_rows(
        read_bronze(spark, repruned_path, PRODUCTS),
        read_bronze(spark, pruned_path, PRODUCTS),
    )
