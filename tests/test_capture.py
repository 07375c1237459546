"""Tests that CDC messages generated from source extracts decode back to the same rows."""

import json
from decimal import Decimal

from changelake.operators.routing import bronze_rows, route
from changelake.plans.capture import snapshots
from changelake.plans.silver.models import build_current_state
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics
from changelake.tables import CHANGE_TOPICS, CUSTOMERS, ENTITIES
from tests.building import image, read_input
from tests.comparing import assert_same_rows


def test_initial_feed_wraps_every_source_row_in_a_snapshot_envelope(spark, data_dir):
    feed = snapshots.initial_snapshot_feed(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:3], json.loads(row.envelope, parse_float=Decimal)) for row in feed],
        [
            (
                table.topic,
                row[table.id_column],
                "r",
                {"op": "r", "before": None, "after": image(table, row)},
            )
            for table in ENTITIES
            for row in read_input(data_dir, f"source_{table.name}")
        ],
    )


def test_snapshot_publishing_is_idempotent_and_round_trips(
    spark, awkward, registry, tmp_path
):
    extracts = {table: Dataset(spark, awkward).extract(table) for table in ENTITIES}
    topics = FileTopics(str(tmp_path / "topics"))
    for _ in range(2):
        snapshots.publish_snapshots(spark, extracts, topics, str(tmp_path / "finished"))
    routed_df = route(topics.read(spark, CHANGE_TOPICS), registry)
    for table, extract in extracts.items():
        assert_same_rows(bronze_rows(routed_df, table).select(*table.columns), extract)


def test_snapshot_plus_diff_reproduces_latest_extract(
    spark, awkward, registry, tmp_path
):
    dataset = Dataset(spark, awkward)
    topics = FileTopics(str(tmp_path / "topics"))
    old_df = dataset.extract(CUSTOMERS, prior=True)
    new_df = dataset.extract(CUSTOMERS)
    for changes in (
        snapshots.snapshot_to_changes(old_df, CUSTOMERS),
        snapshots.diff_snapshots(old_df, new_df, CUSTOMERS),
    ):
        topics.publish(snapshots.encode_messages(changes, CUSTOMERS))
    bronze_df = bronze_rows(
        route(topics.read(spark, CHANGE_TOPICS), registry), CUSTOMERS
    )
    assert_same_rows(
        build_current_state(bronze_df, CUSTOMERS).drop("last_seen_at"), new_df
    )
