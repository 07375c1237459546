"""Historical table states, replayed from bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from changelake.functions.times import timestamp_literal
from changelake.operators.latest import deduplicate_messages, exclude_deletes
from changelake.operators.sequences import KeyedSequences
from changelake.plans.silver.models import build_current_state
from changelake.sinks.catalog import Schema
from changelake.sources.dataset import Dataset
from changelake.tables import CUSTOMERS, DELETE, LINKS, CHANGE_ORDER_COLUMNS, PRODUCTS
from changelake.workspace import new_workspace

CUSTOMER_DETAILS = ("first_name", "last_name", "email", "mobile", "city", "country")


def build_version_history(
    bronze: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_cols`` for each key, with validity intervals.

    A new version starts at a key's first change, at the first change after a delete, and whenever a
    tracked column changes. It is valid until the next version or delete (exclusive).
    """
    sequences = KeyedSequences.of(bronze, [key])
    changes = deduplicate_messages(bronze).filter(f"{key} IS NOT NULL")
    states = changes.select(
        key,
        "_op",
        *CHANGE_ORDER_COLUMNS,
        when(col("_op") != DELETE, struct(*tracked_cols)).alias("state"),
    )
    transitions = sequences.with_previous(states, "state").filter(
        "NOT (state <=> previous.state)"
    )
    versions = exclude_deletes(sequences.with_next(transitions, "_ingested_at"))
    return sequences.with_running_count(versions, "version_no").selectExpr(
        key,
        "CAST(version_no AS int) AS version_no",
        "state.*",
        "_ingested_at AS valid_from",
        "next._ingested_at AS valid_to",
        "next IS NULL AS is_current",
    )


def compute_net_changes(
    bronze: DataFrame, keys: Sequence[str], last_sync: datetime
) -> DataFrame:
    """Return the keys 'added' or 'removed' relative to the state just before ``last_sync``."""
    change = struct(*CHANGE_ORDER_COLUMNS, expr(f"_op != '{DELETE}' AS is_live"))
    synced_change = when(col("_ingested_at") < timestamp_literal(last_sync), change)
    return (
        bronze.groupBy(*keys)
        .agg(F.max(change).alias("newest"), F.max(synced_change).alias("seen"))
        .filter("newest.is_live != coalesce(seen.is_live, false)")
        .selectExpr(
            *keys,
            "IF(newest.is_live, 'added', 'removed') AS net_change",
            "newest._ingested_at AS changed_at",
        )
    )


def customers_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.customer_versions``: the history of each customer's name, contact details and address."""
    versions = build_version_history(
        Dataset(spark, data_dir).bronze(CUSTOMERS), "customer_id", CUSTOMER_DETAILS
    )
    return Schema(spark, new_workspace(spark, "silver")).publish(
        "customer_versions", versions
    )


def products_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.product_prices``: the price history of each product, ignoring stock changes."""
    versions = build_version_history(
        Dataset(spark, data_dir).bronze(PRODUCTS), "item_id", ["unit_price"]
    )
    return Schema(spark, new_workspace(spark, "silver")).publish(
        "product_prices", versions
    )


def products_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 12, 19, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of products from the changes ingested at or before ``as_of``."""
    changes = Dataset(spark, data_dir).bronze(
        PRODUCTS, before=as_of + timedelta(microseconds=1)
    )
    return build_current_state(changes, PRODUCTS)


def silver_links_net_changes(
    spark: SparkSession, data_dir: str, last_sync: datetime = datetime(2024, 12, 23)
) -> DataFrame:
    """Return the product-category links added or removed since ``last_sync``. Reverted changes cancel out."""
    return compute_net_changes(
        Dataset(spark, data_dir).bronze(LINKS), LINKS.key, last_sync
    )
