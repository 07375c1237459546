"""Customer order summaries and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, translate, trim

from changelake.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from changelake.operators.skew import join_dimension
from changelake.plans.silver.models import FULL_NAME, build_current_states
from changelake.sources.dataset import Dataset
from changelake.tables import CUSTOMERS, ORDERS
from changelake.workspace import new_workspace


def summarize_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer, including those without orders. Orders are aggregated before the join."""
    metrics = {
        "order_count": "count(*)",
        "delivered": "count_if(order_status = 'DELIVERED')",
        "cancelled": "count_if(order_status = 'CANCELLED')",
        "distinct_products": "count(DISTINCT product_item_id)",
        "units": "sum(ordered_quantity)",
    }
    totals = orders.groupBy("customer_id").agg(
        *[expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()],
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return customers.join(totals, "customer_id", "left").selectExpr(
        "customer_id",
        FULL_NAME,
        *[f"coalesce({name}, 0) AS {name}" for name in metrics],
        "first_order_at",
        "last_order_at",
    )


def build_identity_clusters(bronze_customers: DataFrame, scratch_dir: str) -> DataFrame:
    """Cluster accounts, including deleted ones, that are transitively linked by shared contact details.

    Emails are matched after trimming and ASCII lowercasing, and mobile numbers by their digits only.
    ``cluster_id`` is the smallest ``customer_id`` in the cluster.
    """
    accounts = bronze_customers.filter("customer_id IS NOT NULL")
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    contacts = (
        accounts.withColumns(
            {"email": email, "mobile": regexp_replace("mobile", "[^0-9]+", "")}
        )
        .unpivot("customer_id", ["email", "mobile"], "kind", "contact")
        .filter("contact != ''")
        .distinct()
    )
    nodes = connected_components(
        build_edges_by_shared_value(contacts, "customer_id", ["contact", "kind"]),
        scratch_dir,
    )
    nodes_with_size = join_dimension(
        nodes, nodes.groupBy("component").count(), "component", "inner"
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(nodes_with_size, expr("customer_id = node"), "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("count", lit(1)).alias("cluster_size"),
        )
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, outcomes and date range of current orders for each current customer."""
    return summarize_customer_orders(
        *build_current_states(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by any current or historical email or mobile number."""
    return build_identity_clusters(
        Dataset(spark, data_dir).bronze(CUSTOMERS), new_workspace(spark, "identities")
    )
