"""Product marts: catalog, stock and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    max_by,
    sort_array,
    struct,
)

from changelake.operators.frames import union_all
from changelake.operators.latest import deduplicate_messages, exclude_deletes, newest
from changelake.operators.sequences import KeyedSequences
from changelake.operators.skew import join_dimension
from changelake.plans.silver.models import build_current_state, build_current_states
from changelake.sinks.catalog import Schema
from changelake.sources.dataset import Dataset
from changelake.tables import CATEGORIES, LINKS, ORDERS, CHANGE_ORDER_COLUMNS, PRODUCTS
from changelake.workspace import new_workspace

# SQL expression for the order value. Null if the quantity or price is null.
ORDER_VALUE = "CAST(ordered_quantity * unit_price AS decimal(38,2)) AS order_value"


def get_category_memberships(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Return links to existing categories with the category name, at most one per product and category."""
    joined = join_dimension(
        links, categories.select("category_id", "category_name"), "category_id", "inner"
    )
    return joined.filter("item_id IS NOT NULL").select(
        "item_id", "category_id", "category_name"
    )


def catalog(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product with its category count and its category names, ordered by category id."""
    sorted_categories = sort_array(collect_list(struct("category_id", "category_name")))
    by_product = (
        get_category_memberships(links, categories)
        .groupBy("item_id")
        .agg(sorted_categories.alias("categories"))
    )
    return products.join(by_product, "item_id", "left").selectExpr(
        "item_id",
        "product_name",
        "unit_price",
        "current_stock",
        "bigint(coalesce(array_size(categories), 0)) AS category_count",
        "concat_ws('|', categories.category_name) AS category_names",
    )


def compute_category_revenue(
    orders: DataFrame, products: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute revenue per day and category from non-cancelled orders, at current prices.

    An order counts in full toward each category of its product. Orders are pre-aggregated by product
    and day, so best-selling products don't skew the joins.
    """
    daily_sales = (
        orders.filter("created_at IS NOT NULL AND NOT (order_status <=> 'CANCELLED')")
        .groupBy(
            col("product_item_id").alias("item_id"),
            expr("date(created_at) AS order_date"),
        )
        .agg(
            count("*").alias("order_count"),
            expr("coalesce(sum(ordered_quantity), 0) AS units"),
        )
    )
    return (
        daily_sales.join(products.select("item_id", "unit_price"), "item_id")
        .join(get_category_memberships(links, categories), "item_id")
        .groupBy("order_date", "category_id", "category_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            expr(
                "CAST(sum(units * coalesce(unit_price, 0)) AS decimal(38,2)) AS revenue"
            ),
        )
    )


def find_stock_shortfalls(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return products whose pending and processing orders need more units than are in stock."""
    demand = (
        orders.filter("order_status IN ('PENDING', 'PROCESSING')")
        .groupBy(col("product_item_id").alias("item_id"))
        .agg(
            count("*").alias("open_orders"),
            expr("coalesce(sum(ordered_quantity), 0) AS open_units"),
        )
    )
    return (
        products.select("item_id", "product_name", "current_stock")
        .join(demand, "item_id")
        .filter("open_units > current_stock")
        .selectExpr("*", "open_units - current_stock AS shortfall")
    )


def compute_stock_movements(bronze_products: DataFrame) -> DataFrame:
    """Compute inbound units, outbound units and closing stock per product and day."""
    levels = exclude_deletes(deduplicate_messages(bronze_products)).filter(
        "item_id IS NOT NULL AND quantity IS NOT NULL"
    )
    return (
        KeyedSequences.of(bronze_products, ["item_id"])
        .with_previous(levels, "quantity")
        .withColumn("movement", expr("bigint(quantity) - previous.quantity"))
        .groupBy("item_id", expr("date(_ingested_at) AS stock_date"))
        .agg(
            count("*").alias("changes"),
            expr("sum(greatest(movement, 0)) AS units_in"),
            expr("sum(greatest(-movement, 0)) AS units_out"),
            max_by("quantity", struct(*CHANGE_ORDER_COLUMNS)).alias("closing_stock"),
        )
    )


def join_price_at_creation(
    bronze_orders: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Join each current order to its product's price at order creation time (as-of join).

    Prices and orders are unioned into one timeline per product, and the latest price is
    forward-filled. Unlike a range join, this never pairs an order with every price of its product.
    """
    prices = (
        exclude_deletes(bronze_products)
        .withColumn("moment", coalesce("modified_at", "created_at"))
        .filter("item_id IS NOT NULL AND moment IS NOT NULL AND unit_price IS NOT NULL")
    )
    sequences = KeyedSequences.of(
        _build_event_timeline(prices, bronze_orders),
        ["item_id"],
        ["moment", "is_order", "order_id"],
    )
    events = _build_event_timeline(
        newest(prices, ["item_id", "moment"]),
        build_current_state(bronze_orders, ORDERS),
    )
    return (
        sequences.with_running_max(events, "in_effect", col("price"))
        .filter("is_order")
        .selectExpr(
            "order_id",
            "item_id AS product_item_id",
            "moment AS created_at",
            "ordered_quantity",
            "in_effect.unit_price",
            "in_effect.price_since",
        )
        .selectExpr("*", ORDER_VALUE)
    )


def _build_event_timeline(prices: DataFrame, orders: DataFrame) -> DataFrame:
    """Union prices and orders into per-product events. Orders with a null timestamp sort before all prices."""
    price_expr = "struct(moment AS price_since, unit_price) AS price"
    order_events = orders.selectExpr(
        "product_item_id AS item_id",
        "created_at AS moment",
        "order_id",
        "ordered_quantity",
    )
    return union_all(
        [prices.selectExpr("item_id", "moment", price_expr), order_events]
    ).withColumn("is_order", isnull("price"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.product_catalog``: the current products with their category names."""
    catalog_df = catalog(
        *build_current_states(spark, data_dir, PRODUCTS, LINKS, CATEGORIES)
    )
    return Schema(spark, new_workspace(spark, "catalog")).publish(
        "product_catalog", catalog_df
    )


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from current orders per day and category."""
    return compute_category_revenue(
        *build_current_states(spark, data_dir, ORDERS, PRODUCTS, LINKS, CATEGORIES)
    )


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that must be restocked before their open orders can ship."""
    return find_stock_shortfalls(
        *build_current_states(spark, data_dir, PRODUCTS, ORDERS)
    )


def daily_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock movements per product, derived from consecutive stock quantities."""
    return compute_stock_movements(Dataset(spark, data_dir).bronze(PRODUCTS))


def orders_priced_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each current order at the time it was placed."""
    dataset = Dataset(spark, data_dir)
    return join_price_at_creation(dataset.bronze(ORDERS), dataset.bronze(PRODUCTS))
