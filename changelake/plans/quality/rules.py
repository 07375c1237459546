"""Validate the lake against the source database's constraints.

The source enforces all of these, so a violation means that changes were lost, reordered or
corrupted in transit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from changelake.operators.frames import (
    any_of,
    matching_condition_names,
    union_tables,
    union_all,
)
from changelake.operators.latest import deduplicate_messages, newest
from changelake.operators.sequences import KeyedSequences
from changelake.operators.skew import repartition_unless_skewed, join_dimension
from changelake.plans.silver.models import (
    build_current_states,
    get_effective_changes,
    order_history,
    build_silver_tables,
)
from changelake.sinks.catalog import Schema
from changelake.sources.dataset import Dataset
from changelake.tables import (
    CATEGORIES,
    CUSTOMERS,
    DELETE,
    ENTITIES,
    FOREIGN_KEYS,
    ORDERS,
    CHANGE_ORDER_COLUMNS,
    PRODUCTS,
    STATUS_TRANSITIONS,
    STATUSES,
    TEXT_TYPE,
    Field,
    ForeignKey,
    Table,
)
from changelake.workspace import cached, new_workspace

Bronze = Mapping[Table, DataFrame]

_UNKNOWN_STATUS = f"order_status NOT IN {STATUSES}"


def find_primary_key_violations(bronze: Bronze) -> DataFrame:
    """Return changes with a null key ('null_key') and inserts of a key that already exists ('duplicate_key')."""

    def select_change_keys(table: Table) -> DataFrame:
        second_key = col(table.key[1]) if len(table.key) > 1 else lit(None)
        return bronze[table].select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("key_id"),
            second_key.cast("bigint").alias("second_key_id"),
            any_of(map(isnull, table.key)).alias("key_is_null"),
            "_op",
            *CHANGE_ORDER_COLUMNS,
        )

    changes = union_all(map(select_change_keys, bronze))
    sequences = KeyedSequences.of(changes, ["key_id", "second_key_id", "table_name"])
    return (
        sequences.with_previous(
            deduplicate_messages(changes, within=["table_name"]), "_op"
        )
        .filter(f"key_is_null OR (_op = 'c' AND previous._op != '{DELETE}')")
        .selectExpr(
            "table_name",
            "_partition",
            "_offset",
            "IF(key_is_null, 'null_key', 'duplicate_key') AS rule_name",
            "key_id",
            "second_key_id",
        )
    )


def find_foreign_key_violations(bronze: Bronze) -> DataFrame:
    """Return foreign key values in silver with no current parent row, and whether the parent was deleted."""

    def build_reference_struct(fk: ForeignKey) -> Column:
        name_cols = lit(fk.name).alias("relation_name"), lit(fk.parent.name).alias(
            "table_name"
        )
        return struct(*name_cols, col(fk.column).alias("row_id"))

    def select_references(child: Table) -> DataFrame:
        structs = [
            build_reference_struct(fk) for fk in FOREIGN_KEYS if fk.child is child
        ]
        return get_effective_changes(bronze[child], child).select(
            inline(array(*structs))
        )

    child_tables = dict.fromkeys(fk.child for fk in FOREIGN_KEYS)
    references = union_all(map(select_references, child_tables)).filter(
        "row_id IS NOT NULL"
    )
    parents = newest(
        union_tables({fk.parent: bronze[fk.parent] for fk in FOREIGN_KEYS}),
        ["row_id", "table_name"],
    )
    return (
        references.groupBy("row_id", "table_name", "relation_name")
        .agg(count("*").alias("child_rows"))
        .join(parents, ["row_id", "table_name"], "left")
        .filter(f"_op IS NULL OR _op = '{DELETE}'")
        .selectExpr(
            "relation_name",
            "row_id AS missing_id",
            "child_rows",
            "_op IS NOT NULL AS parent_deleted",
        )
    )


def count_nulls(bronze: Bronze) -> DataFrame:
    """Count the nulls in each required column. Each table is scanned once."""

    def count_table_nulls(table: Table) -> DataFrame:
        required_cols = [field.name for field in table.fields if field.required]
        return (
            bronze[table]
            .selectExpr(
                "count(*) AS total_rows",
                *[f"count(*) - count({name}) AS {name}" for name in required_cols],
            )
            .unpivot("total_rows", required_cols, "column_name", "null_rows")
            .withColumn("table_name", lit(table.name))
        )

    counts = union_all(map(count_table_nulls, bronze))
    return counts.selectExpr(
        "table_name",
        "column_name",
        "null_rows",
        "total_rows",
        "null_rows = 0 AS passed",
    )


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return customers with a duplicate email. ``holders`` is the number of customers sharing it."""
    emails = customers.select("customer_id", "email").filter("email IS NOT NULL")
    duplicates = (
        emails.groupBy("email").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return join_dimension(emails, duplicates, "email", "inner").select(
        "customer_id", "email", "holders"
    )


def find_unknown_statuses(orders: DataFrame) -> DataFrame:
    """Return silver order rows whose status is not one of the five lifecycle statuses."""
    return orders.filter(_UNKNOWN_STATUS).select(
        "order_id", "order_status", "status_updated_at"
    )


def find_oversized_values(bronze: Bronze) -> DataFrame:
    """Return values that exceed the character length or numeric range of their source column."""

    def value_size(field: Field) -> Column:
        value = col(field.name)
        if field.type != TEXT_TYPE:
            return F.abs(value.cast("bigint"))
        # Only count characters when the byte length exceeds the limit; shorter values always fit.
        return when(octet_length(value) > field.limit, length(value).cast("bigint"))

    def check_size_limits(table: Table) -> DataFrame:
        sizes = {field: value_size(field) for field in table.fields if field.limit}
        structs = [
            struct(lit(field.name), size, lit(field.limit))
            for field, size in sizes.items()
        ]
        schema = (
            "array<struct<column_name: string, found_size: bigint, size_limit: bigint>>"
        )
        return (
            bronze[table]
            .filter(any_of(size > field.limit for field, size in sizes.items()))
            .withColumn("table_name", lit(table.name))
            .select(
                "table_name",
                "_ingested_at",
                "_partition",
                "_offset",
                inline(array(*structs).cast(schema)),
            )
        )

    return (
        union_all(map(check_size_limits, bronze))
        .filter("found_size > size_limit")
        .distinct()
    )


def find_invalid_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Return status transitions that skip a step or otherwise violate the order lifecycle."""
    changes = deduplicate_messages(bronze_orders).filter("order_id IS NOT NULL")
    statuses = changes.withColumn(
        "status", when(col("_op") != DELETE, col("order_status"))
    )
    from_status = col("from_status")
    to_status = col("to_status")
    is_valid = any_of(
        (from_status == start) & (to_status == end) for start, end in STATUS_TRANSITIONS
    )
    return (
        KeyedSequences.of(bronze_orders, ["order_id"])
        .with_previous(statuses, "status")
        .selectExpr(
            "order_id",
            "previous.status AS from_status",
            "status AS to_status",
            "_ingested_at AS changed_at",
            "_partition",
            "_offset",
        )
        .filter((from_status != to_status) & ~is_valid)
    )


def find_missing_audit_fields(bronze: Bronze) -> DataFrame:
    """Return inserts missing their creation time or user, and updates missing their modification time or user."""
    return (
        union_tables(bronze)
        .filter("_op IN ('c', 'u')")
        .selectExpr(
            "table_name",
            "row_id",
            "_op",
            "_ingested_at",
            "_partition",
            "_offset",
            "IF(_op = 'c', created_at, modified_at) IS NULL AS time_missing",
            "IF(_op = 'c', created_by, modified_by) IS NULL AS user_missing",
        )
        .filter("time_missing OR user_missing")
        .distinct()
    )


def with_rule_violations(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``broken_rules`` to silver orders: a comma-separated list of the rules each row violates."""
    customer_ids = customers.selectExpr("customer_id", "true AS has_customer")
    product_ids = products.selectExpr(
        "item_id AS product_item_id", "true AS has_product"
    )
    rules = {
        "null_value": " OR ".join(
            f"{field.name} IS NULL" for field in ORDERS.fields if field.required
        ),
        "bad_status": _UNKNOWN_STATUS,
        "unknown_customer": "customer_id IS NOT NULL AND has_customer IS NULL",
        "unknown_product": "product_item_id IS NOT NULL AND has_product IS NULL",
    }
    joined = join_dimension(
        join_dimension(orders, customer_ids, "customer_id"),
        product_ids,
        "product_item_id",
    )
    return joined.select(
        *orders.columns,
        concat_ws(",", matching_condition_names(rules)).alias("broken_rules"),
    )


def quarantine(
    checked_orders: DataFrame, schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Publish the result of :func:`with_broken_rules` as ``clean_orders`` and ``quarantined_orders``."""
    with cached(checked_orders):
        clean = schema.publish(
            "clean_orders",
            checked_orders.filter("broken_rules = ''").drop("broken_rules"),
        )
        return clean, schema.publish(
            "quarantined_orders", checked_orders.filter("broken_rules != ''")
        )


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations across all bronze tables. Redelivered messages don't count as duplicates."""
    return find_primary_key_violations(Dataset(spark, data_dir).bronze_tables())


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned ids in the four foreign key relationships between the silver tables."""
    return find_foreign_key_violations(Dataset(spark, data_dir).bronze_tables())


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required bronze column."""
    return count_nulls(Dataset(spark, data_dir).bronze_tables())


def dq_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customers who share an email address (exact match)."""
    return find_duplicate_emails(
        build_silver_tables(spark, data_dir, CUSTOMERS)[CUSTOMERS]
    )


def dq_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order rows whose status is not an accepted value in the source."""
    return find_unknown_statuses(build_silver_tables(spark, data_dir, ORDERS)[ORDERS])


def dq_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze values that exceed the size limit of their source column."""
    return find_oversized_values(
        Dataset(spark, data_dir).bronze_tables((*ENTITIES, CATEGORIES))
    )


def dq_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions that the order lifecycle doesn't allow."""
    return find_invalid_transitions(Dataset(spark, data_dir).bronze(ORDERS))


def dq_audit_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, order and product changes missing audit fields that the source always sets."""
    return find_missing_audit_fields(Dataset(spark, data_dir).bronze_tables(ENTITIES))


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the silver orders into clean and quarantine tables, and return each row's destination."""
    orders = order_history(
        repartition_unless_skewed(Dataset(spark, data_dir).bronze(ORDERS), "order_id")
    )
    checked_orders = with_rule_violations(
        orders, *build_current_states(spark, data_dir, CUSTOMERS, PRODUCTS)
    )
    clean, quarantined = quarantine(
        checked_orders, Schema(spark, new_workspace(spark, "quarantine"))
    )
    return clean.selectExpr(
        "order_id", "order_status", "'clean' AS destination", "'' AS broken_rules"
    ).union(
        quarantined.selectExpr(
            "order_id", "order_status", "'quarantine'", "broken_rules"
        )
    )
