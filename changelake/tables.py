"""Columns, keys, constraints and topics of the five CDC source tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ID_TYPE = "bigint"
QUANTITY = "int"
TEXT_TYPE = "string"
PRICE_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

TOPIC_PREFIX = "cdc.APP."
DEAD_LETTER_PREFIX = "dlq."

# The _op value that marks a delete in bronze. Any other _op indicates a live row.
DELETE = "delete"

# Sort order for bronze rows. All rows in a batch share the same ingestion timestamp, so the
# topic offset and partition break ties.
CHANGE_ORDER_COLUMNS = ("_ingested_at", "_offset", "_partition")

OPEN_STATUSES = ("PENDING", "PROCESSING", "SHIPPED")
STATUSES = (*OPEN_STATUSES, "DELIVERED", "CANCELLED")

# Valid order status transitions, as (from, to) pairs.
STATUS_TRANSITIONS = (
    ("PENDING", "PROCESSING"),
    ("PROCESSING", "SHIPPED"),
    ("SHIPPED", "DELIVERED"),
    ("PENDING", "CANCELLED"),
    ("PROCESSING", "CANCELLED"),
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum length or absolute value the source can store."""

    name: str
    type: str
    required: bool = False
    limit: int | None = None


CHANGE_FIELDS = (
    Field("_op", TEXT_TYPE),
    Field("_ingested_at", TIMESTAMP_TYPE),
    Field("_partition", "int"),
    Field("_offset", "bigint"),
)

AUDIT_FIELDS = (
    Field("created_at", TIMESTAMP_TYPE, required=True),
    Field("created_by", TEXT_TYPE, required=True, limit=50),
    Field("modified_at", TIMESTAMP_TYPE),
    Field("modified_by", TEXT_TYPE, limit=50),
)


@dataclass(frozen=True)
class Table:
    """A table in the source database."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def row_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def bronze_fields(self) -> tuple[Field, ...]:
        return self.fields + CHANGE_FIELDS

    @property
    def bronze_columns(self) -> list[str]:
        return [field.name for field in self.bronze_fields]

    @property
    def bronze_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.bronze_fields)

    @property
    def landed_schema(self) -> str:
        """The bronze schema plus the source topic and a JSON column for undeclared fields."""
        return f"{self.bronze_schema}, _topic string, _extra string"

    @property
    def silver_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name.upper()

    @property
    def dead_letter_topic(self) -> str:
        return DEAD_LETTER_PREFIX + self.topic


@dataclass(frozen=True)
class ForeignKey:
    """A column in ``child`` that references the ID column of ``parent``."""

    child: Table
    column: str
    parent: Table

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.column}"


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", ID_TYPE, required=True),
        Field("first_name", TEXT_TYPE, required=True, limit=50),
        Field("last_name", TEXT_TYPE, required=True, limit=50),
        Field("email", TEXT_TYPE, required=True, limit=100),
        Field("mobile", TEXT_TYPE, limit=20),
        Field("city", TEXT_TYPE, limit=50),
        Field("country", TEXT_TYPE, limit=50),
        *AUDIT_FIELDS,
    ),
)

ORDERS = Table(
    "orders",
    key=("order_id",),
    fields=(
        Field("order_id", ID_TYPE, required=True),
        Field("customer_id", ID_TYPE, required=True),
        Field("product_item_id", ID_TYPE, required=True),
        Field("ordered_quantity", QUANTITY, required=True, limit=99_999),
        Field("order_status", TEXT_TYPE, required=True, limit=20),
        Field("city", TEXT_TYPE, limit=50),
        Field("country", TEXT_TYPE, limit=50),
        Field("street", TEXT_TYPE, limit=100),
        Field("additional_info", TEXT_TYPE, limit=500),
        *AUDIT_FIELDS,
    ),
)

PRODUCTS = Table(
    "products",
    key=("item_id",),
    fields=(
        Field("item_id", ID_TYPE, required=True),
        Field("product_name", TEXT_TYPE, required=True, limit=200),
        Field("quantity", QUANTITY, required=True, limit=99_999),
        Field("unit_price", PRICE_TYPE, required=True),
        *AUDIT_FIELDS,
    ),
)

CATEGORIES = Table(
    "product_categories",
    key=("category_id",),
    fields=(
        Field("category_id", ID_TYPE, required=True),
        Field("category_name", TEXT_TYPE, required=True, limit=100),
        *AUDIT_FIELDS,
    ),
)

LINKS = Table(
    "products_x_category",
    key=("item_id", "category_id"),
    fields=(
        Field("item_id", ID_TYPE, required=True),
        Field("category_id", ID_TYPE, required=True),
    ),
)

TABLES = (CUSTOMERS, ORDERS, PRODUCTS, CATEGORIES, LINKS)
# Tables updated by day-to-day transactions. The source populates their audit columns.
ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS)

CHANGE_TOPICS = tuple(table.topic for table in TABLES)
DEAD_LETTER_TOPICS = tuple(table.dead_letter_topic for table in TABLES)

FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDERS, "product_item_id", PRODUCTS),
    ForeignKey(LINKS, "item_id", PRODUCTS),
    ForeignKey(LINKS, "category_id", CATEGORIES),
)


def get_distinct_fields(tables: Iterable[Table]) -> list[Field]:
    """Return the fields of ``tables``, deduplicated by name. Fields that share a name have the same type."""
    return list(
        {field.name: field for table in tables for field in table.fields}.values()
    )
