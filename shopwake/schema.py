"""Schemas and constraints for the shop's three source tables, and schemas for their CDC messages."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

DATABASE = "ecommerce"
TOPIC_PREFIX = "cdc"

# CDC operation codes: create, update, delete and snapshot read.
CREATE, UPDATE, DELETE, SNAPSHOT = OPS = ("c", "u", "d", "r")

# Enum values defined in the source database.
TIERS = ("STANDARD", "SILVER", "GOLD", "PLATINUM")
CATEGORIES = ("ELECTRONICS", "GROCERY", "FASHION", "HOME", "TRAVEL", "OTHER")
STATUSES = ("PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
CHANNELS = ("WEB", "MOBILE", "STORE")

OPEN_STATUSES = ("PLACED", "CONFIRMED", "SHIPPED")

# ``seq`` is the arrival order. It is comparable across one shop's topics, or across its change logs.
MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp, partition_id bigint, msg_offset bigint, msg_key string, payload string"
ENVELOPE_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
ROUTED_SCHEMA = (
    "seq bigint, tombstone boolean, topic string, row_id bigint, op string, source_ts_ms bigint, deleted string, "
    "payload string, msg_key string, arrived_at timestamp"
)


@dataclass(frozen=True)
class Field:
    """A source table column and its database constraints."""

    name: str
    type: str
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | int | None = None


@dataclass(frozen=True)
class Table:
    """A source table. ``entity`` is the singular name for a row and the prefix of the table's dataset names."""

    name: str
    entity: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}.{DATABASE}.{self.name}"

    def only(self, columns: Sequence[str]) -> Self:
        """Return a copy of the table with only the given columns, in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(fields_by_name[name] for name in columns))


_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp", required=False),
    Field("updated_at", "timestamp", required=False),
)

CUSTOMERS = Table(
    "customers",
    "customer",
    (
        Field("id", "bigint"),
        Field("email", "string", unique=True, max_length=255),
        Field("first_name", "string", max_length=100),
        Field("last_name", "string", max_length=100),
        Field("city", "string", max_length=100),
        Field("country", "string", max_length=100, default="AE"),
        Field("tier", "string", allowed=TIERS, default="STANDARD"),
        *_TIMESTAMP_FIELDS,
    ),
)

PRODUCTS = Table(
    "products",
    "product",
    (
        Field("id", "bigint"),
        Field("sku", "string", unique=True, max_length=50),
        Field("name", "string", max_length=255),
        Field("category", "string", allowed=CATEGORIES),
        Field("price", "decimal(10,2)"),
        Field("stock", "int", default=100),
        *_TIMESTAMP_FIELDS,
    ),
)

ORDERS = Table(
    "orders",
    "order",
    (
        Field("id", "bigint"),
        Field("order_ref", "string", unique=True, max_length=36),
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int", default=1),
        Field("unit_price", "decimal(10,2)"),
        Field("total_amount", "decimal(12,2)", required=False),
        Field("currency", "string", max_length=3, default="AED"),
        Field("status", "string", allowed=STATUSES, default="PLACED"),
        Field("channel", "string", allowed=CHANNELS, default="WEB"),
        *_TIMESTAMP_FIELDS,
    ),
)

TABLES = (ORDERS, CUSTOMERS, PRODUCTS)
# Snapshot order: customers and products come before the orders that reference them.
TABLES_IN_DEPENDENCY_ORDER = (CUSTOMERS, PRODUCTS, ORDERS)
