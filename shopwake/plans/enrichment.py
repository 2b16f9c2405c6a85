"""Point-in-time enrichment of orders with customer and product attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from shopwake.functions.text import coalesce_empty
from shopwake.functions.times import elapsed, utc_date
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import (
    get_current_rows,
    select_distinct_changes,
    filter_not_null,
    is_delete,
    newest_per_key,
)
from shopwake.operators.joins import join_dimension
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

# Customer attributes of an enriched order, packed into one struct column, "card", that is null if there is no customer.
CUSTOMER_ATTRIBUTE_COLUMNS = (
    "customer_email",
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_tier",
)
CUSTOMER_ATTRIBUTE_FIELDS = ", ".join(
    f"{name} string" for name in CUSTOMER_ATTRIBUTE_COLUMNS
)
CUSTOMER_SOURCE_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "city",
    "country",
    "tier",
)

# Default values for null order fields in the output document.
_DOCUMENT_DEFAULTS = {
    "order_ref": "",
    "product_id": 0,
    "quantity": 0,
    "total_amount": 0.0,
    "currency": "AED",
    "status": "",
    "channel": "",
}

# Columns that enrichment decodes from the order and customer topics.
ENRICHMENT_INPUTS = (
    ORDERS.only(["id", "customer_id", *_DOCUMENT_DEFAULTS]),
    CUSTOMERS.only(["id", *CUSTOMER_SOURCE_COLUMNS]),
)


def build_customer_attributes(is_deleted: Column) -> Column:
    """Build the customer attributes struct, with empty strings for null fields. Return null if ``is_deleted``."""
    full_name = concat(
        coalesce_empty("first_name"), lit(" "), coalesce_empty("last_name")
    )
    values = (
        coalesce_empty("email"),
        full_name,
        coalesce_empty("city"),
        coalesce_empty("country"),
        coalesce_empty("tier"),
    )
    return when(
        ~is_deleted,
        struct(
            *(
                value.alias(column)
                for value, column in zip(values, CUSTOMER_ATTRIBUTE_COLUMNS)
            )
        ),
    )


def get_customer_attribute_changes(customer_log: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``seq`` and the attributes struct (``card``) after each customer change."""
    attributes = build_customer_attributes(is_delete()).alias("card")
    return filter_not_null(customer_log, "id").select(
        col("id").alias("customer_id"), "seq", attributes
    )


def get_latest_order_changes(order_log: DataFrame) -> DataFrame:
    """Return each order's document fields, ``seq`` and ``customer_id`` from its latest non-delete change."""
    changes = order_log.filter(~is_delete()).select(
        zeroifnull("id").alias("order_id"),
        *(
            coalesce(name, lit(default)).alias(name)
            for name, default in _DOCUMENT_DEFAULTS.items()
        ),
        col("arrived_at").alias("event_time"),
        "seq",
        "customer_id",
    )
    return newest_per_key(changes, ["order_id"])


def with_customer_at_arrival(
    orders: DataFrame, customer_changes: DataFrame, shaped_like: DataFrame | None = None
) -> DataFrame:
    """Add customer attributes as of each order change's arrival. On equal ``seq``, the customer change applies first."""
    return asof_join(
        orders, customer_changes, "customer_id", "seq", "card", shaped_like
    ).select(*orders.columns, "card.*")


def enriched_orders(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Build one document per order from its latest change and the customer attributes as of that change's arrival.

    This is the batch equivalent of :class:`~shopwake.streaming.enriched_orders.EnrichedOrders`. Orders are
    deduplicated before the join, since only the latest change of each appears in the output.
    """
    orders = materialize(get_latest_order_changes(order_log))
    customer_changes = materialize(get_customer_attribute_changes(customer_log))
    return with_customer_at_arrival(orders, customer_changes).drop("seq", "customer_id")


def enrich_order_changes(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Enrich every non-delete order change with the customer attributes as of its arrival."""
    upserts = order_log.filter(~is_delete())
    changes = select_distinct_changes(
        upserts, col("id").alias("order_id"), "customer_id", "status", "total_amount"
    )
    return with_customer_at_arrival(
        changes, get_customer_attribute_changes(customer_log), shaped_like=order_log
    )


def summarize_unmatched_orders(
    order_log: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Count order changes with no matching customer by arrival date and ``reason``.

    For ``arrived_later``, ``longest_wait_seconds`` is how long orders would have needed to be buffered to find a match.
    """
    customers = customer_log.select(
        col("id").alias("customer_id"), "seq", "arrived_at", is_delete().alias("gone")
    )
    first_arrivals = customers.groupBy("customer_id").agg(
        min_by("arrived_at", "seq").alias("known_from")
    )
    changes = select_distinct_changes(
        order_log.filter(~is_delete()), "id", "customer_id", "arrived_at"
    )
    joined = asof_join(
        changes, customers, "customer_id", "seq", "gone", shaped_like=order_log
    )
    reason = (
        when(col("customer_id").isNull(), "no_customer_id")
        .when(col("known_from").isNull(), "never_seen")
        .when(col("gone"), "deleted")
        .otherwise("arrived_later")
    )
    wait_seconds = when(reason == "arrived_later", elapsed("arrived_at", "known_from"))
    return (
        join_dimension(
            joined.filter(~col("gone").eqNullSafe(False)),
            first_arrivals,
            ["customer_id"],
        )
        .groupBy(utc_date("arrived_at").alias("arrival_date"), reason.alias("reason"))
        .agg(
            count("*").alias("change_count"),
            count_distinct("id").alias("order_count"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )


def build_purchase_facts(
    order_log: DataFrame, customer_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Join each current order to the tier, city, category and list price committed as of its creation time."""

    def get_dimension_versions(
        changelog: DataFrame, join_key: str, struct_name: str, *columns: Column | str
    ) -> DataFrame:
        attributes = when(~is_delete(), struct(*columns))
        return changelog.select(
            col("id").alias(join_key),
            col("source_ts_ms").alias("at"),
            "seq",
            attributes.alias(struct_name),
        )

    customers = get_dimension_versions(
        customer_log, "customer_id", "customer", "tier", "city"
    )
    products = get_dimension_versions(
        product_log,
        "product_id",
        "product",
        "category",
        col("price").alias("list_price"),
    )
    timestamped_orders = order_log.withColumn("at", unix_millis("created_at"))
    order_columns = ("created_at", "status", "unit_price", "total_amount")

    facts = get_current_rows(
        timestamped_orders, "customer_id", "product_id", "at", *order_columns
    )
    facts = asof_join(
        facts,
        customers,
        "customer_id",
        "at",
        "customer",
        shaped_like=timestamped_orders,
    )
    facts = asof_join(
        facts, products, "product_id", "at", "product", shaped_like=timestamped_orders
    )
    price_gap = col("product.list_price") - col("unit_price")
    return facts.select(
        col("id").alias("order_id"),
        *order_columns,
        "customer.*",
        "product.*",
        price_gap.alias("price_gap"),
    )


def enriched_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill enrichment over the full history, adding point-in-time customer attributes to each order change."""
    folder = Folder(spark, data_dir)
    return enrich_order_changes(folder.log(ORDERS), folder.log(CUSTOMERS))


def enrichment_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why order documents have no matching customer: missing id, never seen, deleted, or late-arriving."""
    folder = Folder(spark, data_dir)
    return summarize_unmatched_orders(folder.log(ORDERS), folder.log(CUSTOMERS))


def order_facts_at_purchase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an order fact table with customer and product attributes as of the time of purchase."""
    folder = Folder(spark, data_dir)
    return save_table(
        build_purchase_facts(
            folder.log(ORDERS), folder.log(CUSTOMERS), folder.log(PRODUCTS)
        ),
        output,
    )
