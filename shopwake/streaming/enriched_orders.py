"""Order documents enriched with customer attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopwake.operators.changelog import (
    newest_per_key,
    filter_source_table,
    union_tables,
)
from shopwake.operators.joins import join_dimension, filter_by_keys
from shopwake.plans.enrichment import (
    CUSTOMER_ATTRIBUTE_FIELDS,
    CUSTOMER_SOURCE_COLUMNS,
    ENRICHMENT_INPUTS,
    build_customer_attributes,
    get_customer_attribute_changes,
    get_latest_order_changes,
    with_customer_at_arrival,
)
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import UpsertJob, union_log_streams

_CUSTOMER_ATTRIBUTES_SCHEMA = (
    f"customer_id bigint, seq bigint, card struct<{CUSTOMER_ATTRIBUTE_FIELDS}>"
)
_REFRESHED_COLUMNS = ("order_ref", "customer_id", "total_amount", "status")


class EnrichedOrders(UpsertJob[TopicSource]):
    """Maintains one document per order: its latest change, with customer attributes as of that change's arrival.

    Later customer changes do not update a document, and deleting the order does not remove it. State holds every
    version of the customer attributes, so the point-in-time join stays correct even when the two topics are consumed
    at different rates.
    """

    name = "enriched-orders"
    schema = (
        "order_id bigint, order_ref string, product_id bigint, quantity int, total_amount double, currency string, "
        f"status string, channel string, event_time timestamp, {CUSTOMER_ATTRIBUTE_FIELDS}, seq bigint, customer_id bigint"
    )
    keys = ("order_id",)
    newest_by = ("seq",)
    hidden = ("seq", "customer_id")

    def stream(self, source: TopicSource) -> DataFrame:
        orders, customers = map(source.changes, ENRICHMENT_INPUTS)
        return union_tables(
            {
                ORDERS: orders.drop("source_ts_ms"),
                CUSTOMERS: get_customer_attribute_changes(customers),
            }
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        customer_history = self.state(
            "cards", _CUSTOMER_ATTRIBUTES_SCHEMA, "customer_id"
        ).add(filter_source_table(batch, CUSTOMERS), batch_id)

        orders = get_latest_order_changes(filter_source_table(batch, ORDERS))
        if not customer_history.is_first:
            orders = newest_per_key(
                orders.unionByName(
                    self._ran_ahead(customer_history.added).select(orders.columns)
                ),
                self.keys,
            )
        orders = self.cached(orders)
        self.publish(
            with_customer_at_arrival(orders, customer_history.after(orders)), batch_id
        )

    def _ran_ahead(self, customer_changes: DataFrame) -> DataFrame:
        """Return documents to re-enrich because they were written before preceding customer changes were read.

        When both topics are consumed in sync there are none, and file statistics on ``seq`` prune the entire scan.
        """
        min_seq = customer_changes.agg(F.min("seq")).first()[0]
        return filter_by_keys(
            self.table.read(where=col("seq") >= min_seq),
            customer_changes.select("customer_id"),
        )


class RefreshedOrders(UpsertJob[Folder]):
    """Maintains one document per current order, enriched with the latest customer attributes.

    A customer change rewrites that customer's documents only if it modifies an attribute they contain. Deleting an
    order removes its document.
    """

    name = "enriched-orders-refreshed"
    schema = f"order_id bigint, {ORDERS.only(_REFRESHED_COLUMNS).ddl}, {CUSTOMER_ATTRIBUTE_FIELDS}"
    keys = ("order_id",)

    def stream(self, source: Folder) -> DataFrame:
        return union_log_streams(
            source, {ORDERS: _REFRESHED_COLUMNS, CUSTOMERS: CUSTOMER_SOURCE_COLUMNS}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = self.track_rows(batch, batch_id, ORDERS, _REFRESHED_COLUMNS)
        customers = self.track_rows(batch, batch_id, CUSTOMERS, CUSTOMER_SOURCE_COLUMNS)

        changed_customer_ids = customers.altered(
            build_customer_attributes(col("deleted"))
        ).select(col("id").alias("customer_id"))
        affected_orders = orders.after(
            self.index(orders.added, batch_id, "customer_id").stored_with(
                changed_customer_ids
            )
        )
        customer_attributes = customers.after(
            affected_orders.select(col("customer_id").alias("id"))
        ).select(
            col("id").alias("customer_id"),
            build_customer_attributes(col("deleted")).alias("card"),
        )
        documents = join_dimension(
            affected_orders, customer_attributes, ["customer_id"]
        ).select(col("id").alias("order_id"), *_REFRESHED_COLUMNS, "card.*", "deleted")
        self.publish(documents, batch_id, deleted=col("deleted"))


def enriched_orders_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain one document per order, enriched with customer attributes as of the order change's arrival."""
    return EnrichedOrders(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_enriched_orders_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Keep order documents in sync with both the orders and customers tables."""
    return RefreshedOrders(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
