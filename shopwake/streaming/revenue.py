"""Streaming jobs for windowed revenue: reported, watermarked, booked, net and rolling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, window

from shopwake.functions.money import TOTAL_TYPE
from shopwake.functions.text import coalesce_unknown
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import (
    drop_deleted,
    filter_not_null,
    is_delete,
    oldest_per_key,
    filter_source_table,
    union_all,
    union_tables,
)
from shopwake.operators.joins import join_dimension, filter_by_keys
from shopwake.operators.lateness import (
    WATERMARK_SCHEMA,
    is_window_closed,
    merge_marks,
    compute_watermark_advances,
)
from shopwake.plans.revenue import (
    LATENESS_SECONDS,
    MEASURE_FIELDS,
    MEASURES,
    REVENUE_INPUTS,
    REVENUE_KEYS,
    REVENUE_SCHEMA,
    SALE_COLUMNS,
    WINDOW_SECONDS,
    assign_windows,
    join_sales_to_versions,
    count_product_versions,
    format_revenue_rows,
    aggregate_sales,
    with_closing_seq,
)
from shopwake.plans.rules import is_counted, is_live
from shopwake.schema import CREATE, ORDERS, PRODUCTS
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import (
    Source,
    UpsertJob,
    deduplicate_stream,
    union_log_streams,
    union_topic_streams,
)

_SALES_SCHEMA = f"window_start timestamp, product_id bigint, {MEASURE_FIELDS}"
_SALE_KEYS = ("window_start", "product_id")
_ACCEPTED_SCHEMA = f"seq bigint, op string, {ORDERS.only(SALE_COLUMNS).ddl}"
_VERSIONS_SCHEMA = "product_id bigint, category string, versions bigint"
_BOOKINGS_SCHEMA = "id bigint, seq bigint, window_start timestamp, product_id bigint, total_amount decimal(12,2)"
_CATEGORIES_SCHEMA = "product_id bigint, seq bigint, category string"


class _CategoryRevenue(UpsertJob[Source]):
    """Base job that maintains revenue per five-minute window and category by adding and retracting contributions."""

    schema = REVENUE_SCHEMA
    keys = REVENUE_KEYS
    replay_replaces = True

    def correct(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Retract the contributions in ``old_df``, add those in ``new_df``, and delete groups left with no orders."""
        deltas = new_df.unionByName(_negate_measures(old_df))
        totals = self.add_up(
            deltas,
            batch_id,
            f"window_start timestamp, category string, {MEASURE_FIELDS}",
            self.keys,
        )
        self.publish(
            format_revenue_rows(totals), batch_id, deleted=col("order_count") == 0
        )


class Revenue5m(_CategoryRevenue[TopicSource]):
    """Publish reported revenue as each window closes, dropping changes that arrive after that.

    Sales are joined to every version of their product, regardless of when it arrives. The state therefore stores
    sales per window and product, and a new version updates the closed windows that contain sales of that product.

    Changes may be read out of order. If a change shows that a window closed earlier than previously known, the
    changes accepted after that point are retracted.
    """

    name = "revenue-5m"

    def stream(self, source: TopicSource) -> DataFrame:
        return union_topic_streams(source, REVENUE_INPUTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        orders = filter_source_table(batch_df, ORDERS)
        products = filter_source_table(batch_df, PRODUCTS)
        versions = self.state(
            "versions", _VERSIONS_SCHEMA, "product_id", _sum_version_counts
        )
        versions = versions.add(count_product_versions(products), batch_id)
        watermarks = self.state("marks", WATERMARK_SCHEMA, "window_start", merge_marks)
        watermarks = watermarks.add(
            compute_watermark_advances(orders, WINDOW_SECONDS, [LATENESS_SECONDS]),
            batch_id,
        )

        accepted = self.state("accepted", _ACCEPTED_SCHEMA, "seq").add(
            _drop_late_changes(orders, watermarks.merged), batch_id
        )
        deltas = aggregate_sales(assign_windows(accepted.added), *_SALE_KEYS)
        out_of_order_df = accepted.stored_since(watermarks.added, "entered_seq")
        if not (accepted.is_first or out_of_order_df.isEmpty()):
            counted_df = with_closing_seq(
                _drop_late_changes(out_of_order_df, merge_marks(watermarks.stored)),
                watermarks.merged,
            )
            deltas = deltas.unionByName(
                _negate_measures(
                    aggregate_sales(
                        counted_df.filter("seq >= closing_seq"), *_SALE_KEYS
                    )
                )
            )
        sales = self.state("sales", _SALES_SCHEMA, "product_id").add(deltas, batch_id)

        was_closed = is_window_closed(watermarks.stored)
        is_closed = is_window_closed(watermarks.everything)
        restated_df = sales.stored_with(versions.added.select("product_id")).filter(
            was_closed
        )
        to_publish_df = union_all(
            [
                sales.stored.filter(is_closed & ~was_closed),
                sales.added.filter(is_closed),
                restated_df,
            ]
        )
        old_versions, new_versions = versions.before_and_after(to_publish_df)
        self.correct(
            join_sales_to_versions(restated_df, old_versions),
            join_sales_to_versions(to_publish_df, new_versions),
            batch_id,
        )


class WatermarkedRevenue(UpsertJob[TopicSource]):
    """Lightweight variant of :class:`Revenue5m` whose only order state is the open windows in Spark's state store.

    Each qualifying change counts once, under its product's category at the time the window closes. Published windows
    are never updated. Spark's watermark only advances between batches, so which changes are late depends on batch
    boundaries, and a replay with larger batches drops fewer of them.
    """

    name = "revenue-5m-watermarked"
    schema = REVENUE_SCHEMA
    keys = REVENUE_KEYS
    output_mode = "append"
    replay_replaces = True

    def stream(self, source: TopicSource) -> DataFrame:
        orders, products = map(source.changes, REVENUE_INPUTS)
        counted_df = filter_not_null(orders, "created_at").filter(is_counted())
        windowed_df = aggregate_sales(
            counted_df.withWatermark("created_at", f"{LATENESS_SECONDS} seconds"),
            window("created_at", f"{WINDOW_SECONDS} seconds"),
            "product_id",
        )
        sales = windowed_df.select(
            col("window.start").alias("window_start"), "product_id", *MEASURES
        )
        return union_tables(
            {ORDERS: sales, PRODUCTS: products.select("seq", "op", "id", "category")}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        products = self.track_rows(batch_df, batch_id, PRODUCTS, ["category"])
        sales = filter_source_table(batch_df, ORDERS).select(
            "window_start", col("product_id").alias("id"), *MEASURES
        )
        totals = (
            join_dimension(sales, drop_deleted(products.after(sales)), ["id"])
            .groupBy("window_start", coalesce_unknown("category").alias("category"))
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        self.publish(format_revenue_rows(totals), batch_id)


class BookedRevenue(_CategoryRevenue[Folder]):
    """Count each order once, using its first qualifying change and its product's category as of that change.

    Later updates, cancellations and deletes are ignored, and bookings are never dropped as late.
    """

    name = "revenue-5m-booked"

    def stream(self, source: Folder) -> DataFrame:
        orders = assign_windows(
            filter_not_null(source.log(ORDERS), "id").filter(is_counted())
        )
        category = when(~is_delete(), col("category")).alias("category")
        return union_tables(
            {
                ORDERS: orders.select(
                    "id", "seq", "window_start", "product_id", "total_amount"
                ),
                PRODUCTS: source.log(PRODUCTS).select(
                    col("id").alias("product_id"), "seq", category
                ),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_per_order = partial(oldest_per_key, keys=["id"])
        bookings = self.state("bookings", _BOOKINGS_SCHEMA, "id", first_per_order)
        bookings = bookings.add(
            first_per_order(filter_source_table(batch_df, ORDERS).drop("category")),
            batch_id,
        )
        categories = self.state("categories", _CATEGORIES_SCHEMA, "product_id")
        categories = categories.add(
            filter_source_table(batch_df, PRODUCTS).distinct(), batch_id
        )

        # Find bookings processed before product changes that precede them. Empty if the changelogs are read in sync.
        out_of_order_df = bookings.stored_since(categories.added)
        if not bookings.is_first:
            out_of_order_df = filter_by_keys(
                out_of_order_df, categories.added.select("product_id")
            )
        old_bookings, new_bookings = bookings.before_and_after(out_of_order_df)
        old_categories, new_categories = categories.before_and_after(
            old_bookings, new_bookings
        )
        self.correct(
            self._booked(old_bookings, old_categories),
            self._booked(new_bookings, new_categories),
            batch_id,
        )

    @staticmethod
    def _booked(bookings: DataFrame, categories: DataFrame) -> DataFrame:
        enriched_df = asof_join(bookings, categories, "product_id", "seq", "category")
        return aggregate_sales(
            enriched_df, "window_start", coalesce_unknown("category").alias("category")
        )


class NetRevenue(_CategoryRevenue[Folder]):
    """Count each live order once, using its latest state and its product's current category.

    Updates, cancellations, deletes and category changes restate the affected windows, regardless of their age.
    """

    name = "revenue-5m-net"

    def stream(self, source: Folder) -> DataFrame:
        return union_log_streams(source, {ORDERS: SALE_COLUMNS, PRODUCTS: ["category"]})

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.track_rows(batch_df, batch_id, ORDERS, SALE_COLUMNS)
        products = self.track_rows(batch_df, batch_id, PRODUCTS, ["category"])
        category = when(~col("deleted"), col("category"))

        def compute_contributions(
            orders_df: DataFrame, products_df: DataFrame
        ) -> DataFrame:
            categories = products_df.select(
                col("id").alias("product_id"), category.alias("category")
            )
            enriched_df = join_dimension(
                assign_windows(orders_df.filter(is_live())), categories, ["product_id"]
            )
            return aggregate_sales(
                enriched_df,
                "window_start",
                coalesce_unknown("category").alias("category"),
            )

        recategorized_df = products.altered(category).select(
            col("id").alias("product_id")
        )
        old_orders, new_orders = orders.before_and_after(
            self.index(orders.added, batch_id, "product_id").stored_with(
                recategorized_df
            )
        )
        old_products, new_products = products.before_and_after(
            old_orders.union(new_orders).select(col("product_id").alias("id"))
        )
        self.correct(
            compute_contributions(old_orders, old_products),
            compute_contributions(new_orders, new_products),
            batch_id,
        )


class RollingRevenue(UpsertJob[Folder]):
    """Aggregate new-order revenue per channel over one-hour windows that slide every five minutes."""

    name = "revenue-rolling"
    schema = f"window_start timestamp, window_end timestamp, channel string, order_count bigint, total_revenue {TOTAL_TYPE}"
    keys = ("window_start", "channel")

    def stream(self, source: Folder) -> DataFrame:
        created_orders = filter_not_null(source.log(ORDERS), "id", "created_at").filter(
            col("op") == CREATE
        )
        return deduplicate_stream(
            created_orders.select("id", "created_at", "channel", "total_amount")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to five-minute totals to avoid replicating every order across twelve sliding windows.
        subtotals = aggregate_sales(
            assign_windows(batch_df),
            "window_start",
            coalesce_unknown("channel").alias("channel"),
        )
        deltas = subtotals.withColumn(
            "window", window("window_start", "1 hour", f"{WINDOW_SECONDS} seconds")
        ).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "channel",
            "order_count",
            col("amount").alias("total_revenue"),
        )
        self.publish(
            self.add_up(
                deltas, batch_id, self.schema, ["window_start", "window_end", "channel"]
            ),
            batch_id,
        )


def _drop_late_changes(orders: DataFrame, watermarks: DataFrame) -> DataFrame:
    return (
        with_closing_seq(orders, watermarks)
        .filter("closing_seq IS NULL OR seq < closing_seq")
        .drop("closing_seq")
    )


def _negate_measures(sales: DataFrame) -> DataFrame:
    return sales.withColumns({name: -col(name) for name in MEASURES})


def _sum_version_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("product_id", "category").agg(
        F.sum("versions").alias("versions")
    )


def revenue_5m_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain revenue per product category in five-minute event-time windows with five seconds of allowed lateness."""
    return Revenue5m(spark, output, checkpoint).drain(DataFolderStream(spark, data_dir))


def stream_revenue_5m_watermarked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain five-minute category revenue with bounded state, publishing each window once when it closes."""
    return WatermarkedRevenue(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_revenue_5m_booked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain five-minute booked revenue per category, counting each order once and ignoring later changes to it."""
    return BookedRevenue(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_revenue_5m_net(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain five-minute category revenue that reflects the current state of the source tables."""
    return NetRevenue(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_rolling_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain new-order revenue per channel over one-hour windows that slide every five minutes."""
    return RollingRevenue(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
