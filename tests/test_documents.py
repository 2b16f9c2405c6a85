"""Business rule tests for enriched orders, revenue windows and customer profiles, using hand-written changes."""

from shopwake.plans.enrichment import enriched_orders
from shopwake.plans.profiles import build_customer_profiles
from shopwake.plans.revenue import compute_closed_revenue_windows
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sources.folder import Folder
from tests.comparison import to_sorted_tuples
from tests.shop import at, customer, order, product


def documents(spark, shop):
    return enriched_orders(*map(Folder(spark, shop.path).changes, (ORDERS, CUSTOMERS)))


def compute_revenue_windows(spark, shop):
    return compute_closed_revenue_windows(
        *map(Folder(spark, shop.path).changes, (ORDERS, PRODUCTS))
    )


def profiles(spark, shop):
    return build_customer_profiles(
        *map(Folder(spark, shop.path).changes, (ORDERS, CUSTOMERS))
    )


def test_order_joins_customer_version_as_of_arrival(spark, shop):
    shop.topic(
        CUSTOMERS,
        customer(2, 1),
        customer(4, 1, "u", tier="GOLD"),
        customer(6, 1, "d"),
        customer(8, 1, None),
    )
    shop.topic(
        ORDERS, order(1, 10), order(3, 11), order(4, 12), order(7, 13), order(9, 14)
    )
    assert to_sorted_tuples(documents(spark, shop), "order_id", "customer_tier") == [
        (10, None),
        (11, "STANDARD"),
        (12, "GOLD"),
        (13, None),
        (14, "STANDARD"),
    ]


def test_document_is_overwritten_on_update_and_retained_on_delete(spark, shop):
    shop.topic(CUSTOMERS, customer(2, 1, first_name=None))
    shop.topic(
        ORDERS,
        order(1, 10),
        order(3, 10, None, status="CANCELLED"),
        order(4, 10, "d", status="SHIPPED"),
    )
    columns = ("order_id", "status", "event_time", "customer_name")
    assert to_sorted_tuples(documents(spark, shop), *columns) == [
        (10, "CANCELLED", at(seconds=3), " Moss")
    ]


def test_document_uses_defaults_for_empty_row(spark, shop):
    shop.payloads("order_topic", "{}")
    assert to_sorted_tuples(documents(spark, shop)) == [
        (0, "", 0, 0, 0.0, "AED", "", "", at(seconds=1), *[None] * 5)
    ]


def test_window_closes_five_seconds_after_its_end(spark, shop):
    shop.topic(
        ORDERS,
        order(1, 1, amount="1"),
        order(2, 2, created_at=at(seconds=304.999)),
        order(3, 3, amount="2", created_at=at(seconds=299.999)),
        order(4, 4, "d", created_at=at(seconds=305)),
        order(5, 5, amount="4"),
    )
    assert to_sorted_tuples(compute_revenue_windows(spark, shop)) == [
        (at(), at(minutes=5), "UNKNOWN", 2, 3.0, 1.5)
    ]


def test_revenue_joins_each_eligible_change_to_every_product_version(spark, shop):
    shop.topic(
        PRODUCTS, product(1, 1), product(2, 1, "d"), product(99, 1, category="TRAVEL")
    )
    eligible_changes = [
        order(3, 1),
        order(4, 1, "u", amount="20"),
        order(5, 2, amount=None),
    ]
    ignored_changes = [
        order(6, 1, "u", status="CANCELLED"),
        order(7, 1, "d"),
        order(8, 3, None),
        order(9, 4, status=None),
    ]
    shop.topic(
        ORDERS,
        *eligible_changes,
        *ignored_changes,
        order(10, 5, created_at=at(hours=1))
    )
    assert to_sorted_tuples(
        compute_revenue_windows(spark, shop),
        "category",
        "order_count",
        "total_revenue",
        "avg_order_value",
    ) == [
        ("HOME", 6, 60.0, 15.0),
        ("TRAVEL", 3, 30.0, 15.0),
    ]


def test_profile_counts_each_change_once_per_customer_version_matching_latest_profile(
    spark, shop
):
    shop.topic(
        CUSTOMERS,
        customer(1, 1, tier="GOLD"),
        customer(2, 1, "u"),
        customer(9, 1, "d", tier="GOLD"),
    )
    shop.topic(
        ORDERS,
        order(3, 1, created_at=at(hours=1)),
        order(4, 1, "u"),
        order(5, None, amount="40", channel="STORE"),
        order(6, 2, amount=None, channel=None),
        order(7, 3, customer_id=2),
    )
    expected = (
        1,
        "c1@example.com",
        "Ada Moss",
        "Oslo",
        "GOLD",
        120.0,
        6,
        20.0,
        at(hours=1),
        "STORE",
    )
    assert to_sorted_tuples(profiles(spark, shop)) == [expected]
