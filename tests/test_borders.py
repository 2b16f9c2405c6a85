"""Edge case tests for data quality checks and reports, using hand-written rows: ties, nulls, limits and duplicates."""

from decimal import Decimal

from shopwake.plans import quality
from shopwake.plans.capture import envelope_chain_breaks
from shopwake.plans.customers import customer_rfm_scores
from shopwake.plans.operations import stock_out_periods
from shopwake.plans.replicas import merge_changes_into_dump
from shopwake.plans.sales import revenue_spikes
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.streaming.deployment import restart_and_replay
from tests.comparison import to_sorted_tuples
from tests.shop import at, customer, to_envelope_json, to_epoch_millis, order, product


def with_commit_time(change: dict, seconds: float | None) -> dict:
    return {
        **change,
        "__source_ts_ms": (
            None if seconds is None else to_epoch_millis(at(seconds=seconds))
        ),
    }


def test_not_null_check_counts_each_change_once_for_any_op_and_allows_blank_strings(
    spark, shop
):
    null_email = customer(3, 1, "d", email=None, city=" ")
    shop.log(
        CUSTOMERS,
        null_email,
        null_email,
        customer(2, None, None, email=None, city=""),
        customer(1, 2),
    )
    report = to_sorted_tuples(quality.check_not_null(spark, shop.path))
    assert (
        len(report) == 22
        and ("orders", "id", 0, 0, None) in report
        and ("customers", "city", 3, 0, None) in report
    )
    assert [row for row in report if row[3]] == [
        ("customers", "email", 3, 2, 2),
        ("customers", "id", 3, 1, 2),
    ]


def test_unique_key_check_compares_current_rows_ignoring_ascii_case(spark, shop):
    emails = [
        "A@x",
        "a@X",
        "a@x ",
        "É@x",
        "é@x",
        "",
        "",
        None,
        None,
        "old@x",
        "old@x",
        "gone@x",
        "gone@x",
    ]
    shop.log(
        CUSTOMERS,
        *(customer(key, key, email=email) for key, email in enumerate(emails))
    )
    shop.log(
        CUSTOMERS,
        customer(20, 9, "u"),
        customer(21, 11, "d", email="gone@x"),
        customer(0, 0, email="A@x"),
    )
    assert to_sorted_tuples(quality.check_unique_keys(spark, shop.path)) == [
        ("customers", "", "email", 2, 5, 6),
        ("customers", "a@x", "email", 2, 0, 1),
    ]


def test_domain_check_matches_exactly_and_measures_length_in_code_points(spark, shop):
    invalid_order = order(2, 2, status="placed", currency="EURO")
    shop.log(
        ORDERS,
        order(1, 1, status=None, currency="😀😀😀"),
        invalid_order,
        invalid_order,
    )
    shop.log(ORDERS, order(3, 2, "d", status="placed", channel=""))
    assert to_sorted_tuples(quality.check_value_domains(spark, shop.path)) == [
        ("orders", "channel", "", "enum", 1, 3),
        ("orders", "currency", "EURO", "length", 1, 2),
        ("orders", "status", "placed", "enum", 2, 2),
    ]


def test_foreign_key_check_uses_latest_change_of_parent_and_child(spark, shop):
    shop.log(
        CUSTOMERS,
        customer(1, 1, "d"),
        customer(2, 2, "d"),
        customer(90, 2),
        customer(3, 3, None),
    )
    shop.log(PRODUCTS, product(91, 1))
    shop.log(
        ORDERS,
        *(order(10 + key, key, customer_id=key) for key in (1, 2, 3)),
        order(14, 4, "d", customer_id=8)
    )
    shop.log(ORDERS, order(15, 5, status="CANCELLED", customer_id=None, product_id=9))
    assert to_sorted_tuples(quality.check_foreign_keys(spark, shop.path)) == [
        (1, "customer_id", 1, "deleted"),
        (5, "product_id", 9, "never_seen"),
    ]


def test_order_totals_must_match_to_the_cent(spark, shop):
    invalid_order = order(1, 1, "d", quantity=3, total_amount=Decimal("29.99"))
    valid_orders = [
        order(3, 3, quantity=-2, total_amount=Decimal(-20)),
        order(4, 4, quantity=None),
        order(5, 5, amount=None),
    ]
    shop.log(
        ORDERS,
        invalid_order,
        invalid_order,
        order(2, None, quantity=0, total_amount=None),
        *valid_orders
    )
    violations = to_sorted_tuples(
        quality.check_order_totals(spark, shop.path),
        "seq",
        "order_id",
        "expected_amount",
        "difference",
    )
    assert violations == [(1, 1, 30, Decimal("-0.01")), (2, None, 0, None)]


def test_status_transitions_are_ordered_by_commit_time_then_seq(spark, shop):
    steps = [
        ("SHIPPED", "u", 5),
        ("PLACED", "c", 1),
        ("CONFIRMED", None, 1),
        (None, "u", 2),
        ("CANCELLED", "u", None),
    ]
    steps += [
        ("CONFIRMED", "u", 6),
        ("SHIPPED", "u", 7),
        ("SHIPPED", "u", 8),
        ("DELIVERED", "d", 9),
    ]
    changes = [
        with_commit_time(order(seq, 1, op, status=status), seconds)
        for seq, (status, op, seconds) in enumerate(steps)
    ]
    assert to_sorted_tuples(
        quality.check_status_moves(spark, shop.log(ORDERS, *changes, changes[0]).path)
    ) == [
        ("CONFIRMED", "SHIPPED", 2, 1, True),
        ("PLACED", "CONFIRMED", 1, 1, True),
        ("SHIPPED", "CONFIRMED", 1, 1, False),
    ]


def test_restart_and_replay_stops_at_first_message_from_noon_and_retains_customer_state(
    spark, shop
):
    shop.topic(CUSTOMERS, customer(1, 1), customer(3, 2, arrived_at=at(hours=2)))
    shop.topic(ORDERS, order(2, 1, customer_id=2), order(4, 2, amount="5"))
    assert to_sorted_tuples(restart_and_replay(spark, shop.path)) == [
        ("replayed", "PLACED", 2, 1, 15.0),
        ("resumed", "PLACED", 2, 1, 15.0),
        ("stopped", "PLACED", 1, 0, 10.0),
    ]


def test_merge_applies_latest_commit_at_or_after_dump_time(spark, shop):
    shop.dump(ORDERS, at(), *(order(0, key) for key in (1, 2, 3, 4)))
    changes = [
        (1, "d", -0.001),
        (1, "d", None),
        (2, "u", 0),
        (3, "d", 2),
        (3, "u", 1),
        (4, "d", 1),
        (4, None, 1),
    ]
    changes += [(5, "c", 1), (6, "d", 1)]
    change_log = (
        with_commit_time(order(seq, key, op, status=None), seconds)
        for seq, (key, op, seconds) in enumerate(changes)
    )
    assert to_sorted_tuples(
        merge_changes_into_dump(spark, shop.log(ORDERS, *change_log).path),
        "id",
        "status",
        "merge_action",
    ) == [
        (1, "PLACED", "kept"),
        (2, None, "updated"),
        (4, None, "updated"),
        (5, None, "inserted"),
    ]


def test_tied_values_get_equal_rfm_scores(spark, shop):
    purchases = [(1, None, 0), (2, "5", 0), (3, "5", 1), (4, "1", 2), (4, "9", 3)]
    for seq, (customer_id, amount, days) in enumerate(purchases):
        shop.log(
            ORDERS,
            order(
                seq,
                seq,
                amount=amount,
                customer_id=customer_id,
                created_at=at(days=days),
            ),
        )
    shop.log(
        ORDERS,
        order(7, 7, status="CANCELLED"),
        order(8, 8, created_at=None),
        order(9, 9, customer_id=None),
    )
    assert to_sorted_tuples(
        customer_rfm_scores(spark, shop.path).drop("last_order_time")
    ) == [
        (1, 1, 0, 1, 1, 1),
        (2, 1, 5, 1, 1, 2),
        (3, 1, 5, 3, 1, 2),
        (4, 2, 10, 4, 4, 4),
    ]


def test_stock_out_period_includes_start_seq_and_excludes_end_seq(spark, shop):
    stock_levels = [
        (10, "u", 0),
        (12, "u", None),
        (14, "u", -1),
        (20, "u", 1),
        (30, "u", 0),
        (40, "d", None),
        (50, "c", 0),
    ]
    shop.log(
        PRODUCTS, *(product(seq, 1, op, stock=stock) for seq, op, stock in stock_levels)
    )
    shop.log(
        ORDERS,
        order(9, 1),
        order(10, 2),
        order(11, 2),
        order(15, 3, "u"),
        order(20, 4),
        order(99, 5),
    )
    assert to_sorted_tuples(
        stock_out_periods(spark, shop.path), "start_seq", "ended_at", "orders_taken"
    ) == [
        (10, at(seconds=20), 1),
        (30, at(seconds=40), 0),
        (50, None, 1),
    ]


def test_revenue_at_exactly_triple_or_a_third_of_baseline_is_not_flagged(spark, shop):
    baseline = [(day, hour, "30") for day in range(4) for hour in range(6)]
    last_day = [(4, 0, "90"), (4, 1, "90.01"), (4, 3, "9.99"), (4, 4, "10")]
    sales = [
        (amount, at(days=day, hours=hour)) for day, hour, amount in baseline + last_day
    ]
    shop.log(
        ORDERS,
        *(
            order(seq, seq, amount=amount, created_at=timestamp)
            for seq, (amount, timestamp) in enumerate(sales)
        )
    )
    assert to_sorted_tuples(revenue_spikes(spark, shop.path)) == [
        (at(days=4, hours=1), Decimal("90.01"), 30, "spike"),
        (at(days=4, hours=2), 0, 30, "drop"),
        (at(days=4, hours=3), Decimal("9.99"), 30, "drop"),
    ]


def test_detects_each_type_of_envelope_chain_break(spark, shop):
    steps = [
        ("u", 1, 2),
        ("u", 2, 3),
        ("u", 2, 3),
        ("c", None, 4),
        ("r", None, 5),
        ("d", None, 5),
        ("d", None, 5),
    ]
    steps += [("c", None, 6), ("u", None, 7)]
    images = (
        (order(0, 1, op, quantity=new), old and order(0, 1, quantity=old))
        for op, old, new in steps
    )
    payloads = (to_envelope_json(after, ORDERS, before) for after, before in images)
    breaks_df = envelope_chain_breaks(
        spark, shop.payloads("capture_envelopes", *payloads).path
    )
    assert to_sorted_tuples(breaks_df, "seq", "reason", "previous_seq") == [
        (1, "no_prior_row", None),
        (3, "image_mismatch", 2),
        (4, "created_twice", 3),
        (7, "no_prior_row", 6),
        (9, "image_mismatch", 8),
    ]
