"""Boundary tests for the analytics jobs, with hand-computed expected results."""

from datetime import date

import pytest

from orderloom.analytics import jobs
from tests.builders import at, make_event, item, make_product, write_inputs
from tests.compare import rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *tables: job(spark, write_inputs(tmp_path, *tables))


def step(customer_id, event_type, time, **overrides):
    """Build a customer event at the given time on 2024-03-01."""
    return make_event(
        f"{customer_id} {time} {event_type}",
        id=customer_id,
        event_type=event_type,
        occurred_at=f"01/03/2024 {time}",
        **overrides,
    )


def test_funnel_counts_steps_in_order_within_session(run):
    event_types = ("page_view", "add_to_cart", "checkout", "order_placed")
    times_by_customer = {
        "slow": ["10:00:00", "10:30:00", "11:00:00", "11:30:00"],
        "instant": ["10:00:00"] * 4,
        "paused": ["10:00:00", "10:10:00", "10:40:01", "10:41:00"],
        "muddled": ["10:01:00", "10:00:00", "10:02:00", "10:03:00"],
    }
    events = [
        step(customer_id, event_type, time, channel=customer_id)
        for customer_id in times_by_customer
        for event_type, time in zip(event_types, times_by_customer[customer_id])
    ]
    assert rows(run(jobs.conversion_funnel, events).drop("session_date")) == [
        ("instant", 1, 1, 1, 1, 1, 1),
        ("muddled", 1, 1, 0, 0, 0, 1),
        ("paused", 2, 1, 1, 0, 0, 1),
        ("slow", 1, 1, 1, 1, 1, 1),
    ]


def test_cart_is_abandoned_without_order_within_24_hours(run):
    events = [
        step("c1", "add_to_cart", "09:59:59"),
        step("c1", "add_to_cart", "10:00:00", items=[item("p1"), item("p2")]),
        make_event(occurred_at="02/03/2024 10:00:00", status="failed"),
    ]
    assert rows(run(jobs.abandoned_carts, events)) == [
        ("c1", "p1", at("2024-03-01 09:59:59"), at("2024-03-02 10:00")),
        ("c1", "p2", at("2024-03-01 10:00"), None),
    ]


def test_cancellation_applies_to_order_regardless_of_event_time(run, spark, tmp_path):
    events = [
        step("c1", "order_cancelled", "09:00:00", order_id="o1", items=[]),
        step("c1", "order_placed", "10:00:00", order_id="o1", status="failed"),
        step("c1", "order_placed", "10:01:30", order_id="o1"),
        step("c2", "order_placed", "10:00:00", order_id=None),
        step("c2", "order_cancelled", "11:00:00", order_id=None),
    ]
    lifecycle_df = run(jobs.order_lifecycle, events)
    assert rows(lifecycle_df, "placements", "seconds_to_paid", "state") == [
        (2, 90, "cancelled")
    ]
    assert rows(jobs.revenue_after_cancellations(spark, str(tmp_path))) == [
        (date(2024, 3, 1), "EUR", 1, 1, 20.0, 10.0, 10.0)
    ]


def test_identities_resolve_transitively_through_valid_contacts_only(run):
    contacts = {
        "c": ("One@Mail.example", "123"),
        "b": ("one@mail.example", "+9 (555) 000-1111"),
        "a": ("broken", "5550001111"),
        "d": ("broken", "123"),
    }
    events = [
        make_event(customer_id, id=customer_id, email=email, phone=phone)
        for customer_id, (email, phone) in contacts.items()
    ]
    identities = rows(run(jobs.customer_identities, events))
    assert identities == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_equal_spend_gets_equal_monetary_score(run):
    prices_by_customer = {"a": [0.1, 0.2], "b": [0.3], "c": [1], "d": [2], "e": [3]}
    events = [
        make_event(
            customer_id,
            id=customer_id,
            items=[item(unit_price=price) for price in prices],
        )
        for customer_id, prices in prices_by_customer.items()
    ]
    scores = rows(run(jobs.rfm_scores, events), "customer_id", "f_score", "m_score")
    assert scores == [("a", 1, 1), ("b", 1, 1), ("c", 1, 3), ("d", 1, 4), ("e", 1, 5)]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(run):
    prices = {"a": 80, "b": 15, "c": 2.5, "d": 2.5, "refunded": -1}
    order = make_event(
        items=[
            item(product_id, unit_price=price) for product_id, price in prices.items()
        ]
    )
    assert rows(run(jobs.product_abc_classes, [order]).drop("net_revenue")) == [
        ("a", 1, 0.8, "A"),
        ("b", 2, 0.95, "B"),
        ("c", 3, 0.975, "C"),
        ("d", 4, 1.0, "C"),
    ]


def test_unparseable_stock_level_does_not_end_low_stock_period(run):
    stock_levels = [5, "n/a", -2, 6, 0]
    products = [
        make_product("p1", f"2024-01-0{day}", qty_on_hand=qty)
        for day, qty in enumerate(stock_levels, 1)
    ]
    assert rows(run(jobs.low_stock_spells, [], products)) == [
        ("p1", at("2024-01-01"), at("2024-01-04"), 2, -2),
        ("p1", at("2024-01-05"), None, 1, 0),
    ]


def test_product_pairs_require_three_orders_and_ignore_duplicate_items(run):
    baskets = ["abb", "abc", "abc", "a", "d", "d"]
    events = [
        make_event(event_id, items=list(map(item, product_ids)))
        for event_id, product_ids in enumerate(baskets)
    ]
    assert rows(run(jobs.bought_together, events)) == [
        ("a", "b", 1, 3, 0.75, 1.5),
        ("b", "a", 1, 3, 1.0, 1.5),
    ]
