"""Tests for the jobs that query customer and price history, with hand-computed expected results."""

from datetime import date

import pytest

from orderloom.history import jobs
from tests.builders import at, make_event, item, make_product, write_inputs
from tests.compare import rows


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write inputs for one customer over five days, with a daily run at noon and one price change."""

    def make_daily_event(day, tier, occurred_at, **overrides):
        return make_event(
            f"e{day}",
            f"2024-01-0{day}",
            tier=tier,
            occurred_at=occurred_at,
            **overrides,
        )

    orders = [
        make_daily_event(1, "gold", "31/12/2023 23:59:59"),
        make_daily_event(
            2, " GOLD", "01/01/2024 12:00:00", items=[item(), item("unknown")]
        ),
        make_daily_event(3, "gold", "03/01/2024 11:59:59", city="moved"),
        make_daily_event(4, None, "04/01/2024 00:00:00"),
        make_daily_event(5, "", None),
        make_event("e6", id=None, occurred_at="03/01/2024 12:00:00"),
    ]
    products = [
        make_product(),
        make_product(loaded="2024-01-03", list_price=12.5, is_available="y"),
    ]
    runs = [(f"r{day}", at(f"2024-01-0{day} 12:00"), "prod") for day in range(1, 6)]
    return write_inputs(tmp_path_factory.mktemp("shop"), orders, products, runs)


def test_condensed_history_has_one_version_per_change(spark, shop):
    history_df = jobs.condensed_customer_history(spark, shop)
    assert rows(history_df, "valid_from", "valid_to", "customer_tier", "city") == [
        (at("2024-01-01"), at("2024-01-03"), "Gold", "Tacor"),
        (at("2024-01-03"), at("2024-01-04"), "Gold", "Moved"),
        (at("2024-01-04"), at("2024-01-05"), None, "Tacor"),
        (at("2024-01-05"), None, "", "Tacor"),
    ]


def test_tier_transitions_treat_null_and_empty_as_distinct_tiers(spark, shop):
    assert rows(jobs.tier_transitions(spark, shop)) == [
        (date(2024, 1, 1), None, "", 1, 1),
        (date(2024, 1, 1), "Gold", None, 1, 1),
    ]


def test_revenue_is_attributed_to_historic_tier_with_inclusive_valid_from(spark, shop):
    assert rows(jobs.revenue_by_historic_tier(spark, shop)) == [
        (None, "", 1, 1, 1, 10.0),
        ("(no record)", "", 2, 2, 1, 20.0),
        ("(no record)", "(no record)", 1, 1, 0, 10.0),
        ("Gold", "", 3, 2, 1, 30.0),
    ]


def test_price_is_valid_from_snapshot_run_until_next_change(spark, shop):
    priced_df = jobs.price_at_order_time(spark, shop)
    assert rows(priced_df, "event_id", "list_price", "is_available", "price_gap") == [
        ("e1", None, None, None),
        ("e2", None, None, None),
        ("e2", 10.0, True, 0.0),
        ("e3", 10.0, True, 0.0),
        ("e4", 12.5, False, -2.5),
        ("e5", None, None, None),
        ("e6", 12.5, False, -2.5),
    ]
