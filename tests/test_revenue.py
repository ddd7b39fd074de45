"""Tests for revenue, customer and inventory reports, with hand-computed expected results."""

import math
from datetime import date

from orderloom.analytics import jobs
from orderloom.marts.jobs import current_customers, enriched_orders
from tests.builders import at, make_event, item, make_product, write_inputs
from tests.compare import assert_same_rows, rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_sale_event(event_id, placed_at, price=10, **overrides):
    return make_event(
        event_id, placed_at=placed_at, items=[item(unit_price=price)], **overrides
    )


def test_enrichment_requires_exact_product_id_match(spark, tmp_path):
    items = [
        item(discount_pct=0.1),
        item(discount_pct=0.1),
        item("P1", discount_pct=0),
        item(None),
    ]
    orders = [
        make_event(items=items, status="failed"),
        make_event("e2", event_type="checkout"),
    ]
    enriched_df = enriched_orders(
        spark, write_inputs(tmp_path, orders, [make_product(), make_product(None)])
    )
    assert rows(
        enriched_df, "product_id", "brand", "is_low_stock", "is_discounted"
    ) == [
        (None, None, None, False),
        ("P1", None, None, False),
        *[("p1", "Lumo", False, True)] * 2,
    ]


def test_customer_attributes_use_latest_non_null_value(spark, tmp_path):
    orders = [
        make_event("e1", order_id="o1"),
        make_event("e2", "2024-04-01", order_id="o1", email=None, phone="", city="a"),
        make_event("e3", "2024-04-01", status="failed", email=None, phone="", city="b"),
        make_event("e4", id="c2", status="failed", email=""),
        make_event("e5", id=None),
    ]
    customers_df = current_customers(spark, write_inputs(tmp_path, orders))
    assert rows(
        customers_df.drop("customer_name", "customer_tier", "country_code")
    ) == [
        ("c1", "ana@mail.example", "0123456789", "B", 3, 1, 20.0, "Silver"),
        ("c2", None, "0123456789", "Tacor", 1, 0, None, "Bronze"),
    ]


def test_cohorts_count_calendar_months_from_first_paid_order(spark, tmp_path):
    orders = [
        make_sale_event("e1", "2024-01-31"),
        make_sale_event("e2", "2024-02-01", None),
        make_sale_event("e3", "2025-01-01"),
        make_sale_event("e4", "2024-01-01", id="c2"),
        make_sale_event("e5", "2023-12-01", status="failed"),
        make_sale_event("e6", None),
        make_sale_event("e7", "2024-01-01", id=None),
    ]
    assert rows(jobs.cohort_retention(spark, write_inputs(tmp_path, orders))) == [
        (JANUARY, 0, 2, 2, 100.0, 20.0),
        (JANUARY, 1, 2, 1, 50.0, 0.0),
        (JANUARY, 12, 2, 1, 50.0, 10.0),
    ]


def test_subtotals_count_distinct_orders_and_keep_null_regions_separate(
    spark, tmp_path
):
    orders = [
        make_event(code, order_id="o1", country=code) for code in ("xa", "xb", None)
    ]
    assert_same_rows(
        rows(jobs.regional_revenue_tax(spark, write_inputs(tmp_path, orders))),
        [
            ("country", "EUR", None, None, 1, 10.0, 0.0, 1),
            ("country", "EUR", "North", "XA", 1, 10.0, 2.1, 0),
            ("country", "EUR", "North", "XB", 1, 10.0, 1.25, 0),
            ("region", "EUR", None, None, 1, 10.0, 0.0, 1),
            ("region", "EUR", "North", None, 1, 20.0, 3.35, 0),
            ("currency", "EUR", None, None, 1, 30.0, 3.35, 1),
        ],
    )


def test_rolling_totals_use_calendar_day_windows(spark, tmp_path):
    prices = {"01-04": 1, "01-05": 2, "01-25": 4, "01-26": 8, "02-01": 16}
    orders = [
        make_sale_event(day, f"2024-{day}", price) for day, price in prices.items()
    ]
    orders += [
        make_sale_event("free", "2024-01-01", None, channel=None),
        make_sale_event("undated", None),
    ]
    orders += [make_sale_event("a week on", "2024-01-08", channel=None)]
    assert rows(jobs.revenue_trends(spark, write_inputs(tmp_path, orders))) == [
        (None, JANUARY, 0, 0, 0, 0, None),
        (None, date(2024, 1, 8), 10, 10, 10, 10, None),
        ("web", date(2024, 1, 4), 1, 1, 1, 1, None),
        ("web", date(2024, 1, 5), 2, 3, 3, 3, None),
        ("web", date(2024, 1, 25), 4, 4, 7, 7, None),
        ("web", date(2024, 1, 26), 8, 12, 15, 15, None),
        ("web", FEBRUARY, 16, 24, 30, 16, 4.0),
    ]


def test_discount_bands_include_upper_bound_and_preserve_large_amounts(spark, tmp_path):
    items = [item(discount_pct=discount) for discount in (None, 61, 0, 10, 30, 50)]
    items += [item("other", qty=0), item("other", discount_pct="-1e40")]
    input_dir = write_inputs(tmp_path, [make_event(items=items)], [make_product()])
    assert_same_rows(
        rows(jobs.discount_margins(spark, input_dir)),
        [
            (None, "none", 1, 1, 10, 1e39, None),
            (None, "unknown", 1, 0, 0, 0.0, None),
            ("Home Goods", "unknown", 2, 2, 20, 20.0, 40.0),
            ("Home Goods", "none", 1, 1, 10, 10.0, 40.0),
            ("Home Goods", "low", 1, 1, 10, 9.0, 36.0),
            ("Home Goods", "medium", 1, 1, 10, 7.0, 28.0),
            ("Home Goods", "high", 1, 1, 10, 5.0, 20.0),
        ],
    )


def test_restock_is_flagged_below_14_days_of_cover_even_if_sales_overflow(
    spark, tmp_path
):
    days = ["2025-06-02", "2025-06-03", "2025-06-30", "2025-07-01"]
    items = [
        item("even", 20),
        item("short", 25),
        item("returned", -1),
        item("huge", 2**62),
    ]
    orders = [make_event(day, placed_at=day, items=items) for day in days]
    products = [
        make_product(product_id)
        for product_id in ("even", "short", "returned", "huge", None)
    ]
    products.append(make_product("unsold", qty_on_hand=5))
    stock_cover_df = jobs.stock_cover(spark, write_inputs(tmp_path, orders, products))
    assert rows(
        stock_cover_df, "product_id", "units_28d", "days_of_cover", "needs_restock"
    ) == [
        ("even", 40, 14.0, False),
        ("huge", None, 560 / 2**63, True),
        ("returned", -2, None, False),
        ("short", 50, 11.2, True),
        ("unsold", 0, None, True),
    ]


def test_unpriced_stock_adds_units_but_no_value(spark, tmp_path):
    products = [
        make_product(),
        make_product("p2", cost_price=0),
        make_product("p3", qty_on_hand=0),
        make_product(None),
    ]
    products.append(make_product("p4", warehouse=None, list_price=None))
    assert rows(
        jobs.stock_valuation(spark, write_inputs(tmp_path, products=products))
    ) == [
        (None, "Home Goods", 1, 1, 20, 0.0, 0.0),
        ("W1", "Home Goods", 2, 1, 40, 120.0, 200.0),
    ]


def test_currency_conversion_uses_latest_valid_rate_as_of_order_date(spark, tmp_path):
    early, late = at("2024-02-01"), at("2024-02-02")
    rates = [
        (FEBRUARY, "EUR", rate, late)
        for rate in (1.5, 2.0, 2.0, None, math.nan, math.inf)
    ]
    rates += [
        (FEBRUARY, "EUR", 9.0, early),
        (MARCH, "EUR", 0.0, late),
        (MARCH, "USD", 7.0, late),
    ]
    orders = [
        make_sale_event("too early", "2024-01-31"),
        make_sale_event("first day", "2024-02-01"),
        make_event("after a gap", items=[item(discount_pct=50)]),
        make_event("unquoted", currency="inr"),
        make_sale_event("undated", None),
        make_sale_event("dollars", None, currency="usd"),
    ]
    report_df = jobs.revenue_in_one_currency(
        spark, write_inputs(tmp_path, orders, rates=rates)
    )
    assert rows(report_df) == [
        (None, 2, 2, 1, 10.0, 10.0),
        (JANUARY, 1, 1, 1, 0.0, 0.0),
        (FEBRUARY, 1, 1, 0, 20.0, 20.0),
        (MARCH, 2, 2, 1, 20.0, 10.0),
    ]


def test_restatements_use_versions_loaded_strictly_before_each_close(spark, tmp_path):
    close_times = [at(f"2024-0{month}-01") for month in (2, 3, 4, 5)]
    runs = [
        (str(run_time), run_time, "prod")
        for run_time in (*close_times, at("2024-03-20"))
    ]
    orders = [
        make_sale_event("e1", "2024-01-09", loaded="2024-01-10"),
        make_sale_event("e1", "2024-01-09", 7, loaded="2024-02-01"),
        make_sale_event("e1", None, 7, loaded="2024-03-10"),
        make_sale_event("unseen", "2024-01-09", loaded="2024-05-01"),
    ]
    input_dir = write_inputs(
        tmp_path, orders, runs=[*runs, ("test", at("2024-01-20"), "dev")]
    )
    assert rows(jobs.revenue_restatements(spark, input_dir).drop("currency_code")) == [
        (close_times[0], JANUARY, 1, 10.0, 10.0),
        (close_times[1], JANUARY, 1, 7.0, -3.0),
        (close_times[2], None, 1, 7.0, 7.0),
        (close_times[2], JANUARY, 0, 0.0, -7.0),
        (close_times[3], None, 1, 7.0, 0.0),
        (close_times[3], JANUARY, 0, 0.0, 0.0),
    ]
