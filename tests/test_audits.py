"""Tests for the audit reports on failed data quality checks and data loss, with hand-computed results."""

from decimal import Decimal
from hashlib import md5

from orderloom.quality import jobs
from orderloom.staging.jobs import ingest_order_events
from tests.builders import at, make_event, item, make_product, text_row, write_inputs
from tests.compare import rows

MARCH, APRIL = at("2024-03-01"), at("2024-04-01")


def line_key(order_id, product_id="p1"):
    return md5(f"{order_id}-{product_id}".encode()).hexdigest()


def test_every_record_is_ingested_unchanged_or_quarantined(spark, tmp_path, warehouse):
    initial_rows = [make_event(" e1 "), make_event(" e1 "), text_row("[]")]
    late_rows = [
        text_row('{"event_id": 7, "order": {"items": "none"}}'),
        text_row(None, "2024-01-01"),
    ]
    for run_name, orders in {
        "first": initial_rows,
        "second": initial_rows + late_rows,
    }.items():
        folder = write_inputs(tmp_path / run_name, orders)
        ingested_df = ingest_order_events(spark, folder, warehouse.location.path)
    expected_fields = (
        "order_placed",
        "01/03/2024 10:00:00",
        "c1",
        "tacor",
        "o- e1 ",
        "2024-03-01",
    )
    assert rows(ingested_df) == [
        (MARCH, None, "7", *[None] * 9),
        *[(MARCH, "feed", " e1 ", *expected_fields, "success", "false", 1)] * 2,
    ]
    assert rows(warehouse.table("raw_orders_rejects").read(), "data") == [
        (None,),
        ("[]",),
    ]


def test_duplicate_keys_report_excludes_null_keys(spark, tmp_path):
    orders = [
        make_event(items=[item(), item()]),
        make_event("E1", city="moved"),
        make_event(None, id=None, items=[item("a"), item("b")]),
    ]
    assert rows(
        jobs.duplicate_keys(spark, write_inputs(tmp_path, orders, [make_product()] * 2))
    ) == [
        ("customer_dimension", "customer_id", "c1", 2),
        ("order_facts", "order_line_key", line_key("o-e1"), 2),
        ("order_lines", "event_id", "e1", 2),
    ]


def test_unaccepted_values_preserve_whitespace_and_exclude_nulls(spark, tmp_path):
    orders = [
        make_event(status="Success ", items=[item(), item()]),
        make_event(
            "e2", "2024-04-01", status="success ", currency=" aud", event_type="Refund"
        ),
        make_event("e3", status=None, currency=None, event_type=None),
    ]
    assert rows(jobs.unaccepted_values(spark, write_inputs(tmp_path, orders))) == [
        ("currency_code", "AUD", 1, APRIL, APRIL),
        ("event_type", "refund", 1, APRIL, APRIL),
        ("payment_status", "success ", 3, MARCH, APRIL),
    ]


def test_orphan_products_are_case_sensitive_and_revenue_requires_placed_paid_orders(
    spark, tmp_path
):
    orders = [
        make_event(
            "e1", "2024-04-01", items=[item("P1"), item("P1"), item(" p1 "), item(None)]
        ),
        make_event("e2", order_id=None, status="failed", items=[item("P1")]),
        make_event("e3", event_type="checkout", items=[item("p2")]),
    ]
    folder = write_inputs(tmp_path, orders, [make_product(), make_product(None)])
    assert rows(jobs.orphan_products(spark, folder)) == [
        ("P1", 3, 1, MARCH, 20.0),
        ("p2", 1, 1, MARCH, 0.0),
    ]


def test_unmapped_codes_use_only_placed_orders_and_exclude_nulls(spark, tmp_path):
    orders = [
        make_event("e1", "2024-04-01", channel="Kiosk"),
        make_event("e2", channel="kiosk", country="zz", status="failed"),
        make_event("e3", channel=None, country=None),
        make_event("e4", channel="tv", event_type="checkout"),
    ]
    assert rows(jobs.unmapped_codes(spark, write_inputs(tmp_path, orders))) == [
        ("channel_mapping", "kiosk", 2, MARCH, 10.0),
        ("country_config", "ZZ", 1, MARCH, 0.0),
    ]


def test_order_total_reconciliation_has_one_cent_tolerance(spark, tmp_path):
    totals = ("10.01", "10.02", "9.98", "9.99", None)
    orders = [make_event(total, total_amount=total) for total in totals]
    orders += [
        make_event(
            "half",
            total_amount="0.05",
            items=[item(unit_price="0.05", discount_pct=50)],
        ),
        make_event("partly", items=[item(), item(qty=0)]),
    ]
    report_df = jobs.order_total_reconciliation(spark, write_inputs(tmp_path, orders))
    assert rows(
        report_df, "event_id", "line_count", "lines_total", "difference", "status"
    ) == [
        (None, 1, 10, None, "unknown"),
        ("10.01", 1, 10, Decimal("0.01"), "match"),
        ("10.02", 1, 10, Decimal("0.02"), "over"),
        ("9.98", 1, 10, Decimal("-0.02"), "under"),
        ("9.99", 1, 10, Decimal("-0.01"), "match"),
        ("half", 1, Decimal("0.03"), Decimal("0.02"), "over"),
        ("partly", 2, 10, 0, "unknown"),
    ]


def test_drift_compares_only_measures_as_multisets(spark, tmp_path):
    orders = [make_event(event_id) for event_id in ("doubled", "withdrawn", "renamed")]
    orders += [
        make_event("doubled", "2025-02-01", items=[item(), item()]),
        make_event("withdrawn", "2025-02-01", is_test_event=True),
        make_event("renamed", "2025-02-01", name="other"),
        make_event("same day", "2025-02-01"),
    ]
    assert set(rows(jobs.incremental_drift(spark, write_inputs(tmp_path, orders)))) == {
        (line_key("o-doubled"), "changed", 1, 2),
        (line_key("o-withdrawn"), "stale", 1, 0),
        (line_key("o-same day"), "missing", 0, 1),
    }


def test_cleaning_losses_count_source_values_nulled_by_cleaning(spark, tmp_path):
    items = [
        item(qty=0, discount_pct=61),
        item(unit_price="", discount_pct=60),
        item(qty=None),
    ]
    orders = [make_event(items=items, placed_at="soon", total_amount=None)]
    products = [make_product(weight_kg="2 kg", cost_price=None)]
    assert rows(
        jobs.cleaning_losses(spark, write_inputs(tmp_path, orders, products))
    ) == [
        ("order_lines", "discount_pct", 1, 1, 1),
        ("order_lines", "occurred_at", 0, 0, 3),
        ("order_lines", "order_date", 0, 3, 0),
        ("order_lines", "order_total", 3, 0, 0),
        ("order_lines", "quantity", 1, 1, 1),
        ("order_lines", "unit_price", 0, 1, 2),
        ("product_master", "cost_price", 1, 0, 0),
        ("product_master", "list_price", 0, 0, 1),
        ("product_master", "qty_on_hand", 0, 0, 1),
        ("product_master", "reorder_level", 0, 0, 1),
        ("product_master", "warranty_years", 0, 0, 1),
        ("product_master", "weight_kg", 0, 1, 0),
    ]


def test_redeliveries_are_ordered_by_load_time_then_payload(spark, tmp_path):
    orders = [
        make_event(status="Pending", items="none"),
        make_event("once"),
        make_event(None),
        make_event(None),
    ]
    orders += [
        make_event(loaded="2024-04-01", status=status) for status in ("Z ", "A", "A")
    ]
    assert rows(jobs.redelivery_changes(spark, write_inputs(tmp_path, orders))) == [
        ("e1", 4, 3, MARCH, APRIL, "pending", "z ", 0, 1)
    ]


def test_load_gap_over_twelve_hours_is_reported_as_outage(spark, tmp_path):
    load_times = [
        "2024-03-01",
        "2024-03-01 12:00",
        "2024-03-01 12:00",
        "2024-03-02 00:30",
    ]
    orders = [make_event(loaded=loaded_at) for loaded_at in load_times] + [
        text_row(""),
        text_row("", "2024-04-01"),
    ]
    assert rows(jobs.load_outages(spark, write_inputs(tmp_path, orders))) == [
        (None, MARCH, APRIL, 744.0),
        ("feed", at("2024-03-01 12:00"), at("2024-03-02 00:30"), 12.5),
    ]
