"""Tests for data quality checks and audits, with hand-computed expected results."""

from datetime import date

from orderloom.quality import jobs
from tests.builders import at, make_event, item, make_product, text_row, write_inputs
from tests.compare import rows

# Field overrides that make an order fail only the named check, or that check and its counterpart.
INVALID_FIELDS_BY_CHECK = {
    "event_id_not_null": {"event_id": None},
    "event_id_unique": {"items": [item(), item()]},
    "quantity_not_null": {"items": [item(qty=0)]},
    "customer_id_not_null": {"id": None},
    "event_type_accepted": {"event_type": "refund"},
    "payment_status_accepted": {"status": "success "},
    "currency_accepted": {"currency": "aud"},
    "product_exists": {"items": [item("unknown")]},
    "net_amount_range": {"id": "whale", "items": [item(unit_price="1,000,000.01")]},
    "email_pattern": {"email": "no-at.example"},
    "order_date_not_future": {"placed_at": "2025-07-02"},
    "unit_price_not_negative": {"items": [item(qty=-1, unit_price=-1)]},
}


def test_every_check_not_guaranteed_by_cleaning_can_fail(spark, tmp_path):
    orders = [
        make_event(**{"event_id": check, **fields})
        for check, fields in INVALID_FIELDS_BY_CHECK.items()
    ]
    products = [
        make_product(),
        make_product(None),
        make_product("at a loss", cost_price=11),
    ]
    report_df = jobs.quality_report(spark, write_inputs(tmp_path, orders, products))
    failures = dict(rows(report_df, "rule", "failures"))
    assert len(failures) == 20
    assert failures == dict.fromkeys(failures, 1) | {
        "discount_capped": 0,
        "product_id_unique": 0,
    }


def test_every_raw_row_has_exactly_one_outcome(spark, tmp_path):
    orders = [
        text_row("[]"),
        *[make_event("repeated", items=[item(), item()])] * 3,
        make_event("unflagged", is_test_event=None),
        make_event("test", is_test_event=True, items=[]),
        make_event("view", items=None),
        make_event("cart", event_type=None),
    ]
    assert rows(
        jobs.raw_row_fates(spark, write_inputs(tmp_path, orders)).drop("load_date")
    ) == [
        ("in_facts", 1, 2),
        ("invalid", 1, 0),
        ("no_items", 1, 0),
        ("no_test_flag", 1, 0),
        ("other_type", 1, 1),
        ("superseded", 2, 0),
        ("test", 1, 0),
    ]


def test_freshness_status_changes_just_after_each_threshold(spark, tmp_path):
    check_times = [
        "03-01 12:00",
        "03-01 12:00:00.000001",
        "03-02 00:00",
        "03-02 00:00:00.000001",
    ]
    input_dir = write_inputs(
        tmp_path, [text_row("invalid rows count too", "2024-03-01")]
    )
    freshness_df = jobs.source_freshness(
        spark, input_dir, [at(f"2024-{time}") for time in check_times]
    )
    assert [status for *_, status in rows(freshness_df)] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_run_includes_only_rows_loaded_strictly_before_it(spark, tmp_path):
    runs = [(f"r{day}", at(f"2024-03-0{day}"), "prod") for day in (1, 2, 4)]
    orders = [
        make_event("on time", "2024-03-01"),
        make_event("late", "2024-03-02", placed_at="2024-02-01"),
        make_event("unseen", "2024-03-04", source="newcomer"),
    ]
    input_dir = write_inputs(tmp_path, orders, runs=runs)
    assert rows(
        jobs.freshness_by_run(spark, input_dir), "_source", "run_id", "age_hours"
    ) == [
        ("feed", "r1", None),
        ("feed", "r2", 24.0),
        ("feed", "r4", 48.0),
        *(("newcomer", run_id, None) for run_id, *_ in runs),
    ]
    assert rows(jobs.late_arrivals(spark, input_dir)) == [
        (at("2024-03-01"), date(1900, 1, 1), 0, 0, 0, 0),
        (at("2024-03-02"), date(1900, 1, 1), 1, 0, 0, 0),
        (at("2024-03-04"), date(2024, 3, 1), 0, 0, 1, 0),
    ]
