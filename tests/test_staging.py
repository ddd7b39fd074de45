"""Tests for filtering, deduplicating and cleaning raw records into order lines and products."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.sources.tables import Warehouse
from orderloom.staging import jobs, landing, orders, products
from tests.builders import (
    at,
    make_event,
    item,
    make_product,
    raw_orders,
    raw_products,
    text_row,
    write_inputs,
)
from tests.compare import rows, values


def test_order_line_columns_are_cleaned(spark):
    dirty_event = make_event(
        " e1 ",
        event_type=" Order_Placed",
        occurred_at="1/3/2024 9:05:00",
        id=" c1 ",
        name=" mary-jane DOE ",
        email=" Mary@Mail.Example",
        phone="+9 (012) 345-6789",
        tier=None,
        city=" new TOWN",
        country=" xa",
        order_id=77,
        channel=" Web Shop ",
        placed_at="02/03/2024",
        currency="eur ",
        total_amount="$1,180.00",
        items=[item(" p1", "2.5", "$400.004", 12.5)],
        method="Pay Later ",
        status=" SUCCESS",
    )
    assert orders.order_lines(raw_orders(spark, dirty_event)).first().asDict() == {
        "_loaded_at": at("2024-03-01"),
        "event_id": "e1",
        "event_type": "order_placed",
        "occurred_at": at("2024-03-01 09:05"),
        "customer_id": "c1",
        "customer_name": "Mary-Jane Doe",
        "email": "mary@mail.example",
        "phone": "0123456789",
        "customer_tier": "Standard",
        "city": " New Town",
        "country_code": "XA",
        "order_id": "77",
        "channel": "web_shop",
        "order_date": date(2024, 3, 2),
        "currency_code": "EUR",
        "order_total": Decimal("1180.00"),
        "product_id": "p1",
        "quantity": 3,
        "unit_price": Decimal("400.00"),
        "discount_pct": 12.5,
        "payment_method": "pay_later_",
        "payment_status": " success",
        "gross_amount": Decimal("1200.00"),
        "net_amount": 1050.0,
    }


def test_order_lines_use_only_latest_version_of_non_test_events(spark):
    raw_df = raw_orders(
        spark,
        make_event("corrected", items=[item("old"), item("old")]),
        make_event(" corrected ", "2024-03-02", items=[item("new")]),
        make_event("tied", items=[item("a")]),
        make_event("tied", items=[item("b")]),
        make_event("withdrawn"),
        make_event("withdrawn", "2024-03-02", is_test_event=" TRUE "),
        make_event("cut off later"),
        text_row(make_event("cut off later")[0][:-1], "2024-03-02"),
        make_event("unflagged", is_test_event=None),
        make_event("yes is no test", is_test_event="yes"),
        make_event("no items", items=[]),
        make_event("odd items", items=["text", None]),
        make_event(None, items=[item("old")]),
        make_event(None, "2024-03-02", items=[item("new")]),
    )
    assert rows(orders.order_lines(raw_df.union(raw_df)), "event_id", "product_id") == [
        (None, "new"),
        ("corrected", "new"),
        ("cut off later", "p1"),
        ("odd items", None),
        ("odd items", None),
        ("tied", "b"),
        ("yes is no test", "p1"),
    ]
    assert ("no items", 0) in rows(
        orders.current_events(raw_df), "event_id", "item_count"
    )


@pytest.mark.parametrize("environment", ["dev", "Prod"])
def test_names_are_masked_outside_production(spark, environment):
    raw_df = raw_orders(spark, make_event("e1", id=" c1 "), make_event("e2", id=None))
    lines_df = orders.order_lines(raw_df, environment=environment)
    assert values(lines_df, "customer_name") == [None, "Customer_c1"]


def test_product_master_keeps_latest_record_per_payload_id(spark):
    latest_record = make_product(
        " p1 ",
        "2024-02-01",
        category=" baker's PANTRY ",
        is_available="y",
        tags=[" a", None, 3],
        warranty_yr="1.5",
        weight_kg="1.2 kg",
        qty_on_hand="5",
    )
    assert rows(
        products.product_master(raw_products(spark, make_product(), latest_record))
    ) == [
        ("p1", "Lamp", "Baker's Pantry", "light", "Lumo", True, " a, , 3")
        + (None, 2, 6.0, 10.0, 5, 5, "W1", 40.0, True)
    ]


def test_invalid_rows_are_quarantined_unchanged_and_only_once(spark, tmp_path):
    malformed_rows = [("{", at("2024-03-01"), "feed"), ("{", at("2024-03-01"), "feed")]
    input_dir = write_inputs(tmp_path, [make_event(), *malformed_rows])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert values(jobs.order_lines(spark, input_dir, output_dir), "event_id") == [
            "e1"
        ]
    quarantined_df = Warehouse(spark, output_dir).table("raw_orders_rejects").read()
    assert rows(quarantined_df) == [(*row, "malformed") for row in malformed_rows]


def test_product_master_is_published_as_view(spark, tmp_path):
    jobs.product_master(spark, write_inputs(tmp_path, products=[make_product()]))
    assert rows(spark.sql("select product_id from product_master")) == [("p1",)]


def test_new_source_column_propagates_to_payloads_but_not_order_lines(spark):
    extra_column_df = raw_orders(spark, make_event()).withColumn(
        "channel", F.lit("message queue")
    )
    assert landing.without_load_metadata(extra_column_df).columns == ["data", "channel"]
    assert values(orders.order_lines(extra_column_df), "channel") == ["web"]
