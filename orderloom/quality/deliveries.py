"""Audits of the raw logs: row outcomes, values lost in staging, and redelivered events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_with_label
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.staging import orders, products
from orderloom.staging.fields import (
    Field,
    select_fields,
    clean_fields,
    extract_fields,
    extract_fields_with_validity,
)

TYPED_EVENT_COLUMNS = ("occurred_at", "order_date", "order_total")
TYPED_ITEM_COLUMNS = ("quantity", "unit_price", "discount_pct")
TYPED_PRODUCT_COLUMNS = (
    "weight_kg",
    "warranty_years",
    "cost_price",
    "list_price",
    "qty_on_hand",
    "reorder_level",
)


def count_raw_row_outcomes(raw_orders: DataFrame) -> DataFrame:
    """Count raw rows by load date and outcome: loaded into the fact table, or the exclusion reason.

    The superseded count is the number of valid rows minus the number left after deduplication.
    Flagging each row would shuffle all duplicates of an event to the same task.
    """
    load_date = F.col("_loaded_at").cast("date").alias("load_date")
    default_outcome = F.when(F.col("is_valid"), "superseded").otherwise("invalid")
    landed_df = extract_fields_with_validity(raw_orders, ORDER_PAYLOAD, {}).select(
        load_date, F.inline(F.array(_outcome_struct(default_outcome, raw_rows=1)))
    )

    is_test = F.col("is_test")
    item_count = F.col("item_count")
    outcome = (
        F.when(is_test.isNull(), "no_test_flag")
        .when(is_test, "test")
        .when(item_count == 0, "no_items")
        .when(orders.is_placed(), "in_facts")
        .otherwise("other_type")
    )
    adjustments = F.array(
        _outcome_struct(F.lit("superseded"), raw_rows=-1),
        _outcome_struct(
            outcome, raw_rows=1, lines=F.when(~is_test, item_count).otherwise(0)
        ),
    )
    fields = orders.TEST_FIELD | select_fields(orders.EVENT_FIELDS, ["item_count"])
    latest_df = extract_fields(
        orders.latest_event_versions(raw_orders), ORDER_PAYLOAD, fields
    )
    return (
        landed_df.unionByName(latest_df.select(load_date, F.inline(adjustments)))
        .groupBy("load_date", "fate")
        .agg(F.sum("raw_rows").alias("raw_rows"), F.sum("lines").alias("line_count"))
        .filter(F.col("raw_rows") > 0)
    )


def count_cleaning_losses(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count the values missing at source, nulled by cleaning, or kept, for each typed column."""
    event_outcomes = _cleaning_outcome_fields(orders.EVENT_FIELDS, TYPED_EVENT_COLUMNS)
    item_outcomes = _cleaning_outcome_fields(orders.ITEM_FIELDS, TYPED_ITEM_COLUMNS)
    product_outcomes = _cleaning_outcome_fields(
        products.DETAIL_FIELDS, TYPED_PRODUCT_COLUMNS
    )
    latest_events = orders.latest_event_versions(raw_orders)
    lines = (
        orders.read_real_events(latest_events, event_outcomes | orders.ITEMS_FIELD)
        .withColumn("item", F.explode("items"))
        .withColumns(clean_fields(item_outcomes, "item"))
    )
    latest_products = products.latest_records(raw_products, product_outcomes)
    counts = {
        "order_lines": _count_outcomes(lines, event_outcomes | item_outcomes),
        "product_master": _count_outcomes(latest_products, product_outcomes),
    }
    return union_with_label(counts, "dataset")


def compare_redelivered_events(raw_orders: DataFrame) -> DataFrame:
    """Compare the first and last versions of each event delivered more than once."""
    payloads = (
        extract_fields(
            raw_orders, ORDER_PAYLOAD, select_fields(orders.HEADER_FIELDS, ["event_id"])
        )
        .filter(F.isnotnull("event_id"))
        .groupBy("event_id", "data")
        .agg(
            F.count("*").alias("copies"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
    events = (
        payloads.groupBy("event_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("distinct_payloads"),
            F.min(F.struct("first_loaded_at", "data")).alias("first"),
            F.max(F.struct("last_loaded_at", "data")).alias("last"),
        )
        .filter(F.col("deliveries") > 1)
    )
    for version in ("first", "last"):
        fields = {
            f"{version}_status": orders.EVENT_FIELDS["payment_status"],
            f"{version}_item_count": orders.EVENT_FIELDS["item_count"],
        }
        events = extract_fields(
            events.withColumn("data", F.col(f"{version}.data")), ORDER_PAYLOAD, fields
        )
    return events.select(
        "event_id",
        "deliveries",
        "distinct_payloads",
        "first.first_loaded_at",
        "last.last_loaded_at",
        "first_status",
        "last_status",
        "first_item_count",
        "last_item_count",
    )


def _outcome_struct(outcome: Column, raw_rows: int, lines: Column | int = 0) -> Column:
    counts = F.lit(raw_rows).alias("raw_rows"), F.lit(lines).alias("lines")
    return F.struct(outcome.alias("fate"), *counts)


def _cleaning_outcome_fields(
    fields: Mapping[str, Field], names: Iterable[str]
) -> dict[str, Field]:
    """Wrap the named fields to return the cleaning outcome instead of the cleaned value."""

    def to_outcome_field(field: Field) -> Field:
        return Field(
            field.path,
            lambda raw_value: F.when(raw_value.isNull(), "missing")
            .when(field.clean(raw_value).isNull(), "lost")
            .otherwise("kept"),
        )

    return {name: to_outcome_field(fields[name]) for name in names}


def _count_outcomes(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    outcome_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                F.count_if(F.col(name) == outcome).alias(f"{outcome}_rows")
                for outcome in ("missing", "lost", "kept")
            ),
        )
        for name in columns
    ]
    return rows.agg(F.array(*outcome_counts).alias("tallies")).select(
        F.inline("tallies")
    )
