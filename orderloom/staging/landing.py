"""Views of the raw tables before deduplication: as delivered, rejected, or without load metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.marks import get_pending_load
from orderloom.operators.merge import append_new_loads
from orderloom.sources.payloads import ORDER_PAYLOAD, rejects
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.fields import Field, extract_fields

LOAD_METADATA = ("_loaded_at", "_source")

DELIVERED_FIELDS = {
    "event_id": Field("event_id"),
    "event_type": Field("event_type"),
    "occurred_at": Field("occurred_at"),
    "customer_id": Field("customer.id"),
    "city": Field("customer.address.city"),
    "order_id": Field("order.order_id"),
    "placed_at": Field("order.placed_at"),
    "payment_status": Field("order.payment.status"),
    "is_test_event": Field("metadata.is_test_event"),
    "item_count": Field("order.items", F.array_size),
}


def delivered_events(raw_orders: DataFrame) -> DataFrame:
    """Extract the main fields of each valid row, uncleaned, including duplicates and test events."""
    events = extract_fields(raw_orders, ORDER_PAYLOAD, DELIVERED_FIELDS)
    return events.select(*LOAD_METADATA, *DELIVERED_FIELDS)


def without_load_metadata(raw_orders: DataFrame) -> DataFrame:
    """Drop only the load metadata, so that new source columns pass through."""
    return raw_orders.drop(*LOAD_METADATA)


def rejects_table(warehouse: Warehouse, source_table: str) -> Table:
    """Return the quarantine table of a source's unchanged invalid rows and rejection reasons."""
    return warehouse.table(f"{source_table}_rejects")


def quarantine(warehouse: Warehouse, source_table: str, raw: DataFrame) -> None:
    """Append the invalid rows loaded since the last run to the quarantine table."""
    append_new_loads(
        get_pending_load(rejects_table(warehouse, source_table), raw), raw, rejects
    )


def rebuild_quarantine(warehouse: Warehouse, source_table: str, raw: DataFrame) -> None:
    """Overwrite the quarantine table with all invalid rows in the raw table."""
    rejects_table(warehouse, source_table).overwrite(rejects(raw))
