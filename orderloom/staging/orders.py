"""Deduplicate and clean raw shop events into one row per event and one row per line item.

JSON parsing dominates the cost of every job, so it runs in two passes. The header pass validates
all rows and extracts the event ID and type. The second pass parses only the requested columns,
and only for rows that remain after deduplication and the job's event type filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import text
from orderloom.functions.dates import parse_date, parse_timestamp
from orderloom.functions.money import apply_discount, clean_discount, clean_quantity
from orderloom.functions.numbers import parse_money
from orderloom.operators.latest import (
    latest_per_key_from_storage,
    latest_per_key,
    split_dedup_candidates,
)
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.sources.scratch import staged
from orderloom.sources.tables import monthly_layout
from orderloom.staging.fields import Field, select_fields, clean_fields, extract_fields

PRODUCTION = "prod"

PLACED = "order_placed"

# Null if the flag is missing. Such events are filtered out along with test events.
TEST_FIELD = {
    "is_test": Field(
        "metadata.is_test_event", lambda flag: text.trimmed_lower(flag) == "true"
    )
}

HEADER_FIELDS = {
    "event_id": Field("event_id", F.trim),
    "event_type": Field("event_type", text.trimmed_lower),
}

# Tier, city, dates, payment method and payment status are not trimmed, so a status with surrounding
# whitespace shows up in the data tests and does not count as paid.
EVENT_FIELDS = {
    **HEADER_FIELDS,
    "occurred_at": Field("occurred_at", parse_timestamp),
    "customer_id": Field("customer.id", F.trim),
    "customer_name": Field("customer.name", text.trimmed_title),
    "email": Field("customer.email", text.trimmed_lower),
    "phone": Field("customer.phone", text.clean_phone),
    "customer_tier": Field(
        "customer.tier",
        lambda tier: F.coalesce(text.title_case(tier), F.lit("Standard")),
    ),
    "city": Field("customer.address.city", text.title_case),
    "country_code": Field("customer.address.country", text.trimmed_upper),
    "order_id": Field("order.order_id", F.trim),
    "channel": Field("order.channel", lambda channel: text.to_code(F.trim(channel))),
    "order_date": Field("order.placed_at", parse_date),
    "currency_code": Field("order.currency", text.trimmed_upper),
    "order_total": Field("order.total_amount", parse_money),
    "payment_method": Field("order.payment.method", text.to_code),
    "payment_status": Field("order.payment.status", F.lower),
    "item_count": Field(
        "order.items", lambda items: F.coalesce(F.array_size(items), F.lit(0))
    ),
}

# Outside production the name is derived from the ID. This is not anonymisation: email and phone
# remain unmasked.
MASKED_FIELDS = {
    "customer_name": Field(
        "customer.id", lambda value: F.concat(F.lit("Customer_"), F.trim(value))
    )
}

ITEMS_FIELD = {"items": Field("order.items")}

ITEM_FIELDS = {
    "product_id": Field("product_id", F.trim),
    "quantity": Field("qty", clean_quantity),
    "unit_price": Field("unit_price", parse_money),
    "discount_pct": Field("discount_pct", clean_discount),
}

EVENT_COLUMNS = ("_loaded_at", *EVENT_FIELDS)

CUSTOMER_DETAILS = (
    "customer_name",
    "email",
    "phone",
    "customer_tier",
    "city",
    "country_code",
)

LINE_COLUMNS = (
    "_loaded_at",
    "event_id",
    "event_type",
    "occurred_at",
    "customer_id",
    *CUSTOMER_DETAILS,
    "order_id",
    "channel",
    "order_date",
    "currency_code",
    "order_total",
    *ITEM_FIELDS,
    "payment_method",
    "payment_status",
    "gross_amount",
    "net_amount",
)

# New loads go to the latest monthly partition, so a merge skips months with no redelivered events.
LINE_LAYOUT = monthly_layout("_loaded_at", "load_month", gathers=False)


def is_placed() -> Column:
    """Return a predicate matching ``order_placed`` events."""
    return F.col("event_type") == PLACED


def is_paid() -> Column:
    """Return a predicate matching successful payments."""
    return F.col("payment_status") == "success"


def read_real_events(rows: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Return the valid raw rows explicitly flagged as non-test, with the cleaned fields added."""
    flagged = extract_fields(rows, ORDER_PAYLOAD, {**fields, **TEST_FIELD})
    return flagged.filter("not is_test").drop("is_test")


def latest_event_versions(raw_orders: DataFrame) -> DataFrame:
    """Return the latest valid raw row for each event, with ``event_id`` and ``event_type``.

    Test events are included because a newer test version retracts the earlier non-test event.
    """
    return latest_per_key(
        extract_fields(raw_orders, ORDER_PAYLOAD, HEADER_FIELDS), ["event_id"]
    )


@contextmanager
def staged_versions(raw_orders: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of :func:`latest_event_versions` for the duration of a ``with`` block.

    The header pass is materialized so that only the payloads of redelivered events are shuffled.
    """
    with staged(
        extract_fields(raw_orders, ORDER_PAYLOAD, HEADER_FIELDS)
    ) as with_headers:
        yield latest_per_key_from_storage(with_headers, ["event_id"])


def current_events(
    raw_orders: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return one cleaned row per non-test event, with or without items."""
    versions = latest_event_versions(raw_orders)
    return read_real_events(versions, _remaining_event_fields(columns)).select(*columns)


def lines_of(
    versions: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Explode :func:`latest_event_versions` rows into cleaned lines, excluding test events."""
    events = read_real_events(
        versions, _remaining_event_fields(columns, environment) | ITEMS_FIELD
    )
    return _explode_items(events, columns)


def order_lines(
    raw_orders: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Return one cleaned row per item in each event's latest version, excluding test events."""
    return lines_of(latest_event_versions(raw_orders), columns, environment)


def placed_lines(
    raw_orders: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the lines of placed orders, regardless of payment status."""
    return lines_of(latest_event_versions(raw_orders).filter(is_placed()), columns)


def placed_lines_from_storage(
    raw_orders: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Like :func:`placed_lines`, but for file-backed input. The header pass runs eagerly.

    Only the payloads of redelivered orders are shuffled and sorted. The rest are parsed map-side.
    """
    with_headers = extract_fields(raw_orders, ORDER_PAYLOAD, HEADER_FIELDS)
    passthrough, dedup_candidates = split_dedup_candidates(
        raw_orders, with_headers, ["event_id"], is_placed()
    )
    versions = (
        latest_event_versions(dedup_candidates)
        .select(*passthrough.columns)
        .union(passthrough)
    )
    fields = HEADER_FIELDS | _remaining_event_fields(columns) | ITEMS_FIELD
    events = read_real_events(versions.filter(_may_be_placed()), fields)
    return _explode_items(events.filter(is_placed()), columns)


def paid_lines(
    raw_orders: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the lines of placed orders with a successful payment."""
    required_columns = list(dict.fromkeys([*columns, "payment_status"]))
    return placed_lines(raw_orders, required_columns).filter(is_paid()).select(*columns)


def _may_be_placed() -> Column:
    """Return a prefilter for payloads that may contain ``order_placed``, literal or JSON-escaped."""
    data = F.col("data")
    return (
        data.contains(PLACED) | F.lower(data).contains(PLACED) | data.contains(r"\u00")
    )


def _explode_items(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        events.withColumn("item", F.explode("items"))
        .withColumns(clean_fields(ITEM_FIELDS, "item"))
        .withColumn("gross_amount", F.col("quantity") * F.col("unit_price"))
        .withColumn(
            "net_amount", apply_discount(F.col("gross_amount"), F.col("discount_pct"))
        )
        .select(*columns)
    )


def _remaining_event_fields(
    columns: Sequence[str], environment: str = PRODUCTION
) -> dict[str, Field]:
    """Return the requested event fields that the header pass does not extract."""
    fields = EVENT_FIELDS if environment == PRODUCTION else EVENT_FIELDS | MASKED_FIELDS
    return select_fields(
        fields, (name for name in columns if name in fields.keys() - HEADER_FIELDS)
    )
