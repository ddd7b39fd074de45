"""The fact table: one row per line of a placed order, with product and channel attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import surrogate_key
from orderloom.functions.money import apply_discount
from orderloom.functions.text import is_true
from orderloom.operators.joins import join_lookup
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import monthly_layout
from orderloom.staging.orders import (
    CUSTOMER_DETAILS,
    LINE_COLUMNS,
    is_placed,
    placed_lines_from_storage,
)
from orderloom.staging.products import product_master

FACT_LAYOUT = monthly_layout("order_date", "order_month", gathers=False)

# Exclusive lower bound for an incremental load when the fact table has no dated rows yet.
INITIAL_WATERMARK = date(1900, 1, 1)

PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "sub_category",
    "brand",
    "margin_pct",
    "is_low_stock",
    "qty_on_hand",
    "reorder_level",
    "warehouse_code",
)

FACT_COLUMNS = (
    "order_line_key",
    "event_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "channel",
    "channel_label",
    "channel_group",
    "is_digital",
    "currency_code",
    "payment_method",
    "payment_status",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_amount",
    "net_amount",
    *CUSTOMER_DETAILS,
    *PRODUCT_ATTRIBUTES,
)


def with_product_attributes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join current product attributes to each line, with nulls for unmatched products.

    The catalogue keeps growing and is far larger in memory than on disk, so it is never
    broadcast. A shuffle hash join avoids sorting the order lines.
    """
    attributes = products.select("product_id", *PRODUCT_ATTRIBUTES).hint("shuffle_hash")
    return join_lookup(lines.drop(*PRODUCT_ATTRIBUTES), attributes, ["product_id"])


def enrich_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return placed order lines with product attributes and a discount flag."""
    enriched_lines = with_product_attributes(lines.filter(is_placed()), products)
    return enriched_lines.withColumn(
        "is_discounted", is_true(F.col("discount_pct") > 0)
    )


def order_facts(
    enriched_lines: DataFrame,
    channels: DataFrame,
    columns: Sequence[str | Column] = FACT_COLUMNS,
) -> DataFrame:
    """Build fact rows by adding a surrogate key and channel attributes to each enriched line.

    ``order_line_key`` is not unique: an order can list a product twice, or be placed twice.
    """
    channel_lookup = channels.withColumnRenamed("channel_code", "channel")
    derived_columns = {
        "order_line_key": surrogate_key("order_id", "product_id"),
        "effective_margin_pct": apply_discount(
            F.col("margin_pct"), F.col("discount_pct")
        ),
    }
    return (
        join_lookup(enriched_lines, channel_lookup, ["channel"])
        .withColumns(derived_columns)
        .select(*columns)
    )


def get_fact_columns(show_margin: bool) -> list[str]:
    """Return the fact table's column names. ``show_margin`` adds the margin after discount."""
    columns = list(FACT_COLUMNS)
    if show_margin:
        columns.insert(columns.index("is_low_stock") + 1, "effective_margin_pct")
    return columns


def build_facts_from_raw(
    inputs: Inputs, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Rebuild the given fact columns from raw inputs, parsing only the required order fields."""
    required_columns = {*columns, "order_id", "product_id", "channel", "discount_pct"}
    line_columns = [name for name in LINE_COLUMNS if name in required_columns]
    lines = placed_lines_from_storage(inputs.raw_orders, line_columns)
    enriched_lines = with_product_attributes(lines, product_master(inputs.raw_products))
    return order_facts(enriched_lines, inputs.channel_mapping, columns)
