"""Deduplicate and clean exported product records into one row per product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import text
from orderloom.functions.money import margin_pct
from orderloom.functions.numbers import parse_double, parse_whole
from orderloom.operators.latest import latest_per_key
from orderloom.sources.payloads import PRODUCT_PAYLOAD
from orderloom.staging.fields import Field, extract_fields

ID_FIELD = {"product_id": Field("product_id", F.trim)}

DETAIL_FIELDS = {
    "product_name": Field("name", F.trim),
    "category": Field("category", text.trimmed_title),
    "sub_category": Field("sub_category", text.trimmed_lower),
    "brand": Field("brand", text.trimmed_title),
    "is_available": Field("is_available", text.parse_flag),
    "tags": Field("tags", text.join_tags),
    "weight_kg": Field("specs.weight_kg", parse_double),
    "warranty_years": Field("specs.warranty_yr", parse_whole),
    "cost_price": Field("pricing.cost_price", parse_double),
    "list_price": Field("pricing.list_price", parse_double),
    "qty_on_hand": Field("stock.qty_on_hand", parse_whole),
    "reorder_level": Field("stock.reorder_lvl", parse_whole),
    "warehouse_code": Field("stock.warehouse", text.trimmed_upper),
}


def is_low_stock() -> Column:
    """Return a predicate for stock at or below the reorder level; false if either is null."""
    return text.is_true(F.col("qty_on_hand") <= F.col("reorder_level"))


def latest_raw_records(raw_products: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid raw row for each product and any extra key columns in ``per``.

    The ID comes from the payload because the loader's ``product_id`` can be missing or wrong.
    """
    return latest_per_key(
        extract_fields(raw_products, PRODUCT_PAYLOAD, ID_FIELD), ["product_id", *per]
    )


def latest_records(
    raw_products: DataFrame, fields: Mapping[str, Field], per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`latest_raw_records` with the cleaned fields added."""
    return extract_fields(
        latest_raw_records(raw_products, per), PRODUCT_PAYLOAD, fields
    )


def readings(raw_products: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Return one snapshot of the fields per product and load time, excluding null product IDs."""
    records = latest_records(raw_products, fields, per=["_loaded_at"])
    return records.filter(F.isnotnull("product_id")).select(
        "product_id", "_loaded_at", *fields
    )


def product_master(raw_products: DataFrame) -> DataFrame:
    """Return each product's latest record, cleaned, with its margin and low-stock flag."""
    return clean_products(latest_raw_records(raw_products))


def clean_products(records: DataFrame) -> DataFrame:
    """Transform the rows of :func:`latest_raw_records` into product master rows."""
    return extract_fields(records, PRODUCT_PAYLOAD, DETAIL_FIELDS).select(
        "product_id",
        *DETAIL_FIELDS,
        margin_pct(F.col("list_price"), F.col("cost_price")).alias("margin_pct"),
        is_low_stock().alias("is_low_stock"),
    )
