"""Audits of staged order lines and facts, used to diagnose data quality failures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_decimal, net_revenue
from orderloom.operators.frames import union_with_label
from orderloom.operators.joins import join_lookup
from orderloom.quality.rules import ACCEPTED_VALUES
from orderloom.staging.orders import is_paid, is_placed

# Maximum difference between a reported order total and the sum of its lines that still matches.
TOTAL_TOLERANCE = Decimal("0.01")

# The fact key and order attributes. Product attributes are expected to go stale, so are excluded.
DRIFT_COLUMNS = (
    "order_line_key",
    "event_id",
    "order_date",
    "channel",
    "payment_status",
    "quantity",
    "unit_price",
    "discount_pct",
)


def unaccepted_values(lines: DataFrame) -> DataFrame:
    """Return each column's unaccepted values, with their line counts and load time ranges."""
    invalid_values = [
        F.when(~F.col(column).isin(*values), F.col(column)).alias(column)
        for column, values in ACCEPTED_VALUES.items()
    ]
    return (
        lines.select("_loaded_at", *invalid_values)
        .unpivot("_loaded_at", list(ACCEPTED_VALUES), "column_name", "bad_value")
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("line_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )


def orphan_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return order line product IDs missing from the product master, with their paid revenue."""
    orphans = join_lookup(
        lines.filter(F.isnotnull("product_id")), products, ["product_id"], "left_anti"
    )
    return orphans.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("_loaded_at").alias("first_loaded_at"),
        net_revenue(is_placed() & is_paid()).alias("paid_revenue"),
    )


def unmapped_codes(
    placed_lines: DataFrame, channels: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return channel and country codes missing from their lookups, with their paid revenue."""
    join_keys = ["lookup", "code"]
    mapped_codes = {
        "channel_mapping": channels.select(F.col("channel_code").alias("code")),
        "country_config": countries.select(F.col("country_code").alias("code")),
    }
    code_columns = [
        F.col(name).alias(lookup)
        for name, lookup in zip(("channel", "country_code"), mapped_codes)
    ]
    used_codes = (
        placed_lines.unpivot(
            ["_loaded_at", "payment_status", "net_amount"], code_columns, *join_keys
        )
        .filter(F.isnotnull("code"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            net_revenue(is_paid()).alias("paid_revenue"),
        )
    )
    return join_lookup(
        used_codes, union_with_label(mapped_codes, "lookup"), join_keys, "left_anti"
    )


def reconcile_order_totals(placed_lines: DataFrame) -> DataFrame:
    """Compare each ``order_placed`` event's reported total with the sum of its lines."""
    events = placed_lines.groupBy("event_id", "order_id", "order_total").agg(
        F.count("*").alias("line_count"),
        F.sum(to_decimal("net_amount")).cast("decimal(38,2)").alias("lines_total"),
        F.bool_or(F.isnull("net_amount")).alias("is_incomplete"),
    )
    difference = (F.col("order_total") - F.col("lines_total")).cast("decimal(38,2)")
    status = (
        F.when(F.isnull("order_total") | F.col("is_incomplete"), "unknown")
        .when(difference > TOTAL_TOLERANCE, "over")
        .when(difference < -TOTAL_TOLERANCE, "under")
        .otherwise("match")
    )
    return events.withColumns({"difference": difference, "status": status}).drop(
        "is_incomplete"
    )


def fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the keys whose stored and rebuilt fact rows differ, compared as multisets."""
    combined_df = union_with_label({"stored": stored_df, "rebuilt": rebuilt_df}, "side")
    counts_by_row = combined_df.groupBy(*DRIFT_COLUMNS).agg(
        *(
            F.count_if(F.col("side") == side).alias(side)
            for side in ("stored", "rebuilt")
        )
    )
    counts_by_key = counts_by_row.groupBy("order_line_key").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("rebuilt").alias("rebuilt_rows"),
        F.bool_or(F.col("stored") != F.col("rebuilt")).alias("differs"),
    )
    drift_type = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("rebuilt_rows") == 0, "stale")
        .otherwise("changed")
    )
    return counts_by_key.filter("differs").select(
        "order_line_key", drift_type.alias("drift"), "stored_rows", "rebuilt_rows"
    )
