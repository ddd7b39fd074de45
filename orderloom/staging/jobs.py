"""Staging job entry points. Each reads an input folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.keys import row_key
from orderloom.operators.frames import union_with_label
from orderloom.parallel import run_concurrently
from orderloom.sources.inputs import Inputs
from orderloom.sources.payloads import rejects
from orderloom.sources.tables import Warehouse, publish_view
from orderloom.staging import landing, orders, products

ROW_KEY_COLUMNS = ("event_id", "product_id", "order_date", "quantity", "unit_price")


def ingest_order_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the order payloads as delivered and quarantine invalid rows."""
    raw_orders = Inputs(spark, data_dir).raw_orders
    landing.rebuild_quarantine(Warehouse(spark, output_dir), "raw_orders", raw_orders)
    return landing.delivered_events(raw_orders)


def rejected_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invalid rows of both raw tables with a rejection reason, for producers to fix."""
    rejects_by_table = {
        name: rejects(raw).select("_loaded_at", "data", "reason")
        for name, raw in Inputs(spark, data_dir).raw_tables.items()
    }
    all_rejects = union_with_label(rejects_by_table, "source_table")
    return Warehouse(spark, output_dir).publish("rejected_payloads", all_rejects)


def raw_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw orders unchanged, without their load metadata."""
    payloads = landing.without_load_metadata(Inputs(spark, data_dir).raw_orders)
    return Warehouse(spark, output_dir).publish("raw_payloads", payloads)


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated non-test events, including those without items, such as views."""
    return orders.current_events(Inputs(spark, data_dir).raw_orders)


def order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = orders.PRODUCTION,
) -> DataFrame:
    """Rebuild the table of cleaned order lines and quarantine invalid rows."""
    raw_orders = Inputs(spark, data_dir).raw_orders
    warehouse = Warehouse(spark, output_dir)

    def publish_lines() -> DataFrame:
        lines = orders.order_lines(raw_orders, environment=environment)
        return warehouse.publish("order_lines", lines, orders.LINE_LAYOUT)

    def quarantine() -> None:
        landing.rebuild_quarantine(warehouse, "raw_orders", raw_orders)

    published_lines, _ = run_concurrently(spark, publish_lines, quarantine)
    return published_lines


def masked_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Rebuild the order lines for non-production use, masking customer names with their IDs."""
    return order_lines(spark, data_dir, output_dir, environment)


def order_line_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic hash to each line for change detection and cross-system matching."""
    lines = orders.order_lines(Inputs(spark, data_dir).raw_orders, ROW_KEY_COLUMNS)
    return lines.withColumn("row_key", row_key(*ROW_KEY_COLUMNS))


def product_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the cleaned products as the ``product_master`` view and quarantine invalid rows."""
    raw_products = Inputs(spark, data_dir).raw_products
    landing.rebuild_quarantine(
        Warehouse(spark, output_dir), "raw_products", raw_products
    )
    return publish_view("product_master", products.product_master(raw_products))
