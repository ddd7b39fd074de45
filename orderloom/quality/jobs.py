"""Data quality jobs. Each reads an input directory and returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import AS_OF, FRESHNESS_CHECKS, QUARTERLY_RUNS, Run
from orderloom.marts.customers import customer_dimension, build_customer_summary
from orderloom.marts.facts import enrich_orders, build_facts_from_raw, order_facts
from orderloom.operators.assertions import (
    count_failures,
    find_duplicate_keys,
    find_violations,
)
from orderloom.operators.frames import union_with_label
from orderloom.parallel import run_concurrently
from orderloom.plans.jobs import incremental_order_facts
from orderloom.quality import deliveries, drift, freshness, lines, rules
from orderloom.sources.inputs import Inputs
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Warehouse
from orderloom.staging.orders import LINE_COLUMNS, order_lines, placed_lines
from orderloom.staging.products import product_master

# The key column used to test, merge or join each dataset.
DATASET_KEYS = {
    "order_lines": "event_id",
    "product_master": "product_id",
    "order_facts": "order_line_key",
    "customer_dimension": "customer_id",
}


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run all twenty data quality rules and count the failures per rule."""
    datasets = _tested_datasets(Inputs(spark, data_dir), as_of)
    suites = {
        "order_lines": rules.line_rules(datasets["product_master"], as_of),
        "product_master": rules.product_rules(),
        "order_facts": rules.fact_rules(),
        "customer_dimension": rules.dimension_rules(),
    }
    return union_with_label(
        {name: count_failures(datasets[name], suites[name]) for name in suites},
        "dataset",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values in each dataset's key column."""
    datasets = _tested_datasets(Inputs(spark, data_dir), AS_OF)
    duplicates = {
        name: find_duplicate_keys(datasets[name], key).select(
            F.lit(key).alias("key_column"), "*"
        )
        for name, key in DATASET_KEYS.items()
    }
    return union_with_label(duplicates, "dataset")


def order_line_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write failing order lines to the quarantine table, once per violated row-level rule."""
    inputs = Inputs(spark, data_dir)
    line_rules = rules.line_rules(product_master(inputs.raw_products), as_of)
    violations = find_violations(order_lines(inputs.raw_orders), line_rules)
    return Warehouse(spark, output_dir).publish("order_line_quarantine", violations)


def product_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with a null ID, a list price below cost or an out-of-range margin."""
    products = product_master(Inputs(spark, data_dir).raw_products)
    prices = products.select("product_id", "cost_price", "list_price", "margin_pct")
    return find_violations(prices, rules.product_rules())


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event types, payment statuses and currencies that are not accepted values."""
    columns = ["_loaded_at", *rules.ACCEPTED_VALUES]
    return lines.unaccepted_values(
        order_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product IDs on order lines that are missing from the product master."""
    inputs = Inputs(spark, data_dir)
    columns = [
        "_loaded_at",
        "event_type",
        "order_id",
        "product_id",
        "payment_status",
        "net_amount",
    ]
    return lines.orphan_products(
        order_lines(inputs.raw_orders, columns), product_master(inputs.raw_products)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List placed orders' channels and countries missing from the manually maintained lookups."""
    inputs = Inputs(spark, data_dir)
    columns = ["_loaded_at", "channel", "country_code", "payment_status", "net_amount"]
    placed_df = placed_lines(inputs.raw_orders, columns)
    return lines.unmapped_codes(
        placed_df, inputs.channel_mapping, inputs.country_config
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each placed order's reported total with the sum of its lines."""
    columns = ["event_id", "order_id", "order_total", "net_amount"]
    return lines.reconcile_order_totals(
        placed_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Load the fact table incrementally, then list the keys that differ from a full rebuild."""
    stored_df = incremental_order_facts(spark, data_dir, output_dir, runs)
    rebuilt_df = build_facts_from_raw(Inputs(spark, data_dir), lines.DRIFT_COLUMNS)
    return lines.fact_drift(stored_df, rebuilt_df)


def raw_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order rows by outcome: loaded into the fact table, or the exclusion reason."""
    return deliveries.count_raw_row_outcomes(Inputs(spark, data_dir).raw_orders)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that the cleaning rules convert to null."""
    inputs = Inputs(spark, data_dir)
    return deliveries.count_cleaning_losses(inputs.raw_orders, inputs.raw_products)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and last versions of each event delivered more than once."""
    return deliveries.compare_redelivered_events(Inputs(spark, data_dir).raw_orders)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in both raw logs, with first and last load times."""
    raw_tables = Inputs(spark, data_dir).raw_tables
    payloads = {
        name: raw_df.select("data", "_loaded_at") for name, raw_df in raw_tables.items()
    }
    return drift.profile_payload_paths(union_with_label(payloads, "source_table"))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: Sequence[datetime] = FRESHNESS_CHECKS,
) -> DataFrame:
    """Check the age of the latest raw order: ``warn`` after 12 hours, ``error`` after 24."""
    return freshness.freshness(Inputs(spark, data_dir).raw_orders, checked_at)


def freshness_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source system's freshness at the start of every logged run."""
    inputs = Inputs(spark, data_dir)
    return freshness.freshness_by_run(inputs.raw_orders, inputs.run_log)


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of over 12 hours in each source system's loads, including gaps between runs."""
    return freshness.load_outages(Inputs(spark, data_dir).raw_orders)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per production run, the late-arriving lines that a date watermark would skip."""
    inputs = Inputs(spark, data_dir)
    placed_df = placed_lines(inputs.raw_orders, ["_loaded_at", "order_date"])
    return freshness.late_arrivals(placed_df, inputs.run_log)


def _tested_datasets(inputs: Inputs, as_of: date) -> dict[str, DataFrame]:
    """Build the four datasets that have quality rules, scanning each raw log once."""
    untested_columns = ("_loaded_at", "occurred_at", "order_total", "payment_method")
    columns = [name for name in LINE_COLUMNS if name not in untested_columns]
    staged_lines, products = run_concurrently(
        inputs.spark,
        lambda: materialize(order_lines(inputs.raw_orders, columns)),
        lambda: materialize(product_master(inputs.raw_products)),
    )
    enriched_lines = enrich_orders(staged_lines, products)
    customer_summary = build_customer_summary(staged_lines, as_of)
    return {
        "order_lines": staged_lines,
        "product_master": products,
        "order_facts": order_facts(
            enriched_lines, inputs.channel_mapping, ["order_line_key"]
        ),
        "customer_dimension": customer_dimension(
            customer_summary, inputs.country_config
        ),
    }
