"""Purge the personal data (PII) of long-inactive customers from an existing warehouse.

The raw logs are not modified, so a build that reprocesses their old rows restores the PII.
Purge again after such a build, or apply a retention policy to the logs as well.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.marts.facts import FACT_LAYOUT
from orderloom.operators.frames import create_small_dataframe
from orderloom.operators.joins import join_lookup
from orderloom.operators.scd import HISTORY_LAYOUT
from orderloom.parallel import run_concurrently
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.fields import extract_fields, extract_fields_with_validity
from orderloom.staging.orders import EVENT_FIELDS, LINE_LAYOUT

logger = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("customer_name", "email", "phone", "city")

# Tables that contain PII, mapped to their partition layouts.
PERSONAL_TABLES = {
    "order_lines": LINE_LAYOUT,
    "order_facts": FACT_LAYOUT,
    "customer_dimension": None,
    "customer_tier_history": HISTORY_LAYOUT,
    "raw_payloads": None,
}

_CUSTOMER_ID_FIELD = {"_customer": EVENT_FIELDS["customer_id"]}


def purge(raw_orders: DataFrame, warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Null out PII of customers with no valid row loaded since ``cutoff`` and return a report.

    Their rows are retained, so metrics do not change; only their raw payloads are deleted. Old table
    versions are removed if this ``warehouse`` instance wrote them. The library deletes nothing else,
    so use your storage tooling to remove the folders listed by :func:`find_stale_pii_folders`.
    """
    expiry_status_df = (
        extract_fields(raw_orders, ORDER_PAYLOAD, _CUSTOMER_ID_FIELD)
        .groupBy("_customer")
        .agg((F.max("_loaded_at") < timestamp(cutoff)).alias("_is_expired"))
    )
    tables = [warehouse.table(name, layout) for name, layout in PERSONAL_TABLES.items()]
    with staged(expiry_status_df.filter("_is_expired")) as expired:
        report_rows = run_concurrently(
            warehouse.spark,
            *(partial(_purge_table, table, expired) for table in tables),
        )
    for folder in find_stale_pii_folders(warehouse):
        logger.warning("%s is out of use, but may still hold purged details", folder)
    counts_ddl = (
        "expired_customers long, affected_rows long, row_count long, personal_rows long"
    )
    return create_small_dataframe(
        warehouse.spark, f"dataset string, {counts_ddl}", report_rows
    )


def find_stale_pii_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders holding superseded versions of the tables that contain PII."""
    return [
        folder
        for name in PERSONAL_TABLES
        for folder in warehouse.table(name).unused_folders()
    ]


def _purge_table(table: Table, expired: DataFrame) -> tuple:
    existing_df = table.read()
    is_raw = table.name == "raw_payloads"
    pii_columns = (
        []
        if is_raw
        else [name for name in PERSONAL_COLUMNS if name in existing_df.columns]
    )
    if is_raw:
        keyed_df = extract_fields_with_validity(
            existing_df, ORDER_PAYLOAD, _CUSTOMER_ID_FIELD
        )
    else:
        keyed_df = existing_df.withColumn("_customer", F.col("customer_id"))
    flagged_df = join_lookup(keyed_df, expired, ["_customer"])
    is_active = F.isnull("_is_expired")

    expired_counts = (
        flagged_df.filter(~is_active)
        .agg(F.count_distinct("_customer"), F.count("*"))
        .first()
    )
    redacted_columns = {name: F.when(is_active, F.col(name)) for name in pii_columns}
    purged_df = (
        flagged_df.filter(is_active)
        if is_raw
        else flagged_df.withColumns(redacted_columns)
    )
    table.write(purged_df.select(*existing_df.columns), replacing=table.partitions())
    table.discard_own_unused_folders()

    pii_row_count = F.count(F.coalesce(*pii_columns)) if pii_columns else F.lit(None)
    return (
        table.name,
        *expired_counts,
        *table.read().agg(F.count("*"), pii_row_count).first(),
    )
