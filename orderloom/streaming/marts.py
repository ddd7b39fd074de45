"""Streaming queries that incrementally maintain order lines, order facts and the channel report.

Results match a full rebuild: only each event's latest version is used, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.marts.facts import (
    FACT_LAYOUT,
    PRODUCT_ATTRIBUTES,
    enrich_orders,
    order_facts,
    with_product_attributes,
)
from orderloom.marts.reports import CHANNEL_INPUT_COLUMNS, channel_performance
from orderloom.operators.frames import union_with_label
from orderloom.operators.joins import join_lookup
from orderloom.operators.merge import replace_keys, rewrite
from orderloom.sources.payloads import ORDER_PAYLOAD, PRODUCT_PAYLOAD, rejects
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.fields import extract_fields, extract_fields_with_validity
from orderloom.staging.landing import rejects_table
from orderloom.staging.orders import (
    HEADER_FIELDS,
    LINE_LAYOUT,
    PRODUCTION,
    is_placed,
    lines_of,
)
from orderloom.staging.products import ID_FIELD, clean_products
from orderloom.streaming.runner import start, read_or_empty
from orderloom.streaming.versions import new_winners

# If product changes affect more than this fraction of facts, a full rewrite is cheaper than a merge.
FULL_REWRITE_THRESHOLD = 0.5


def start_order_lines(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    environment: str = PRODUCTION,
) -> StreamingQuery:
    """Maintain ``order_lines`` and append invalid rows to ``raw_orders_rejects``."""

    def process_batch(tables: Warehouse, batch: DataFrame) -> None:
        invalid = batch.filter("not is_valid").select(*raw_orders.columns)
        rejects_table(tables, "raw_orders").write(rejects(invalid))
        with new_winners(
            tables, "line_events", batch.filter("is_valid"), "event_id"
        ) as latest_events:
            event_ids = latest_events.select("event_id")
            lines = lines_of(latest_events, environment=environment)
            replace_keys(tables.table("order_lines", LINE_LAYOUT), event_ids, lines)

    parsed_orders = extract_fields_with_validity(
        raw_orders, ORDER_PAYLOAD, HEADER_FIELDS
    )
    return start(parsed_orders, warehouse, "order_lines", process_batch, every)


def start_order_facts(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_facts`` from the order and product streams.

    The two streams feed one query, so the table has a single writer and each batch sees both inputs.
    """

    def process_batch(tables: Warehouse, batch: DataFrame) -> None:
        fact_table = tables.table("order_facts", FACT_LAYOUT)
        product_table = tables.table("fact_products")
        order_batch = batch.filter("stream = 'orders'")
        product_batch = batch.filter("stream = 'products'")
        with (
            new_winners(
                tables, "fact_events", order_batch, "event_id"
            ) as latest_events,
            new_winners(
                tables, "fact_products", product_batch, "product_id"
            ) as latest_products,
            staged(_changed_products(latest_products, product_table)) as changed,
        ):
            changed_ids = changed.select("product_id")
            stored = read_or_empty(product_table, changed)
            unchanged = join_lookup(
                stored, changed_ids.hint("merge"), ["product_id"], "anti"
            )
            products = changed.unionByName(unchanged)
            event_ids = latest_events.select("event_id")
            new_facts = order_facts(
                enrich_orders(lines_of(latest_events), products), channels
            )
            affected_fraction = _affected_fact_fraction(changed_ids, fact_table)
            if affected_fraction > FULL_REWRITE_THRESHOLD:
                rewrite(
                    fact_table, with_product_attributes(fact_table.read(), products)
                )
                replace_keys(fact_table, event_ids, new_facts)
            elif affected_fraction:
                with staged(
                    _affected_event_facts(changed_ids, fact_table, except_for=event_ids)
                ) as stale:
                    event_ids = event_ids.union(stale.select("event_id").distinct())
                    refreshed = with_product_attributes(stale, products)
                    replace_keys(
                        fact_table, event_ids, new_facts.unionByName(refreshed)
                    )
            else:
                replace_keys(fact_table, event_ids, new_facts)
            # Write products after the facts so that a replayed batch still detects them as changed.
            replace_keys(product_table, changed_ids, changed)

    streams = {
        "orders": extract_fields(raw_orders, ORDER_PAYLOAD, HEADER_FIELDS),
        "products": extract_fields(raw_products, PRODUCT_PAYLOAD, ID_FIELD),
    }
    return start(
        union_with_label(streams, "stream"),
        warehouse,
        "order_facts",
        process_batch,
        every,
    )


def start_channel_performance(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``channel_performance`` table.

    Distinct order counts and the most used payment method cannot be retracted by subtraction.
    Instead, the report's input columns are stored per order line, and every date and channel
    affected by a batch is recomputed.
    """
    group_keys = ["order_date", "channel"]

    def process_batch(tables: Warehouse, batch: DataFrame) -> None:
        with new_winners(tables, "channel_events", batch, "event_id") as latest_events:
            update_report(tables, latest_events)

    def update_report(tables: Warehouse, latest_events: DataFrame) -> None:
        event_ids = latest_events.select("event_id")
        line_table = tables.table("channel_report_lines", FACT_LAYOUT)
        placed_lines = lines_of(
            latest_events.filter(is_placed()), ["event_id", *CHANNEL_INPUT_COLUMNS]
        )
        with staged(placed_lines) as new_lines:
            stored = read_or_empty(line_table, like=new_lines)
            retracted = join_lookup(
                stored, event_ids, ["event_id"], "left_semi", match_nulls=True
            )
            # Publish before updating the lines so that a replay still sees the retracted groups.
            affected_keys = tables.publish(
                "channel_report_changes",
                new_lines.union(retracted).select(*group_keys).distinct(),
            )
            replace_keys(line_table, event_ids, new_lines)
        lines = line_table.read(line_table.partitions_of(affected_keys))
        report = channel_performance(
            join_lookup(lines, affected_keys, group_keys, "left_semi", match_nulls=True)
        )
        replace_keys(tables.table("channel_performance"), affected_keys, report)

    parsed_orders = extract_fields(raw_orders, ORDER_PAYLOAD, HEADER_FIELDS)
    return start(parsed_orders, warehouse, "channel_performance", process_batch, every)


def _changed_products(latest_products: DataFrame, product_table: Table) -> DataFrame:
    """Return products that are new or have changed in an attribute used by the fact table."""
    columns = ["product_id", *PRODUCT_ATTRIBUTES]
    products = (
        clean_products(latest_products)
        .filter(F.isnotnull("product_id"))
        .select(*columns)
    )
    stored = read_or_empty(product_table, products).hint("merge")
    return join_lookup(products, stored, columns, "anti", match_nulls=True)


def _affected_fact_fraction(product_ids: DataFrame, fact_table: Table) -> float:
    """Return the fraction of stored facts that reference any of the given products."""
    if not fact_table.exists() or product_ids.isEmpty():
        return 0.0
    flagged_ids = product_ids.withColumn("listed", F.lit(1)).hint("merge")
    counts = join_lookup(
        fact_table.read().groupBy("product_id").count(), flagged_ids, ["product_id"]
    )
    return (
        counts.agg(F.sum(F.col("count") * F.col("listed")) / F.sum("count")).first()[0]
        or 0.0
    )


def _affected_event_facts(
    product_ids: DataFrame, fact_table: Table, except_for: DataFrame
) -> DataFrame:
    """Return all facts for events that reference a given product and are not in ``except_for``."""
    stale = join_lookup(
        fact_table.read(), product_ids.hint("merge"), ["product_id"], "semi"
    )
    event_ids = stale.select("event_id").subtract(except_for)
    return join_lookup(
        fact_table.read(),
        event_ids.hint("merge"),
        ["event_id"],
        "semi",
        match_nulls=True,
    )
