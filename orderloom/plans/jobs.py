"""Build and incremental load jobs that read an input directory and write to an output directory.

Jobs that accept ``runs`` execute them sequentially, which also backfills missed runs.
For a nightly load, pass the same ``output_dir`` each time and a single run. To resume an
interrupted job, rerun it with the same arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import (
    AS_OF,
    QUARTERLY_RUNS,
    RESTATED_PERIOD,
    RETENTION_CUTOFF,
    Run,
)
from orderloom.marts.facts import FACT_COLUMNS, get_fact_columns, build_facts_from_raw
from orderloom.parallel import run_concurrently
from orderloom.plans import published, purge
from orderloom.plans.build import BuildOptions, build
from orderloom.plans.incremental import (
    advance_lines,
    facts_table,
    load_facts,
    restate_period,
)
from orderloom.plans.outcomes import get_last_run_start
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse
from orderloom.staging.landing import quarantine
from orderloom.staging.orders import LINE_LAYOUT, PRODUCTION


def full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = PRODUCTION,
    as_of: date = AS_OF,
    show_margin: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Build all thirteen datasets from the full raw logs. Test failures are non-blocking.

    Pass the ``run_id`` of an interrupted build to skip the tables it already published.
    """
    options = _rebuilding(
        as_of, environment=environment, show_margin=show_margin, run_id=run_id
    )
    result = build(Inputs(spark, data_dir), Warehouse(spark, output_dir), options)
    return result.summary.select("dataset", "kind", "row_count", "failed_rules")


def gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build with quality gates: datasets downstream of a failed test keep their previous version."""
    options = _rebuilding(as_of, gated=True)
    result = build(Inputs(spark, data_dir), Warehouse(spark, output_dir), options)
    return result.summary.select("dataset", "status", "row_count", "failed_rules")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Run one incremental build per run and return the resulting product performance report."""
    warehouse = Warehouse(spark, output_dir)
    resume_from = get_last_run_start(warehouse) or datetime.min
    for started_at, cutoff in runs:
        if started_at >= resume_from:
            run_id = started_at.isoformat()
            options = BuildOptions(
                as_of=started_at.date(), run_id=run_id, started_at=started_at
            )
            build(Inputs(spark, data_dir, cutoff), warehouse, options)
    return warehouse.table("product_performance").read()


def incremental_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Incrementally load order lines, staging new events and replacing redelivered ones."""
    warehouse = Warehouse(spark, output_dir)
    lines = warehouse.table("order_lines", LINE_LAYOUT)
    for run in runs:
        raw_orders = Inputs(spark, data_dir, run.cutoff).raw_orders
        run_concurrently(
            spark,
            partial(advance_lines, lines, raw_orders),
            partial(quarantine, warehouse, "raw_orders", raw_orders),
        )
    return lines.read()


def incremental_order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Incrementally load the fact table with the lines dated after its latest order date."""
    return order_facts_lookback(spark, data_dir, output_dir, runs, lookback_days=0)


def order_facts_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
    lookback_days: int = 14,
) -> DataFrame:
    """Incrementally load facts, including late-arriving and corrected lines within the lookback."""
    warehouse = Warehouse(spark, output_dir)
    for run_at, cutoff in runs:
        load_facts(Inputs(spark, data_dir, cutoff), warehouse, run_at, lookback_days)
    return facts_table(warehouse).read()


def order_facts_schema_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: tuple[Run, Run, Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Evolve the fact table's schema across three loads without rebuilding it.

    The second load adds the margin. The third also drops ``phone`` and casts ``quantity`` to decimal.
    """
    warehouse = Warehouse(spark, output_dir)
    columns_with_margin = get_fact_columns(show_margin=True)
    casts = {"quantity": F.col("quantity").cast("decimal(20,0)")}
    migrated_columns = [
        casts.get(name, name) for name in columns_with_margin if name != "phone"
    ]
    for (run_at, cutoff), columns in zip(
        loads, (FACT_COLUMNS, columns_with_margin, migrated_columns), strict=True
    ):
        load_facts(Inputs(spark, data_dir, cutoff), warehouse, run_at, columns=columns)
    return facts_table(warehouse).read()


def restate_fact_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
    period: tuple[date, date] = RESTATED_PERIOD,
) -> DataFrame:
    """Load the facts incrementally, then rebuild one date range, leaving other dates unchanged."""
    warehouse = Warehouse(spark, output_dir)
    for run_at, cutoff in runs:
        load_facts(Inputs(spark, data_dir, cutoff), warehouse, run_at)
    restate_period(
        facts_table(warehouse), build_facts_from_raw(Inputs(spark, data_dir)), *period
    )
    return facts_table(warehouse).read()


def published_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, then report each dataset's schema and null counts from a new session."""
    warehouse_dir = Warehouse(spark, output_dir).location.path
    full_build(spark, data_dir, warehouse_dir)
    reader_session = spark.newSession()
    published.register_datasets(reader_session, warehouse_dir)
    return published.describe_datasets(reader_session)


def purge_personal_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge PII of customers inactive since the cutoff, building the warehouse first if needed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table("build_summary").exists():
        build(inputs, warehouse, _rebuilding(AS_OF))
    return purge.purge(inputs.raw_orders, warehouse, cutoff)


def _rebuilding(as_of: date, **options) -> BuildOptions:
    """Return full-refresh options with a fixed snapshot time, so the output is reproducible."""
    noon = datetime.combine(as_of, time(12))
    return BuildOptions(as_of, full_refresh=True, snapshot_at=noon, **options)
