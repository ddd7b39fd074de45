"""End-to-end build, initial or recurring: lookups, staging, marts, reports, histories and tests.

::

    raw_orders   -> order_lines    -+-> order_facts (with channel_mapping) -> the four reports
    raw_products -> product_master -+-> customer_dimension (with country_config)
    raw_orders   -> raw_payloads, customer_tier_history
    raw_products -> product_price_history

Order payloads pending for any table get one shallow parse, shared by the order lines, the customer
history and the quarantine. Only the order lines need a full parse, which runs after deduplication.

Each table is published atomically and every step is idempotent, so an interrupted build can simply
be rerun. Reusing the ``run_id`` skips the tables that were already published.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_now
from orderloom.history import customers as customer_history
from orderloom.history import prices as price_history
from orderloom.marts.customers import customer_dimension, build_customer_summary
from orderloom.marts.facts import enrich_orders, get_fact_columns, order_facts
from orderloom.marts.reports import REPORTS
from orderloom.operators.assertions import Rule
from orderloom.operators.latest import latest_per_key_from_storage
from orderloom.operators.marks import get_pending_load, high_water_mark, loaded_after
from orderloom.operators.merge import append_new_loads
from orderloom.parallel import in_background, run_concurrently
from orderloom.plans.incremental import (
    upsert_facts,
    upsert_products,
    facts_table,
    merge_versions,
    restate_period,
)
from orderloom.plans.outcomes import (
    BuildResult,
    DatasetOutcome,
    publish_build_results,
    validate_dataset,
    log_run_start,
)
from orderloom.quality import rules
from orderloom.sources.inputs import Inputs
from orderloom.sources.payloads import ORDER_PAYLOAD, rejects
from orderloom.sources.scratch import materialize, staged
from orderloom.sources.tables import Table, Warehouse, publish_view
from orderloom.staging.fields import extract_fields_with_validity
from orderloom.staging.landing import rejects_table, without_load_metadata
from orderloom.staging.orders import HEADER_FIELDS, LINE_LAYOUT, PRODUCTION, lines_of
from orderloom.staging.products import product_master

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    Attributes:
        as_of: Reference date for recency and the future-dated orders test.
        environment: Target environment. Customer names are masked outside production.
        show_margin: Whether the fact table includes the margin after discount.
        lookback_days: Number of days to reload before the fact table's latest order date.
        gated: Whether a failed test on a dataset blocks all downstream datasets.
        full_refresh: Whether to reprocess both raw logs in full. Histories are never reset.
        snapshot_at: Effective timestamp for new prices. Defaults to the build start time.
        run_id: ID of an interrupted build to resume. A new ID is generated by default.
        started_at: Start time recorded in the run log.
    """

    as_of: date
    environment: str = PRODUCTION
    show_margin: bool = False
    lookback_days: int = 0
    gated: bool = False
    full_refresh: bool = False
    snapshot_at: datetime | None = None
    run_id: str | None = None
    started_at: datetime = field(default_factory=utc_now)


def build(inputs: Inputs, warehouse: Warehouse, options: BuildOptions) -> BuildResult:
    """Update every dataset in the warehouse from the inputs and run its data tests."""
    warehouse = warehouse.for_run(options.run_id or str(uuid.uuid4()))
    steps = _BuildSteps(inputs, warehouse, options)
    logger.info("build %s starts", warehouse.run_id)
    log_run_start(warehouse, options.started_at, options.environment)

    result = publish_build_results(warehouse, steps.run())
    if not result.succeeded:
        logger.warning("build %s has failing tests", warehouse.run_id)
    return result


def restate(
    inputs: Inputs, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Rebuild a date range of an existing fact table. Reports are updated by the next build."""
    facts = facts_table(warehouse)
    rebuilt_df = _build_facts(
        warehouse, product_master(inputs.raw_products), facts.read().columns
    )
    restate_period(facts, rebuilt_df, start_date, end_date)


def _build_facts(
    warehouse: Warehouse, products_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    lines_df, channels_df = (
        warehouse.table(name).read() for name in ("order_lines", "channel_mapping")
    )
    return order_facts(enrich_orders(lines_df, products_df), channels_df, columns)


class _BuildSteps:
    """The steps of a single build. Independent steps run concurrently."""

    def __init__(self, inputs: Inputs, warehouse: Warehouse, options: BuildOptions):
        self.spark = inputs.spark
        self.inputs = inputs
        self.raw_orders = inputs.raw_orders
        self.raw_products = inputs.raw_products
        self.warehouse = warehouse
        self.options = options

    def run(self) -> list[DatasetOutcome]:
        with in_background(self.spark, self._products_and_lookups) as [
            get_reference_data
        ]:
            order_outcomes, payload_outcome, price_outcome, _ = run_concurrently(
                self.spark,
                lambda: self._from_orders(get_reference_data),
                self._raw_payloads,
                self._price_history,
                self._quarantine_products,
            )
        return [*order_outcomes, payload_outcome, price_outcome]

    def _from_orders(
        self, get_reference_data: Callable[[], list]
    ) -> list[DatasetOutcome]:
        """Build datasets from parsed orders. ``get_reference_data`` waits for products and lookups."""
        full_refresh = self.options.full_refresh
        lines = self.warehouse.table("order_lines", LINE_LAYOUT)
        tier_history = customer_history.get_history_table(self.warehouse)
        lines_watermark, history_load, quarantine_load = run_concurrently(
            self.spark,
            lambda: None if full_refresh else high_water_mark(lines),
            lambda: get_pending_load(tier_history, self.raw_orders, full_refresh),
            lambda: get_pending_load(
                rejects_table(self.warehouse, "raw_orders"),
                self.raw_orders,
                full_refresh,
            ),
        )
        watermarks = [lines_watermark, history_load.mark, quarantine_load.mark]
        pending_df = loaded_after(
            self.raw_orders, None if None in watermarks else min(watermarks)
        )
        fields = HEADER_FIELDS | customer_history.STATE_FIELDS
        # Alias source columns that collide with parsed fields so they are quarantined unchanged.
        raw_aliases = {
            name: f"_raw_{name}" for name in (*fields, "is_valid", "payload")
        }
        extracted_df = extract_fields_with_validity(
            pending_df.withColumnsRenamed(raw_aliases), ORDER_PAYLOAD, fields
        )

        def build_star_schema() -> list[DatasetOutcome]:
            versions_df = latest_per_key_from_storage(
                get_parsed_after(lines_watermark).filter("is_valid"), ["event_id"]
            )
            if full_refresh:
                lines.overwrite(
                    lines_of(versions_df, environment=self.options.environment)
                )
            elif not lines.is_written():
                merge_versions(lines, versions_df, self.options.environment)
            return self._star_schema(lines.read(), *get_reference_data())

        def update_customer_history() -> DatasetOutcome:
            load = partial(
                customer_history.record_parsed, rows=get_parsed_after(history_load.mark)
            )
            return self._update(history_load.table, load)

        def quarantine_invalid_orders() -> None:
            source_columns = [
                F.col(raw_aliases.get(name, name)).alias(name)
                for name in pending_df.columns
            ]
            append_new_loads(
                quarantine_load,
                parsed_df.filter("not is_valid").select(*source_columns),
                rejects,
            )

        with staged(extracted_df) as parsed_df:
            get_parsed_after = partial(loaded_after, parsed_df)
            star_outcomes, history_outcome, _ = run_concurrently(
                self.spark,
                build_star_schema,
                update_customer_history,
                quarantine_invalid_orders,
            )
        return [*star_outcomes, history_outcome]

    def _raw_payloads(self) -> DatasetOutcome:
        def load(table: Table) -> None:
            pending_load = get_pending_load(
                table, self.raw_orders, self.options.full_refresh
            )
            append_new_loads(pending_load, self.raw_orders, without_load_metadata)

        return self._update(self.warehouse.table("raw_payloads"), load)

    def _price_history(self) -> DatasetOutcome:
        def load(table: Table) -> None:
            run_at = self.options.snapshot_at or self.options.started_at
            price_history.snapshot(
                table, self.raw_products, run_at, self.options.full_refresh
            )

        return self._update(price_history.history_table(self.warehouse), load)

    def _quarantine_products(self) -> None:
        table = rejects_table(self.warehouse, "raw_products")
        pending_load = get_pending_load(
            table, self.raw_products, self.options.full_refresh
        )
        append_new_loads(pending_load, self.raw_products, rejects)

    def _products_and_lookups(self) -> list:
        return run_concurrently(
            self.spark,
            self._stage_products,
            lambda: self._rebuild(
                "channel_mapping", lambda: self.inputs.channel_mapping
            ),
            lambda: self._rebuild("country_config", lambda: self.inputs.country_config),
        )

    def _stage_products(self) -> DataFrame:
        """Upsert product records and materialize their view once for the tests and the facts."""
        products_df = upsert_products(
            self.warehouse, self.raw_products, self.options.full_refresh
        )
        return materialize(publish_view("product_master", products_df))

    def _star_schema(
        self,
        lines_df: DataFrame,
        products_df: DataFrame,
        *lookup_outcomes: DatasetOutcome,
    ) -> list[DatasetOutcome]:
        """Validate the staging datasets and build the marts not blocked by a quality gate."""
        tests = (
            lambda: validate_dataset(
                "order_lines",
                lines_df,
                rules.line_rules(products_df, self.options.as_of),
            ),
            lambda: validate_dataset(
                "product_master", products_df, rules.product_rules(), kind="view"
            ),
        )
        with in_background(self.spark, *tests) as outcome_getters:
            if self.options.gated and self._is_stopped_by(
                *(get_outcome() for get_outcome in outcome_getters)
            ):
                mart_outcomes = map(
                    DatasetOutcome, ("customer_dimension", "order_facts", *REPORTS)
                )
            else:
                dimension_outcome, fact_outcomes = run_concurrently(
                    self.spark,
                    lambda: self._dimension(lines_df),
                    lambda: self._facts_and_reports(products_df),
                )
                mart_outcomes = [dimension_outcome, *fact_outcomes]
            return [
                *lookup_outcomes,
                *(get_outcome() for get_outcome in outcome_getters),
                *mart_outcomes,
            ]

    def _dimension(self, lines_df: DataFrame) -> DatasetOutcome:
        def build_dimension() -> DataFrame:
            summary_df = build_customer_summary(lines_df, self.options.as_of)
            return customer_dimension(
                summary_df, self.warehouse.table("country_config").read()
            )

        return self._rebuild(
            "customer_dimension", build_dimension, rules.dimension_rules()
        )

    def _facts_and_reports(self, products_df: DataFrame) -> list[DatasetOutcome]:
        def load(table: Table) -> None:
            incoming_df = _build_facts(
                self.warehouse, products_df, get_fact_columns(self.options.show_margin)
            )
            if self.options.full_refresh:
                table.overwrite(incoming_df)
            else:
                upsert_facts(table, incoming_df, self.options.lookback_days)

        def build_report(name: str) -> DatasetOutcome:
            return self._rebuild(name, lambda: REPORTS[name](facts.read()))

        facts = facts_table(self.warehouse)
        outcome = self._update(facts, load, rules.fact_rules())
        if self._is_stopped_by(outcome):
            return [outcome, *map(DatasetOutcome, REPORTS)]
        return [
            outcome,
            *run_concurrently(
                self.spark, *(partial(build_report, name) for name in REPORTS)
            ),
        ]

    def _is_stopped_by(self, *upstream: DatasetOutcome) -> bool:
        return self.options.gated and any(
            outcome.status != "passed" for outcome in upstream
        )

    def _rebuild(
        self, name: str, rows: Callable[[], DataFrame], tests: Sequence[Rule] = ()
    ) -> DatasetOutcome:
        table = self.warehouse.table(name)
        return self._update(table, lambda _: table.overwrite(rows()), tests)

    @staticmethod
    def _update(
        table: Table, load: Callable[[Table], None], tests: Sequence[Rule] = ()
    ) -> DatasetOutcome:
        if not table.is_written():
            load(table)
        return validate_dataset(table.name, table.read(), tests)
