"""Build results returned to the caller and persisted in audit tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.operators.assertions import Rule
from orderloom.operators.frames import create_small_dataframe
from orderloom.quality.rules import run_tests
from orderloom.sources.schemas import DECLARED_COLUMNS, to_ddl
from orderloom.sources.tables import Warehouse


@dataclass(frozen=True)
class DatasetOutcome:
    """Build outcome of one dataset. ``row_count`` is ``None`` if the dataset was skipped."""

    dataset: str
    kind: str = "table"
    row_count: int | None = None
    failures: Mapping[str, int] = field(default_factory=dict)

    @property
    def failed_rules(self) -> int | None:
        return (
            None if self.row_count is None else sum(map(bool, self.failures.values()))
        )

    @property
    def status(self) -> str:
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_rules else "passed"


@dataclass(frozen=True)
class BuildResult:
    """Outcomes of all datasets, along with the persisted ``build_summary`` table."""

    outcomes: Sequence[DatasetOutcome]
    summary: DataFrame

    @property
    def succeeded(self) -> bool:
        return all(outcome.status == "passed" for outcome in self.outcomes)


def validate_dataset(
    dataset: str, rows: DataFrame, rules: Sequence[Rule], kind: str = "table"
) -> DatasetOutcome:
    """Count a published dataset's rows and evaluate its data quality rules."""
    return DatasetOutcome(
        dataset, kind, rows.count(), run_tests(dataset, rows, rules) if rules else {}
    )


def log_run_start(warehouse: Warehouse, started_at: datetime, environment: str) -> None:
    """Append the current run to the warehouse's ``run_log``."""
    entry = (warehouse.run_id, timestamp(started_at), environment)
    schema = to_ddl(DECLARED_COLUMNS["run_log"])
    warehouse.table("run_log").write(
        create_small_dataframe(warehouse.spark, schema, [entry])
    )


def get_last_run_start(warehouse: Warehouse) -> datetime | None:
    """Return the start time of the warehouse's latest build, whether or not it finished."""
    run_log = warehouse.table("run_log")
    return (
        run_log.read().agg(F.max("started_at")).first()[0] if run_log.exists() else None
    )


def publish_build_results(
    warehouse: Warehouse, outcomes: Sequence[DatasetOutcome]
) -> BuildResult:
    """Publish the outcomes per rule as ``test_results`` and per dataset as ``build_summary``."""
    test_results_df = create_small_dataframe(
        warehouse.spark,
        "dataset string, rule string, failures bigint",
        [
            (outcome.dataset, *result)
            for outcome in outcomes
            for result in outcome.failures.items()
        ],
    )
    summary_df = create_small_dataframe(
        warehouse.spark,
        "dataset string, kind string, status string, row_count bigint, failed_rules int",
        [
            (
                outcome.dataset,
                outcome.kind,
                outcome.status,
                outcome.row_count,
                outcome.failed_rules,
            )
            for outcome in outcomes
        ],
    )
    warehouse.publish("test_results", test_results_df)
    return BuildResult(outcomes, warehouse.publish("build_summary", summary_df))
