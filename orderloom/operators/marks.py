"""High-water marks for incrementally loading raw rows into stored tables.

A watermark is derived from the table's rows or from metadata committed with them, so an
interrupted job can never leave the watermark and the data inconsistent.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.sources.tables import UNDATED, Table, monthly_layout


def high_water_mark(table: Table) -> date | datetime | None:
    """Return the maximum of the column used for monthly partitioning, or None if there is none."""
    for month in sorted(table.partitions() - {UNDATED}, reverse=True):
        # A merge may have replaced all rows of a month.
        if watermark := table.read([month]).agg(F.max(table.layout.column)).first()[0]:
            return watermark
    return None


@dataclass(frozen=True)
class PendingLoad:
    """A pending incremental load from a raw log into a table.

    Attributes:
        mark: Watermark through which all rows have been ingested. None means a full load.
        goes_back: Whether the table already contains some rows after the watermark.
        table: A handle whose write records the entire log as ingested.
    """

    mark: datetime | None
    goes_back: bool
    table: Table


def get_pending_load(
    table: Table, raw: DataFrame, full_refresh: bool = False
) -> PendingLoad:
    """Determine what the table has yet to ingest from a raw log, reading only load timestamps.

    A late-arriving file can have load timestamps that predate the last run. The table metadata
    therefore records both the latest load timestamp and the row count per month. If a month has
    gained rows at or before the watermark, the watermark is rewound to the start of that month.
    """
    metadata = {} if full_refresh else table.version().notes
    ingested_counts = json.loads(metadata.get("rows_taken", "{}"))
    watermark = (
        datetime.fromisoformat(metadata["seen_through"]) if ingested_counts else None
    )
    monthly_stats = (
        raw.groupBy(monthly_layout("_loaded_at", "month").partition().alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_loaded_at") <= timestamp(watermark)).alias(
                "behind_mark"
            ),
            F.max("_loaded_at").alias("newest"),
        )
        .collect()
    )
    late_months = [
        row.month
        for row in monthly_stats
        if row.behind_mark > ingested_counts.get(row.month, 0)
    ]
    if monthly_stats:
        next_watermark = max(
            watermark or datetime.min, *(row.newest for row in monthly_stats)
        )
        ingested_counts |= {
            row.month: max(row.rows, ingested_counts.get(row.month, 0))
            for row in monthly_stats
        }
        table = table.noting(
            seen_through=next_watermark.isoformat(),
            rows_taken=json.dumps(ingested_counts),
        )
    if late_months:
        watermark = max(
            (row.newest for row in monthly_stats if row.month < min(late_months)),
            default=None,
        )
    return PendingLoad(watermark, bool(late_months), table)


def last_run(table: Table) -> datetime:
    """Return the last run time recorded in the table metadata, or ``datetime.min`` if absent."""
    last_run_iso = table.version().notes.get("last_run")
    return datetime.fromisoformat(last_run_iso) if last_run_iso else datetime.min


def with_run_metadata(table: Table, run_at: datetime) -> Table:
    """Return a table handle whose write records ``run_at`` as the last run time."""
    return table.noting(last_run=run_at.isoformat())


def loaded_after(raw: DataFrame, mark: datetime | None) -> DataFrame:
    """Return the rows loaded strictly after the watermark, or all rows if ``mark`` is None.

    Spark's Parquet reader does not push down filters on ``TIMESTAMP_NTZ``, so the filter alone
    would read every payload ever ingested. The load timestamps are therefore scanned first to find
    the oldest file with a new row. A filter on file modification time then prunes all older files.
    """
    if mark is None:
        return raw
    new_rows = raw.filter(F.col("_loaded_at") > timestamp(mark))
    try:
        file_mtime = F.unix_micros(
            raw.metadataColumn("_metadata")["file_modification_time"]
        )
    except AnalysisException:  # The DataFrame is not read directly from a file source.
        return new_rows
    return new_rows.filter(
        file_mtime >= F.lit(new_rows.agg(F.min(file_mtime)).first()[0])
    )
