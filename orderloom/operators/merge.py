"""Upsert, conditional overwrite and append operations for stored tables.

Each operator commits its change atomically. A merge by key writes only its batch and leaves
superseded rows for :func:`compact` to remove (merge-on-read).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.functions.text import is_true
from orderloom.operators.marks import PendingLoad, loaded_after
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Table

# Every read joins against the keys of all merges since the last compaction, so cap their number.
MAX_PENDING_MERGES = 100


def append_new_loads(
    pending_load: PendingLoad,
    raw: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally load transformed raw rows so the table contains each row exactly once.

    When data arrives late, rows after the watermark are replaced. A table without load timestamps
    cannot identify those rows and is fully rebuilt.
    """
    table = pending_load.table
    if pending_load.mark is None:
        table.overwrite(transform(raw))
    elif not pending_load.goes_back:
        table.write(transform(loaded_after(raw, pending_load.mark)))
    elif "_loaded_at" in (existing_df := table.read()).columns:
        retained_df = existing_df.filter(
            F.col("_loaded_at") <= timestamp(pending_load.mark)
        )
        table.overwrite(
            transform(loaded_after(raw, pending_load.mark)).unionByName(
                retained_df, True
            )
        )
    else:
        table.overwrite(transform(raw))


def upsert(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Delete existing rows whose key occurs in the batch, then insert all rows of the batch.

    Duplicate keys are allowed on either side, and null is treated as a regular key.
    """
    if not table.exists():
        table.overwrite(batch)
        return
    with staged(batch) as rows:
        replace_keys(table, rows.select(*keys).distinct(), rows)


def replace_keys(table: Table, keys: DataFrame, rows: DataFrame) -> None:
    """Delete existing rows that match one of the distinct ``keys``, and insert ``rows``.

    Unlike an upsert, this can delete a key by supplying no new rows for it. The table adopts the
    schema of the inserted rows. A new column reads as null in old files, so it needs no rewrite.
    Dropping a column or changing its type rewrites the table first.
    """
    if not table.exists():
        table.overwrite(rows)
    elif not table.is_written():
        _evolve_schema(table, like=rows)
        if len(table.version().key_folders) >= MAX_PENDING_MERGES:
            compact(table)
        table.supersede(keys, rows)


def replace_where(table: Table, condition: Column, rows: DataFrame) -> None:
    """Replace existing rows that match ``condition`` with the matching subset of ``rows``.

    Only partitions with matching rows are rewritten. Fully matching partitions are simply dropped.
    """
    if not table.exists():
        table.overwrite(rows.filter(condition))
        return
    _evolve_schema(table, like=rows)
    partitions = table.partitions_meeting(condition)
    partial_partitions = [
        name for name, fully_matches in partitions.items() if not fully_matches
    ]
    retained_df = align_to_schema(table.read(partial_partitions), like=rows).filter(
        ~is_true(condition)
    )
    table.write(rows.filter(condition).unionByName(retained_df), replacing=partitions)


def compact(table: Table, max_folders: int = 1) -> None:
    """Rewrite partitions that contain superseded rows or span more than ``max_folders`` folders.

    The table contents are unchanged, but reads no longer need a join.
    """
    version = table.version()
    partitions_to_compact = {
        name for name, folders in version.folders.items() if len(folders) > max_folders
    }
    partitions_to_compact |= table.stale_partitions()
    if table.layout is not None:
        table = replace(table, layout=replace(table.layout, gathers=True))
    if partitions_to_compact or version.key_folders:
        _maintenance_handle(table).write(
            table.read(partitions_to_compact),
            replacing=partitions_to_compact,
            all_stale=True,
        )


def rewrite(table: Table, rows: DataFrame) -> None:
    """Replace all rows, preserving metadata and not counting as the run's single write."""
    _maintenance_handle(table).write(rows, replacing=table.partitions())


def align_to_schema(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Select and cast columns to match the schema of ``like``, filling missing ones with null."""
    if rows.dtypes == like.dtypes:
        return rows
    source_cols = {
        name: F.col(name) if name in rows.columns else F.lit(None)
        for name in like.columns
    }
    return rows.select(
        *(source_cols[name].cast(dtype).alias(name) for name, dtype in like.dtypes)
    )


def _evolve_schema(table: Table, like: DataFrame) -> None:
    existing_df = table.read()
    if not set(existing_df.dtypes) <= set(like.dtypes):
        rewrite(table, align_to_schema(existing_df, like))


def _maintenance_handle(table: Table) -> Table:
    """Return a handle whose writes add no metadata and do not count as the run's single write."""
    return replace(table, run_id=None, new_notes={})
