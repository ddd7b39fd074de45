"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` until ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.functions.keys import row_key
from orderloom.sources.tables import PartitionLayout, Table

_OPEN = "open"

# Closed versions are immutable, so each run only rewrites the open partition.
HISTORY_LAYOUT = PartitionLayout(
    "valid_to",
    "state",
    lambda valid_to: F.nvl2(valid_to, F.lit("closed"), F.lit(_OPEN)),
)

# Time buckets for point-in-time lookups. More buckets mean fewer comparisons but more replication.
LOOKUP_SLOTS = 10


def to_open_versions(snapshot_df: DataFrame, key: str) -> DataFrame:
    """Convert snapshot rows to open SCD versions, valid from their ``updated_at``."""
    return snapshot_df.select(
        *(name for name in snapshot_df.columns if name != "updated_at"),
        row_key(key, "updated_at").alias("scd_id"),
        "updated_at",
        F.col("updated_at").alias("valid_from"),
        timestamp(None).alias("valid_to"),
    )


def build_history(
    snapshots_df: DataFrame, key: str, tracked: Sequence[str] = ()
) -> DataFrame:
    """Build the history that repeated calls to :func:`update_history` would produce.

    Expects one row per key and run. The run count bounds the rows per key, so a plain window is safe.
    """
    key_window = Window.partitionBy(key).orderBy("updated_at")
    if tracked:
        is_unchanged = F.equal_null(
            F.struct(*tracked), F.lag(F.struct(*tracked)).over(key_window)
        )
        snapshots_df = (
            snapshots_df.withColumn("_repeat", is_unchanged)
            .filter("not _repeat")
            .drop("_repeat")
        )
    return to_open_versions(snapshots_df, key).withColumn(
        "valid_to", F.lead("updated_at").over(key_window)
    )


def current_versions(history: Table) -> DataFrame:
    """Return the current version of each key, reading only the open partition."""
    return history.read([_OPEN])


def update_history(
    history: Table, snapshot_df: DataFrame, key: str, tracked: Sequence[str] = ()
) -> None:
    """Merge a snapshot (one row per non-null key, with ``updated_at``) into the history table.

    A version is opened for each new key or later ``updated_at``. If ``tracked`` is set, an existing
    key must also differ in a tracked column. Keys missing from the snapshot are left unchanged.
    """
    incoming_df = to_open_versions(snapshot_df, key)
    if history.exists():
        merged_df = _apply_version_changes(
            current_versions(history), incoming_df, key, tracked
        )
        history.write(merged_df, replacing=[_OPEN])
    else:
        history.overwrite(incoming_df)


def _apply_version_changes(
    current_df: DataFrame, incoming_df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the current versions, closed where superseded, plus the newly opened versions."""

    def nest_in_struct(versions_df: DataFrame, name: str) -> DataFrame:
        return versions_df.select(key, F.struct(*incoming_df.columns).alias(name))

    old, new = F.col("old"), F.col("new")
    is_superseded = new["updated_at"] > old["updated_at"]
    if tracked:
        old_values, new_values = (
            F.struct(*(version[name] for name in tracked)) for version in (old, new)
        )
        is_superseded &= old_values != new_values
    output_versions = F.array(
        old.withField("valid_to", F.when(is_superseded, new["valid_from"])),
        F.when(old.isNull() | is_superseded, new),
    )
    joined_df = nest_in_struct(current_df, "old").join(
        nest_in_struct(incoming_df, "new"), key, "full"
    )
    return joined_df.select(F.inline(F.array_compact(output_versions)))
