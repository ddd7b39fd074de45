"""Find the rows in a micro-batch that supersede all previous versions of their key.

Streaming state would have to retain every key's payload indefinitely to break ties. A log of
accepted versions, partitioned by load month, is cheaper: a row can only be superseded by one loaded
at the same time or later, so a batch reads keys from its earliest month onwards, and payloads only
on a tie. A row whose key is absent from those partitions and unique in the batch skips the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.operators.latest import (
    VERSION_ORDER,
    latest_per_key,
    duplicate_key_hashes,
)
from orderloom.operators.sieve import split_by_key_hashes
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Table, Warehouse, monthly_layout

LATEST_VERSIONS_LAYOUT = monthly_layout("_loaded_at", "load_month", gathers=False)


@contextmanager
def new_winners(
    tables: Warehouse, name: str, batch: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Yield the raw rows that become their key's latest version, dropping duplicate and stale rows.

    The rows are logged in ``<name>_winners`` only after the ``with`` block succeeds, so a batch
    replayed after a failure yields the same rows.
    """
    version_log = tables.table(f"{name}_winners", LATEST_VERSIONS_LAYOUT)
    keys, stored_versions = batch.select(key), None
    if version_log.exists() and (
        min_loaded_at := batch.agg(F.min("_loaded_at")).first()[0]
    ):
        stored_versions = version_log.read_between(min_loaded_at)
        keys = keys.union(stored_versions.select(key))
    unique_rows, possible_duplicates = split_by_key_hashes(
        batch, duplicate_key_hashes(keys, [key]), [key]
    )
    latest = latest_per_key(possible_duplicates, [key])
    if stored_versions is not None:
        stored_times = stored_versions.select(
            key, F.col("_loaded_at").alias("rival")
        ).hint("merge")
        is_older = F.col("_loaded_at") < F.col("rival")
        latest = join_lookup(
            latest, stored_times, [key], "anti", match_nulls=True, where=is_older
        )
        latest = _resolve_version_ties(
            latest, _find_tied_versions(batch, stored_versions, key), version_log, key
        )
    with staged(latest.union(unique_rows)) as new_versions:
        yield new_versions
        version_log.write(new_versions.select(key, *VERSION_ORDER))


def _find_tied_versions(
    batch: DataFrame, stored_versions: DataFrame, key: str
) -> DataFrame:
    join_keys = [key, "_loaded_at"]
    return join_lookup(
        batch, stored_versions.select(*join_keys), join_keys, "semi", match_nulls=True
    )


def _resolve_version_ties(
    rows: DataFrame, tied_rows: DataFrame, version_log: Table, key: str
) -> DataFrame:
    min_loaded_at, max_loaded_at = tied_rows.agg(
        F.min("_loaded_at"), F.max("_loaded_at")
    ).first()
    if min_loaded_at is None:
        return rows
    stored = version_log.read_between(min_loaded_at, max_loaded_at).withColumnRenamed(
        "data", "rival"
    )
    is_stale = F.col("data") <= F.col("rival")
    return join_lookup(
        rows, stored, [key, "_loaded_at"], "anti", match_nulls=True, where=is_stale
    )
