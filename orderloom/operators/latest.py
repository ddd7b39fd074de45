"""Deduplicate rows by keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.operators.sieve import key_hash, split_by_key_hashes
from orderloom.sources.scratch import materialize, staged

# Keep the latest load. Break ties by the greatest payload so reruns are deterministic.
VERSION_ORDER = ("_loaded_at", "data")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row per key according to ``order``. Null is treated as a regular key.

    Spark applies the one-row limit before and after the shuffle, so a key with a billion
    duplicates shuffles only one row per input task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_first(name) for name in order)
    )
    ranked = rows.withColumn("_newest", F.row_number().over(window))
    return ranked.filter(F.col("_newest") == 1).drop("_newest")


def latest_per_key_from_storage(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, optimized for stored rows with mostly unique keys.

    Rows with unique keys bypass the shuffle, so only the other payloads are shuffled and sorted.
    """
    unique_rows, dedup_candidates = split_by_key_hashes(
        rows, duplicate_key_hashes(rows, keys), keys
    )
    return latest_per_key(dedup_candidates, keys).union(unique_rows)


def split_dedup_candidates(
    raw: DataFrame, keyed: DataFrame, keys: Sequence[str], condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split stored raw rows into those that can skip deduplication and those that may need it.

    ``keyed`` is the raw rows with the keys parsed from their payloads. The second DataFrame has
    every version of each duplicated key with at least one row matching ``condition``. Only hashes
    are staged and shuffled to find them. A hash collision adds rows to the second DataFrame but
    does not affect which versions are selected.
    """
    fingerprint = F.hash("data").alias("_fingerprint")
    with staged(
        keyed.select(key_hash(keys), fingerprint, condition.alias("_wanted"))
    ) as index:
        needs_dedup = (F.count("*") > 1) & F.bool_or("_wanted")
        duplicate_keys = (
            index.groupBy("key_hash").agg(needs_dedup.alias("_open")).filter("_open")
        )
        candidates = join_lookup(
            index, duplicate_keys.hint("shuffle_hash"), ["key_hash"], "left_semi"
        )
        hashes = materialize(candidates.select(key_hash(["_fingerprint"])))
    parts = split_by_key_hashes(raw.select("*", fingerprint), hashes, ["_fingerprint"])
    return tuple(part.drop("_fingerprint") for part in parts)


def duplicate_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur in more than one row."""
    counts = rows.select(key_hash(keys)).groupBy("key_hash").count()
    return counts.filter(F.col("count") > 1).drop("count")
