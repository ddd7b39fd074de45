"""Many-to-one lookup and point-in-time joins.

No broadcast hints are used. Spark automatically broadcasts a small side, and otherwise shuffles
both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import time_bucket, timestamp


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on same-named join keys and an optional ``where`` condition.

    Null keys never match unless ``match_nulls`` is set.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and
    no downstream step reuses the join's partitioning. With a plain ``=`` that fails whenever the
    lookup was just grouped by the key, or the result is grouped by it next. A null-safe comparison
    partitions by different expressions than a grouping does, so skew handling can still apply.
    """
    if not match_nulls:
        lookup = lookup.dropna(subset=list(on))
    lookup_keys = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.equal_null(key, lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(lookup.withColumnsRenamed(lookup_keys), conditions, how)
    return joined.drop(*lookup_keys.values())


def join_point_in_time(
    rows: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    time_col: str,
    slots: int,
    how: str = "left",
) -> DataFrame:
    """Join each row to the validity period for its key that contains ``time_col``.

    Periods are half-open intervals ``[valid_from, valid_to)``; null leaves that end unbounded.
    Their overall time range is split into ``slots`` buckets, and each period is exploded into the
    buckets it overlaps. A row is then compared only with periods in its own bucket rather than
    its key's full history. ``periods`` is read twice.
    """
    bound_cols = ("valid_from", "valid_to")
    min_time, max_time = periods.agg(
        F.min(F.least(*bound_cols)), F.max(F.greatest(*bound_cols))
    ).first()
    bucket_width = timedelta(seconds=1) + (
        (max_time - min_time) / slots if min_time else timedelta(0)
    )

    def to_bucket(time: Column) -> Column:
        return time_bucket(
            F.greatest(timestamp(min_time), F.least(timestamp(max_time), time)),
            bucket_width,
        )

    overlapping_buckets = F.sequence(
        to_bucket(F.coalesce("valid_from", timestamp(min_time))),
        to_bucket(F.coalesce("valid_to", timestamp(max_time))),
    )
    row_time = F.col(time_col)
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= row_time)
    has_not_ended = F.col("valid_to").isNull() | (row_time < F.col("valid_to"))
    return join_lookup(
        rows.withColumn("_slot", to_bucket(row_time)),
        periods.withColumn("_slot", F.explode(overlapping_buckets)),
        [*on, "_slot"],
        how,
        where=row_time.isNotNull() & has_started & has_not_ended,
    ).drop("_slot")
