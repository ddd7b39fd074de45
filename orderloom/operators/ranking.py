"""Ranks and running totals over groups of any size.

A plain window sorts each group in a single task, or the whole table if it has no partition keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit before the shuffle, so this is safe for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    The rows are range-partitioned and materialized to keep the partition boundaries stable. Each
    partition is summed independently and offset by the total of the preceding partitions.
    ``order`` must not have ties within a group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*partition_keys).agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(name)
            for name, value in totals.items()
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.zeroifnull(name) + F.sum(totals[name]).over(running_window)
        for name in totals
    }
    return (
        join_lookup(partitioned, offsets, partition_keys, match_nulls=True)
        .withColumns(running_sums)
        .drop("_slice")
    )


def rank_distinct_values(
    rows: DataFrame,
    by: Sequence[str],
    measure: str,
    rank_col: str,
    descending: bool = True,
) -> DataFrame:
    """Return one row per group and distinct ``measure``, ranked as 1 plus the preceding row count.

    Nulls sort first in either direction. Equal values are aggregated before the sort, so even a
    heavily skewed value contributes only one row.
    """
    order = F.desc_nulls_first(measure) if descending else F.asc_nulls_first(measure)
    value_counts = rows.groupBy(*by, measure).agg(F.count("*").alias("_ties"))
    cumulative_counts = running_totals(
        value_counts, by, [order], {"_through": F.col("_ties")}
    )
    return cumulative_counts.select(
        *by, measure, (F.col("_through") - F.col("_ties") + 1).alias(rank_col)
    )


def rank_within_group(
    rows: DataFrame, by: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``measure``. Ties share a rank and leave gaps."""
    rows = materialize(rows)
    return join_lookup(
        rows,
        rank_distinct_values(rows, by, measure, rank_col),
        [*by, measure],
        match_nulls=True,
    )
