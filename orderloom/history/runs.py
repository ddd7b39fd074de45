"""Run log helpers that assign each row to the first run after it was loaded.

The log has only a few rows per day regardless of data volume, so plain window functions suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import join_point_in_time
from orderloom.staging.orders import PRODUCTION


def run_order_window() -> WindowSpec:
    """Return a per-environment window ordered by ``run_at``, with nulls (future runs) last."""
    return Window.partitionBy("target_name").orderBy(F.asc_nulls_last("run_at"))


def get_run_times(run_log: DataFrame) -> DataFrame:
    """Return the distinct ``run_at`` values for each environment (``target_name``)."""
    return run_log.select("target_name", F.col("started_at").alias("run_at")).distinct()


def get_production_runs(run_log: DataFrame) -> DataFrame:
    return get_run_times(run_log).filter(F.col("target_name") == PRODUCTION)


def with_next_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join each row to each environment's first run strictly after the row's load time."""
    run_intervals = runs.withColumns(
        {
            "valid_from": F.lag("run_at").over(run_order_window()),
            "valid_to": F.col("run_at"),
        }
    )
    joined_df = join_point_in_time(
        rows, run_intervals, [], "_loaded_at", slots=1000, how="inner"
    )
    return joined_df.drop("valid_from", "valid_to")
