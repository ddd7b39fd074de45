"""Materialize intermediate results in the cluster's shared checkpoint folder.

Unlike cached or local data, these results survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Location, ManagedFolder

# Compresses JSON payloads to just over half the size that Spark's default codec produces.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder under the checkpoint root that is deleted when the application exits."""
    folder = _scratch_folder(spark, label)
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to temporary files, kept until the application exits, and read them back.

    Use this to avoid recomputing an expensive result or to truncate lineage in a loop.
    """
    return _store(rows, temporary_folder(rows.sparkSession, "step") / "rows")


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``step`` until ``until`` holds, materializing each result and deleting the previous."""
    folder = temporary_folder(rows.sparkSession, "step")
    rows = _store(rows, folder / "rows")
    while not until(rows):
        previous_folder = folder
        folder = temporary_folder(rows.sparkSession, "step")
        rows = _store(step(rows), folder / "rows")
        previous_folder.remove()
    return rows


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block and read back through ``spark``."""
    folder = _scratch_folder(spark or rows.sparkSession, "batch")
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()


def _scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        Location(spark, checkpoint_root(spark)) / "orderloom", f"{label}-"
    )


def _store(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.options(compression=COMPRESSION).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
