"""Replay archived raw logs to backfill a new stream's tables and state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import seconds_between, timestamp
from orderloom.sources.files import Location
from orderloom.sources.scratch import COMPRESSION
from orderloom.sources.tables import Warehouse
from orderloom.streaming.runner import read_landing

# Payloads are slow to parse, so use small row groups to let Spark split a file across tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def thirds(raw: DataFrame) -> Column:
    """Return a batch key that splits the load time range into three equal intervals."""
    min_ts, max_ts = map(
        timestamp, raw.agg(F.min("_loaded_at"), F.max("_loaded_at")).first()
    )
    elapsed = seconds_between(min_ts, F.col("_loaded_at"))
    duration = seconds_between(min_ts, max_ts)
    return F.floor(elapsed * 3 / (duration + 1))


def quarters(raw: DataFrame) -> Column:
    """Return a batch key that groups rows by the calendar quarter of their load time."""
    return F.format_string(
        "%04dQ%d", F.year(raw["_loaded_at"]), F.quarter(raw["_loaded_at"])
    )


def replay(
    archives: Mapping[str, DataFrame],
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    batch_by: Callable[[DataFrame], Column] = thirds,
) -> None:
    """Replay the archived rows, unchanged, through a streaming query one batch at a time.

    ``start_query`` is called with one stream per archive. Files are moved to the warehouse's
    ``landing`` directory, which can receive live files afterwards. An interrupted replay resumes
    where it stopped.
    """
    pending_dir = warehouse.location / "waiting"
    landing_dir = warehouse.location / "landing"
    for name, raw in archives.items():
        if not (pending_dir / name).exists():
            temp_dir = pending_dir / f"{name}-{uuid.uuid4().hex}"
            _write_deliveries(raw, batch_by(raw), temp_dir)
            temp_dir.rename(pending_dir / name)
        (landing_dir / name).make_folder()

    streams = [
        read_landing(warehouse.spark, (landing_dir / name).path, name)
        for name in archives
    ]
    if any((landing_dir / name).names("delivery=*") for name in archives):
        # Process files from an interrupted replay first so that they stay in their own micro-batch.
        start_query(*streams).awaitTermination()
    pending_partitions = {
        name: (pending_dir / name).names("delivery=*") for name in archives
    }
    for partition in sorted(set().union(*pending_partitions.values())):
        for name in archives:
            if partition in pending_partitions[name]:
                (pending_dir / name / partition).rename(landing_dir / name / partition)
        start_query(*streams).awaitTermination()


def _write_deliveries(raw: DataFrame, batch_key: Column, output_dir: Location) -> None:
    """Write one partition per batch. An empty log gets an empty one so tables are still created."""
    writer = raw.withColumn("delivery", batch_key).write.partitionBy("delivery")
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.options(compression=COMPRESSION).parquet(output_dir.path)
    if not output_dir.names("delivery=*"):
        raw.write.parquet((output_dir / "delivery=0").path)
