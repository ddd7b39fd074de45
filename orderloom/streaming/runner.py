"""Read a landing directory as a stream and process its micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.merge import replace_keys
from orderloom.sources.schemas import DECLARED_COLUMNS, to_ddl
from orderloom.sources.scratch import staged
from orderloom.sources.tables import PartitionLayout, Table, Warehouse

# Late rows are always accepted, so streaming state grows without bound and cannot stay in memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    source_table: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``landing_dir``, recursively, as a stream of raw log rows.

    ``batch_bytes`` splits a backlog into micro-batches of approximately that input size.
    """
    schema = to_ddl(DECLARED_COLUMNS[source_table])
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(landing_dir)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        rows.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*rows.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def read_or_empty(table: Table, like: DataFrame) -> DataFrame:
    """Read the table if it exists, or return an empty DataFrame with the schema of ``like``."""
    return table.read() if table.exists() else like.limit(0)


def start(
    updates: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``updates``.

    ``every`` is the trigger interval. Without it, the query processes all available data and stops.

    ``process_batch`` receives a warehouse scoped to the micro-batch. If the batch is replayed after
    a restart, tables it already published are not written again. The batch is staged first, so the
    streaming state is updated once however often ``process_batch`` reads it, and the merge runs in
    the caller's session, where adaptive query execution is enabled.
    """

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, warehouse.spark) as rows:
            process_batch(warehouse.for_run(f"{name}/{batch_id}"), rows)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.location / f"checkpoints/{name}").path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(stage_and_process)
    )
    with _with_default_settings(updates.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start()


def start_upsert_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    layout: PartitionLayout | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``table_name``. Keys must be unique within a batch."""

    def process_batch(tables: Warehouse, rows: DataFrame) -> None:
        replace_keys(tables.table(table_name, layout), rows.select(*keys), rows)

    return start(updates, warehouse, table_name, process_batch, every)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set, so a query inherits them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
