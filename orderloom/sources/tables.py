"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves a partial table if the job fails, and a job cannot
overwrite its own input. Each write therefore goes to a new folder, and a small version manifest
then lists the folders that make up the table::

    order_facts/data/<write>/order_month=2025-03/part-*.parquet
    order_facts/data/<write>/part-*.parquet    (keys replaced by a merge)
    order_facts/versions/0000000007.json

A commit references unchanged partitions without copying them. Upserts are merge-on-read: they only
append new rows and the keys they replace, and reads filter out older rows with those keys. Old
folders are retained so that readers can finish on the version they started with. Each table
supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.text import is_true
from orderloom.operators.frames import union_with_label
from orderloom.operators.joins import join_lookup
from orderloom.operators.sieve import key_hash, split_by_key_hashes
from orderloom.sources.files import Location, ManagedFolder
from orderloom.sources.scratch import COMPRESSION, temporary_folder

UNDATED = "undated"

_DEFAULT_PARTITION = "all"

# Internal column, hidden from readers: the table version that wrote a row or replaced a key.
_VERSION = "_version"

# Spark estimates join size from compressed files and would collect millions of keys to the driver.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by the ``label`` transform of a column, with rows sorted by that column.

    Partition values must be simple, non-null strings of low cardinality. With ``gathers``, writes
    rebalance the rows into fewer files. Otherwise each task writes one file per partition value.
    """

    column: str
    partition_name: str
    label: Callable[[Column], Column]
    gathers: bool = True

    def partition(self) -> Column:
        return self.label(F.col(self.column))


def monthly_layout(
    column: str, partition_name: str, gathers: bool = True
) -> PartitionLayout:
    """Partition by the month of a date or timestamp column. Sorting enables data skipping by day."""

    def to_month(value: Column) -> Column:
        return F.coalesce(F.substring(value.cast("string"), 1, 7), F.lit(UNDATED))

    return PartitionLayout(column, partition_name, to_month, gathers)


@dataclass(frozen=True)
class VersionManifest:
    """A table version's schema, partition folders, replaced keys and writer metadata."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    run_id: str | None = None
    notes: dict[str, str] = field(default_factory=dict)
    key_columns: list[str] = field(default_factory=list)
    key_folders: list[str] = field(default_factory=list)
    key_count: int | None = None


@dataclass(frozen=True)
class Table:
    """A handle to a stored table. With a ``run_id``, writes after the run's first are no-ops."""

    location: Location
    layout: PartitionLayout | None = None
    run_id: str | None = None
    new_notes: dict[str, str] = field(default_factory=dict)
    own_folders: list[ManagedFolder] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.location.path.rpartition("/")[2]

    def noting(self, **notes: str) -> Table:
        """Return a handle that commits this metadata with its rows. It persists until replaced."""
        return replace(self, new_notes=self.new_notes | notes)

    def version(self) -> VersionManifest:
        """Return the current manifest, which is version 0 before the first write."""
        versions_dir = self.location / "versions"
        name = versions_dir.last_name("*.json")
        return (
            VersionManifest(**json.loads((versions_dir / name).read_text()))
            if name
            else VersionManifest()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def is_written(self) -> bool:
        """Return whether this handle's run has already committed to the table."""
        return self.run_id is not None and self.version().run_id == self.run_id

    def partitions(self) -> set[str]:
        return set(self.version().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._against_replaced_keys("left_anti", partitions)

    def read_between(self, first: date | None, last: date | None = None) -> DataFrame:
        """Read an inclusive date or time range from a monthly table. None means unbounded.

        Partitions outside the range are pruned before any files are listed.
        """
        months = self.partitions() - {UNDATED}
        date_col = F.col(self.layout.column)
        in_range = date_col.isNotNull()
        if first is not None:
            months = {month for month in months if month >= first.isoformat()[:7]}
            in_range &= date_col >= first.isoformat()
        if last is not None:
            months = {month for month in months if month <= last.isoformat()[:7]}
            in_range &= date_col <= last.isoformat()
        return self.read(months).filter(in_range)

    def stale_partitions(self) -> set[str]:
        """Return the partitions whose files still contain rows replaced by a merge."""
        if not self.version().key_folders:
            return set()
        return self.partitions_of(self._against_replaced_keys("left_semi"))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows."""
        if self.layout is None:
            return {_DEFAULT_PARTITION}
        return {
            row[0] for row in rows.select(self.layout.partition()).distinct().collect()
        }

    def partitions_meeting(self, condition: Column) -> dict[str, bool]:
        """Map each partition with a row matching ``condition`` to whether all its rows match.

        Rows replaced by a merge are included, which avoids joining against the replaced keys.
        """
        manifest = self.version()
        folders = [folder for paths in manifest.folders.values() for folder in paths]
        stored = self._scan(StructType.fromJson(manifest.schema), folders)
        partition = (
            F.lit(_DEFAULT_PARTITION)
            if self.layout is None
            else self.layout.partition()
        )
        match_flags = set(
            stored.select(partition, is_true(condition)).distinct().collect()
        )
        return {
            name: (name, False) not in match_flags
            for name, is_match in match_flags
            if is_match
        }

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with the rows, also discarding existing writer metadata."""
        self._publish(rows, beside=VersionManifest(self.version().number))

    def write(
        self, rows: DataFrame, replacing: Collection[str] = (), all_stale: bool = False
    ) -> None:
        """Atomically append the rows and drop existing data in the ``replacing`` partitions.

        Set ``all_stale`` if those include every stale partition, to drop the replaced keys as well.
        """
        manifest = self.version()
        retained = {
            name: paths
            for name, paths in manifest.folders.items()
            if name not in replacing
        }
        key_folders = manifest.key_folders if retained and not all_stale else []
        self._publish(
            rows, beside=replace(manifest, folders=retained, key_folders=key_folders)
        )

    def supersede(self, keys: DataFrame, rows: DataFrame) -> None:
        """Upsert the rows, replacing all existing rows that match ``keys``.

        A small merge reads no existing rows. Above the broadcast threshold, it scans the stored
        keys and records only the incoming keys that match an existing row.
        """
        manifest = self.version()
        if manifest.key_folders and manifest.key_columns != keys.columns:
            raise ValueError(f"compact {self.name} before merging by other keys")
        key_count = self._key_count(manifest)
        if key_count + keys.count() > MAX_BROADCAST_KEYS:
            folders = [
                folder for paths in manifest.folders.values() for folder in paths
            ]
            all_keys = union_with_label(
                {"new": keys, "stored": self._scan(keys.schema, folders)}, "_side"
            )
            is_new = F.col("_side") == "new"
            is_matched = (F.bool_or(is_new) & F.bool_or(~is_new)).alias("_replaces")
            keys = (
                all_keys.groupBy(*keys.columns)
                .agg(is_matched)
                .filter("_replaces")
                .drop("_replaces")
            )
        self._publish(
            rows, replace(manifest, key_columns=keys.columns, key_count=key_count), keys
        )

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for a retention policy to expire."""
        manifest = self.version()
        referenced = set(manifest.key_folders).union(*manifest.folders.values())
        all_folders = []
        for write_id in (self.location / "data").names("*"):
            write_dir = f"data/{write_id}"
            all_folders += [
                f"{write_dir}/{name}"
                for name in (self.location / write_dir).names("*=*")
            ] or [write_dir]
        return [
            (self.location / folder).path
            for folder in all_folders
            if folder not in referenced
        ]

    def discard_own_unused_folders(self) -> None:
        """Delete the folders written by this warehouse instance that are entirely unreferenced."""
        manifest = self.version()
        referenced = set(manifest.key_folders).union(*manifest.folders.values())
        referenced_write_ids = {folder.split("/")[1] for folder in referenced}
        for folder in self.own_folders:
            if folder.name not in referenced_write_ids:
                folder.remove()

    def _against_replaced_keys(
        self, how: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        manifest = self.version()
        if manifest.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self.location.path}"
            )
        schema = StructType.fromJson(manifest.schema)
        folders = [
            folder
            for partition, paths in manifest.folders.items()
            if partitions is None or partition in partitions
            for folder in paths
        ]
        if not (folders and manifest.key_folders):
            return self._scan(schema, folders)
        schema.add(_VERSION, "integer")
        join_keys = manifest.key_columns
        rows = self._scan(schema, folders)
        keys = self._replaced_keys(manifest).withColumnRenamed(_VERSION, "_replaced_in")
        is_older = F.coalesce(_VERSION, F.lit(0)) < F.col("_replaced_in")
        if self._key_count(manifest) <= MAX_BROADCAST_KEYS:
            return join_lookup(
                rows, keys, join_keys, how, match_nulls=True, where=is_older
            ).drop(_VERSION)
        unmatched, candidates = split_by_key_hashes(
            rows, keys.select(key_hash(join_keys)), join_keys
        )
        joined = join_lookup(
            candidates,
            keys.hint("merge"),
            join_keys,
            how,
            match_nulls=True,
            where=is_older,
        )
        return (joined.union(unmatched) if how == "left_anti" else joined).drop(
            _VERSION
        )

    def _replaced_keys(self, manifest: VersionManifest) -> DataFrame:
        table_schema = StructType.fromJson(manifest.schema)
        key_schema = StructType([table_schema[name] for name in manifest.key_columns])
        return self._scan(key_schema.add(_VERSION, "integer"), manifest.key_folders)

    def _key_count(self, manifest: VersionManifest) -> int:
        """Return the number of replaced keys, counting them if an older manifest omits it."""
        if not manifest.key_folders:
            return 0
        if manifest.key_count is None:
            return self._replaced_keys(manifest).count()
        return manifest.key_count

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        paths = [(self.location / folder).path for folder in folders]
        return self.location.spark.read.schema(schema).parquet(*paths)

    def _publish(
        self, rows: DataFrame, beside: VersionManifest, keys: DataFrame | None = None
    ) -> None:
        if self.is_written():
            return
        if self.layout is None and beside.folders.keys() - {_DEFAULT_PARTITION}:
            raise ValueError(
                f"{self.name} is partitioned, and can be changed only with its layout"
            )
        new_manifest = replace(
            beside,
            number=beside.number + 1,
            schema=rows.schema.jsonValue(),
            folders=dict(beside.folders),
            key_folders=list(beside.key_folders),
            run_id=self.run_id or beside.run_id,
            notes=beside.notes | self.new_notes,
        )
        if keys is not None:
            target = self._new_folder()
            keys.withColumn(_VERSION, F.lit(new_manifest.number)).write.parquet(
                target.path
            )
            new_manifest.key_folders.append(f"data/{target.name}")
            added_key_count = self._scan(
                keys.schema, new_manifest.key_folders[-1:]
            ).count()
            new_manifest = replace(
                new_manifest, key_count=beside.key_count + added_key_count
            )
        if new_manifest.key_folders:
            rows = rows.withColumn(_VERSION, F.lit(new_manifest.number))
        for partition, folder in self._write_files(rows).items():
            new_manifest.folders[partition] = [
                *new_manifest.folders.get(partition, ()),
                folder,
            ]
        temp_file = self.location / f"versions/{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(asdict(new_manifest)))
        temp_file.rename(self.location / f"versions/{new_manifest.number:010d}.json")

    def _new_folder(self) -> ManagedFolder:
        self.own_folders.append(ManagedFolder(self.location / "data"))
        return self.own_folders[-1]

    def _write_files(self, rows: DataFrame) -> dict[str, str]:
        target = self._new_folder()
        folder = f"data/{target.name}"
        if self.layout is None:
            rows.write.options(compression=COMPRESSION).parquet(target.path)
            return {_DEFAULT_PARTITION: folder}
        partition_col = self.layout.partition_name
        with_partition = rows.withColumn(partition_col, self.layout.partition())
        if self.layout.gathers:
            # Rebalancing colocates each partition's rows but splits large partitions across tasks.
            with_partition = with_partition.hint("rebalance", partition_col)
        sorted_rows = with_partition.sortWithinPartitions(
            partition_col, self.layout.column
        )
        sorted_rows.write.partitionBy(partition_col).options(
            compression=COMPRESSION
        ).parquet(target.path)
        return {
            child.partition("=")[2]: f"{folder}/{child}"
            for child in target.names(f"{partition_col}=*")
        }


class Warehouse:
    """A folder of named tables. Without a path, the tables are deleted when the application exits."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.location = Location(
            spark, path or temporary_folder(spark, "warehouse").path
        )
        self.run_id = run_id
        self._own_folders: dict[str, list[ManagedFolder]] = {}

    def for_run(self, run_id: str) -> Warehouse:
        """Return a handle scoped to one build or micro-batch that writes each table at most once."""
        run_warehouse = copy.copy(self)
        run_warehouse.run_id = run_id
        return run_warehouse

    def table(self, name: str, layout: PartitionLayout | None = None) -> Table:
        own_folders = self._own_folders.setdefault(name, [])
        return Table(self.location / name, layout, self.run_id, own_folders=own_folders)

    def publish(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Overwrite a table with the rows and read it back from storage."""
        table = self.table(name, layout)
        table.overwrite(rows)
        return table.read()


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Register the rows as a session-scoped temporary view and return it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
