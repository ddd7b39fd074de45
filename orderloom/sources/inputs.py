"""Input readers for the two raw JSON logs, two lookup tables, exchange rates and run log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.sources.files import Location
from orderloom.sources.lookups import read_lookup_csv
from orderloom.sources.schemas import DECLARED_COLUMNS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def read_validated_parquet(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read Parquet files and validate the declared columns and types. Extra columns are kept."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return df


@dataclass(frozen=True)
class Inputs:
    """Input tables stored in ``folder`` as ``<name>.parquet``. Lookups may also be ``<name>.csv``.

    Each table's files are listed once, so all steps of a job read the same snapshot. If ``cutoff``
    is set, the raw logs are filtered to rows loaded before it, giving a point-in-time view.
    """

    spark: SparkSession
    folder: str
    cutoff: datetime | None = None

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self._raw("raw_orders")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self._raw("raw_products")

    @cached_property
    def channel_mapping(self) -> DataFrame:
        return self.lookup("channel_mapping")

    @cached_property
    def country_config(self) -> DataFrame:
        return self.lookup("country_config")

    @cached_property
    def run_log(self) -> DataFrame:
        return self._parquet("run_log")

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self._parquet("exchange_rates")

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {"raw_orders": self.raw_orders, "raw_products": self.raw_products}

    def lookup(self, name: str) -> DataFrame:
        csv_file = Location(self.spark, self.folder) / f"{name}.csv"
        if csv_file.exists():
            return read_lookup_csv(self.spark, csv_file.path, DECLARED_COLUMNS[name])
        return self._parquet(name)

    def _raw(self, name: str) -> DataFrame:
        df = self._parquet(name)
        if self.cutoff is None:
            return df
        return df.filter(F.col("_loaded_at") < timestamp(self.cutoff))

    def _parquet(self, name: str) -> DataFrame:
        return read_validated_parquet(
            self.spark, f"{self.folder}/{name}.parquet", DECLARED_COLUMNS[name]
        )
