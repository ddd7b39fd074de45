"""Manually maintained lookup tables for sales channels and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.schemas import LOOKUP_COLUMNS, to_ddl
from orderloom.sources.tables import Warehouse

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lookup_csv(
    spark: SparkSession, path: str, columns: dict[str, str] | None
) -> DataFrame:
    """Read a CSV file with a header row, inferring the schema if no columns are declared.

    A mismatched header or malformed value fails the read. Empty strings are converted to null.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    df = (
        reader.csv(path, schema=to_ddl(columns))
        if columns
        else reader.csv(path, inferSchema=True)
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_columns}
    )


def load_lookups(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``channel_mapping.csv`` and ``country_config.csv`` into tables, replacing earlier ones.

    Returns the rows of both stored tables in one listing.
    """
    warehouse = Warehouse(spark, output_dir)
    channels, countries = (
        warehouse.publish(
            name, read_lookup_csv(spark, f"{csv_dir}/{name}.csv", columns)
        )
        for name, columns in LOOKUP_COLUMNS.items()
    )
    channel_entries = channels.select(
        F.lit("channel_mapping").alias("lookup"),
        F.col("channel_code").alias("code"),
        F.col("channel_label").alias("label"),
        F.col("channel_group").alias("group_name"),
        "is_digital",
    )
    country_entries = countries.select(
        F.lit("country_config").alias("lookup"),
        F.col("country_code").alias("code"),
        F.col("country_name").alias("label"),
        F.col("region").alias("group_name"),
        "currency_default",
        "tax_rate_pct",
    )
    return channel_entries.unionByName(country_entries, allowMissingColumns=True)
