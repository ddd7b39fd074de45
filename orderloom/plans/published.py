"""Read, register and profile a warehouse's published datasets from any Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.marts.reports import REPORTS
from orderloom.operators.frames import union_with_label
from orderloom.sources.tables import Warehouse, publish_view
from orderloom.staging.products import clean_products

DATASETS = (
    "channel_mapping",
    "country_config",
    "order_lines",
    "product_master",
    "order_facts",
    "customer_dimension",
    "raw_payloads",
    *REPORTS,
    "customer_tier_history",
    "product_price_history",
)

# Backing table for the product master view, holding the latest raw record per product.
PRODUCT_RECORDS = "product_records"


def read_dataset(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest committed version of a dataset."""
    if name == "product_master":
        return clean_products(warehouse.table(PRODUCT_RECORDS).read())
    return warehouse.table(name).read()


def register_datasets(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register the warehouse's datasets as views in this session and return their names.

    Nothing is written and no metastore is needed. Each view is pinned to the current version, so
    call this again after a build. Datasets not yet published because of a quality gate are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    backing_tables = {
        name: PRODUCT_RECORDS if name == "product_master" else name for name in DATASETS
    }
    names = [
        name
        for name, table in backing_tables.items()
        if warehouse.table(table).exists()
    ]
    for name in names:
        publish_view(name, read_dataset(warehouse, name))
    return names


def describe_datasets(spark: SparkSession) -> DataFrame:
    """Return the data type, row count and null count for each column of each registered dataset."""

    def profile_dataset(name: str) -> DataFrame:
        df = spark.table(name)
        column_stats = [
            F.struct(
                F.lit("view" if name == "product_master" else "table").alias("kind"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_with_label(
        {name: profile_dataset(name) for name in DATASETS}, "dataset"
    )
