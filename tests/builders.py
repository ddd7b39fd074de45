"""Builders for small raw test inputs. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.schemas import DECLARED_COLUMNS, to_ddl

CHANNELS = [
    ("web", "Website", "Direct", True),
    ("shop", "Shop, Counter", "Staffed", False),
]
COUNTRIES = [
    ("XA", "Avarenne", "North", "EUR", 21.0),
    ("XB", "Belmorra", "North", "INR", 12.5),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def item(
    product_id: Any = "p1",
    qty: Any = 1,
    unit_price: Any = "10.00",
    discount_pct: Any = None,
):
    return {
        "product_id": product_id,
        "qty": qty,
        "unit_price": unit_price,
        "discount_pct": discount_pct,
    }


def make_event(
    event_id: Any = "e1",
    loaded: str = "2024-03-01",
    source: Any = "feed",
    **leaves: Any,
):
    """Build a raw row for a paid order. ``leaves`` overrides payload fields by name at any depth."""
    payload = {
        "event_id": event_id,
        "event_type": "order_placed",
        "occurred_at": "01/03/2024 10:00:00",
        "customer": {
            "id": "c1",
            "name": "ana bel",
            "email": "ana@mail.example",
            "phone": "0123456789",
            "tier": "gold",
            "address": {"city": "tacor", "country": "xa"},
        },
        "order": {
            "order_id": f"o-{event_id}",
            "channel": "web",
            "placed_at": "2024-03-01",
            "currency": "eur",
            "total_amount": "10.00",
            "items": [item()],
            "payment": {"method": "card", "status": "success"},
        },
        "metadata": {"is_test_event": False},
    }
    return _apply_overrides(payload, leaves), at(loaded), source


def make_product(product_id: Any = "p1", loaded: str = "2024-01-01", **leaves: Any):
    """Build a raw product row. ``leaves`` overrides payload fields by name at any depth."""
    payload = {
        "product_id": product_id,
        "name": "Lamp",
        "category": "home goods",
        "sub_category": "Light",
        "brand": "lumo",
        "is_available": True,
        "tags": ["new"],
        "specs": {"weight_kg": 1.5, "warranty_yr": 2},
        "pricing": {"cost_price": 6, "list_price": 10},
        "stock": {"qty_on_hand": 20, "reorder_lvl": 5, "warehouse": "w1"},
    }
    return _apply_overrides(payload, leaves), at(loaded), "loader's id"


def text_row(data: str | None, loaded: str = "2024-03-01"):
    """Build a raw order or product row with ``data`` as its verbatim payload."""
    return data, at(loaded), None


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(_arrow_table(arrow_schema, rows), schema)


def raw_orders(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return make_dataframe(spark, to_ddl(DECLARED_COLUMNS["raw_orders"]), rows)


def raw_products(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return make_dataframe(spark, to_ddl(DECLARED_COLUMNS["raw_products"]), rows)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in DECLARED_COLUMNS[table_name].items()
    }
    pq.write_table(_arrow_table(pa.schema(columns), rows), path)


def write_inputs(
    data_dir: Path,
    orders: Iterable = (),
    products: Iterable = (),
    runs: Iterable = (),
    rates: Iterable = (),
) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    tables = {
        "raw_orders": orders,
        "raw_products": products,
        "run_log": runs,
        "exchange_rates": rates,
        "channel_mapping": CHANNELS,
        "country_config": COUNTRIES,
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def _apply_overrides(payload: dict, leaves: dict[str, Any]) -> str:
    unused = dict(leaves)

    def override_fields(node: dict) -> dict:
        return {
            name: unused.pop(
                name, override_fields(value) if isinstance(value, dict) else value
            )
            for name, value in node.items()
        }

    payload_json = json.dumps(override_fields(payload), ensure_ascii=False)
    assert not unused, f"no such leaves: {list(unused)}"
    return payload_json


def _arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
