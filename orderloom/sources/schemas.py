"""Required columns and data types for each input table."""

from __future__ import annotations

from collections.abc import Mapping

LOOKUP_COLUMNS = {
    "channel_mapping": {
        "channel_code": "string",
        "channel_label": "string",
        "channel_group": "string",
        "is_digital": "boolean",
    },
    "country_config": {
        "country_code": "string",
        "country_name": "string",
        "region": "string",
        "currency_default": "string",
        "tax_rate_pct": "double",
    },
}

DECLARED_COLUMNS = {
    "raw_orders": {
        "data": "string",
        "_loaded_at": "timestamp_ntz",
        "_source": "string",
    },
    "raw_products": {
        "data": "string",
        "_loaded_at": "timestamp_ntz",
        "product_id": "string",
    },
    "run_log": {
        "run_id": "string",
        "started_at": "timestamp_ntz",
        "target_name": "string",
    },
    "exchange_rates": {
        "rate_date": "date",
        "currency_code": "string",
        "rate": "double",
        "_loaded_at": "timestamp_ntz",
    },
    **LOOKUP_COLUMNS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
