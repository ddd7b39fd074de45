"""Expected data types of job output columns. A column name has the same type across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

_NAMES_BY_TYPE = {
    "bigint": """
        active_customers actual_units affected_rows anomaly_rank approx_customers approx_distinct
        approx_lines approx_orders buyers_1d buyers_28d buyers_7d cancelled_orders carted
        checked_out cohort_size customers deliveries distinct_payloads empty_count event_count
        expired_customers failures identity_size invalid_rows kept_rows late_rows line_count
        lost_rows min_qty_on_hand missing_rows newer_lines null_count older_lines order_count
        ordered orders paid_lines paid_orders personal_rows placements products profiles qty_on_hand
        quantity raw_rows readings rebuilt_rows reorder_level revenue_position row_count
        same_day_lines seconds_to_paid sessions shared_orders stored_rows successful_orders
        test_rows total_lines total_orders total_units_sold transitions unconverted_lines
        undated_lines units units_28d unpriced_products unrated_lines viewed warranty_years
        with_order
    """,
    "boolean": """
        bought_again failed is_available is_digital is_discounted is_low_stock needs_restock
        was_available
    """,
    "date": """
        change_month cohort_month forecast_date load_date mark_date order_date order_month
        session_date
    """,
    "decimal(12,2)": "order_total unit_price",
    "decimal(33,2)": "gross_amount",
    "decimal(38,2)": "difference gross_revenue lines_total total_gross_revenue",
    "double": """
        age_hours anomaly_score apparel_revenue avg_discount_pct avg_effective_margin_pct
        avg_order_value baseline_units cancelled_revenue confidence cost_price cost_value
        cumulative_share days_of_cover discount_pct effective_margin_pct electronics_revenue
        failure_probability forecast_units gross_revenue_usd home_goods_revenue kept_revenue lift
        list_price list_value margin_pct month_to_date net_amount net_revenue net_revenue_usd
        old_list_price p50 p90 p99 paid_revenue price_gap repeat_probability retention_pct
        revenue_28d revenue_7d revenue_change score silent_hours success_rate_pct tax_amount
        tax_rate_pct total_discount_given total_net_revenue week_ratio weight_kg
    """,
    "int": """
        bundle_size cluster_id column_position days_since_last_order f_score failed_rules
        first_item_count item_count last_item_count m_score month_offset order_year pair_rank
        r_score recency_days revenue_rank rolled_up suggestion_rank
    """,
    "string": """
        _source abc_class bad_value brand category channel channel_group channel_label city code
        column_name country_code country_name currency_code currency_default customer_id
        customer_name customer_segment customer_tier data data_type dataset discount_band drift
        email event_id event_type fate first_status from_tier identity_id is_test_event json_type
        key_column key_value kind last_status level lookup main_reason most_used_payment_method
        order_id order_line_key other_product_id outcome path payment_method payment_status phone
        predicted_category product_1 product_2 product_3 product_4 product_id product_name reason
        region row_key rule run_id scd_id source_table split_name state status sub_category tags
        tier_now tier_then to_tier top_category top_channel warehouse_code
    """,
    "timestamp_ntz": """
        _loaded_at added_at cancelled_at changed_at checked_at checkout_at closed_at ended_at
        first_loaded_at hour_start last_loaded_at max_loaded_at next_order_at occurred_at paid_at
        placed_at resumed_at run_at silent_since started_at updated_at valid_from valid_to
        window_start
    """,
}
_TYPES = {
    name: dtype for dtype, names in _NAMES_BY_TYPE.items() for name in names.split()
}

_JOB_TYPE_OVERRIDES = {
    "ingest_order_events": {"occurred_at": "string", "placed_at": "string"},
    "monthly_revenue": {"order_month": "int"},
    "order_facts_schema_sync": {"quantity": "decimal(20,0)"},
}


def assert_declared_types(job_name: str, result: DataFrame) -> None:
    expected_types = _TYPES | _JOB_TYPE_OVERRIDES.get(job_name, {})
    assert result.dtypes == [(name, expected_types[name]) for name in result.columns]
