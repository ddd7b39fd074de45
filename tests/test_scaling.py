"""Tests for the physical plan properties that let jobs scale with cluster size."""

import os
import re

import pytest
from pyspark.sql import functions as F

from orderloom.analytics import jobs as analytics
from orderloom.marts import facts, reports
from orderloom.operators.joins import join_lookup
from orderloom.operators.marks import loaded_after
from orderloom.quality import jobs as quality
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse, monthly_layout
from orderloom.staging.orders import paid_lines
from tests.builders import at, make_event, write_table
from tests.compare import rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with auto-broadcast disabled and a low AQE skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def test_staging_shuffles_once_after_partial_deduplication(inputs, plan):
    nodes = plan(
        paid_lines(inputs.raw_orders, ["customer_id", "net_amount"])
    ).splitlines()
    shuffle_indices = [index for index, node in enumerate(nodes) if "Exchange" in node]
    assert len(shuffle_indices) == 1
    assert re.search("WindowGroupLimit.*Partial", nodes[shuffle_indices[0] + 1])


def test_field_filters_do_not_reparse_payload(inputs, plan):
    lines_df = paid_lines(inputs.raw_orders).filter(
        "channel = 'web' and order_date is not null"
    )
    parse_nodes = [node for node in plan(lines_df).splitlines() if "from_json" in node]
    assert len(parse_nodes) == 2
    assert all("Generate" in node for node in parse_nodes)


def test_unused_payload_fields_are_not_parsed(inputs, plan):
    assert "email" not in plan(
        facts.build_facts_from_raw(inputs, reports.MONTHLY_INPUT_COLUMNS)
    )


def test_files_before_load_watermark_are_skipped(spark, tmp_path):
    table_dir = tmp_path / "raw_orders.parquet"
    load_dates_by_file = {
        "old": ["2024-01-01"],
        "mixed": ["2024-01-02", "2024-02-01"],
        "new": ["2024-03-01"],
    }
    for mtime, (name, load_dates) in enumerate(load_dates_by_file.items(), start=1):
        write_table(
            table_dir / f"{name}.parquet",
            "raw_orders",
            [make_event(day, day) for day in load_dates],
        )
        os.utime(table_dir / f"{name}.parquet", (mtime, mtime))

    incremental_df = loaded_after(
        Inputs(spark, str(tmp_path)).raw_orders, at("2024-01-15")
    )
    # Corrupt the old file so that any scan that opens it fails.
    (table_dir / "old.parquet").write_bytes(
        b"x" * (table_dir / "old.parquet").stat().st_size
    )
    assert rows(paid_lines(incremental_df, ["event_id"])) == [
        ("2024-02-01",),
        ("2024-03-01",),
    ]


@pytest.mark.parametrize(
    "name", ["monthly_revenue", "channel_performance", "category_pivot"]
)
def test_report_uses_single_scan_with_column_pruning(inputs, warehouse, plan, name):
    facts_df = warehouse.publish("facts", facts.build_facts_from_raw(inputs))
    report_plan = plan(reports.REPORTS[name](facts_df))
    assert report_plan.count("FileScan") == 1
    assert "Join" not in report_plan and "customer_name" not in report_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cramped, plan):
    lines_df = cramped.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha(string(id)) as text"
    )
    counts_df = lines_df.groupBy("key").count()
    joined_df = join_lookup(lines_df, counts_df, ["key"])
    hot_keys_df = (
        joined_df.groupBy("key")
        .agg(F.max("text"), F.max("count").alias("n"))
        .filter("n > 1")
    )
    assert [(key, n) for key, _, n in rows(hot_keys_df)] == [(0, 100_000)]
    assert "skew=true" in plan(hot_keys_df)


def test_large_month_partition_is_written_by_multiple_tasks(cramped, tmp_path):
    single_day_df = cramped.range(100_000, numPartitions=8).selectExpr(
        "date '2024-01-01' as day", "sha(string(id)) as text"
    )
    stored_df = Warehouse(cramped, str(tmp_path)).publish(
        "days", single_day_df, monthly_layout("day", "month")
    )
    assert len(stored_df.inputFiles()) > 1


@pytest.mark.parametrize(
    "job",
    [
        quality.freshness_by_run,
        quality.late_arrivals,
        analytics.abandoned_carts,
        analytics.bought_together,
    ],
)
def test_temporal_and_basket_joins_are_equi_joins_without_forced_broadcast(
    cramped, inputs, plan, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", plan(job(cramped, inputs.folder))
    )
