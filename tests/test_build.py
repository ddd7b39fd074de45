"""End-to-end build tests covering quality gates, crash recovery and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from orderloom import cli
from orderloom.marts.reports import REPORTS
from orderloom.plans import jobs, published, purge
from orderloom.plans.build import BuildOptions, build
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse
from tests.builders import (
    CHANNELS,
    at,
    make_event,
    item,
    make_product,
    text_row,
    write_inputs,
    write_table,
)
from tests.column_types import assert_declared_types
from tests.compare import rows, values
from tests.faults import SimulatedCrash, crash_before_publishing

AS_OF = date(2024, 6, 1)

# Enough single-item orders to pass all twenty data quality checks.
CLEAN_ORDERS = [make_event(f"e{i}") for i in range(1000)]


def get_statuses(result):
    return {outcome.dataset: outcome.status for outcome in result.outcomes}


def test_failed_quality_gate_keeps_previous_version_of_downstream_tables(
    spark, tmp_path, warehouse
):
    clean_dir = write_inputs(tmp_path / "clean", CLEAN_ORDERS, [make_product()])
    first_result = build(
        Inputs(spark, clean_dir), warehouse, BuildOptions(AS_OF, gated=True)
    )
    assert first_result.succeeded and len(first_result.outcomes) == 13

    invalid_order = make_event(
        "new", "2024-04-01", placed_at="2024-04-01", items=[item(unit_price=-1)]
    )
    dirty_dir = write_inputs(
        tmp_path / "dirty", [*CLEAN_ORDERS, invalid_order], [make_product()]
    )
    second_result = build(
        Inputs(spark, dirty_dir), warehouse, BuildOptions(AS_OF, gated=True)
    )
    assert not second_result.succeeded
    assert get_statuses(second_result) == {
        **get_statuses(first_result),
        "order_lines": "failed",
        **dict.fromkeys(["order_facts", "customer_dimension", *REPORTS], "skipped"),
    }
    assert warehouse.table("order_facts").read().count() == 1000
    assert warehouse.table("raw_payloads").read().count() == 1001
    failures_df = warehouse.table("test_results").read().filter("failures > 0")
    assert rows(failures_df) == [
        ("order_lines", "net_amount_range", 1),
        ("order_lines", "unit_price_not_negative", 1),
    ]


def test_low_fact_row_count_blocks_reports_but_not_dimension(
    spark, tmp_path, warehouse
):
    input_dir = write_inputs(tmp_path, [make_event()], [make_product()])
    statuses = get_statuses(
        build(Inputs(spark, input_dir), warehouse, BuildOptions(AS_OF, gated=True))
    )
    assert (statuses["order_facts"], statuses["customer_dimension"]) == (
        "failed",
        "passed",
    )
    assert not any(warehouse.table(name).exists() for name in REPORTS)


@pytest.mark.parametrize("next_run_id", ["stopped", "another"])
def test_rerun_completes_interrupted_build(spark, tmp_path, warehouse, next_run_id):
    input_dir = write_inputs(tmp_path, [make_event(), text_row("[]")], [make_product()])
    options = BuildOptions(AS_OF, run_id="stopped")
    with crash_before_publishing("order_facts"), pytest.raises(SimulatedCrash):
        build(Inputs(spark, input_dir), warehouse, options)
    assert (
        warehouse.table("order_lines").exists()
        and not warehouse.table("order_facts").exists()
    )

    result = build(
        Inputs(spark, input_dir), warehouse, replace(options, run_id=next_run_id)
    )
    row_counts = {outcome.dataset: outcome.row_count for outcome in result.outcomes}
    two_row_datasets = ("raw_payloads", "channel_mapping", "country_config")
    assert row_counts == dict.fromkeys(row_counts, 1) | dict.fromkeys(
        two_row_datasets, 2
    )
    assert warehouse.table("raw_orders_rejects").read().count() == 1
    assert values(warehouse.table("run_log").read(), "run_id") == sorted(
        {"stopped", next_run_id}
    )


def test_cli_build_and_restate_commands(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    facts_table = Warehouse(spark, output_dir).table("order_facts")
    flags = ["--environment", "dev", "--show-margin"]
    late_order = make_event("late", "2024-03-05", placed_at="2024-02-01")
    for run_name, orders in {
        "first": [make_event()],
        "second": [make_event(), late_order],
    }.items():
        input_dir = write_inputs(tmp_path / run_name, orders, [make_product()])
        path_args = ["--input", input_dir, "--output", output_dir]
        assert cli.main(["build", *path_args, *flags]) == 1
    assert values(facts_table.read(), "event_id") == ["e1"]

    assert cli.main(["restate", *path_args, "2024-02-01", "2024-02-29"]) == 0
    assert rows(
        facts_table.read(), "event_id", "customer_name", "effective_margin_pct"
    ) == [
        ("e1", "Customer_c1", 40.0),
        ("late", "Customer_c1", 40.0),
    ]


def test_cli_list_run_and_freshness_commands(spark, tmp_path, capsys):
    input_dir = write_inputs(tmp_path, [make_event()])
    output_dir = str(tmp_path / "out")
    assert cli.main(["list"]) == 0
    assert "order_lifecycle" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "order_lifecycle", "--input", input_dir, "--output", output_dir]
        )
        == 0
    )
    assert values(
        Warehouse(spark, output_dir).table("order_lifecycle").read(), "state"
    ) == ["paid"]
    assert cli.main(["freshness", "--input", input_dir]) == 1


def test_cli_stream_processes_available_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_table(input_dir / "channel_mapping.parquet", "channel_mapping", CHANNELS)
    for file_number in (1, 2):
        write_table(
            input_dir / f"raw_orders.parquet/{file_number}.parquet",
            "raw_orders",
            [make_event()],
        )
    write_table(
        input_dir / "raw_products.parquet/1.parquet", "raw_products", [make_product()]
    )
    options = ["--input", str(input_dir), "--output", output_dir, "--batch-bytes", "1"]
    assert cli.main(["stream", "order_facts", *options]) == 0
    facts_table = Warehouse(spark, output_dir).table("order_facts")
    assert rows(facts_table.read(), "product_name", "channel_label") == [
        ("Lamp", "Website")
    ]
    assert facts_table.version().number == 2


def test_late_arriving_rows_are_loaded_into_each_table_exactly_once(
    spark, tmp_path, warehouse
):
    def make_batch(record_id, loaded_at):
        invalid_row = text_row(f"not JSON {record_id}", loaded_at)
        return [make_event(record_id, loaded_at, id=record_id), invalid_row], [
            make_product(record_id, loaded_at),
            invalid_row,
        ]

    orders, products = [], []
    on_time_loads = {"a": "2024-01-09", "b": "2024-03-01"}
    late_loads = {"tied": "2024-03-01", "old": "2024-02-01"}
    for run_index, loads in enumerate([on_time_loads, late_loads, {}]):
        for new_orders, new_products in map(make_batch, loads, loads.values()):
            orders, products = orders + new_orders, products + new_products
        input_dir = write_inputs(tmp_path / str(run_index), orders, products)
        build(Inputs(spark, input_dir), warehouse, BuildOptions(AS_OF))

    expected_ids = ["a", "b", "old", "tied"]
    assert (
        values(warehouse.table("customer_tier_history").read(), "customer_id")
        == expected_ids
    )
    assert (
        values(warehouse.table("product_price_history").read(), "product_id")
        == expected_ids
    )
    assert (
        values(published.read_dataset(warehouse, "product_master"), "product_id")
        == expected_ids
    )
    payloads = sorted(payload for payload, _, _ in orders)
    assert values(warehouse.table("raw_payloads").read(), "data") == payloads
    for table in ("raw_orders_rejects", "raw_products_rejects"):
        assert values(warehouse.table(table).read(), "data") == [
            f"not JSON {record_id}" for record_id in expected_ids
        ]


def test_build_parses_raw_orders_once(spark, tmp_path, warehouse, monkeypatch):
    plan_flags = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        scans_raw_orders = any(
            "raw_orders.parquet" in file for file in writer._df.inputFiles()
        )
        plan_flags.append(
            (
                scans_raw_orders,
                "from_json" in writer._df._jdf.queryExecution().toString(),
            )
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    build(
        Inputs(spark, write_inputs(tmp_path, [make_event()])),
        warehouse,
        BuildOptions(AS_OF),
    )
    assert plan_flags.count((True, True)) == 1


def test_datasets_are_cataloged_once_and_queryable_after_two_builds(
    spark, tmp_path, capsys
):
    input_dir = write_inputs(tmp_path, [make_event(city=None)], [make_product()])
    output_dir = str(tmp_path / "out")
    jobs.full_build(spark, input_dir, output_dir)
    catalog_df = jobs.published_catalog(spark, input_dir, output_dir)
    assert_declared_types("published_catalog", catalog_df)
    catalog_rows = rows(catalog_df)
    assert len({row[0] for row in catalog_rows}) == 13
    assert {
        row[5] for row in catalog_rows if not row[0].endswith(("_mapping", "_config"))
    } == {1}
    assert ("order_lines", "table", "city", 10, "string", 1, 1) in catalog_rows
    assert (
        "order_facts",
        "table",
        "unit_price",
        15,
        "decimal(12,2)",
        1,
        0,
    ) in catalog_rows
    assert (
        "product_master",
        "view",
        "is_low_stock",
        16,
        "boolean",
        1,
        0,
    ) in catalog_rows

    statement = (
        "SELECT p.brand FROM order_facts JOIN product_master p USING (product_id)"
    )
    assert cli.main(["query", "--output", output_dir, statement]) == 0
    assert "Lumo" in capsys.readouterr().out


def test_purge_preserves_measures_and_removes_pii_from_all_files(
    spark, tmp_path, warehouse
):
    expired_order = make_event(
        "old", "2024-01-31 23:59", id="gone", email="erase@mail.example", city="erase"
    )
    orders = [
        expired_order,
        make_event("e1", "2024-01-01"),
        make_event("e2", "2024-02-01", is_test_event=True),
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path, [*orders, text_row("[]")], [make_product()])
    )
    build(inputs, warehouse, BuildOptions(AS_OF))
    non_pii_rows = rows(
        warehouse.table("order_facts").read().drop(*purge.PERSONAL_COLUMNS)
    )
    with crash_before_publishing("order_facts"), pytest.raises(SimulatedCrash):
        purge.purge(inputs.raw_orders, warehouse, at("2024-02-01"))

    assert rows(purge.purge(inputs.raw_orders, warehouse, at("2024-02-01"))) == [
        ("customer_dimension", 1, 1, 2, 1),
        ("customer_tier_history", 1, 1, 2, 1),
        ("order_facts", 1, 1, 2, 1),
        ("order_lines", 1, 1, 2, 1),
        ("raw_payloads", 0, 0, 3, None),
    ]
    assert (
        rows(warehouse.table("order_facts").read().drop(*purge.PERSONAL_COLUMNS))
        == non_pii_rows
    )
    files = set(Path(warehouse.location.path).rglob("*.parquet"))
    assert (
        "erase"
        not in str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()
    )

    path_args = ["--input", inputs.folder, "--output", warehouse.location.path]
    assert cli.main(["purge", *path_args, "2024-03-01"]) == 1
    assert all(
        file.exists() for file in files
    ), "another run's files are listed, never removed"


def test_cli_loads_incrementally_and_compacts(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    orders, products = [], []
    for day in ("2026-01-01", "2026-01-02"):
        orders.append(make_event(loaded=day, placed_at=day))
        products.append(make_product(loaded=day, list_price=len(products)))
        path_args = [
            "--input",
            write_inputs(tmp_path / day, orders, products),
            "--output",
            output_dir,
        ]
        assert cli.main(["run", "product_price_history", *path_args]) == 0
        assert (
            cli.main(
                ["advance", "incremental_order_facts", *path_args, "--run-at", day]
            )
            == 0
        )
    assert cli.main(["compact", "--output", output_dir]) == 0
    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.table("product_price_history").read(), "list_price") == [
        0.0,
        1.0,
    ]
    facts_df = warehouse.table("order_facts").read()
    assert (values(facts_df, "order_date"), len(facts_df.inputFiles())) == (
        [date(2026, 1, 2)],
        1,
    )
