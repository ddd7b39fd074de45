"""Tests comparing approximate results with exact values computed by brute force."""

from collections import Counter

import pytest

from orderloom import catalog
from orderloom.estimates import jobs, sketches
from tests.builders import write_inputs
from tests.column_types import assert_declared_types
from tests.compare import run_reference_query, rows
from tests.odd_shop import write_edge_case_shop


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "generated":
        return str(data_root / "sf0.01")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_shop(tmp_dir, seed=3)
        if request.param == "odd"
        else write_inputs(tmp_dir)
    )


def read_records(folder, query_name):
    return run_reference_query(folder, query_name).to_arrow_table().to_pylist()


def assert_near(estimate, exact_values):
    exact_distinct = len(set(exact_values) - {None})
    assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_hot_keys(spark, folder):
    lines = read_records(folder, "order_lines")
    columns = ("customer_id", "product_id", "city")
    column_value_pairs = [
        (column, line[column]) for line in lines for column in columns
    ]
    exact_counts = Counter(
        (column, value) for column, value in column_value_pairs if value is not None
    )

    hot_keys = rows(jobs.approx_hot_keys(spark, folder))
    assert {row[:2] for row in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= len(lines) / 100
    }
    for column, value, estimate, total in hot_keys:
        assert total == len(lines)
        assert exact_counts[column, value] >= 0.005 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.002 * total


def test_line_profile(spark, folder):
    lines = read_records(folder, "order_lines")
    profiles = rows(jobs.approx_line_profile(spark, folder))
    assert len(profiles) == 24
    for column, row_count, null_count, empty_count, approx_distinct in profiles:
        values = [line[column] for line in lines]
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert_near(
            approx_distinct,
            (round(v, 6) if isinstance(v, float) else v for v in values),
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    keys_df = spark.range(1_000_000).selectExpr(
        "if(id % 100 = 0, 'hot', string(id)) as key"
    )
    ((_, key, estimate, _),) = rows(sketches.find_hot_keys(keys_df, ["key"]))
    assert key == "hot" and abs(estimate - 10_000) <= 2_000
    assert sketches.profile_columns(keys_df).first().approx_distinct == pytest.approx(
        990_001, rel=0.05
    )


def test_estimate_jobs_match_declared_column_types(spark, tmp_path):
    for name, job in catalog.jobs().items():
        if job.__module__ == jobs.__name__:
            assert_declared_types(name, job(spark, write_inputs(tmp_path)))
