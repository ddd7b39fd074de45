"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import catalog
from orderloom.analytics.buyers import compute_rfm_metrics
from orderloom.defaults import AS_OF, FORECAST_START, TRAINING_CUTOFF
from orderloom.marts.facts import with_product_attributes
from orderloom.models import buyers, categories, demand, jobs, payments, recommendations
from orderloom.sources.inputs import Inputs
from orderloom.sources.scratch import materialize
from orderloom.staging.orders import current_events, is_paid, paid_lines
from orderloom.staging.products import product_master
from tests.builders import make_event, make_dataframe, item, make_product, write_inputs
from tests.column_types import assert_declared_types
from tests.compare import assert_same_rows, rows, values
from tests.odd_shop import write_edge_case_shop

MODEL_JOBS = [job for job in catalog.jobs().values() if job.__module__ == jobs.__name__]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def paid(inputs):
    return materialize(paid_lines(inputs.raw_orders))


@pytest.fixture(scope="module")
def products(inputs):
    return materialize(product_master(inputs.raw_products))


def area_under_curve(labels, probabilities):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_predicts_payment_failures_without_label_leakage(inputs):
    events = materialize(current_events(inputs.raw_orders, payments.EVENT_INPUTS))
    scored = payments.predict_payment_failures(events, TRAINING_CUTOFF)
    pdf = scored.toPandas()
    assert area_under_curve(pdf.failed, pdf.failure_probability) >= 0.68
    assert pdf.failure_probability.mean() == pytest.approx(pdf.failed.mean(), abs=0.05)

    is_holdout_success = is_paid() & (events.order_date >= TRAINING_CUTOFF)
    relabeled_events = events.withColumn(
        "payment_status",
        F.when(is_holdout_success, "failed").otherwise(events.payment_status),
    )
    rescored = payments.predict_payment_failures(relabeled_events, TRAINING_CUTOFF)
    assert_same_rows(rows(rescored.drop("failed")), rows(scored.drop("failed")))


def test_predicts_repeat_purchases_without_temporal_leakage(paid):
    scored = buyers.predict_repeat_purchases(paid, TRAINING_CUTOFF)
    pdf = scored.toPandas()
    assert area_under_curve(pdf.bought_again, pdf.repeat_probability) >= 0.75
    assert pdf.repeat_probability.mean() == pytest.approx(
        pdf.bought_again.mean(), abs=0.1
    )

    pre_cutoff_lines = paid.where(paid.order_date < TRAINING_CUTOFF)
    rescored = buyers.predict_repeat_purchases(pre_cutoff_lines, TRAINING_CUTOFF)
    assert_same_rows(
        rows(rescored.drop("bought_again")), rows(scored.drop("bought_again"))
    )


def test_rfm_clusters_are_compact_and_converged(paid):
    pdf = buyers.assign_rfm_clusters(compute_rfm_metrics(paid, AS_OF)).toPandas()
    points = np.log1p(pdf[list(buyers.RFM_MEASURES)].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster_id) == set(range(5))
    centroids = np.array(
        [points[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.cluster_id].sum() <= 0.4 * (points**2).sum()
    )


def test_recommendations_outperform_popularity_baseline(paid):
    purchased = defaultdict(set)
    holdout_purchases = set()
    purchases = paid.select("customer_id", "product_id", "order_date").dropna()
    for customer, product_id, order_date in rows(purchases):
        if order_date < TRAINING_CUTOFF:
            purchased[customer].add(product_id)
        else:
            holdout_purchases.add((customer, product_id))
    buyer_counts = Counter(
        product_id for products in purchased.values() for product_id in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    popularity_baseline = {
        (customer, product_id)
        for customer, bought in purchased.items()
        for product_id in [p for p in ranking[: len(bought) + 10] if p not in bought][
            :10
        ]
    }

    recommended = defaultdict(list)
    for customer, *recommendation in rows(
        recommendations.recommend(paid, TRAINING_CUTOFF)
    ):
        recommended[customer].append(recommendation)
    assert recommended.keys() == purchased.keys()
    hits = 0
    for customer, customer_recommendations in recommended.items():
        ranks, product_ids, scores = zip(*customer_recommendations)
        assert ranks == tuple(range(1, 11))
        assert len(set(product_ids) - purchased[customer]) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum(
            (customer, product_id) in holdout_purchases for product_id in product_ids
        )
    assert hits > len(popularity_baseline & holdout_purchases)


def test_recommends_remaining_products_when_best_sellers_are_already_purchased(spark):
    all_ids = [f"p{number:02}" for number in range(40)]
    purchased = {
        "all": all_ids,
        "most": all_ids[:17] + all_ids[18:38],
        "half": all_ids[:20],
    }
    lines = [
        (c, None, p, date(2024, 1, 1))
        for c, bought in purchased.items()
        for p in bought
    ]
    lines.append(("newcomer", "o1", "novelty", TRAINING_CUTOFF))
    schema = "customer_id string, order_id string, product_id string, order_date date"
    paid = make_dataframe(spark, schema, lines)
    assert rows(
        recommendations.recommend(paid, TRAINING_CUTOFF), "customer_id", "product_id"
    ) == [
        *(("half", product_id) for product_id in all_ids[20:30]),
        *(("most", product_id) for product_id in ("p17", "p38", "p39")),
    ]


@pytest.mark.parametrize("tile_side", [4096, 32])
def test_recommendations_equal_brute_force(spark, monkeypatch, tile_side):
    rng = np.random.default_rng(0)
    purchased = {
        f"c{n}": set((300 * rng.random(8) ** 2).astype(int)) for n in range(120)
    }
    purchased["house"] = set(range(200)) | set(range(300, 340))
    lines = [
        (c, f"p{n:03}", date(2024, 1, 1))
        for c, bought in purchased.items()
        for n in bought
    ]
    paid = make_dataframe(
        spark, "customer_id string, product_id string, order_date date", lines
    )
    factorize = recommendations._factorize
    factors = []

    def capture_factors(*args):
        factors.extend(factorize(*args))
        return factors

    monkeypatch.setattr(recommendations, "_factorize", capture_factors)
    monkeypatch.setattr(recommendations, "TILE_SIDE", tile_side, raising=False)
    actual = rows(recommendations.recommend(paid, TRAINING_CUTOFF))

    pdf = factors[1].orderBy("position").toPandas()
    expected = []
    for customer, vector in sorted(
        factors[0].select("customer_id", "vector").collect()
    ):
        dots = (np.stack(pdf.vector).astype(float) * vector).sum(axis=1)
        scored = pdf.assign(
            score=recommendations.FIT_WEIGHT * dots + pdf.buyers / len(purchased)
        )
        candidates = scored[
            ~scored.product_id.isin([f"p{n:03}" for n in purchased[customer]])
        ]
        top_k = candidates.sort_values(
            ["score", "position"], ascending=[False, True]
        ).head(10)
        for rank, row in enumerate(top_k.itertuples(), 1):
            expected.append((customer, rank, row.product_id, row.score))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_recommendations_equal_brute_force_with_small_blocks_and_wide_buckets(
    spark, monkeypatch
):
    for name, value in {"WIDENING": 3, "LEAST_PARTIES": 2, "RACK_SIZE": 7}.items():
        monkeypatch.setattr(recommendations, name, value)
    test_recommendations_equal_brute_force(spark, monkeypatch, tile_side=32)


def test_buyers_are_not_replicated_for_every_small_product_bucket(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TILE_SIDE", 4)
    find_candidate_pairs = recommendations._promising_visits
    candidate_pairs = []

    def capture_candidate_pairs(*args):
        candidate_pairs.append(find_candidate_pairs(*args))
        return candidate_pairs[-1]

    monkeypatch.setattr(recommendations, "_promising_visits", capture_candidate_pairs)
    vectors = spark.range(1, 101).withColumn("vector", F.expr("array(1F)"))
    buyers = vectors.selectExpr("string(id) customer_id", "id number", "vector")
    products = vectors.selectExpr(
        "string(id) product_id", "id position", "1L buyers", "vector"
    )
    owned = vectors.selectExpr("string(id) customer_id", "string(id) product_id")
    assert recommendations._generate_candidates(
        owned, buyers, products, 2
    ).count() == 100 * (2 + 2)
    assert candidate_pairs[0].count() == 100


def test_predicts_categories_without_label_leakage(products):
    predicted = categories.impute_categories(products)
    holdout = predicted.where("split_name = 'holdout'").toPandas()
    assert (holdout.category == holdout.predicted_category).mean() >= 0.7

    is_holdout = F.col("product_id").isin(*holdout.product_id)
    masked_category = F.when(is_holdout, "Other").otherwise(products.category)
    rescored = categories.impute_categories(
        products.withColumn("category", masked_category)
    )
    assert rows(rescored.drop("category")) == rows(predicted.drop("category"))


def test_forecast_outperforms_flat_baseline_without_temporal_leakage(paid, products):
    facts = with_product_attributes(paid, products)
    forecast = demand.forecast_demand(facts, FORECAST_START)
    pdf = forecast.toPandas()
    assert len(pdf) == 28 * pdf.category.nunique()
    baseline_error = abs(pdf.baseline_units - pdf.actual_units).sum()
    assert abs(pdf.forecast_units - pdf.actual_units).sum() <= 0.9 * baseline_error

    refit = demand.forecast_demand(
        facts.where(facts.order_date < FORECAST_START), FORECAST_START
    )
    assert_same_rows(
        rows(refit.drop("actual_units")), rows(forecast.drop("actual_units"))
    )


def test_forecast_includes_zero_sales_days_and_is_robust_to_outliers(spark):
    sundays = [FORECAST_START + timedelta(weeks=week) for week in range(-20, 1)]
    lines = [("Toys", day, "success", 70) for day in sundays]
    lines += [
        ("Toys", sundays[10], "success", 10**12),
        ("New", FORECAST_START, "success", 1),
    ]
    schema = "category string, order_date date, payment_status string, quantity long"
    facts = make_dataframe(spark, schema, lines)
    sunday, monday, *remaining_days = rows(
        demand.forecast_demand(facts, FORECAST_START)
    )
    assert sunday == ("Toys", FORECAST_START, 70, 10.0, pytest.approx(70, rel=0.2))
    assert monday == ("Toys", FORECAST_START + timedelta(days=1), 0, 10.0, 0.0)
    assert len(remaining_days) == 26


def test_forecast_uses_older_history_and_is_stable_with_one_extra_day(spark):
    def make_history(category, days, units):
        lags = range(1, days + 1)
        return [
            (category, FORECAST_START - timedelta(lag), "success", units(lag))
            for lag in lags
        ]

    lines = make_history("flat", 400, lambda lag: 100)
    lines += make_history("fallen", 400, lambda lag: 100 if lag <= 200 else 200)
    for days in (55, 56):
        lines += make_history(str(days), days, lambda lag: 300 - 4 * lag)
    schema = "category string, order_date date, payment_status string, quantity long"
    forecast = demand.forecast_demand(
        make_dataframe(spark, schema, lines), FORECAST_START
    )
    means = dict(rows(forecast.groupBy("category").avg("forecast_units")))
    assert means["flat"] == pytest.approx(100, rel=0.01)
    assert means["fallen"] < 95
    assert means["55"] == pytest.approx(means["56"], rel=0.02)


def test_category_imputation_uses_digits_and_single_letters(spark):
    labeled = [
        ("p3", "TV 4K", "Screens"),
        ("p6", "TV 3M", "Tapes"),
        ("p5", "TV 3M", "Tapes"),
    ]
    unlabeled = [("x", "tv 4k", None), ("y", "3m", ""), ("z", None, None)]
    schema = "product_id string, product_name string, category string"
    products = make_dataframe(spark, schema, labeled + unlabeled)
    predicted = categories.impute_categories(
        products.selectExpr("*", "'' brand", "'' tags")
    )
    assert rows(predicted, "product_id", "predicted_category") == [
        ("x", "Screens"),
        ("y", "Tapes"),
        ("z", "Tapes"),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    def order(event_id, qty, price, total=None):
        return make_event(
            event_id, items=[item("p1", qty, price)], total_amount=total or qty * price
        )

    orders = [
        order(f"e{number}", 1 + number % 3, 9 + number % 2) for number in range(200)
    ]
    orders += [
        order("bargain", 1, 0.1),
        order("padded", 1, 9, total=500),
        order("broken", 1, -10),
    ]
    scores = jobs.order_anomaly_scores(
        spark, write_inputs(tmp_path, orders, [make_product()])
    )
    assert rows(scores.where("anomaly_rank <= 2"), "event_id", "main_reason") == [
        ("bargain", "underpriced"),
        ("padded", "total_mismatch"),
    ]
    assert "broken" not in values(scores, "event_id")


@pytest.mark.parametrize("job", MODEL_JOBS, ids=lambda job: job.__name__)
def test_models_handle_edge_case_minimal_and_empty_inputs(spark, tmp_path, job):
    training_events = [make_event("e1"), make_event("e2", id="c2", items=[item("p2")])]
    orders = [*training_events, make_event("e3", placed_at="2025-08-01")]
    product_records = [make_product(), make_product("p2", category=None)]
    edge_case_result = job(spark, write_edge_case_shop(tmp_path / "odd", seed=4))
    minimal_result = job(
        spark, write_inputs(tmp_path / "tiny", orders, product_records)
    )
    for result in (edge_case_result, minimal_result):
        predictions = values(result, result.columns[-1])
        assert predictions and all(
            value is not None and value == value for value in predictions
        )
    empty_result = job(spark, write_inputs(tmp_path / "empty"))
    assert empty_result.isEmpty()
    for result in (edge_case_result, empty_result):
        assert_declared_types(job.__name__, result)
