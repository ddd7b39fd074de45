"""Buyer models: repeat purchase prediction and RFM clustering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_decimal, sum_if
from orderloom.functions.numbers import safe_log1p
from orderloom.models.logistic import predict_probability
from orderloom.sources.scratch import materialize

REPEAT_HORIZON = timedelta(days=90)

RFM_MEASURES = ("recency_days", "orders", "net_revenue")


def predict_repeat_purchases(
    paid_lines: DataFrame, cutoff: date, horizon: timedelta = REPEAT_HORIZON
) -> DataFrame:
    """Predict each existing buyer's probability of a paid order within ``horizon`` from ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all labels are known by the
    cutoff. The returned ``bought_again`` is the actual outcome and does not affect predictions.
    """
    daily_purchases = materialize(
        paid_lines.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))
        .groupBy("customer_id", "order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(to_decimal("net_amount")).alias("spend"),
        )
    )
    train_df = materialize(
        _build_buyer_features(daily_purchases, cutoff - horizon, horizon)
    )
    feature_columns = [
        name for name in train_df.columns if name not in ("customer_id", "bought_again")
    ]
    scoring_df = _build_buyer_features(daily_purchases, cutoff, horizon)
    predictions = predict_probability(
        train_df, scoring_df, feature_columns, "bought_again", "repeat_probability"
    )
    return predictions.select("customer_id", "bought_again", "repeat_probability")


def assign_rfm_clusters(
    rfm_metrics: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on log-transformed, standardised RFM metrics."""
    buyers = materialize(
        rfm_metrics.withColumn("net_revenue", F.col("net_revenue").cast("double"))
    )
    log_metrics = [safe_log1p(F.col(name)) for name in RFM_MEASURES]
    num_buyers, *stats = buyers.agg(
        F.count("*"),
        *(F.struct(F.avg(metric), F.stddev_pop(metric)) for metric in log_metrics),
    ).first()
    if num_buyers == 0:
        return buyers.withColumn("cluster_id", F.lit(0))

    z_scores = [
        (metric - mean) / (std or 1.0)
        for metric, (mean, std) in zip(log_metrics, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*z_scores)))
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
    return (
        k_means.fit(features_df)
        .setPredictionCol("cluster_id")
        .transform(features_df)
        .drop("features")
    )


def _build_buyer_features(
    daily_purchases: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build features and a repeat purchase label for customers who bought before ``cutoff``."""
    order_date = F.col("order_date")
    is_past = order_date < cutoff
    age_days = F.when(is_past, F.datediff(F.lit(cutoff), order_date))
    features = {
        "recency": F.min(age_days),
        "tenure": F.max(age_days),
        "order_count": sum_if(is_past, F.col("orders")),
        "recent_orders": sum_if(age_days <= horizon.days, F.col("orders")),
        "total_spend": sum_if(is_past, F.col("spend")),
    }
    return (
        daily_purchases.groupBy("customer_id")
        .agg(
            F.bool_or(is_past).alias("has_bought"),
            F.bool_or(~is_past & (order_date < cutoff + horizon)).alias("bought_again"),
            *(safe_log1p(expr).alias(name) for name, expr in features.items()),
        )
        .filter("has_bought")
        .drop("has_bought")
    )
