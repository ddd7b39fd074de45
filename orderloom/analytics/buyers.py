"""Customer analytics: cohort retention, RFM scoring and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import to_decimal, total
from orderloom.functions.text import PHONE_DIGITS, is_email
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import rank_distinct_values
from orderloom.sources.scratch import materialize

SCORE_LEVELS = 5

# Paid order line columns required for recency, frequency and monetary (RFM) metrics.
PURCHASE_COLUMNS = ("customer_id", "order_id", "order_date", "net_amount")


def compute_cohort_retention(paid_lines: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and month offset."""
    active_months = (
        paid_lines.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum(to_decimal("net_amount")).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohorts = active_months.groupBy("cohort_month", month_offset).agg(
        F.count("*").alias("active_customers"),
        total("revenue").cast("double").alias("net_revenue"),
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size * 100).alias("retention_pct"),
        "net_revenue",
    )


def compute_rfm_metrics(paid_lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and exact spend from lines through ``as_of``."""
    return (
        paid_lines.filter(F.isnotnull("customer_id") & (F.col("order_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            total(to_decimal("net_amount")).alias("net_revenue"),
        )
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value."""
    metric_exprs = {
        "r": -F.col("recency_days"),
        "f": F.col("orders"),
        "m": F.col("net_revenue"),
    }
    customers = materialize(
        rfm_metrics.withColumns(
            {name: expr.cast("decimal(38,6)") for name, expr in metric_exprs.items()}
        )
    )
    metric_values = customers.unpivot([], list(metric_exprs), "measure", "merit")
    ranks = rank_distinct_values(
        metric_values, ["measure"], "merit", "from_worst", descending=False
    )
    score = F.expr(
        f"1 + {SCORE_LEVELS} * (from_worst - 1) div {customers.count()}"
    ).cast("int")
    scores = materialize(ranks.select("measure", "merit", score.alias("score")))
    for name in metric_exprs:
        lookup = (
            scores.filter(F.col("measure") == name)
            .drop("measure")
            .toDF(name, f"{name}_score")
        )
        customers = join_lookup(customers, lookup, [name]).drop(name)
    return customers.withColumn("net_revenue", F.col("net_revenue").cast("double"))


def resolve_customer_identities(events: DataFrame) -> DataFrame:
    """Map each customer id to the lowest id transitively linked by shared emails or phones.

    Ids that share a contact are linked to the lowest of them rather than pairwise, so a
    placeholder address shared by a million ids produces only a million edges.
    """
    contacts = F.array(
        F.when(is_email(F.col("email")), F.col("email")),
        F.when(F.length("phone") == PHONE_DIGITS, F.col("phone")),
    )
    customer_contacts = materialize(
        events.filter(F.isnotnull("customer_id"))
        .select("customer_id", F.explode(contacts).alias("contact"))
        .distinct()
    )
    min_id_by_contact = customer_contacts.groupBy("contact").agg(
        F.min("customer_id").alias("hub")
    )
    edges = join_lookup(
        customer_contacts, min_id_by_contact, ["contact"], "inner"
    ).select("customer_id", "hub")
    components = connected_components(edges).toDF("customer_id", "identity_id")

    customers = join_lookup(
        customer_contacts.select("customer_id").distinct(), components, ["customer_id"]
    )
    linked_id_counts = components.groupBy("identity_id").agg(
        F.count("*").alias("others")
    )
    resolved = customers.withColumn(
        "identity_id", F.coalesce("identity_id", "customer_id")
    )
    return join_lookup(resolved, linked_id_counts, ["identity_id"]).select(
        "customer_id",
        "identity_id",
        (F.zeroifnull("others") + 1).alias("identity_size"),
    )
