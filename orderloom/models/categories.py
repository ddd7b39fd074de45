"""Imputation of missing product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import materialize

# Labelled products whose id's MD5 starts with one of these are held out to measure accuracy.
HOLDOUT_DIGITS = ("0", "1", "2")

# Additive smoothing pseudocount for each (category, word) pair.
SMOOTHING = 0.1


def impute_categories(products: DataFrame) -> DataFrame:
    """Predict categories for unlabelled and held-out products using bag-of-words naive Bayes."""
    split = (
        F.when(F.isnull("category") | (F.col("category") == ""), "unlabelled")
        .when(F.substring(F.md5("product_id"), 1, 1).isin(*HOLDOUT_DIGITS), "holdout")
        .otherwise("training")
    )
    description = F.lower(F.concat_ws(" ", "product_name", "brand", "tags"))
    words = F.regexp_extract_all(description, F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized_df = materialize(
        products.filter(F.isnotnull("product_id")).select(
            "product_id",
            split.alias("split_name"),
            "category",
            F.array_distinct(words).alias("words"),
        )
    )
    is_training = F.col("split_name") == "training"
    train_df = tokenized_df.filter(is_training)
    scoring_df = tokenized_df.filter(~is_training)
    predictions = join_lookup(
        scoring_df, _classify(train_df, scoring_df), ["product_id"]
    )
    return predictions.select(
        "product_id", "split_name", "category", "predicted_category"
    )


def _classify(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Predict the most likely category sharing a word with each product, else the majority class.

    Categories are free text and may have high cardinality, so the model is a sparse table of
    observed (category, word) pairs. Decimal sums keep scores independent of summation order.
    """
    word_counts = materialize(
        train_df.select("category", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .count()
    )
    vocabulary = materialize(word_counts.select("word").distinct())
    category_stats = train_df.groupBy("category").agg(
        F.log(F.count("*")).alias("prior"),
        F.log(F.sum(F.size("words")) / SMOOTHING + vocabulary.count()).alias(
            "word_cost"
        ),
    )
    majority_class = category_stats.agg(
        F.max(F.struct("prior", "category"))["category"]
    ).first()[0]

    words = scoring_df.select("product_id", F.explode("words").alias("word"))
    doc_lengths = (
        join_lookup(words, vocabulary, ["word"], "semi").groupBy("product_id").count()
    )
    evidence = (
        join_lookup(words, word_counts, ["word"], "inner")
        .groupBy("product_id", "category")
        .agg(
            F.sum(F.log1p(F.col("count") / SMOOTHING).cast("decimal(18,9)")).alias(
                "evidence"
            )
        )
    )
    score = F.col("prior") + F.col("evidence") - F.col("count") * F.col("word_cost")
    top_categories = (
        join_lookup(
            join_lookup(evidence, category_stats, ["category"]),
            doc_lengths,
            ["product_id"],
        )
        .groupBy("product_id")
        .agg(F.max(F.struct(score, "category"))["category"].alias("best"))
    )
    return join_lookup(scoring_df, top_categories, ["product_id"]).select(
        "product_id",
        F.coalesce("best", F.lit(majority_class)).alias("predicted_category"),
    )
