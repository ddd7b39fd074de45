import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import importance
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_weights_match_likelihood_ratio_of_unhashed_models(spark):
    def count_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    texts = ["The cat sat.", "the cat, the hat", "Buy now!! buy now!!"]
    n_buckets = 1 << 20
    raw_counts = sum(map(count_ngrams, texts), Counter())
    target_counts = count_ngrams(texts[0])

    def compute_log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[feature] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    docs = documents(spark, enumerate(texts))
    log_ratios = importance.fit_log_ratios(docs, spark.range(1), n_buckets)
    log_weights = [
        row.log_weight
        for row in importance.compute_importance_weights(docs, log_ratios).collect()
    ]
    expected = [
        sum(map(compute_log_ratio, count_ngrams(text).elements())) for text in texts
    ]
    assert log_weights == pytest.approx(expected)


def test_resampling_prefers_unlabelled_documents_similar_to_target(spark):
    # Deliberately corrupt every fourth text.
    rows = [
        (n, generate_text(n, 150).replace(" ", " " if n % 4 else "!! "))
        for n in range(400)
    ]
    docs = documents(spark, rows)
    log_ratios = importance.fit_log_ratios(
        docs, spark.range(200).filter("id % 4 > 0"), 4096, 120
    )
    resampled_df = importance.resample(
        importance.compute_importance_weights(docs, log_ratios), 0.75
    )
    held_out = resampled_df.filter("doc_id >= 200").collect()
    assert sum(row.kept == (row.doc_id % 4 > 0) for row in held_out) >= 0.98 * len(
        held_out
    )


def test_resampling_is_weighted_and_independent_of_partitioning(spread_out):
    log_weight = (F.col("id") % 2 * math.log(3)).alias("log_weight")
    weights_df = spread_out.range(100_000).select(
        F.col("id").alias("doc_id"), log_weight
    )
    resampled_dfs = [
        importance.resample(df, 0.02) for df in (weights_df, weights_df.repartition(3))
    ]
    samples = [
        sorted(df.filter("kept").select("draw", "doc_id").collect())
        for df in resampled_dfs
    ]
    assert samples[0] == samples[1]
    assert [draw for draw, _ in samples[0]] == list(range(1, 2001))
    assert sum(doc_id % 2 for _, doc_id in samples[0]) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, generate_text(1, 200_000)),
            (50, "twice"),
            (50, "twice"),
        ],
    ],
)
def test_resampling_preserves_rows_and_never_selects_documents_without_tokens(
    spark, rows
):
    docs = documents(spark, rows)
    log_ratios = importance.fit_log_ratios(docs, spark.range(0))
    resampled_rows = importance.resample(
        importance.compute_importance_weights(docs, log_ratios), 1.0
    ).collect()
    assert not log_ratios.any()
    assert Counter((row.doc_id, row.kept) for row in resampled_rows) == Counter(
        (doc_id, bool(text and text.strip())) for doc_id, text in rows
    )
