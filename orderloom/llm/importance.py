"""Importance resampling to select documents that match a target distribution.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams, and a document's
importance weight is its likelihood ratio under the two models. Taking the top k log weights after
adding Gumbel noise gives a weighted sample without replacement (the Gumbel top-k trick).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.columns import map_texts, iter_text_batch_slices, encode_utf8
from orderloom.operators.ranking import running_totals
from orderloom.sources.scratch import materialize

# A token is a run of bytes of the same class: 1 for alphanumeric and non-ASCII bytes, 2 for
# punctuation and symbols. Whitespace is class 0.
BYTE_CLASSES = np.array(
    [
        0 if byte <= 0x20 else 1 if byte > 0x7F or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    num_buckets: int = 10_000,
    max_examples: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    The target corpus is the documents whose id is in the single-column ``target_ids``. At most
    ``max_examples`` ids are sampled by hash to limit the broadcast size. The raw model is fitted on
    all of ``docs``. The target model is smoothed towards it with one pseudocount per bucket, so all
    log ratios are 0 when there are no target examples.
    """
    example_ids = target_ids.toDF("doc_id").dropna().distinct()
    example_ids = example_ids.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), encode_utf8(F.col(text_column)).alias("text")
    )
    labelled = texts.join(
        F.broadcast(example_ids.withColumn("is_target", F.lit(1))), "doc_id", "left"
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for batch in batches:
            is_target = batch["is_target"].fill_null(0).to_numpy()
            for batch_slice in iter_text_batch_slices(batch["text"]):
                features, row_indices = _hash_ngram_features(
                    batch["text"][batch_slice], num_buckets
                )
                counts += np.bincount(
                    2 * features + is_target[batch_slice][row_indices],
                    None,
                    2 * num_buckets,
                )
        raw_counts = counts[::2] + counts[1::2]
        target_counts = counts[1::2]
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    totals = (
        labelled.select("text", "is_target")
        .mapInArrow(count_features, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), num_buckets)
        for name in ("raw", "target")
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    # Divide by the raw probabilities before smoothing to avoid rounding error for an empty target.
    return np.log(
        (target_counts / raw_probs + num_buckets) / (target_counts.sum() + num_buckets)
    )


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_features`` and ``log_weight`` for each input row.

    Text is never truncated. The weight is null if the text is null or has no tokens.
    Duplicate rows and null ids are preserved; other columns are dropped.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, row_indices = _hash_ngram_features(texts, len(log_ratios))
        feature_counts = np.bincount(row_indices, None, len(texts))
        log_weights = np.bincount(row_indices, log_ratios[features], len(texts)).astype(
            np.float64
        )
        columns = [feature_counts, pa.array(log_weights, mask=feature_counts == 0)]
        return pa.StructArray.from_arrays(columns, ["n_features", "log_weight"])

    scores = map_texts(
        F.col(text_column), score_batch, "n_features long, log_weight double"
    )
    scored = docs.select(F.col(id_column).alias("doc_id"), scores.alias("scores"))
    return scored.select("doc_id", "scores.*")


def resample(weights: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded up, adding a ``draw`` rank and a ``kept`` flag.

    ``weights`` must have ``doc_id`` and ``log_weight`` columns. Noise is hashed from the seed and
    id, so it is deterministic across reruns and task retries. Ranks start at 1 and come from a
    range-partitioned sort, with ties broken by ascending id; filter on a lower rank for a smaller
    sample. Rows with a null weight rank last and are never selected. Empty input yields no rows.
    """
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
    gumbel_noise = -F.log(-F.log((random_bits + 0.5) / float(1 << 52)))
    noisy_weights = weights.drop("draw").withColumn(
        "noisy_weight", F.col("log_weight") + gumbel_noise
    )
    noisy_weights = materialize(noisy_weights)
    sample_size = math.ceil(Fraction(str(fraction)) * noisy_weights.count())
    sort_order = [F.desc_nulls_last("noisy_weight"), F.asc_nulls_last("doc_id")]
    is_sampled = (F.col("draw") <= sample_size) & F.col("log_weight").isNotNull()
    return running_totals(noisy_weights, [], sort_order, {"draw": F.lit(1)}).withColumn(
        "kept", is_sampled
    )


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, lengths = arrays.runs(BYTE_CLASSES[data], offsets)
    unigrams = arrays.hash_spans(arrays.ASCII_LOWER[data], starts, lengths)
    row_indices = arrays.offsets_to_row_indices(np.searchsorted(starts, offsets))
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = (unigrams[:-1] * arrays.GOLDEN_RATIO_64 + unigrams[1:])[is_same_row]
    hashes = (np.concatenate([unigrams, bigrams]) >> np.uint64(33)).astype(np.int64)
    return hashes * num_buckets >> 31, np.concatenate(
        [row_indices, row_indices[1:][is_same_row]]
    )
