"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage's output is written as Parquet to the shared checkpoint directory and read back by the
next stage, so losing an executor only reruns tasks of the current stage. Every stage except the
last preserves its input columns, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe, jobs, mixing, near_duplicates, pseudonyms, quality
from orderloom.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the standard quality policy. Null and empty texts are dropped."""
    toxic_terms = jobs.load_toxic_terms(spark, sf_dir, docs)
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY, insults=toxic_terms)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (0.8 similarity on five-word shingles).

    Rows sharing an id are deduplicated to one. Rows with a null id or no words are always kept.
    """
    groups = near_duplicates.find_near_duplicate_groups(
        docs, shingle_words=5, threshold=0.8
    )
    return near_duplicates.deduplicate_by_group(docs, groups)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in each text and recompute ``n_chars``. Null texts stay null."""
    pseudonymized = pseudonyms.pseudonymize(
        docs, jobs.get_pseudonym_key(spark), findings_column=None
    )
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time the mix uses a document.

    A null source is treated as its own source. Texts with no words are excluded.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.materialize_mix(
        docs, mixing.plan_mix(sizes, jobs.compute_mix_targets(sizes))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids and flag whether it round-trips. Null counts as empty."""
    ranks = bpe.read_ranks(jobs.resolve_vocabulary_path(jobs.RANK_FILE))
    return bpe.encode_and_decode(docs, ranks).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the input directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
