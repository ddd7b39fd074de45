"""Jobs that run each operator with production settings on the tables in an input folder."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    bpe,
    extraction,
    importance,
    mixing,
    near_duplicates,
    neighbours,
    pseudonyms,
    quality,
    repeats,
    token_files,
)
from orderloom.sources.files import Location
from orderloom.sources.scratch import temporary_folder

RESAMPLED_SHARE = 0.85
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SEARCH_RELAXATION = 1.5

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONFIG = "spark.orderloom.pseudonym.secret"
PUBLIC_DEMO_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], filename)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents against the high-quality, non-toxic target set and flag those sampled."""
    docs = read_table(spark, folder, "documents")
    target_ids = (
        read_table(spark, folder, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    weights = importance.compute_importance_weights(
        docs, importance.fit_log_ratios(docs, target_ids)
    )
    return importance.resample(weights, RESAMPLED_SHARE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    texts = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(RANK_FILE, tokenizer_folder))
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_digests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output = output or temporary_folder(spark, "tokens").path
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_folder)
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, output, tokenizer_path, END_OF_DOCUMENT_ID, word_by_word=True
    )
    tokenized_docs = token_files.read_token_files(spark, output, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def load_toxic_terms(
    spark: SparkSession, folder: str, docs: DataFrame
) -> quality.TermsByLanguage:
    """Return the built-in toxic terms, plus those learned from the labels table if it exists."""
    if not Location(spark, f"{folder}/labels.parquet").exists():
        return quality.TOXIC_TERMS
    return quality.learn_toxic_terms(docs, read_table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule results and its base and standard policy outcomes."""
    docs = read_table(spark, folder, "documents")
    rule_results = quality.compute_rule_results(
        docs, insults=load_toxic_terms(spark, folder, docs)
    )
    return rule_results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.STANDARD_POLICY.keeps().alias("kept"),
        "failed_rules",
    )


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute each source's target size for the production data mix."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.compute_source_targets(sizes, weights, MIX_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words used from each document, with its source's size and target."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    targets = compute_mix_targets(sizes)
    usage = mixing.compute_document_usage(
        sizes, targets, mixing.plan_mix(sizes, targets)
    )
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each with an id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    results = neighbours.search(
        index, vectors.filter("vec_id % 100 = 0"), 10, SEARCH_RELAXATION
    )
    return results.withColumnRenamed("distance", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, folder, "documents"), length=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates (0.8 similarity, 4-word shingles) and flag the first in each group."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), 4, 0.8
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to an insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONFIG, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONFIG
    )
    return PUBLIC_DEMO_KEY


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the location of each replacement."""
    docs = pseudonyms.pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", F.size("findings").alias("n_findings"), "findings"
    )
