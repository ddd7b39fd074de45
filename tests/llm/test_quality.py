import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from orderloom.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(1, 80)
LINES = [generate_text(seed, 8) for seed in range(2, 12)]

# Deliberately low-quality test texts, each failing exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "too_long": generate_text(1, 100_001),
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghij "),
    "many_symbols": CLEAN_TEXT + " #" * 9,
    "repeated_lines": CLEAN_TEXT + "\nmore" * 3,
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "teasers": "...\r\n".join(LINES),
    "filler_text": f"Lorem ipsum {CLEAN_TEXT}",
    "abusive": f"{CLEAN_TEXT} Stupid, stupid!",
}


def measured(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def docs(spark):
    low_quality_rows = [
        (rule.bit, LOW_QUALITY_TEXTS[rule.name]) for rule in quality.RULES
    ]
    other_rows = [
        (20, CLEAN_TEXT),
        (20, CLEAN_TEXT),
        (None, generate_text(1, 50)),
        (21, None),
        (22, "VERY LOUD"),
    ]
    return documents(spark, low_quality_rows + other_rows)


@pytest.fixture(scope="module")
def ledger(spark, docs):
    return spark.createDataFrame(quality.compute_rule_results(docs).toArrow())


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é😀", "\n", "\n", "\r", "\x0b", "\xa0", "#", "<|"]
    texts = ["".join(rng.choices(fragments, k=size % 60)) for size in range(400)]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(300_000)))]
    metrics_df = quality.compute_rule_results(
        documents(spark, enumerate(texts))
    ).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(row) for row in metrics_df.collect()] == [*map(measured, texts)]


def test_each_rule_sets_its_own_bit(ledger):
    failure_masks = {row.doc_id: row.failed_rules for row in ledger.collect()}
    single_rule_masks = {rule.bit: 1 << rule.bit for rule in quality.RULES}
    assert failure_masks == single_rule_masks | {
        20: 0,
        None: 0,
        21: 0b1,
        22: 0b100_0001,
    }


def test_insults_are_counted_by_document_language(spark):
    # The abusive text is synthetic test data.
    text = f"{CLEAN_TEXT} Crétin! Trottel, Trottel! Imbécil, imbécil, imbécil, imbécil! Stupid zorp!"
    rows = [(1, text, language) for language in ("en", "fr", "de", "es", "it", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(1)
    assert [row.n_insults for row in quality.compute_rule_results(docs).collect()] == [
        1,
        2,
        3,
        5,
        8,
        8,
    ]
    filtered_df = quality.filter_by_policy(
        docs, insults={"en": ["stupid"], "fr": [], "it": ["Zorp"]}
    )
    assert [row.lang for row in filtered_df.collect()] == ["en", "fr"]


def test_ablations_count_documents_rejected_by_single_rule(ledger):
    ablations = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert "too_long" not in ablations
    assert ablations["too_short"] == (3, 2, 49, 0b1)
    assert ablations["shouting"] == (2, 1, 80, 0b100_0000)


def test_policies_are_compared_using_only_rule_results(ledger):
    changes = quality.compare_policies(
        ledger, quality.STANDARD_POLICY, quality.STRICT_POLICY
    ).collect()
    assert {
        (row.kept_before, row.kept_after): (row.docs, row.failed_rules)
        for row in changes
    } == {
        (True, True): (3, 0),
        (True, False): (1, 0b100),
        (False, False): (13, quality.STANDARD_POLICY.mask),
    }


def test_policy_raises_if_required_rules_were_not_evaluated(spark):
    partial_results_df = quality.compute_rule_results(
        documents(spark, [(1, CLEAN_TEXT)]), quality.RULES[:2]
    )
    assert partial_results_df.filter(quality.BASE_POLICY.keeps()).count() == 1
    with pytest.raises(SparkRuntimeException, match="never checked"):
        partial_results_df.filter(quality.STANDARD_POLICY.keeps()).count()


def test_filter_computes_metrics_once_in_jvm_and_preserves_schema(spark, docs):
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [2, 20, 20, None]
    assert not re.search("Python|Arrow|Exchange", executed_plan(filtered_df))
    assert executed_plan(filtered_df).count("array_remove") == 1
    assert quality.filter_by_policy(documents(spark, [])).collect() == []
