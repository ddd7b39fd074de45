"""Run the pipeline stages end to end on a synthetic corpus containing fake PII."""

from collections import Counter

import pytest

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMAIL_ADDRESS = "ann@mail.example.com"
ROWS = [
    (1, generate_text(1, 100), "en", "a", None),
    (1, generate_text(1, 100), "en", "a", None),
    (2, generate_text(1, 101), "en", "b", 0),
    (3, f"{generate_text(2, 99)} {EMAIL_ADDRESS}", None, "b", 0),
    (4, generate_text(3, 100).upper(), "en", "a", 0),
    (5, generate_text(3, 100), "en", "a", 0),
    (None, f"{generate_text(4, 30_000)} {EMAIL_ADDRESS}", "en", None, 0),
    *((10 + n, text, "en", "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(spark.createDataFrame(ROWS, SCHEMA).coalesce(2))


@pytest.fixture(scope="module")
def outputs(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(docs, outputs):
    assert all(df.dtypes == docs.dtypes for df in list(outputs.values())[:-1])


def test_keeps_valid_near_duplicate_of_rejected_document(outputs):
    assert ids(outputs["quality_rules"]) == Counter([1, 1, 2, 3, 5, None])
    assert ids(outputs["near_duplicates"]) == Counter([1, 3, 5, None])


def test_email_pseudonym_is_consistent_across_documents(outputs):
    rows = outputs["personal_data"].collect()
    [pseudonym] = {word for row in rows for word in row.text.split() if "@" in word}
    assert pseudonym != EMAIL_ADDRESS
    assert all(row.n_chars == len(row.text) for row in rows)


def test_small_sources_are_upsampled_and_every_row_is_encoded(outputs):
    assert ids(outputs["source_mix"]) == {1: 2, 3: 2, 5: 2, None: 1}
    assert ids(outputs["byte_pair_encoding"].filter("round_trips")) == ids(
        outputs["source_mix"]
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
