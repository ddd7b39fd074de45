"""Run each job on generated tables with production settings and compare with reference results."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import bpe, jobs
from tests.llm import (
    test_bpe,
    test_near_duplicates,
    test_neighbours,
    test_quality,
    test_repeats,
)
from tests.llm.corpus import generate_text, split_words

LEADING_COLUMNS = {
    jobs.resampled_documents: "doc_id:bigint,n_features:bigint,log_weight:double",
    jobs.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    jobs.byte_pair_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.packed_token_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    jobs.near_duplicate_documents: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean"
    ),
    jobs.pseudonymized_documents: "doc_id:bigint,text:string",
}


@pytest.fixture(scope="module")
def table(data_root):
    def read_table(name, *columns):
        arrow_table = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=list(columns)
        )
        return sorted(zip(*arrow_table.to_pydict().values()))

    return read_table


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def result(spark, data_root):
    """Yield a lookup of each job's sorted rows. Planning dominates small jobs, so run them concurrently."""

    def run_job(job):
        df = job(spark, str(data_root / "sf0.001"))
        assert df.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
        return sorted(df.collect())

    with ThreadPoolExecutor(5) as pool:
        futures = {job: pool.submit(run_job, job) for job in LEADING_COLUMNS}
        yield lambda job: futures[job].result()


def test_resampling_prefers_high_quality_documents(result, table):
    kept_by_id = {row.doc_id: row.kept for row in result(jobs.resampled_documents)}
    labels = table("labels", "doc_id", "quality")
    bad_keep_rate, good_keep_rate = (
        np.mean([kept_by_id[doc_id] for doc_id, label in labels if label == n])
        for n in (0, 1)
    )
    assert np.mean(list(kept_by_id.values())) == pytest.approx(
        jobs.RESAMPLED_SHARE, abs=0.01
    )
    assert good_keep_rate > 0.9 and bad_keep_rate < 0.5


def test_page_texts_match_article_content(result, table):
    pages = table("pages", "page_id", "html")
    for row, (_, page) in zip(result(jobs.page_texts), pages, strict=True):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_byte_pair_digests(result, texts):
    ranks = bpe.read_ranks(jobs.resolve_vocabulary_path(jobs.RANK_FILE))
    encode = test_bpe.reference_encoder(ranks, bpe.SPLIT_PATTERN)
    for row, (doc_id, text) in zip(result(jobs.byte_pair_digests), texts, strict=True):
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        assert row == (doc_id, len(ids), *digests)


def test_packed_token_digests(result, texts):
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE))
    start = 0
    for row, (doc_id, text) in zip(
        result(jobs.packed_token_digests), texts, strict=True
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert row == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_quality_rules_reject_low_quality_and_keep_clean_documents(
    result, texts, table
):
    results_by_id = {row.doc_id: row for row in result(jobs.quality_verdicts)}
    assert [row[1:6] for row in results_by_id.values()] == [
        test_quality.measured(t) for _, t in texts
    ]
    for doc_id, is_good, is_toxic in table("labels", "doc_id", "quality", "toxic"):
        if not is_toxic:
            assert results_by_id[doc_id].kept == (
                is_good and results_by_id[doc_id].n_words >= 50
            )


def test_toxic_terms_learned_from_labels_also_filter_unlabelled_documents(
    spark, tmp_path
):
    # Append synthetic insults to every fifth document.
    insult_by_language = {"fr": "zorpé", "de": "grumpß", "es": "blañ"}
    rows = [
        (
            n,
            generate_text(n, 60)
            + f" {insult_by_language[language]}!" * 2 * (n % 5 == 0),
            language,
        )
        for n, language in enumerate([*insult_by_language] * 60)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.range(150).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    for filtered_df in (
        jobs.quality_verdicts(spark, str(tmp_path)).filter("kept"),
        corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)),
    ):
        assert sorted(row.doc_id for row in filtered_df.collect()) == [
            n for n in range(180) if n % 5
        ]


def test_source_mix_meets_target_word_counts(result, texts):
    mix_rows = result(jobs.source_mix)
    words_by_source = Counter()
    assert [row.size for row in mix_rows] == [
        len(split_words(text)) for _, text in texts
    ]
    for row in mix_rows:
        assert row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    targets = {row.source: row.target for row in mix_rows}
    assert words_by_source == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )


def test_neighbours_have_high_recall_and_exact_distances(result, table):
    points = dict(table("embeddings", "vec_id", "embedding"))
    exact_neighbours = test_neighbours.brute_force_neighbours(
        points, [vec_id for vec_id in points if vec_id % 100 == 0], 10
    )
    expected = {(query_id, *neighbour) for query_id, _, *neighbour in exact_neighbours}
    actual = {
        (row.query_id, row.vec_id, row.score) for row in result(jobs.nearest_neighbours)
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_repeated_passages(result, texts):
    assert result(jobs.repeated_passages) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in test_repeats.remove_repeats_brute_force(
            texts, 50
        )
    ]


def test_near_duplicate_documents(result, texts):
    assert result(jobs.near_duplicate_documents) == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, n_shingles, component_id in sorted(
            test_near_duplicates.brute_force_clusters(texts, 4)
        )
    ]


def test_pseudonymization_replaces_all_pii_and_preserves_other_text(result, texts):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+|AKIA\w+|=\W*\w{8,}"
    )
    for row, (_, text) in zip(result(jobs.pseudonymized_documents), texts, strict=True):
        pii_values = pii_pattern.findall(text)
        assert not any(value in row.text for value in pii_values)
        assert (row.n_findings, pii_pattern.split(row.text)) == (
            len(pii_values),
            pii_pattern.split(text),
        )
