import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays, repeats
from orderloom.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, generate_text

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=30
).map(bytes)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        SMALL_ALPHABET_BYTES | SMALL_ALPHABET_BYTES.map(lambda text: text * 3),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    data, offsets = arrays.flatten_bytes(pa.array(strings))
    suffixes = [text[i:] for text in strings for i in range(len(text))]
    suffix_array = build_suffix_array(data, offsets)
    sorted_suffixes = [suffixes[i] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert sorted_suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert build_lcp_array(data, offsets, suffix_array).tolist() == [0, *expected_lcp]


def remove_repeats_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_occurrence = {}
    for doc_id, data in texts:
        for i in range(len(data) - length + 1):
            sort_key = (doc_id is None, doc_id or 0)
            first_occurrence[data[i : i + length]] = min(
                sort_key, first_occurrence.get(data[i : i + length], sort_key)
            )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_occurrence[data[i : i + length]] < (doc_id is None, doc_id or 0):
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        )
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def outcome(deduped_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    )


def make_overlapping_rows():
    rng = random.Random(1)
    shared_passages = [generate_text(seed, 6 + 9 * seed) for seed in range(5)]
    texts = [
        " ".join(
            rng.choice(
                [
                    generate_text(100 + 4 * n + part, 12),
                    rng.choice(shared_passages)[rng.randint(0, 9) :],
                ]
            )
            for part in range(4)
        )
        for n in range(120)
    ]
    long_text = generate_text(7, 9000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:20_000] + "X" + long_text[20_000:],
        "ab" * 200,
    ] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    repeated_text = generate_text(8, 30)
    return [
        *rows,
        (900, repeated_text * 2),
        (900, repeated_text * 2),
        (None, repeated_text),
        (None, generate_text(9, 30)),
    ]


@pytest.mark.parametrize(
    "length, chunk_bytes, frequent",
    [(50, 1 << 22, 20_000), (50, 20_000, 8), (7, 50_000, 100)],
)
def test_deduplication_matches_brute_force_for_any_chunking(
    spark, length, chunk_bytes, frequent
):
    rows = make_overlapping_rows()
    docs = documents(spark, rows)
    deduped_df = repeats.remove_duplicate_substrings(
        docs, length, chunk_bytes=chunk_bytes, frequent=frequent
    )
    assert outcome(deduped_df) == Counter(remove_repeats_brute_force(rows, length))


def test_skewed_anchors_are_redistributed_and_large_shards_indexed_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "RARE", 2)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 20_000)
    rows = make_overlapping_rows()
    deduped_df = repeats.remove_duplicate_substrings(
        documents(spark, rows), chunk_bytes=100_000
    )
    assert outcome(deduped_df) == Counter(remove_repeats_brute_force(rows, 50))


def test_matches_require_min_length_and_never_cross_document_boundaries(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "abc-abcdefgh-bcd"),
        (5, "wxyz wxyz"),
    ]
    deduped_df = repeats.remove_duplicate_substrings(documents(spark, rows), length=4)
    assert sorted(outcome(deduped_df)) == [
        (1, 4, (), b"abcd"),
        (2, 4, (), b"efgh"),
        (3, 4, (), b"cdef"),
        (4, 16, ((4, 8),), b"abc--bcd"),
        (5, 9, (), b"wxyz wxyz"),
    ]
    assert executed_plan(deduped_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    deduped_df = repeats.remove_duplicate_substrings(documents(spark, rows))
    assert outcome(deduped_df) == Counter((doc_id, 0, (), b"") for doc_id, _ in rows)
