import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import shingles
from orderloom.llm.near_duplicates import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def shingle_set(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_clusters(rows, width):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    root_by_id = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            min_root, max_root = sorted([root_by_id[left_id], root_by_id[right_id]])
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return Counter(
        (doc_id, len(doc_shingles), root_by_id[doc_id])
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_overlapping_documents():
    base_text = generate_text(1, 100)
    shared_passage = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    texts = [apply_random_edits(base_text, seed % 5, seed) for seed in range(60)]
    texts += [
        f"{shared_passage} {generate_text(100 + seed // 2, 15)} {seed}"
        for seed in range(40)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [base_text.upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\nWORDS"]
    texts += [
        generate_text(4, 20_000),
        apply_random_edits(generate_text(4, 20_000), 200, 0),
    ]
    rows = list(zip(random.Random(0).sample(range(-300, 300), len(texts)), texts))
    rows_linked_by_id = [
        (500, generate_text(5, 50)),
        (502, generate_text(5, 51)),
        (502, generate_text(6, 50)),
        (501, generate_text(6, 51)),
    ]
    return [*rows, rows[0], *rows_linked_by_id, (None, base_text)]


@pytest.mark.parametrize("width, tile_docs", [(5, 256), (4, 6)])
def test_groups_match_brute_force_for_any_tile_size(spark, width, tile_docs):
    rows = make_overlapping_documents()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width, tile_docs=tile_docs
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_clusters(rows, width)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    def generate_prefix(seed, n_words):
        return " ".join(generate_text(seed, 104).split()[:n_words])

    rows = [
        (1, generate_prefix(1, 104)),
        (2, generate_prefix(1, 84)),
        (3, generate_prefix(2, 104)),
        (4, generate_prefix(2, 83)),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (5, None), (6, None)])
    deduped_df = deduplicate_by_group(docs, find_near_duplicate_groups(docs))
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, 6, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    words = generate_text(1, 154).split()
    shingle_sets = shingles.build_shingle_sets(
        pa.array([" ".join(words[:124]), " ".join(words[30:])]), 5
    )
    left, right = shingles.compute_min_max_signatures(shingle_sets, permutations=20_000)
    assert (left == right).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.6, 0.6], abs=0.015
    )


def test_min_max_hash_has_lower_variance_than_minhash_of_equal_length():
    shingle_sets = shingles.build_shingle_sets(pa.array(["a b c", "b c d"]), 1)
    left, right = shingles.compute_min_max_signatures(shingle_sets, permutations=20_000)
    min_matches, max_matches = (left == right).reshape(2, -1).astype(float)
    assert np.var(min_matches + max_matches) < 0.8 * np.var(
        min_matches[::2] + min_matches[1::2]
    )
