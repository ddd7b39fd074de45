"""Word shingling, min-max hash signatures, LSH banding and clustering by Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from orderloom.llm import arrays

# Number of shingles permuted or compared per block, to keep the intermediate matrices small.
BLOCK_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words, and a text with no words yields none.
    """
    data, offsets = arrays.flatten_bytes(texts)
    starts, lengths = arrays.runs((data != 0x20) & (data - np.uint8(0x09) > 4), offsets)
    word_hashes = arrays.hash_spans(arrays.ASCII_LOWER[data], starts, lengths)
    word_offsets = np.searchsorted(starts, offsets)

    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        hashes = (hashes + padded[pos : pos + len(hashes)]) * arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)

    shingle_sets = []
    for doc_index, (start, n_words) in enumerate(
        zip(word_offsets, np.diff(word_offsets).tolist())
    ):
        start += doc_index * shingle_size
        sorted_hashes = np.sort(
            hashes[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        shingle_sets.append(
            sorted_hashes[arrays.find_run_starts(sorted_hashes)].view(np.int64)
        )
    return shingle_sets


def compute_min_max_signatures(
    shingle_sets: list[np.ndarray], permutations: int, seed: int = 0
) -> np.ndarray:
    """Return each set's minimum hash under every permutation, followed by its maximum hashes.

    Two signatures match at any position with probability equal to the sets' Jaccard similarity.
    Using both minima and maxima halves the hashing cost for a given signature length and slightly
    reduces the variance (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
    """
    start = np.uint64(seed * permutations + 1)
    random_bits = arrays.mix64(
        (start + np.arange(permutations, dtype=np.uint64)) * arrays.GOLDEN_RATIO_64
    )
    odd_multipliers = random_bits.astype(np.uint32)[:, None] | np.uint32(1)

    signatures = np.zeros((len(shingle_sets), 2, permutations), np.uint32)
    signatures[:, 0] = np.iinfo(np.uint32).max
    for (min_hashes, max_hashes), shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), BLOCK_SIZE):
            permuted = odd_multipliers * shingles[start : start + BLOCK_SIZE].astype(
                np.uint32
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return signatures.reshape(len(shingle_sets), -1)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature's equal-sized LSH bands, salting by position so keys differ by band."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    mixed = arrays.mix64(signatures | position_salts)
    return mixed.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Sets are connected if their Jaccard similarity is at least ``threshold``. All pairs are
    compared, so this is intended for a few hundred sets.
    """
    sizes = np.diff(offsets)
    intersection_sizes = _compute_intersection_sizes(shingles, offsets)
    union_sizes = sizes + sizes[:, None] - intersection_sizes
    adjacency = (
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
    labels = np.arange(len(sizes))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, using only shingles in multiple sets."""
    order = shingles.argsort()
    counts = np.diff(arrays.find_run_starts(shingles[order]), append=len(order))
    set_indices = arrays.offsets_to_row_indices(offsets)[
        order[np.repeat(counts > 1, counts)]
    ]
    columns = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(counts[counts > 1])
    )

    intersection_sizes = np.zeros((len(offsets) - 1,) * 2, np.int64)
    block_offsets = [*arrays.find_run_starts(columns // BLOCK_SIZE), len(columns)]
    for block in map(slice, block_offsets, block_offsets[1:]):
        incidence = np.zeros((len(intersection_sizes), BLOCK_SIZE), np.float32)
        incidence[set_indices[block], columns[block] % BLOCK_SIZE] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
