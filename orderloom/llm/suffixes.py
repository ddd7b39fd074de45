"""Generalized suffix array construction for byte strings, using two-stage sorting.

Following Itoh and Tanaka (1999), only S-type suffixes (those smaller than their successor) are
sorted directly. The order of the L-type suffixes is induced in one scan of the first-byte buckets.
Each suffix ends with its own string, so common prefixes never cross string boundaries.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm import arrays


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all positions of ``data`` sorted by suffix. Every string must be non-empty."""
    is_s_type = _is_s_type(data, offsets)
    s_suffixes = _radix_sort_suffixes(
        data, _get_suffix_lengths(offsets), np.flatnonzero(is_s_type)
    )

    # Within each bucket, L-type suffixes come before S-type suffixes.
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[arrays.concat_ranges(s_starts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[arrays.concat_ranges(bucket_heads, counts)] = suffixes[
            first_bytes.argsort(kind="stable")
        ]
        bucket_heads[:] += counts

    follows_l_type = np.roll(~is_s_type, 1)
    follows_l_type[offsets[:-1]] = False
    append_to_buckets(offsets[1:] - 1)
    for byte in range(256):
        scan_start, bucket_end = bucket_offsets[byte : byte + 2]
        while scan_start < bucket_end:
            scan_end = (
                bucket_heads[byte]
                if bucket_heads[byte] < s_starts[byte]
                else bucket_end
            )
            scanned = suffix_array[scan_start:scan_end]
            append_to_buckets(scanned[follows_l_type[scanned]] - 1)
            scan_start = scan_end
    return suffix_array


def build_lcp_array(
    data: np.ndarray, offsets: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor."""
    words = arrays.sliding_uint64(data)
    suffix_lengths = _get_suffix_lengths(offsets)[suffix_array]
    max_lcp = np.minimum(suffix_lengths, np.roll(suffix_lengths, 1))
    lcp = np.zeros(len(suffix_array), np.int32)
    pending = np.arange(1, len(suffix_array))
    depth = 0
    while len(pending):
        diff_bits = (
            words[suffix_array[pending] + depth]
            ^ words[suffix_array[pending - 1] + depth]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1))
        lcp[pending] += trailing_zeros >> 3
        depth += 8
        pending = pending[(diff_bits == 0) & (max_lcp[pending] > depth)]
    return np.minimum(lcp, max_lcp)


def _get_suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])).astype(
        np.int32
    )


def _is_s_type(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    A run of equal bytes is classified by the byte after it, and end-of-string sorts first.
    """
    deltas = np.diff(data.astype(np.int16), append=np.int16(0))
    deltas[offsets[1:] - 1] = -1
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _radix_sort_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Sort suffixes in place by seven bytes per pass, refining only those that are still tied."""
    words = arrays.sliding_uint64(data)
    tied = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    depth = 0
    while len(tied):
        starts = suffixes[tied]
        # The key's low byte is the remaining suffix length, or 8 if it extends past this key.
        remaining = np.minimum(suffix_lengths[starts] - depth, 8).astype(np.uint8)
        keys = (
            words[starts + depth] & arrays.LOW_BYTE_MASKS[np.minimum(remaining, 7)]
        ).byteswap() | remaining
        order = keys.argsort()
        if depth:
            order = order[
                np.sort(groups[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF
            ]
        suffixes[tied], keys = starts[order], keys[order]

        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:]) & (
            keys.astype(np.uint8) == 8
        )
        tied = tied[still_tied]
        groups = np.cumsum(is_boundary[:-1])[still_tied]
        depth = depth + 7
    return suffixes
