"""Word-level tokenization cache, so that a worker tokenizes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    hash_spans,
    to_list_array,
)

SLOT_BITS = 22


class WordCache:
    """Caches an encoder that maps an array of byte strings to an array of token id lists.

    Texts are split where whitespace follows a visible character, and where punctuation follows a
    letter. Token ids are unaffected as long as the tokenizer also splits at those boundaries and
    has no special handling for the start of a text.

    When broadcast, the cache persists across all the tasks that a worker runs for a stage. It is
    cleared when the cached words and token ids exceed ``max_bytes``.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 40 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._rows: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        token_ids, word_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_list_array(
            token_ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Hash collisions overwrite a slot and only cause a miss."""
        if (
            self._rows is None
            or self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._rows = np.zeros(1 << SLOT_BITS, np.int32)
            self._words, self._ids = pa.array([b""]), pa.array(
                [[]], pa.list_(pa.int32())
            )
        data, offsets = flatten_bytes(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) >> np.uint64(
            64 - SLOT_BITS
        )
        rows = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(words, self._words.take(rows)))
        if len(misses):
            rows[misses] = len(self._ids) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(words.take(misses))])
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._rows[slots[misses]] = rows[misses]
        return self._ids.take(rows)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over the positions before each byte and after the last."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # Characters from U+00C0 to U+07FF are never whitespace and take two bytes in UTF-8.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (
        (data == ord(","))
        | (data == ord("."))
        | (data == ord("!"))
        | (data == ord("?"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punct[1:]
    )
    return is_boundary
