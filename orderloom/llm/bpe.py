"""Byte-level byte-pair encoding (BPE) and decoding.

Pre-tokenized pieces are bucketed by length into padded matrices, one piece per row. Each iteration
merges the leftmost lowest-rank pair in every row and drops the rows that have no merges left.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.columns import BATCH_BYTES, map_texts
from orderloom.llm.word_cache import WordCache

# GPT-2 pre-tokenization: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = np.iinfo(np.int32).max

# Matrix merging is quadratic in row width, so longer pieces use a heap with the same merge order.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file where each line holds a base64-encoded token, a space and its rank."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, encoding each match of ``pattern`` independently.

    A token's rank is its id, and ``ranks`` must contain every single byte. There are no special
    tokens. Null or empty text yields an empty array, and text is never truncated. Rows and other
    columns pass through unchanged, except that an existing ``output_column`` is overwritten.
    """
    encoder = _broadcast_encoder(docs.sparkSession, ranks, pattern)
    ids = map_texts(
        F.col(text_column), lambda texts: encoder.value(texts), "array<int>"
    )
    return docs.withColumn(output_column, ids)


def decode(
    rows: DataFrame,
    ranks: Mapping[bytes, int],
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode token ids into a binary column. Cast it to string to get the text.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    decoder = _build_decoder(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in arrays.iter_batch_slices(
                id_lists.offsets.to_numpy(), BATCH_BYTES
            ):
                yield decoder(id_lists[batch_slice])

    return rows.withColumn(
        output_column, F.arrow_udf(decode_batches, "binary")(ids_column)
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, equivalent to :func:`encode` followed by :func:`decode`.

    Running both in one UDF uses one Python worker per task instead of two.
    """
    encoder = _broadcast_encoder(docs.sparkSession, ranks, pattern)
    decoder = _build_decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.value(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    result_struct = map_texts(
        F.col(text_column), round_trip, "token_ids array<int>, decoded binary"
    )
    output_columns = {
        name: F.col("token_ids")[name] for name in ("token_ids", "decoded")
    }
    return docs.withColumn("token_ids", result_struct).withColumns(output_columns)


def _broadcast_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Broadcast:
    encoder = Encoder(ranks, pattern)
    return spark.sparkContext.broadcast(
        WordCache(encoder) if pattern == SPLIT_PATTERN else encoder
    )


def _build_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        tokens = vocab.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
        )
        return pc.binary_join(arrays.to_list_array(tokens, offsets), b"")

    return decode_ids


class MergeTable:
    """Linear-probing hash table that maps a pair of adjacent token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = self._next(slots[~inserted])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_MERGE`` if there is none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys >= 0) & (probed_keys != keys[pending])]
            slots[pending] = self._next(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * arrays.GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Encoder:
    """BPE encoder that converts an array of byte strings to an array of token id lists."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pairs = MergeTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = pattern

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        find_matches = regex.compile(self._pattern).finditer
        pieces, piece_offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for match in find_matches(text.decode(errors="surrogateescape")):
                pieces.append(match[0].encode(errors="surrogateescape"))
            piece_offsets.append(len(pieces))
        ids, offsets = self._encode_pieces(pieces)
        return arrays.to_list_array(ids, offsets[piece_offsets])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets. Ids are staged at each piece's byte offset, then packed."""
        data, offsets = arrays.flatten_bytes(pa.array(pieces, pa.binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), NO_MERGE, np.int32)

        piece_ids = np.array(
            [self._ranks.get(piece, NO_MERGE) for piece in pieces], np.int32
        )
        in_vocab = piece_ids != NO_MERGE
        ids[starts[in_vocab]] = piece_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width + 1) < lengths[rows, None]
            byte_indices = arrays.concat_ranges(starts[rows], lengths[rows])
            matrix = np.full(valid_mask.shape, NO_MERGE, np.int32)
            matrix[valid_mask] = self._byte_ids[data[byte_indices]]
            ids[byte_indices] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged_ids = self._merge_long(pieces[row])
            ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids

        is_used = ids != NO_MERGE
        return ids[is_used], arrays.lengths_to_offsets(is_used)[offsets]

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. Rows must be padded with at least one ``NO_MERGE``."""
        result = np.full_like(tokens, NO_MERGE)
        original_rows = np.arange(len(tokens))
        ranks = self._pairs(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != NO_MERGE
            result[original_rows[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
            tokens, ranks, original_rows, merge_pos, merged_ids = (
                values[can_merge]
                for values in (tokens, ranks, original_rows, merge_pos, merged_ids)
            )

            is_before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos] = merged_ids
            for pair_pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, pair_pos] = self._pairs(
                    tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
                )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece in O(n log n) using a heap and a linked list of token start offsets."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := next_start[next_start[start]]) <= size:
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[piece[pos:end]]
            for pos, end in enumerate(next_start[:size])
            if end
        ]
