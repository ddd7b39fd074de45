"""Exact substring deduplication across documents, using suffix arrays.

A window is any ``length`` consecutive bytes of a document. Its anchor is its minimizer, the
smallest hash of the n-grams within it, so identical windows always share an anchor and adjacent
windows usually do. The job has four stages:

1. Hash-partition the documents into chunks of a few megabytes, and count anchors across chunks.
2. Assign a route (a shard and a lane within it) to each anchor found in multiple documents.
3. Extract passages (consecutive windows with the same route) and shuffle them so that all copies of
   a window reach one shard, whose suffix array finds the windows that occur under a smaller id.
4. Shuffle the duplicate spans back to their chunks and remove those bytes.

Hashes only determine where bytes are compared, so the result is exact. A rare anchor is routed to
the shard of the first chunk that contains it. So are adjacent anchors in duplicated text, which is
therefore shuffled as long passages rather than many overlapping ones. To prevent skew from frequent
text, common anchors are hash-partitioned, hot anchors are partitioned by individual window, and a
chunk sends a passage only for the first document that contains it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.columns import encode_utf8
from orderloom.llm.suffixes import build_lcp_array, build_suffix_array

MAX_DOC_ID = np.iinfo(np.int64).max

# Shards above this size are indexed in multiple passes, each over some lanes (sub-partitions).
INDEX_BYTES = 1 << 20
LANES = 16

# Maximum count for an anchor to be treated as rare, which bounds the load on any one shard.
RARE = 16
# Sentinel route for hot anchors, whose windows are each partitioned by their own hash.
BY_WINDOW = -1

# Number of windows hashed per block, sized to fit in the CPU cache.
HASH_BLOCK_SIZE = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    chunk_bytes: int = 4 << 20,
    frequent: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 text size), ``removed`` (the
    maximal removed spans, each with ``start`` and ``length``) and ``kept`` (the remaining bytes,
    which may be cut mid-character). ``chunk_bytes`` and ``frequent``, the count at which an anchor
    is split as a hot key, affect only performance.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are dropped. Empty
    input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")

    def select_texts() -> DataFrame:
        doc_id = F.col(id_column).cast("long")
        text = encode_utf8(F.col(text_column))
        return docs.select(doc_id.alias("doc_id"), text.alias("text"))

    total_bytes = (
        select_texts().agg(F.zeroifnull(F.sum(F.length("text") + 16))).first()[0]
    )
    deduplicator = _SubstringDeduplicator(
        length, frequent, shards=total_bytes // chunk_bytes + 1
    )

    def group_by_chunk() -> GroupedData:
        """Group texts by chunk. Identical plans let Spark reuse one shuffle for all three reads."""
        chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(deduplicator.shards))
        return select_texts().withColumn("chunk", chunk).groupBy("chunk")

    def cogroup_with_chunks(results: DataFrame) -> PandasCogroupedOps:
        return group_by_chunk().cogroup(results.groupBy("chunk"))

    # Spark would count a method's ``self`` as an argument, hence the lambdas.
    anchor_counts = group_by_chunk().applyInArrow(
        lambda chunk: deduplicator.count_anchors(chunk),
        "bucket long, anchor array<int>, count array<int>, lane array<byte>, chunk long",
    )
    shared_anchors = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket: deduplicator.find_shared(bucket),
        "chunk long, anchor array<int>, route array<int>, bucket long",
    )
    passages = cogroup_with_chunks(shared_anchors).applyInArrow(
        lambda chunk, routes: deduplicator.cut_passages(chunk, routes),
        "shard long, start array<int>, size array<int>, doc_id array<long>, lane array<byte>,"
        " passage array<binary>, chunk long",
    )
    duplicate_spans = passages.groupBy("shard").applyInArrow(
        lambda shard: deduplicator.find_repeated(shard),
        "chunk long, start array<int>, size array<int>",
    )
    return cogroup_with_chunks(duplicate_spans).applyInArrow(
        lambda chunk, spans: deduplicator.remove(chunk, spans),
        "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary",
    )


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """Executor-side stages. Records with the same shuffle key are packed into one row of arrays."""

    length: int
    frequent: int
    shards: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count each distinct anchor in a chunk, reporting 1 if only one document contains it."""
        _, data, offsets = _flatten_chunk(docs)
        _, _, doc_indices, anchors = self._anchor_runs(data, offsets)
        order = anchors.argsort()
        anchors = anchors[order]
        doc_indices = doc_indices[order]
        group_starts = arrays.find_run_starts(anchors)
        min_doc_indices = np.minimum.reduceat(doc_indices, group_starts)
        is_shared = min_doc_indices < np.maximum.reduceat(doc_indices, group_starts)
        counts = np.where(
            is_shared, np.diff(group_starts, append=len(anchors)), 1
        ).astype(np.int32)
        anchors = anchors[group_starts]
        records = {
            "bucket": anchors >> 32,
            "anchor": anchors.astype(np.int32),
            "count": counts,
            "lane": (min_doc_indices % LANES).astype(np.int8),
        }
        return _with_source_key(_pack_records(pa.table(records)), docs, "chunk")

    def find_shared(self, packed_counts: pa.Table) -> pa.Table:
        """Return, per chunk, the routes of this bucket's anchors found in multiple documents."""
        records = _unpack_records(packed_counts)
        anchors, inverse = np.unique_inverse(_get_anchor_keys(records))
        counts = np.bincount(inverse, records["count"].to_numpy())
        routes = np.full(len(anchors), MAX_DOC_ID)
        local_routes = records["chunk"].to_numpy() * LANES + records["lane"].to_numpy()
        np.minimum.at(routes, inverse, local_routes)
        routes = np.where(
            counts <= RARE, routes, self._spread(anchors.astype(np.uint64))
        )
        routes[counts >= self.frequent] = BY_WINDOW

        is_shared = counts[inverse] > 1
        shared = records.select(["chunk", "anchor"]).filter(is_shared)
        shared = shared.append_column(
            "route", pa.array(routes[inverse[is_shared]], pa.int32())
        )
        return _with_source_key(_pack_records(shared), packed_counts, "bucket")

    def cut_passages(self, docs: pa.Table, packed_routes: pa.Table) -> pa.Table:
        """Extract a chunk's passages by shard. Duplicates within the chunk are sent without text."""
        doc_ids, data, offsets = _flatten_chunk(docs)
        starts, sizes, doc_indices, routes = self._passages(
            data, offsets, _unpack_records(packed_routes)
        )
        ids = doc_ids.fill_null(MAX_DOC_ID).to_numpy()[doc_indices]
        passages = _dictionary_encode_spans(data, starts, sizes)
        is_first = ids == _find_min_doc_ids(passages, ids)[passages.indices.to_numpy()]
        dup_starts, dup_sizes = _merge_spans(
            starts[~is_first], sizes[~is_first], offsets
        )

        starts, sizes, ids, routes = (
            arr[is_first] for arr in (starts, sizes, ids, routes)
        )
        is_hot = routes == BY_WINDOW
        routes[is_hot] = self._spread(
            arrays.hash_spans(data, starts[is_hot], sizes[is_hot])
        )
        shards, lanes = np.divmod(routes, LANES)
        candidate_records = _build_span_columns("shard", shards, starts, sizes) | {
            "doc_id": ids,
            "lane": lanes.astype(np.int8),
            "passage": passages.filter(is_first).dictionary_decode(),
        }
        local_shard = np.full(len(dup_starts), docs["chunk"][0].as_py())
        duplicate_records = _build_span_columns(
            "shard", local_shard, dup_starts, dup_sizes
        )
        records = [pa.table(candidate_records), pa.table(duplicate_records)]
        return _with_source_key(
            _pack_records(pa.concat_tables(records, promote_options="default")),
            docs,
            "chunk",
        )

    def find_repeated(self, packed_passages: pa.Table) -> pa.Table:
        """Return, per chunk, the spans of a shard's passages that occur in an earlier document."""
        records = _unpack_records(packed_passages)
        duplicates = [
            records.filter(records["passage"].is_null()).select(
                ["chunk", "start", "size"]
            )
        ]
        n_passes = min(records["passage"].nbytes // INDEX_BYTES + 1, LANES)
        records = records.filter(records["passage"].is_valid())
        pass_ids = records["lane"].to_numpy().astype(np.int64) % n_passes
        duplicates += [
            self._search(records.filter(pass_ids == i)) for i in np.unique(pass_ids)
        ]
        return _pack_records(pa.concat_tables(duplicates))

    def remove(self, docs: pa.Table, packed_spans: pa.Table) -> pa.Table:
        """Remove the duplicate spans from a chunk's documents."""
        doc_ids, data, offsets = _flatten_chunk(docs)
        records = _unpack_records(packed_spans)
        starts, sizes = _merge_spans(
            records["start"].to_numpy(), records["size"].to_numpy(), offsets
        )
        span_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - offsets[arrays.offsets_to_row_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [relative_starts, sizes], ["start", "length"]
        )
        remaining = np.delete(data, arrays.concat_ranges(starts, sizes))
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    remaining, offsets - arrays.lengths_to_offsets(sizes)[span_offsets]
                ),
            }
        )

    def _passages(
        self, data: np.ndarray, offsets: np.ndarray, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, size, document index and route of each passage.

        Anchors divisible by eight start a new passage (content-defined chunking), so copies of a
        text are split at the same boundaries. Passage length is also capped, because periodic text
        has a single anchor throughout.
        """
        runs = self._anchor_runs(data, offsets)
        matches = (
            pc.index_in(runs[-1], pa.array(_get_anchor_keys(shared_anchors)))
            .fill_null(-1)
            .to_numpy()
        )
        starts, n_windows, doc_indices, anchors = (arr[matches >= 0] for arr in runs)
        routes = (
            shared_anchors["route"].to_numpy()[matches[matches >= 0]].astype(np.int64)
        )

        is_start = (anchors % 8 == 0) | (np.diff(doc_indices, prepend=-1) != 0)
        is_start[1:] |= (np.diff(routes) != 0) | (np.diff(starts) != n_windows[:-1])
        first_runs = np.flatnonzero(is_start)
        n_windows = np.add.reduceat(n_windows, first_runs)

        max_windows = np.where(routes[first_runs] == BY_WINDOW, 1, 4 * self.length)
        n_splits = -(-n_windows // max_windows)
        first_runs, n_windows, max_windows = (
            np.repeat(arr, n_splits) for arr in (first_runs, n_windows, max_windows)
        )
        split_offsets = (
            arrays.concat_ranges(np.zeros_like(n_splits), n_splits) * max_windows
        )
        sizes = np.minimum(n_windows - split_offsets, max_windows) + self.length - 1
        return (
            starts[first_runs] + split_offsets,
            sizes,
            doc_indices[first_runs],
            routes[first_runs],
        )

    def _spread(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix64(hashes) % np.uint64(self.shards * LANES)).astype(np.int64)

    def _search(self, records: pa.Table) -> pa.Table:
        passages = records["passage"].combine_chunks().dictionary_encode()
        passage_indices = passages.indices.to_numpy()
        ids = records["doc_id"].to_numpy()
        min_ids = _find_min_doc_ids(passages, ids)
        data, offsets = arrays.flatten_bytes(passages.dictionary)

        # Suffixes that start with the same window are adjacent in the suffix array.
        suffix_array = build_suffix_array(data, offsets)
        group_starts = np.flatnonzero(
            build_lcp_array(data, offsets, suffix_array) < self.length
        )
        suffix_ids = np.repeat(min_ids, np.diff(offsets))[suffix_array]
        group_min_ids = np.minimum.reduceat(suffix_ids, group_starts)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            suffix_array[
                suffix_ids
                > np.repeat(group_min_ids, np.diff(group_starts, append=len(data)))
            ]
        ] = True
        starts, n_windows = arrays.runs(is_duplicate, offsets)

        # Remove only these runs from a passage's first document, and all of it from later ones.
        is_first = ids == min_ids[passage_indices]
        run_offsets = np.searchsorted(starts, offsets)
        run_counts = np.diff(run_offsets)[passage_indices] * is_first
        rows = np.repeat(np.arange(len(ids)), run_counts)
        run_indices = arrays.concat_ranges(run_offsets[passage_indices], run_counts)
        spans = _build_span_columns(
            "chunk",
            records["chunk"].to_numpy()[rows],
            records["start"].to_numpy()[rows]
            + starts[run_indices]
            - offsets[passage_indices[rows]],
            n_windows[run_indices] + self.length - 1,
        )
        return pa.concat_tables(
            [pa.table(spans), records.select(list(spans)).filter(~is_first)]
        )

    def _anchor_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, window count, document index and anchor of each same-anchor run.

        An anchor key holds its aggregation bucket in the high bits and its hash in the low 32. The
        bucket count scales with the corpus, which keeps hash collisions rare at any size.
        """
        ngram_size = max(1, 2 * self.length // 3 - 1)
        n_windows = max(0, len(data) - self.length + 1)
        last_starts = offsets[1:] - self.length
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[np.maximum(last_starts + 1, offsets[:-1])] = True

        words = arrays.sliding_uint64(data)
        minimizers = [np.zeros(0, np.uint64)]
        for block_start in range(0, n_windows, HASH_BLOCK_SIZE):
            scan_start = max(0, block_start - 1)
            end = min(block_start + HASH_BLOCK_SIZE, n_windows)
            ngram_hashes = _hash_ngrams(
                words[scan_start : end + self.length - 1], ngram_size
            )
            min_hashes = _sliding_minimum(ngram_hashes, self.length - ngram_size + 1)
            is_start[scan_start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
            minimizers.append(
                min_hashes[block_start - scan_start :][is_start[block_start:end]]
            )

        starts = np.flatnonzero(is_start[:n_windows])
        doc_indices = arrays.offsets_to_row_indices(np.searchsorted(starts, offsets))
        anchors = arrays.mix64(np.concatenate(minimizers)) % np.uint64(
            self.shards // 2 + 1 << 32
        )
        runs = (
            starts,
            np.diff(starts, append=n_windows),
            doc_indices,
            anchors.astype(np.int64),
        )
        in_one_document = starts <= last_starts[doc_indices]
        return tuple(arr[in_one_document] for arr in runs)


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes, given the 64-bit word at each byte position."""
    count = len(words) - ngram_size + 1
    mixed = (words & arrays.LOW_BYTE_MASKS[min(ngram_size, 8)]) * arrays.GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(0, ngram_size - 8)]:
        hashes += mixed[offset : offset + count]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _flatten_chunk(docs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a chunk's ids, bytes and offsets, sorted to be independent of input row order."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs["doc_id"].combine_chunks(), *arrays.flatten_bytes(
        docs["text"].combine_chunks()
    )


def _dictionary_encode_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.DictionaryArray:
    """Extract short byte spans as a dictionary-encoded array."""
    width = sizes.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    encoded_blocks = []
    for block_start in range(0, len(starts), HASH_BLOCK_SIZE):
        block = slice(block_start, block_start + HASH_BLOCK_SIZE)
        span_bytes = windows[starts[block]][np.arange(width) < sizes[block, None]]
        spans = arrays.to_binary_array(
            span_bytes, arrays.lengths_to_offsets(sizes[block])
        )
        encoded_blocks.append(spans.dictionary_encode())
    return pa.chunked_array(
        encoded_blocks, pa.dictionary(pa.int32(), pa.binary())
    ).combine_chunks()


def _find_min_doc_ids(passages: pa.DictionaryArray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(passages.dictionary), MAX_DOC_ID)
    np.minimum.at(min_ids, passages.indices.to_numpy(), ids)
    return min_ids


def _merge_spans(
    starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document."""
    order = starts.argsort()
    starts = starts[order].astype(np.int64)
    max_ends = np.maximum.accumulate(starts + sizes[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] + np.isin(starts[1:], offsets) > max_ends[:-1]
    return (
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]] - starts[is_boundary[:-1]],
    )


def _build_span_columns(
    name: str, shuffle_keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    return {
        name: shuffle_keys,
        "start": starts.astype(np.int32),
        "size": sizes.astype(np.int32),
    }


def _pack_records(records: pa.Table) -> pa.Table:
    """Group by the first column and collect each remaining column into an array."""
    records = records.take(records[0].to_numpy().argsort(kind="stable"))
    group_starts = arrays.find_run_starts(records[0].to_numpy())
    offsets = np.append(group_starts, len(records))
    list_columns = [
        arrays.to_list_array(column.combine_chunks(), offsets)
        for column in records.columns[1:]
    ]
    return pa.table(
        [records[0].take(group_starts), *list_columns], records.column_names
    )


def _unpack_records(packed: pa.Table) -> pa.Table:
    parent_indices = pc.list_parent_indices(packed[1].combine_chunks())
    columns = [
        (
            pc.list_flatten(column)
            if pa.types.is_list(column.type)
            else column.take(parent_indices)
        )
        for column in packed.columns
    ]
    return pa.table(columns, packed.column_names)


def _with_source_key(packed: pa.Table, source_group: pa.Table, key: str) -> pa.Table:
    """Append the source group's key to the packed records as a constant column."""
    return packed.append_column(key, pa.repeat(source_group[key][0], len(packed)))


def _get_anchor_keys(records: pa.Table) -> np.ndarray:
    return records["bucket"].to_numpy() << 32 | records["anchor"].to_numpy().view(
        np.uint32
    )
