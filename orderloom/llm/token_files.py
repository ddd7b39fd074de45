"""Read and write a corpus as bit-packed token files.

The output directory holds the token files (see :mod:`orderloom.llm.bit_packing`) and ``manifest``,
a Parquet table listing each file with its global token offset. Every task attempt writes unique
file names and only successful attempts enter the manifest, so retries after executor loss are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import arrays
from orderloom.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    required_bit_width,
)
from orderloom.llm.columns import iter_text_batch_slices, encode_utf8
from orderloom.llm.word_cache import WordCache
from orderloom.operators.ranking import running_totals
from orderloom.sources.files import Location
from orderloom.sources.scratch import materialize

TOKENIZER_CALL_BYTES = 2048
READ_BATCH_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    word_by_word: bool = False,
    file_tokens: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each and write them in document id order.

    ``tokenizer_path`` is a Hugging Face tokenizers JSON file, and ``folder`` is a new or empty
    directory that executors can open with pyarrow. Files roll over once they reach ``file_tokens``.
    ``word_by_word`` is several times faster, but needs a tokenizer that :class:`WordCache` supports.
    Returns the manifest: ``file``, ``start``, ``n_tokens`` and ``n_docs``.

    Null or empty text is stored as just the EOS token, and text is never truncated.
    Null ids sort first. Rows with duplicate ids are all stored, in a deterministic order. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names("*"):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bit_width = required_bit_width(max(eos_id, *tokenizer.get_vocab().values()) + 1)
    encode = partial(_encode, tokenizer)
    encoder = spark.sparkContext.broadcast(
        WordCache(encode) if word_by_word else encode
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        file_system.create_dir(root)
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_text_batch_slices(batch["text"])
        )
        for first_block in blocks:
            file_name = f"{uuid.uuid4().hex}.tokens"
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, bit_width)
                for block in chain([first_block], blocks):
                    ids, offsets = arrays.flatten_lists(encoder.value(block["text"]))
                    ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                    writer.add_block(
                        block["doc_id"], ids_with_eos, np.diff(offsets) + 1
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            counts = {"n_tokens": [writer.n_tokens], "n_docs": [writer.n_docs]}
            yield pa.record_batch(
                {"place": first_block["place"][:1], "file": [file_name], **counts}
            )

    sorted_docs = (
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            encode_utf8(F.col(text_column)).alias("text"),
        )
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("place", F.monotonically_increasing_id())
    )
    files = sorted_docs.mapInArrow(
        write_partition, "place long, file string, n_tokens long, n_docs long"
    )
    end_offsets = running_totals(
        materialize(files), [], [F.col("place")], {"end": F.col("n_tokens")}
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    end_offsets.select("file", start, "n_tokens", "n_docs").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, with its global token offset as ``start``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. With ``as_bytes``, ``token_ids`` is a single
    binary value of little-endian 32-bit integers instead of an array.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_start, reader in _open_files(folder, batches):
            for doc_ids, offsets, ids in reader.documents(READ_BATCH_TOKENS):
                if as_bytes:
                    tokens = arrays.to_binary_array(
                        ids.astype("<u4"), 4 * (offsets - offsets[0])
                    )
                else:
                    tokens = arrays.to_list_array(ids, offsets - offsets[0])
                columns = [doc_ids, file_start + offsets[:-1], np.diff(offsets), tokens]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

    manifest = read_manifest(spark, folder)
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.repartitionByRange(max(1, manifest.count()), "start").mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as rows of ``start`` and ``token_ids``.

    Only files that overlap the range are opened. Offsets past the end of the corpus are ignored.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_start, reader in _open_files(folder, batches):
            end = min(stop - file_start, reader.doc_starts[-1])
            for offset in range(max(start - file_start, 0), end, READ_BATCH_TOKENS):
                ids = reader.tokens(offset, min(offset + READ_BATCH_TOKENS, end))
                yield pa.record_batch(
                    {"start": [file_start + offset], "token_ids": [ids]}
                )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    files = read_manifest(spark, folder).filter(overlaps)
    return files.repartitionByRange(max(1, files.count()), "start").mapInArrow(
        read_partition, "start long, token_ids array<int>"
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Tokenize each text independently, batching short texts into one pretokenized call."""
    ids, lengths = [], []
    for rows in arrays.iter_batch_slices(
        arrays.flatten_bytes(texts)[1], TOKENIZER_CALL_BYTES
    ):
        batch = [text.decode(errors="replace") for text in texts[rows].to_numpy(False)]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return arrays.to_list_array(
        np.array(ids, np.int32), arrays.lengths_to_offsets(np.concatenate(lengths))
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)
    )


def _open_files(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, TokenFileReader]]:
    file_system, root = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
            yield entry["start"], TokenFileReader(stream)
