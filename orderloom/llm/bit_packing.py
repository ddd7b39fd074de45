"""Bit-packed token file format, using the minimum bit width the vocabulary needs.

File layout (all little-endian):

* token ID blocks, least significant bit first; each is byte-aligned and holds whole documents
* block byte offsets, then block token offsets, each with a final end offset (int64)
* document token offsets, with a final end offset (int64)
* document IDs, then their null flags: 1 if the ID is null, otherwise 0 (int64)
* footer: block count, document count, bit width (int64) and the eight magic bytes ``TOKPACK1``
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderloom.llm import arrays

MAGIC = b"TOKPACK1"
FOOTER = "<3q8s"
FOOTER_BYTES = struct.calcsize(FOOTER)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any ID below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack IDs into ``bit_width`` bits each, zero-padding the result to a byte boundary."""
    if len(ids) and not (0 <= ids.min() and int(ids.max()) < 1 << bit_width):
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit in {bit_width} bits"
        )
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    as_bits = np.unpackbits(as_bytes, axis=1, count=bit_width, bitorder="little")
    return np.packbits(as_bits, bitorder="little").tobytes()


def unpack_ids(
    data: bytes, bit_width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` IDs starting at ``bit_offset``."""
    bit_positions = bit_offset + bit_width * np.arange(count)
    words = arrays.sliding_uint64(np.frombuffer(data, np.uint8))[
        bit_positions >> 3
    ].view(np.int64)
    return (words >> (bit_positions & 7) & (1 << bit_width) - 1).astype(np.int32)


class TokenFileWriter:
    """Streaming token file writer that keeps only the index in memory."""

    def __init__(self, stream: pa.NativeFile, bit_width: int):
        self._stream = stream
        self._bits = bit_width
        self._block_bytes: list[int] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []
        self.n_docs = 0
        self.n_tokens = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._block_bytes.append(self._stream.write(pack_ids(token_ids, self._bits)))
        self._lengths.append(lengths)
        # Copy the IDs, since a slice would keep its entire source batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self.n_docs += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = (
            arrays.lengths_to_offsets(self._block_bytes),
            arrays.lengths_to_offsets([lengths.sum() for lengths in self._lengths]),
            arrays.lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        self._stream.write(
            struct.pack(FOOTER, len(self._lengths), self.n_docs, self._bits, MAGIC)
        )


class TokenFileReader:
    """Random-access token file reader. Loads the index on open and reads token bytes on demand."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - FOOTER_BYTES
        footer = (
            stream.read_at(FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, self.bits, _ = struct.unpack(FOOTER, footer)
        section_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs, n_docs]
        )
        index = np.frombuffer(
            stream.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        self._block_bytes, self._block_starts, self.doc_starts, doc_ids, null_flags = (
            np.split(index, section_ends[:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=null_flags != 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"positions {start} to {stop} are not all in the file")
        chunks = [np.zeros(0, np.int32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            byte_offset, bit_offset = divmod(
                (start - self._block_starts[block]) * self.bits, 8
            )
            n_bytes = (bit_offset + count * self.bits + 7) // 8
            data = self._stream.read_at(n_bytes, self._block_bytes[block] + byte_offset)
            chunks.append(unpack_ids(data, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def documents(
        self, batch_size: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document IDs, offsets and token IDs in batches of about ``batch_size`` tokens."""
        for doc_slice in arrays.iter_batch_slices(self.doc_starts, batch_size):
            offsets = self.doc_starts[doc_slice.start : doc_slice.stop + 1]
            yield self.doc_ids[doc_slice], offsets, self.tokens(offsets[0], offsets[-1])
