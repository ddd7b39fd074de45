from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import jobs
from orderloom.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from orderloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

EDGE_CASE_TEXT = (
    "ΟΔΟΣ e ́ é İ 's it's  a\xa0 b <|endoftext|> x<|startoftext|>y 12 a!?b.,\n é\n\x1c"
)


def test_packs_ids_with_minimum_bit_width_for_vocabulary():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    assert pack_ids(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31])
def test_every_token_range_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 41)
    assert len(pack_ids(ids, bits)) == -(-41 * bits // 8)
    assert unpack_ids(pack_ids(ids, bits), bits, 41).tolist() == ids.tolist()

    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits)
    for doc_id, block in enumerate(np.split(ids, [13, 14, 30])):
        writer.add_block(pa.array([doc_id]), block, np.array([len(block)]))
    writer.finish()
    reader = TokenFileReader(pa.BufferReader(stream.getvalue()))
    for start in range(42):
        for stop in range(start, 42):
            assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.tokens(40, 42)


def test_reader_rejects_incomplete_file():
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(bytes(100)))


@pytest.mark.parametrize("word_by_word", [False, True])
def test_preserves_document_order_across_files(spread_out, tmp_path, word_by_word):
    tokenizer_path = jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE)
    folder = str(tmp_path)
    long_text = "word " * 220_000
    rows = [
        (None, "no id"),
        (-5, EDGE_CASE_TEXT),
        *enumerate(EDGE_CASE_TEXTS),
        *[(40, long_text)] * 2,
        (41, "z"),
    ]
    docs_df = documents(spread_out, rows[::-1])
    manifest_df = write_token_files(
        docs_df, folder, tokenizer_path, 1, word_by_word=word_by_word, file_tokens=999
    )
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(b"junk")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = [0, *accumulate(map(len, expected_ids))]
    actual = read_token_files(spread_out, folder).toArrow().sort_by("start").to_pydict()
    assert actual["doc_id"] == [doc_id for doc_id, _ in rows]
    assert (actual["start"], actual["token_ids"]) == (offsets[:-1], expected_ids)
    assert max(row.n_tokens for row in manifest_df.collect()) < 2 * 220_000

    chunks = sorted(read_token_range(spread_out, folder, 7, offsets[-1] + 9).collect())
    assert [*chain(*(chunk.token_ids for chunk in chunks))] == [*chain(*expected_ids)][
        7:
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, tokenizer_path, 1)


def test_empty_input_produces_empty_token_dataset(spark, tmp_path):
    tokenizer_path = jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE)
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 1
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
