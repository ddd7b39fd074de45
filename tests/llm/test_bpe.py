import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe, jobs
from orderloom.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, generate_text

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 aab01é漢😀.,!-",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.resolve_vocabulary_path(jobs.RANK_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return reference_encoder(ranks, bpe.SPLIT_PATTERN)


def reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_token_ids_match_tiktoken_with_and_without_cache(encoder, expected, texts):
    for encode in (encoder, WordCache(encoder)):
        assert encode(pa.array(texts, pa.binary())).to_pylist() == [
            *map(expected, texts)
        ]


def test_merges_leftmost_pair_first_for_any_piece_length(encoder, expected):
    pieces = generate_text(1, 3000).replace(" ", ""), "a" * 9000, "=" * 999
    texts = [piece[:size] for size in [*range(300), 9000] for piece in pieces]
    assert encoder(pa.array(texts, pa.binary())).to_pylist() == [*map(expected, texts)]


def test_supports_ranks_not_in_merge_order():
    rng = random.Random(0)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(tokens + [bytes([n]) for n in range(256)])
    }
    texts = [
        "".join(rng.choices("ab", k=size)) for size in [*range(9)] * 20 + [*range(400)]
    ]
    encoded = bpe.Encoder(ranks, ".+")(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [*map(reference_encoder(ranks, ".+"), texts)]


def test_cache_eviction_does_not_change_token_ids(encoder, expected):
    cache = WordCache(encoder, max_bytes=2000)
    for text in (generate_text(seed % 3, 40) for seed in range(7)):
        assert cache(pa.array([text])).to_pylist() == [expected(text)]


def in_two_passes(docs, ranks):
    return bpe.decode(bpe.encode(docs, ranks), ranks)


@pytest.mark.parametrize(
    "round_trip, passes", [(in_two_passes, 2), (bpe.encode_and_decode, 1)]
)
def test_dataframe_round_trips_without_shuffle(
    spark, ranks, expected, round_trip, passes
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 200_000)),
        (50, "again"),
        (50, "again"),
    ]
    docs = documents(spark, rows)
    decoded_df = round_trip(docs, ranks)
    assert decoded_df.columns == [*docs.columns, "decoded"]
    assert [
        (row.doc_id, row.token_ids, row.decoded.decode())
        for row in decoded_df.collect()
    ] == [(doc_id, expected(text), text or "") for doc_id, text in rows]
    assert "Exchange" not in executed_plan(decoded_df)
    assert executed_plan(decoded_df).count("ArrowEvalPython") == passes
    assert round_trip(documents(spark, []), ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [[15496, 995], None, [15496, 50256], [-1], [None, 0]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(tokens_df, ranks).collect()]
    assert decoded == [b"Hello world", b"", None, None, None]
