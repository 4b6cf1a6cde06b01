import sys
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from answerloom.llm import bpe
from answerloom.llm.queries import token_round_trip
from answerloom.llm.splitting import SPLIT_PATTERN, library_splitter
from tests.compare import assert_same_rows, connect, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan

FRAGMENTS = [
    "a",
    "the",
    "ing",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "1",
    "00",
    "!",
    "==",
    "<|endoftext|>",
    "\N{ROCKET}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{HIRAGANA LETTER NO}",
]


def packed(ids):
    return np.array(ids, bpe.ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def deep_trees(ranks):
    return [
        bpe.TreeCodec(ranks, library_splitter(), *leaf_sizes)
        for leaf_sizes in ((1, 1), (7, 3))
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_tree_codec_matches_tiktoken_across_leaf_sizes(
    deep_trees, library_encoding, text
):
    for codec in deep_trees:
        ids = codec.encode(text)
        assert ids == packed(library_encoding.encode_ordinary(text))
        assert codec.decode(ids) == text.encode()


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_encode_matches_tiktoken_for_any_merge_order(tokens, text):
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    reference = tiktoken.Encoding(
        "test", pat_str="[ab]+", mergeable_ranks=ranks, special_tokens={}
    )
    codec = bpe.TreeCodec(ranks, library_splitter(), piece_leaf_size=1)
    assert codec.encode(text) == packed(reference.encode_ordinary(text))


@pytest.mark.parametrize("neighbour", ["a", "1", "!"])
def test_pretokenization_matches_tiktoken_across_unicode(neighbour):
    vocab = [
        prefix + bytes([byte])
        for prefix in (b"", neighbour.encode())
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode, 101),
    ]
    text = "".join(f"{neighbour}{chr(code_point)}\n" for code_point in code_points)
    ids = np.frombuffer(
        bpe.TreeCodec(ranks, library_splitter()).encode(text), bpe.ID_TYPE
    )
    np.testing.assert_array_equal(ids, reference.encode_ordinary(text))


def test_encode_decode_round_trips_every_row(spark, ranks, library_encoding):
    long_texts = [
        "a" * 20_001,
        " " + "ab" * 3000,
        "x" + " " * 10_001 + "y",
        "many short words " * 30_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        (3, "plain"),
        (3, "plain"),
    ]
    encoded = bpe.encode(documents(spark, rows), ranks)
    expected = [
        (id_, library_encoding.encode_ordinary(text or "")) for id_, text in rows
    ]
    assert_same_rows(
        encoded.collect(),
        [(id_, packed(token_ids), len(token_ids)) for id_, token_ids in expected],
    )
    assert_same_rows(
        bpe.decode(encoded, ranks).collect(),
        [(id_, (text or "").encode()) for id_, text in rows],
    )
    assert bpe.encode(documents(spark, []), ranks, round_trip=True).collect() == []


def test_decode_rejects_unknown_token_id(deep_trees):
    with pytest.raises(IndexError):
        deep_trees[0].decode(packed([60_000]))


def test_token_round_trip_digests_match_tiktoken_without_shuffle(
    spark, library_encoding
):
    expected = []
    for id_, text in (
        connect(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ):
        ids = library_encoding.encode_ordinary(text)
        expected.append(
            (
                id_,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    digests = token_round_trip(spark, data_dir("sf0.001"))
    assert_same_rows(digests.collect(), expected)
    assert "Exchange" not in get_executed_plan(digests)
