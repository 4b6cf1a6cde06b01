import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from answerloom.llm import token_alignment
from answerloom.llm.queries import (
    ALIGNED_FILES,
    load_default_tokenizer_pair,
    tokenizer_alignment,
)
from answerloom.llm.token_alignment import align_tokens
from answerloom.llm.tokenizer_pair import NO_EQUIVALENT_ID, TokenizerPair
from tests.compare import assert_same_rows, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_sentences
from tests.support import get_executed_plan, collect_tuples

A_FILE, B_FILE = (
    str(Path(os.environ["TOKENIZER_DIR"], name)) for name in ALIGNED_FILES
)
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
RESULT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@pytest.fixture(scope="module")
def tokenizers():
    return load_default_tokenizer_pair()


@pytest.fixture(scope="module")
def byte_level():
    tokenizer = Tokenizer.from_file(A_FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def plain_alignment(ranks, byte_level):
    """Return a reference aligner that computes the expected rows and pair counts.

    It tokenizes each full text with the tokenizer libraries and compares the tokens' byte ranges.
    """
    sp_model = SentencePieceProcessor(model_file=B_FILE)
    a_bytes_by_id = {id_: token for token, id_ in ranks.items()}

    def get_b_bytes(id_):
        piece = sp_model.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(id_)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def build_groups(text):
        encodings = [
            (
                byte_level.encode(f" {text}", add_special_tokens=False).ids,
                a_bytes_by_id.get,
            )
        ]
        encodings.append((sp_model.encode(text or ""), get_b_bytes))
        if not text or any(
            b"".join(map(decode, ids)) != f" {text}".encode()
            for ids, decode in encodings
        ):
            return []
        a, b = (
            dict(zip(pairwise([0, *accumulate(len(decode(id_)) for id_ in ids)]), ids))
            for ids, decode in encodings
        )
        shared_ends = {end for _, end in a} & {end for _, end in b}
        groups = [({}, {}) for _ in shared_ends]
        for side, tokens in enumerate((a, b)):
            for (span, id_), group_idx in zip(
                tokens.items(),
                accumulate([end in shared_ends for _, end in tokens], initial=0),
            ):
                groups[group_idx][side][span] = id_
        return groups

    def align(rows):
        groups_by_doc = [build_groups(text) for _, text in rows]
        links_by_doc = [
            [
                (a[x], b[y])
                for a, b in groups
                for x in a
                for y in b
                if x[0] < y[1] and y[0] < x[1]
            ]
            for groups in groups_by_doc
        ]
        pair_counts = Counter(link for links in links_by_doc for link in links)
        max_count_by_b = {
            b: count for (_, b), count in reversed(pair_counts.most_common())
        }
        results = [
            (
                id_,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(links),
                sum(pair_counts[link] == max_count_by_b[link[1]] for link in links),
                sum(map(pair_counts.get, links)),
                ";".join(
                    "|".join(",".join(map(str, side.values())) for side in group)
                    for group in groups
                ),
            )
            for (id_, _), groups, links in zip(rows, groups_by_doc, links_by_doc)
        ]
        return results, [
            (a, b, count, count == max_count_by_b[b])
            for (a, b), count in pair_counts.items()
        ]

    return align


def make_adversarial_texts(n_texts):
    rng = random.Random(n_texts)
    fragments = [
        *"aab0.'\n\t\xa0\x00",
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "\N{ROCKET}",
        "\N{IDEOGRAPHIC SPACE}",
        "\xe9",
        "<s>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(n_texts)
    ]


def test_per_word_encoding_matches_full_text_encoding(tokenizers, byte_level):
    texts = [
        *make_adversarial_texts(3000),
        "a <|endoftext|> b",
        " " * 5000,
        "x" * 50_000,
    ]
    a_tokens, _ = tokenizers.encoder()(pa.array(texts))
    expected = [
        byte_level.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert a_tokens.counts.tolist() == list(map(len, expected))
    assert a_tokens.ids.tolist() == [id_ for ids in expected for id_ in ids]


def test_invalid_utf8_yields_no_tokens_and_does_not_affect_other_texts(tokenizers):
    encode = tokenizers.encoder()
    texts = [text.encode() for text in make_adversarial_texts(500)]
    for baseline, actual in zip(
        encode(pa.array(texts)), encode(pa.array([*texts, b"caf\xe9"]))
    ):
        assert (actual.ids.tolist(), actual.counts.tolist()) == (
            baseline.ids.tolist(),
            [*baseline.counts, 0],
        )


def test_identity_map_covers_all_shared_tokens(tokenizers):
    a_vocab = tokenizers.a.entries.to_pylist()
    b_vocab = tokenizers.b.entries.to_pylist()
    shared_tokens = set(a_vocab) & set(b_vocab)
    mapped_tokens = [
        None if b_id == NO_EQUIVALENT_ID else b_vocab[b_id] for b_id in tokenizers.twins
    ]
    assert mapped_tokens == [
        token if token in shared_tokens else None for token in a_vocab
    ]


def test_edge_case_rows_match_reference_for_any_frequent_pair_limit(
    spark, tokenizers, plain_alignment, monkeypatch
):
    monkeypatch.setattr(token_alignment, "_VECTORS_PER_SUM", 2)
    monkeypatch.setattr(token_alignment, "_PAIRS_PER_TALLY", 50)
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 8000)
    lossy_text = f"a{SPACE_MARKER}b"
    special_token_text = "<|endoftext|> </s><unk><0x41>"
    texts = [
        *EDGE_CASE_TEXTS,
        lossy_text,
        special_token_text,
        "a" * 999,
        random_sentences(random.Random(0), 300),
        *make_adversarial_texts(300),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, "another text"), (None, "no id")]
    expected, pair_counts = plain_alignment(rows)
    alignment = align_tokens(documents(spark, rows), tokenizers)
    for max_frequent_pairs in (0, 40, 10**6):
        actual_df = alignment.groups().join(
            alignment.link_scores(max_frequent_pairs), "row_key"
        )
        assert_same_rows(collect_tuples(actual_df.select(RESULT_COLUMNS)), expected)
    assert_same_rows(collect_tuples(alignment.pair_counts()), pair_counts)
    assert expected[texts.index(lossy_text)][1:] == (0, 0, 0, 0, 0, 0, "")
    assert "Exchange" not in get_executed_plan(alignment.groups()) + get_executed_plan(
        alignment.link_scores()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "the")]])
def test_handles_tables_without_rows_tokens_or_irregular_groups(
    spark, tokenizers, plain_alignment, rows
):
    alignment = align_tokens(documents(spark, rows), tokenizers)
    actual_df = alignment.groups().join(alignment.link_scores(), "row_key")
    assert (
        sorted(collect_tuples(actual_df.select(RESULT_COLUMNS)))
        == plain_alignment(rows)[0]
    )


def test_tokenizer_alignment_query_matches_reference(spark, plain_alignment):
    input_dir = Path(data_dir("sf0.001"))
    table = pq.read_table(input_dir / "documents.parquet")
    expected, _ = plain_alignment(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected_hashed = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert_same_rows(
        collect_tuples(tokenizer_alignment(spark, str(input_dir))), expected_hashed
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(Path(A_FILE).with_name("word_bpe_49k.json"), B_FILE)
