import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from answerloom.llm.queries import sentence_token_counts
from answerloom.llm.token_counts import count_field_tokens, count_tokens
from tests.compare import assert_same_rows, connect, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def reference_token_counts(encoding, text, sections, rule):
    """Return total, cross-section, unassigned and per-section token counts, computed character by character."""
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    section_counts = Counter()
    n_crossing = 0
    offset = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_indices, offset = sorted(
            set(byte_to_char[offset : offset + len(token)])
        ), offset + len(token)
        overlaps = [
            name
            for i in char_indices
            for name, start, end in sections
            if start <= i < end
        ] or [None]
        section_counts[
            {
                "first": overlaps[0],
                "last": overlaps[-1],
                "largest": max(overlaps, key=overlaps.count),
            }[rule]
        ] += 1
        n_crossing += len(set(overlaps)) > 1
    return (
        section_counts.total(),
        n_crossing,
        section_counts[None],
        [(*section, section_counts[section[0]]) for section in sections],
    )


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_assigns_tokens_to_sections_by_rule(spark, ranks, library_encoding, rule):
    rng, rows = random.Random(0), []
    for id_ in range(200):
        text = "".join(
            rng.choices(
                [" international", "a", "\n", "\N{ROCKET}", "\N{HIRAGANA LETTER NO}"],
                k=6,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        rows.append(
            (
                id_,
                text,
                [
                    (str(i), *boundaries[i : i + 2])
                    for i in range(11)
                    if rng.random() < 0.8
                ],
            )
        )
    counts_df = count_tokens(
        documents(spark, rows, SECTIONED_DOCUMENT_SCHEMA),
        ranks,
        col("parts"),
        rule=rule,
    )
    assert_same_rows(
        counts_df.collect(),
        [
            (id_, *reference_token_counts(library_encoding, *row, rule))
            for id_, *row in rows
        ],
    )


def test_line_token_counts_sum_to_document_total(spark, ranks, library_encoding):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a line\n\n" * 70_000]),
        (None, "no id"),
        (3, "plain"),
    ]
    count_rows = count_tokens(documents(spark, rows), ranks).collect()
    actual = [
        (row.doc_id, row.n_tokens, sum(section.n_tokens for section in row.sections))
        for row in count_rows
    ]
    assert_same_rows(
        actual,
        [
            (id_, *[len(library_encoding.encode_ordinary(text or ""))] * 2)
            for id_, text in rows
        ],
    )
    assert count_tokens(documents(spark, []), ranks).collect() == []


def test_counts_tokens_in_very_long_whitespace_run(spark, ranks):
    assert (
        count_tokens(documents(spark, [(1, " " * 1_100_000 + "x")]), ranks)
        .first()
        .n_tokens
        == 1_100_000
    )


def test_input_sections_are_sorted_clipped_and_made_disjoint(spark, ranks):
    malformed_sections = [("late", 3, 99), None, ("open", 0, None), ("early", -5, 7)]
    docs_df = documents(
        spark,
        [(1, "one two three", malformed_sections), (2, "one", None)],
        SECTIONED_DOCUMENT_SCHEMA,
    )
    expected = [
        (1, 3, 0, 0, [("early", 0, 7, 2), ("late", 7, 13, 1)]),
        (2, 1, 0, 1, []),
    ]
    assert_same_rows(count_tokens(docs_df, ranks, col("parts")).collect(), expected)


def test_field_tokens_are_counted_in_concatenated_text(spark, ranks):
    docs_df = documents(
        spark,
        [(1, "inter", "national law"), (2, None, "law")],
        "doc_id long, ask string, reply string",
    )
    counts_df = count_field_tokens(docs_df, ranks, ["ask", "reply"], separator="")
    actual = counts_df.select("doc_id", "n_crossing", "sections.n_tokens").collect()
    assert_same_rows(actual, [(1, 1, [0, 2]), (2, 0, [0, 1])])


def test_full_table_token_counts_match_tokenizer_library(spark, library_encoding):
    texts = (
        connect(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    counts_df = sentence_token_counts(spark, data_dir("sf0.001")).select(
        "doc_id", "n_tokens", "n_outside"
    )
    assert_same_rows(
        counts_df.collect(),
        [(id_, len(library_encoding.encode_ordinary(text)), 0) for id_, text in texts],
    )


def test_full_table_sentence_token_counts_match_reference(spark, library_encoding):
    texts = dict(
        connect(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    for row in sentence_token_counts(spark, data_dir("sf0.001")).collect():
        text = texts[row.doc_id]
        boundaries = sorted(
            {
                0,
                len(text),
                *(match.end() for match in re.finditer(r"[.!?]\s+|\n+", text)),
            }
        )
        sentences = [(i, *span) for i, span in enumerate(pairwise(boundaries))]
        *_, expected = reference_token_counts(
            library_encoding, text, sentences, "largest"
        )
        assert [section[1:] for section in row.sections] == [
            section[1:] for section in expected
        ]
