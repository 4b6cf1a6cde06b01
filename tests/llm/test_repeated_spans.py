import random
import re

import pytest
from pyspark.sql.functions import col

from answerloom.llm.id_filter import build_bloom_filter
from answerloom.llm.queries import documents_without_repeats
from answerloom.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.compare import assert_same_rows, connect, data_dir
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_sentences,
)


def reference_deduplicate_spans(texts, rule):
    """Return each document's words after brute-force deduplication of sentence and word spans long enough for `rule`."""
    seen_spans = set()
    seen_windows = set()
    results = []
    for id_, text in sorted(texts):
        parts = re.split(r"""[\r\n]|(?<=[.!?]) |(?<=[.!?]["')\]]) """, text)
        sentences = [tuple(part.split()) for part in parts if part.split()]
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_words = sum(map(len, span))
                if n_words >= rule.passage_words or (
                    n_words >= rule.words and len(span) >= rule.sentences
                ):
                    removed_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        words = [word for sentence in sentences for word in sentence]
        removal_mask = [
            i in removed_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for start in range(len(words) - rule.window_words + 1):
            window = tuple(words[start : start + rule.window_words])
            if not start or set(window) != {words[start - 1]}:
                is_duplicate = window in seen_windows
            if is_duplicate:
                removal_mask[start : start + len(window)] = [True] * len(window)
            seen_windows.add(window)
        results.append(
            (
                id_,
                [
                    word
                    for word, is_removed in zip(words, removal_mask, strict=True)
                    if not is_removed
                ],
            )
        )
    return results


@pytest.mark.parametrize("rule", [SpanRule(3, 1, 99), SpanRule(3, 7, 9)])
def test_sentence_span_deduplication_matches_reference(spark, rule):
    rng = random.Random(0)
    sentences = [
        "No. ",
        "no! ",
        'He said "go." ',
        "a 3.5 title\n",
        "one two three four five six?  ",
        "\N{ROCKET}\r\n",
    ]
    ids = rng.sample(range(-999, 999), 150)
    texts = [(id_, "".join(rng.choices(sentences, k=rng.randrange(12)))) for id_ in ids]
    actual = remove_repeated_spans(documents(spark, texts), rule).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split()) for row in actual],
        reference_deduplicate_spans(texts, rule),
    )


def test_keeps_duplicate_passage_only_in_first_document(spark):
    rng = random.Random(1)
    passage = random_sentences(rng, 5)
    long_sentence = random_sentences(rng, 1, 51)
    footer = "Thanks. Share this. Goodbye."
    cases = {
        f"First.\n{passage}\n{long_sentence}\n{footer}\n": None,
        f"Before. {passage}\nAfter.": "Before.\nAfter.",
        f"{long_sentence} Own words.\n{footer}": f"Own words.\n{footer}",
        f"{random_sentences(rng, 20_000)} The end.": None,
        passage.replace(" ", "  "): "",
    }
    rows = (
        remove_repeated_spans(documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        text if expected is None else expected for text, expected in cases.items()
    ]
    assert rows[1].removed_spans == [(8, 8 + len(passage.encode()))]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_sentence_boundaries(
    spark,
):
    rng = random.Random(3)
    texts, expected = [], []
    for n_words in (50, 51, 52, 92):
        for sentence_ends in ([], [25], [20, 24, 28, 32]):
            passage = [
                word + "." * (i in sentence_ends)
                for i, word in enumerate(random_words(rng, n_words))
            ]
            for is_duplicate in (False, True):
                prefix = random_words(rng, 9)
                suffix = random_words(rng, 9)
                texts.append(" ".join(prefix + passage + suffix))
                expected.append(
                    " ".join(prefix + suffix)
                    if is_duplicate and n_words > 50
                    else texts[-1]
                )
    rows = (
        remove_repeated_spans(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected


@pytest.mark.parametrize("width", [1, 8, 51])
def test_sliding_window_deduplication_matches_reference(spark, width):
    rng = random.Random(width)
    sources = [
        random_words(rng, 900),
        rng.choices("abc", k=900),
        ["ha", "ho"] * 450,
        ["hm"] * 900,
    ]

    def sample_excerpt():
        start = rng.randrange(800)
        return " ".join(
            rng.choice(sources)[start : start + rng.randrange(3 * width + 2)]
        )

    texts = [
        (id_, f"{sample_excerpt()} {sample_excerpt()}")
        for id_ in rng.sample(range(-999, 999), 200)
    ]
    texts += [(1000 + i, text) for i, (_, text) in enumerate(texts[:20])]
    rule = SpanRule(window_words=width)
    expected = dict(reference_deduplicate_spans(texts, rule))
    rows = texts + texts[::3]
    actual = remove_repeated_spans(documents(spark, rows), rule).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split()) for row in actual],
        [(id_, expected[id_]) for id_, _ in rows],
    )


def test_removed_spans_report_rule_and_disabling_windows_keeps_sentences_intact(spark):
    rng = random.Random(4)
    short = random_sentences(rng, 3)
    long = random_sentences(rng, 5)
    fragment = " ".join(random_words(rng, 60))
    docs_df = documents(
        spark,
        enumerate(
            [
                f"{short} One. {long} A {fragment} end.",
                f"{short} Two. {long} Next {fragment}.",
            ]
        ),
    )
    last_row = (
        remove_repeated_spans(docs_df, name_rules=True).filter("doc_id = 1").first()
    )
    assert [span.rule for span in last_row.removed_spans] == [
        "sentences",
        "both",
        "window",
    ]
    last_row = (
        remove_repeated_spans(docs_df, SpanRule(window_words=None))
        .filter("doc_id = 1")
        .first()
    )
    assert last_row.text == f"Two. Next {fragment}."


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(-500, 500), "id", 1000)(col("id"))
    assert spark.range(-500, 500).filter(might_contain).count() == 1000
    assert spark.range(500, 10_500).filter(might_contain).count() < 300


def test_edge_case_and_duplicate_rows_pass_through_with_all_columns(spark):
    passage = random_sentences(random.Random(2), 4)
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(-1, passage)] * 7, (None, passage)]
    docs_df = documents(spark, [*rows, (99, passage), (99, passage)])
    actual_df = remove_repeated_spans(docs_df, drop_emptied=True)
    assert_same_rows(actual_df.collect(), [(*row, *CLASHING_NAMES, []) for row in rows])
    assert remove_repeated_spans(actual_df.limit(0)).collect() == []


def test_full_table_span_deduplication_matches_reference(spark):
    texts = (
        connect(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    actual = documents_without_repeats(spark, data_dir("sf0.001")).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split()) for row in actual],
        reference_deduplicate_spans(texts, SpanRule()),
    )
