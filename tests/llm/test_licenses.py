import random
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerloom.llm.license_templates import TEMPLATES, Template
from answerloom.llm.licenses import align_in_band, scan_licenses, winnow
from answerloom.llm.queries import document_licenses
from tests.compare import assert_same_rows, connect, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, random_sentences

SYMBOLS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def scan(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def get_license_words(license):
    (full_template,) = (
        template
        for template in TEMPLATES
        if template.license == license and template.opening
    )
    return re.findall("[a-z0-9]+", full_template.text.lower())


def brute_force_best_chain(template, text):
    """Return the text positions in the highest-scoring chain of word matches, found without an index or band."""
    best = {}
    for row, col in (
        (row, col)
        for row, word in enumerate(template)
        for col, token in enumerate(text)
        if word == token
    ):
        predecessors = (
            (max(row - r, col - c) - 1, *chain)
            for (r, c), chain in best.items()
            if r < row and c < col
        )
        candidates = [
            (0, ()),
            *(
                (score - min(gap, 2 + gap / 8), positions)
                for gap, score, positions in predecessors
            ),
        ]
        score, positions = max(candidates, key=lambda candidate: candidate[0])
        best[row, col] = score + 2, (*positions, col)
    return max(best.values(), key=lambda chain: chain[0])[1]


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 5))
def test_winnow_selects_min_hash_of_every_window(hashes, window):
    selected = set(winnow(np.array(hashes), window).tolist())
    for start in range(max(len(hashes) - window, 0) + 1):
        assert min(hashes[start : start + window]) in {
            hashes[i] for i in selected if start <= i < start + window
        }


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_wide_band_finds_optimal_local_alignment(template, text):
    @cache
    def best_score(row, col):
        if min(row, col) < 0:
            return 0
        diagonal = best_score(row - 1, col - 1) + (
            2 if template[row] == text[col] else -1
        )
        return max(
            0, diagonal, best_score(row - 1, col) - 1, best_score(row, col - 1) - 1
        )

    score, pairs = align_in_band(template, text, 0, 12)
    assert score == max(
        best_score(row, col) for row in range(len(template)) for col in range(len(text))
    )
    assert (
        all(template[row] == text[col] for row, col in pairs)
        and 2 * len(pairs) >= score
    )


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(0)
    texts = [
        f"{random_sentences(rng, 2)}\n{template.text}\n{random_sentences(rng, 1)}"
        for template in TEMPLATES
    ]
    for template, text, row in zip(TEMPLATES, texts, scan(spark, texts), strict=True):
        (match,) = row.matches
        assert (row.licenses, row.coverage) == ([template.license], 1.0)
        assert text[match.start : match.end] == template.text.rstrip(".")


def test_match_spans_entire_license_text(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE"""
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    # Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    # option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
    # WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
    # General Public License for more details. You should have received a copy of the GNU General Public License
    # along with this program. If not, see <https://www.gnu.org/licenses"""
    truncated = isc.removesuffix(" OF THIS SOFTWARE")
    matches = [
        match for row in scan(spark, [isc, gpl, truncated]) for match in row.matches
    ]
    assert [(match.license, match.spans, match.coverage == 1) for match in matches] == [
        ("ISC", [(0, len(isc))], True),
        ("GPL-3.0", [(0, len(gpl))], True),
        ("ISC", [(0, len(truncated))], False),
    ]


def test_edited_notice_reports_coverage_and_spans(spark):
    text = "\N{ROCKET} THIS is free,\n# and truly unencumbered code released into\N{NO-BREAK SPACE}the public domain"
    (match,) = scan(spark, [text])[0].matches
    assert (match.license, match.coverage) == (
        "Unlicense",
        10 / len(get_license_words("Unlicense")),
    )
    assert [text[start:end] for start, end in match.spans] == [
        "THIS is free,\n# and",
        "unencumbered",
        text[-31:],
    ]


@pytest.mark.parametrize("n_added", [12, 25])
def test_inserted_clause_splits_match_into_two_spans(spark, n_added):
    words = get_license_words("MIT")
    clause = random_words(random.Random(0), n_added)
    texts = [
        " ".join([*words[:pos], *clause, *words[pos:]]) for pos in range(len(words))
    ]
    for pos, (text, row) in enumerate(zip(texts, scan(spark, texts), strict=True)):
        (match,) = row.matches
        assert match.license == "MIT" and match.coverage > 0.98
        if 4 <= pos <= len(words) - 4:
            assert [text[start:end].split() for start, end in match.spans] == [
                words[:pos],
                words[pos:],
            ]


def test_edited_license_coverage_matches_brute_force_alignment(spark):
    rng, cases = random.Random(0), []
    for license in ["MIT", "ISC", "Unlicense"] * 4:
        words = get_license_words(license)
        for pos in sorted(rng.sample(range(10, len(words) - 15, 25), 3), reverse=True):
            words[pos : pos + rng.choice([0, 1, 3, 7])] = random_words(
                rng, rng.choice([0, 2, 12, 60])
            )
        cases.append((license, words))
    for (license, words), row in zip(
        cases, scan(spark, [" ".join(words) for _, words in cases]), strict=True
    ):
        positions = brute_force_best_chain(get_license_words(license), words)
        assert (row.licenses, row.coverage) == (
            [license],
            len(positions) / len(get_license_words(license)),
        )


def test_license_prefix_has_partial_coverage_and_repeated_license_matches_twice(spark):
    words = get_license_words("MIT")
    prefix_row, repeated_row = scan(spark, [" ".join(words[:87]), " ".join(words * 2)])
    assert (prefix_row.licenses, prefix_row.coverage) == (["MIT"], 87 / len(words))
    assert [(match.coverage, len(match.spans)) for match in repeated_row.matches] == [
        (1.0, 1)
    ] * 2


def test_alignment_ties_are_broken_by_template_order(spark):
    templates = [
        Template(name, "one two three four")
        for name in ("second by name", "first by name")
    ]
    result = scan_licenses(documents(spark, [(1, "one two three four")]), templates)
    assert result.first().licenses == ["second by name"]


def test_similar_text_without_required_keywords_does_not_match(spark):
    texts = [
        "Released under the BSD License.",
        "Licensed under the Apache License, Version 1.0.",
        "All rights.",
    ]
    assert [row.licenses for row in scan(spark, texts)] == [[], [], []]


def test_scans_full_text_of_every_row(spark):
    notices = (
        "filler " * 200_000
        + "All rights reserved. Released under the MIT License. All rights reserved"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, notices), (3, "plain")]
    result = scan_licenses(documents(spark, rows)).select(
        "doc_id", "coverage", "matches.license"
    )
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (id_, 0.0, []) if id_ is not None else (None, 1.0, [reserved, "MIT", reserved])
        for id_, _ in rows
    ]
    assert_same_rows(result.collect(), expected)
    assert scan(spark, []) == []


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="fewer than"):
        scan_licenses(documents(spark, []), [Template("short", "two words")])


def test_document_licenses_matches_substring_search(spark):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    texts = (
        connect(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (id_, [name for name, phrase in notices.items() if phrase in text])
        for id_, text in texts
    ]
    assert_same_rows(
        document_licenses(spark, data_dir("sf0.001"))
        .select("doc_id", "licenses")
        .collect(),
        expected,
    )
