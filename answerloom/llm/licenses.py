"""Detect license notices in documents.

Templates are fingerprinted by winnowing: the word trigram with the lowest hash in each sliding window is added to an
inverted index. Every trigram of a document is looked up in it, so any ``GRAM_WORDS + WINNOW_WINDOW - 1`` consecutive
words of a template are guaranteed to hit. A hit gives the template's expected start offset, and word-level alignment
runs only in a narrow band around that diagonal. An inserted or deleted clause shifts the remaining text to another
diagonal, so the aligned words from all bands of a template are then chained.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerloom.llm.arrays import counts_to_offsets
from answerloom.llm.license_templates import TEMPLATES, Template
from answerloom.llm.texts import (
    ALPHANUMERIC,
    Words,
    select_ids_and_texts,
    split_batches_by_size,
    to_utf8_bytes,
)

GRAM_WORDS = 3
WINNOW_WINDOW = 2
# Templates are serialized with every task. This limit is several times the combined size of all public licenses.
MAX_TEMPLATE_CHARS = 16 << 20

_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Affine gap penalty for chaining (gap open, per-word extension), used when cheaper than the linear penalty.
_JUMP, _JUMPED_WORD = -2, -0.125
_FILTER_BITS = 20
# No-break spaces and typographic spaces, dashes and quotes, in UTF-8.
_UNICODE_PUNCTUATION_PATTERNS = (
    re.compile(rb"\xc2[\xa0\xa9\xab\xbb]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
_MATCHES_SCHEMA = (
    "doc_id long, matches array<struct<license: string, coverage: double, start: int, end: int, "
    "spans: array<struct<start: int, end: int>>>>"
)


class Alignment(NamedTuple):
    """A scored alignment. ``pairs`` holds the (template position, text position) of each matching word."""

    score: float
    pairs: list[tuple[int, int]]


class _Match(NamedTuple):
    score: float
    coverage: float
    template: int
    words: list[int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    band: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses``, highest ``coverage`` and all ``matches`` in text order.

    A match contains at least ``min_coverage`` of the words of a template or of its opening, in order, each within
    ``band`` words of a hit's diagonal. Punctuation, line breaks and ASCII case are ignored. Each match reports its
    coverage of the whole template, its start and end, and the ``spans`` of consecutive matching words, so an inserted
    clause appears as a gap between two spans. Offsets are in code points, zero-based and end-exclusive. Overlapping
    matches are resolved by alignment score, with ties broken by higher coverage and then by template order.

    Each input row produces one output row, including duplicates and rows with a null id; empty input returns no rows.
    A null or empty text has no matches and coverage 0. Texts are never truncated, other columns are ignored,
    and no shuffle is needed.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several parts"
        )
    scanner = _Scanner(templates, min_coverage, band)
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch(
                [batch["doc_id"], scanner.scan(to_utf8_bytes(batch["text"]))],
                schema=schema,
            )

    scanned = select_ids_and_texts(docs, id_column, text_column).mapInArrow(
        scan_batches, _MATCHES_SCHEMA
    )
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        "matches",
    )


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: list[int], text: list[int], diagonal: int, band: int
) -> Alignment:
    """Run banded Smith-Waterman, keeping template word ``i`` within ``band`` of text word ``diagonal + i``."""
    scores: dict[tuple[int, int], int] = {}
    for row, word in enumerate(template):
        for col in range(
            max(diagonal + row - band, 0), min(diagonal + row + band + 1, len(text))
        ):
            diagonal_score = scores.get((row - 1, col - 1), 0) + (
                _MATCH if text[col] == word else _MISMATCH
            )
            score = max(
                diagonal_score,
                scores.get((row - 1, col), 0) + _GAP,
                scores.get((row, col - 1), 0) + _GAP,
            )
            if score > 0:
                scores[row, col] = score
    # If a notice appears twice within the band, prefer the occurrence closest to the hit.
    row, col = end = max(
        scores,
        key=lambda cell: (scores[cell], -abs(cell[1] - cell[0] - diagonal)),
        default=(0, 0),
    )
    pairs = []
    while score := scores.get((row, col)):
        is_match = template[row] == text[col]
        if score == scores.get((row - 1, col - 1), 0) + (
            _MATCH if is_match else _MISMATCH
        ):
            if is_match:
                pairs.append((row, col))
            row, col = row - 1, col - 1
        elif score == scores.get((row - 1, col), 0) + _GAP:
            row -= 1
        else:
            col -= 1
    return Alignment(scores.get(end, 0), pairs[::-1])


def chain_pairs(pairs: list[tuple[int, int]]) -> Iterator[Alignment]:
    """Yield disjoint chains of aligned words with increasing template and text positions, best chain first."""
    pairs = sorted(pairs, key=lambda pair: pair[::-1])
    rows, cols = np.array(pairs).reshape(-1, 2).T
    scores = np.full(len(pairs), float(_MATCH))
    predecessors = np.full(len(pairs), -1)
    for i, start in enumerate(
        np.searchsorted(cols, cols - _max_gap(rows + 1)).tolist()
    ):
        row_steps = rows[i] - rows[start:i]
        text_steps = cols[i] - cols[start:i]
        gaps = np.maximum(row_steps, text_steps) - 1
        gains = scores[start:i] + np.maximum(_GAP * gaps, _JUMP + _JUMPED_WORD * gaps)
        gains[(row_steps <= 0) | (text_steps <= 0)] = 0
        if gains.max(initial=0) > 0:
            scores[i], predecessors[i] = gains.max() + _MATCH, start + gains.argmax()
    is_used = np.zeros(len(pairs), bool)
    for end in np.argsort(-scores, kind="stable").tolist():
        chain, i = [], end
        while i >= 0 and not is_used[i]:
            chain.append(pairs[i])
            is_used[i], i = True, predecessors[i]
        if chain:
            yield Alignment(scores[end] - (scores[i] if i >= 0 else 0), chain[::-1])


def _max_gap(n_words: int | np.ndarray) -> int | np.ndarray:
    """Return the longest gap whose penalty can be offset by ``n_words`` matching words."""
    return n_words * round(_MATCH / -_JUMPED_WORD)


class _Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._band = band
        self._words = []
        self._key_words = []
        self._opening_sizes = []
        self._index: dict[int, list[tuple[int, int]]] = {}
        for template_idx, template in enumerate(templates):
            words = _normalize_words([template.text.encode()])
            hashes = words.hashes()
            if len(hashes) < GRAM_WORDS:
                raise ValueError(
                    f"a template of {template.license} has fewer than {GRAM_WORDS} words"
                )
            self._words.append(hashes.tolist())
            self._key_words.append(
                set(_normalize_words([template.key_words.encode()]).hashes().tolist())
            )
            self._opening_sizes.append(
                len(_normalize_words([template.opening.encode()]).starts) or len(hashes)
            )
            grams, _ = words.grams(hashes, GRAM_WORDS)
            for template_pos in winnow(grams).tolist():
                self._index.setdefault(int(grams[template_pos]), []).append(
                    (template_idx, template_pos)
                )

    def scan(self, texts: list[bytes]) -> list[list[dict]]:
        words = _normalize_words(texts)
        hashes = words.hashes()
        results: list[list[dict]] = [[] for _ in texts]
        for doc, candidates in self._candidates(
            *words.grams(hashes, GRAM_WORDS)
        ).items():
            doc_slice = slice(words.firsts[doc], words.firsts[doc + 1])
            matches = (
                match
                for candidate in candidates.items()
                for match in self._verify(hashes[doc_slice], *candidate)
            )
            char_offsets = counts_to_offsets(
                np.frombuffer(texts[doc], np.uint8) & 0xC0 != 0x80
            )
            starts, ends = (
                char_offsets[bounds[doc_slice] - words.text_starts[doc]]
                for bounds in (words.starts, words.ends)
            )
            results[doc] = [
                self._describe(match, starts, ends)
                for match in _drop_overlapping_matches(matches)
            ]
        return results

    def _candidates(
        self, grams: np.ndarray, counts: np.ndarray
    ) -> dict[int, dict[int, set[int]]]:
        """Map each text with an index hit to its candidate templates and their expected start offsets, in words."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[np.fromiter(self._index, np.uint64) >> (64 - _FILTER_BITS)] = True
        hits = np.flatnonzero(prefilter[grams >> (64 - _FILTER_BITS)])
        offsets = counts_to_offsets(counts)
        docs = np.searchsorted(offsets, hits, "right") - 1
        candidates = defaultdict(lambda: defaultdict(set))
        for doc, text_pos, gram in zip(
            docs.tolist(),
            (hits - offsets[docs]).tolist(),
            grams[hits].tolist(),
            strict=True,
        ):
            for template_idx, template_pos in self._index.get(gram, ()):
                candidates[doc][template_idx].add(text_pos - template_pos)
        return candidates

    def _verify(
        self, text: np.ndarray, template_idx: int, diagonals: set[int]
    ) -> Iterator[_Match]:
        template_words = self._words[template_idx]
        aligned = set()
        for diagonal in diagonals:
            max_gap = _max_gap(len(template_words))
            nearby_words = set(
                text[
                    max(diagonal - max_gap, 0) : diagonal
                    + len(template_words)
                    + max_gap
                ].tolist()
            )
            if self._suffice(
                template_idx,
                [
                    row
                    for row, word in enumerate(template_words)
                    if word in nearby_words
                ],
            ):
                start = max(diagonal - self._band, 0)
                window = text[
                    start : diagonal + len(template_words) + self._band
                ].tolist()
                pairs = align_in_band(
                    template_words, window, diagonal - start, self._band
                ).pairs
                aligned.update((row, start + col) for row, col in pairs)
        for score, pairs in chain_pairs(list(aligned)):
            if self._suffice(template_idx, [row for row, _ in pairs]):
                yield _Match(
                    score,
                    len(pairs) / len(template_words),
                    template_idx,
                    [col for _, col in pairs],
                )

    def _suffice(self, template_idx: int, rows: list[int]) -> bool:
        template_words = self._words[template_idx]
        n_opening = self._opening_sizes[template_idx]
        coverage = max(
            len(rows) / len(template_words),
            sum(row < n_opening for row in rows) / n_opening,
        )
        return coverage >= self._min_coverage and self._key_words[template_idx] <= {
            template_words[row] for row in rows
        }

    def _describe(self, match: _Match, starts: np.ndarray, ends: np.ndarray) -> dict:
        runs = np.split(match.words, np.flatnonzero(np.diff(match.words) > 1) + 1)
        return {
            "license": self._licenses[match.template],
            "coverage": match.coverage,
            "start": starts[match.words[0]],
            "end": ends[match.words[-1]],
            "spans": [{"start": starts[run[0]], "end": ends[run[-1]]} for run in runs],
        }


def _normalize_words(texts: list[bytes]) -> Words:
    """Tokenize texts into lowercase words without punctuation, preserving the original byte offsets."""
    for pattern in _UNICODE_PUNCTUATION_PATTERNS:
        texts = [
            pattern.sub(lambda match: b" " * len(match[0]), text) for text in texts
        ]
    return Words.of([text.lower() for text in texts], ALPHANUMERIC)


def _drop_overlapping_matches(matches: Iterator[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.template, match.words),
    ):
        extent = range(match.words[0], match.words[-1] + 1)
        if covered_positions.isdisjoint(extent):
            covered_positions.update(extent)
            selected.append(match)
    return sorted(selected, key=lambda match: match.words)
