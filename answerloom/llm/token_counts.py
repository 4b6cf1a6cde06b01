"""Count tokens per document field or section by encoding the full text once.

Tokens can cross section boundaries, so encoding each section separately would give counts that do not sum to the
model's input length. Instead, each token is mapped to its character span, joined to the sections it overlaps,
and attributed to exactly one of them.
"""

import re
from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from answerloom.columns import column
from answerloom.llm.arrays import (
    expand_runs,
    to_list_array,
    counts_to_offsets,
    is_run_start,
)
from answerloom.llm.bpe import Ranks, TreeCodec
from answerloom.llm.splitting import SPLIT_PATTERN, Splitter, library_splitter
from answerloom.llm.texts import select_ids_and_texts, split_batches_by_size, to_strings

AttributionRule = Literal["largest", "first", "last"]

LINE_ENDS = r"\n+"
SENTENCE_ENDS = r"[.!?]\s+|\n+"

# tiktoken's regex engine overflows its stack on a million spaces. Longer texts use TreeCodec, which gives the same ids.
_MAX_LIBRARY_TEXT_LENGTH = 500_000
_INPUT_SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"
_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


class _Sections(NamedTuple):
    """Non-overlapping character spans in ascending order."""

    names: list[str | None]
    starts: np.ndarray
    ends: np.ndarray


def count_tokens(
    docs: DataFrame,
    ranks: Ranks,
    sections: Column | str = LINE_ENDS,
    *,
    rule: AttributionRule = "largest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` with their ``n_tokens``.

    ``sections`` is either a regex, in which case the text is split after each match, or an array column of
    (name, start, end) structs with zero-based, end-exclusive code point offsets. A token that overlaps multiple
    sections is counted in ``n_crossing`` and attributed by ``rule`` to the ``first``, the ``last``, or the one with
    the ``largest`` character overlap (the earlier on a tie). A token that overlaps no section is counted in
    ``n_outside``, so the section counts and ``n_outside`` always sum to ``n_tokens``. A token that contains part of
    a multi-byte character spans that whole character.

    Explicit sections are sorted and clipped to the text. Overlapping characters go to the section that starts first,
    and sections with a null start or end are dropped. Each input row produces one output row, including duplicates
    and rows with a null id; empty input produces no rows. Null text is treated as empty. Texts are never truncated,
    other columns are ignored, and no shuffle is required.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    splitter = library_splitter()
    boundary_pattern = re.compile(sections) if isinstance(sections, str) else None
    sections_col = (
        (lit(None) if boundary_pattern else sections)
        .cast(_INPUT_SECTIONS_TYPE)
        .alias("sections")
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_token_lengths = _make_token_length_fn(broadcast_ranks.value, splitter)
        for batch in split_batches_by_size(batches):
            doc_sections, counts = [], []
            for text, raw_sections in zip(
                to_strings(batch["text"]), batch["sections"].to_pylist(), strict=True
            ):
                doc_sections.append(
                    _split_sections(boundary_pattern, text)
                    if boundary_pattern
                    else _normalize_sections(raw_sections or [], len(text))
                )
                spans = _character_spans(text, get_token_lengths(text))
                counts.append(_attribute_tokens(*spans, doc_sections[-1], rule))
            yield _build_counts_batch(batch["doc_id"], doc_sections, counts)

    return select_ids_and_texts(docs, id_column, text_column, sections_col).mapInArrow(
        count_batches, _COUNTS_SCHEMA
    )


def count_field_tokens(
    df: DataFrame,
    ranks: Ranks,
    fields: list[str],
    *,
    separator: str = "\n",
    rule: AttributionRule = "largest",
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate ``fields`` and run :func:`count_tokens` with one section per field. Nulls are treated as empty."""
    values = [coalesce(column(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    concatenated_df = df.select(
        column(id_column).alias("doc_id"),
        concat_ws(separator, *values).alias("text"),
        array(sections).alias("at"),
    )
    return count_tokens(concatenated_df, ranks, col("at"), rule=rule)


def _make_token_length_fn(
    ranks: Ranks, splitter: Splitter
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes a full text and returns the byte length of each token."""
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = TreeCodec(ranks, splitter)

    def get_token_lengths(text: str) -> np.ndarray:
        if len(text) > _MAX_LIBRARY_TEXT_LENGTH:
            return codec.byte_lengths(codec.encode(text))
        return codec.byte_lengths(
            encoding.encode_to_numpy(text, disallowed_special=()).tobytes()
        )

    return get_token_lengths


def _split_sections(boundary_pattern: re.Pattern, text: str) -> _Sections:
    boundaries = np.array(
        sorted(
            {0, len(text), *(match.end() for match in boundary_pattern.finditer(text))}
        )
    )
    return _Sections([None] * (len(boundaries) - 1), boundaries[:-1], boundaries[1:])


def _normalize_sections(raw_sections: list[dict | None], n_chars: int) -> _Sections:
    valid = [
        section
        for section in raw_sections
        if section and None not in (section["start"], section["end"])
    ]
    valid.sort(key=lambda section: (section["start"], section["end"]))
    boundaries = np.array(
        [(section["start"], section["end"]) for section in valid], np.int64
    ).ravel()
    boundaries = np.maximum.accumulate(boundaries.clip(0, n_chars))
    return _Sections(
        [section["name"] for section in valid], boundaries[0::2], boundaries[1::2]
    )


def _character_spans(
    text: str, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(byte_lengths)
    if text.isascii():
        return offsets[:-1], offsets[1:]
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return cumulative_chars[offsets[:-1]] - 1, cumulative_chars[offsets[1:] - 1]


def _attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: _Sections, rule: AttributionRule
) -> tuple[int, int, np.ndarray]:
    """Attribute tokens to the sections they overlap. Return the total, boundary-crossing and per-section counts."""
    non_empty = np.flatnonzero(sections.ends > sections.starts)
    assigned = np.searchsorted(sections.ends[non_empty], starts, "right")
    n_overlaps = np.searchsorted(sections.starts[non_empty], ends, "left") - assigned

    crossing = np.flatnonzero(n_overlaps > 1)
    crossing_idx, offset = expand_runs(n_overlaps[crossing])
    token = crossing[crossing_idx]
    section = non_empty[assigned[token] + offset]
    overlap = np.minimum(ends[token], sections.ends[section]) - np.maximum(
        starts[token], sections.starts[section]
    )
    priority_order = np.lexsort(
        (offset, {"largest": -overlap, "first": offset, "last": -offset}[rule], token)
    )
    assigned[crossing] += offset[priority_order][is_run_start(token)]
    return (
        len(starts),
        len(crossing),
        np.bincount(non_empty[assigned[n_overlaps > 0]], minlength=len(sections.names)),
    )


def _build_counts_batch(
    ids: pa.Array,
    doc_sections: list[_Sections],
    counts: list[tuple[int, int, np.ndarray]],
) -> pa.RecordBatch:
    n_tokens, n_crossing, section_counts = zip(*counts, strict=True)
    section_columns = {
        "name": pa.array(
            [name for sections in doc_sections for name in sections.names], pa.string()
        ),
        "start": np.concatenate([sections.starts for sections in doc_sections]),
        "end": np.concatenate([sections.ends for sections in doc_sections]),
        "n_tokens": np.concatenate(section_counts),
    }
    columns = {
        "doc_id": ids,
        "n_tokens": np.array(n_tokens),
        "n_crossing": np.array(n_crossing),
        "n_outside": np.array(n_tokens)
        - [doc_counts.sum() for doc_counts in section_counts],
        "sections": to_list_array(
            pa.record_batch(section_columns).to_struct_array(),
            list(map(len, section_counts)),
        ),
    }
    return pa.record_batch(columns)
