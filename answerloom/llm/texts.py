"""Vectorized word splitting and hashing over the raw UTF-8 bytes of document batches."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from answerloom.columns import column
from answerloom.llm.arrays import (
    GOLDEN_RATIO,
    expand_runs,
    hash_runs,
    mix,
    counts_to_offsets,
    is_run_start,
)

BATCH_BYTES = 4 << 20

# Lookup tables that map each byte to a class. A word is a run of bytes with the same nonzero class.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHANUMERIC_OR_SYMBOLS = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC, strict=True)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def select_ids_and_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns``, to prune unused columns and avoid name collisions."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
        *extra_columns
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most ``max_bytes`` of ``text`` plus one document."""
    for batch in batches:
        starts = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(is_run_start(starts // max_bytes))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, which are concatenated in ``data`` with a newline after each.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``firsts[i]`` to ``firsts[i + 1]`` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes = NON_SPACE) -> "Words":
        data = b"\n".join([*texts, b"\n" * 8])
        byte_classes = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        starts = boundaries[byte_classes[1:][boundaries] > 0]
        ends = boundaries[byte_classes[boundaries] > 0]
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = (
            mix(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_runs((lengths[long_words] - 1) // 8)
        offsets = self.starts[long_words][word_indices] + 8 * (chunk_indices + 1)
        tail_hashes = mix(
            chunks[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_indices] - offsets, 8)
            ]
        ) + chunk_indices.view(np.uint64)
        hashes[long_words] += np.add.reduceat(
            mix(tail_hashes), np.flatnonzero(chunk_indices == 0)
        )
        return hashes

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all word n-gram hashes and the n-gram count per text. A text shorter than ``n`` is one n-gram."""
        n_words = np.diff(self.firsts)
        widths = np.minimum(n_words, n)
        counts = n_words - widths + (n_words > 0)
        starts = np.arange(counts.sum()) + np.repeat(
            self.firsts[:-1] - counts_to_offsets(counts)[:-1], counts
        )
        return hash_runs(hashes, starts, starts + np.repeat(widths, counts)), counts


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values. Return the distinct values and the text index of each."""
    values = values.copy()
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        values[start:end].sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    is_first = is_run_start(text_indices, values)
    return values[is_first], text_indices[is_first]
