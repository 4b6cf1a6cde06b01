"""Pre-tokenization: split a text into the pieces within which BPE merges apply.

What counts as a letter or a digit depends on the regex engine's Unicode version. Token ids must match those of the
tokenizer library, so the character classes are extracted from that library and written as explicit ranges.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import tiktoken

# The split pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The same pattern, with placeholders for the letter, digit and whitespace ranges.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
)
_CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
_BMP_SIZE = 1 << 16
_NON_BMP_PATTERN = re.compile(f"[{chr(_BMP_SIZE)}-{chr(sys.maxunicode)}]")


@dataclass(frozen=True)
class Splitter:
    """Finds the matches of ``SPLIT_PATTERN``. BMP-only character classes compile to bitmaps, so they match faster."""

    basic_plane: re.Pattern
    all_planes: re.Pattern

    def split(self, text: str) -> list[str]:
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self.basic_plane if is_bmp else self.all_planes).findall(text)


@cache
def library_splitter() -> Splitter:
    """Return a splitter that agrees with ``tiktoken`` on every character. Build it once and send it to the tasks."""
    # Skip surrogates, which cannot be encoded as UTF-8.
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = [
        _class_code_points(character_class, characters)
        for character_class in _CHARACTER_CLASSES
    ]
    bmp_classes = [code_points[code_points < _BMP_SIZE] for code_points in classes]
    return Splitter(
        *(
            re.compile(
                _SPLIT_PATTERN_TEMPLATE.format(*map(_to_regex_ranges, class_set))
            )
            for class_set in (bmp_classes, classes)
        )
    )


def _class_code_points(character_class: str, characters: str) -> np.ndarray:
    """Return the code points in a character class, relying on ``tiktoken`` to drop unmatched text when encoding."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=character_class + "+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return np.frombuffer(
        bytes(encoding.encode_ordinary(characters)).decode().encode("utf-32-le"), "<u4"
    )


def _to_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
