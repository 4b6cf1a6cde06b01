"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B)."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from answerloom.llm.arrays import to_list_array, counts_to_offsets
from answerloom.llm.texts import to_strings, to_utf8_bytes

NO_EQUIVALENT_ID = -1

_LINE_BYTES = 2 << 10
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> "Tokens":
        return cls(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            np.fromiter(map(len, id_lists), np.int64),
        )

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``mask``. All other texts get a count of zero."""
        return Tokens(self.ids[np.repeat(mask, self.counts)], self.counts * mask)


class Vocabulary:
    """Maps token ids to bytes and packs ids as 16- or 32-bit integers, depending on the vocabulary size."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.binary())
        self.lengths = pc.binary_length(self.entries).to_numpy()
        self._stored = np.dtype("<u2" if len(entries) <= 1 << 16 else "<u4")

    def __len__(self) -> int:
        return len(self.entries)

    def spell(self, tokens: Tokens) -> pa.Array:
        return pc.binary_join(
            to_list_array(self.entries.take(tokens.ids), tokens.counts), b""
        )

    def pack(self, tokens: Tokens) -> pa.Array:
        return _split_at_offsets(
            tokens.ids.astype(self._stored),
            counts_to_offsets(tokens.counts) * self._stored.itemsize,
        )

    def unpack(self, packed: pa.Array) -> Tokens:
        ids = np.frombuffer(b"".join(packed.to_pylist()), self._stored)
        return Tokens(
            ids.astype(np.int64),
            pc.binary_length(packed).to_numpy() // self._stored.itemsize,
        )


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, serialized with the tasks so that executors need no access to the files.

    ``twins`` maps each id of A to the id of B with identical bytes, or to ``NO_EQUIVALENT_ID`` if there is none.
    """

    a_file: str
    b_file: bytes
    a: Vocabulary
    b: Vocabulary
    twins: np.ndarray

    @classmethod
    def load(
        cls, byte_level_json: str | Path, sentencepiece_model: str | Path
    ) -> "TokenizerPair":
        a_json = Path(byte_level_json).read_text(encoding="utf-8")
        b_proto = Path(sentencepiece_model).read_bytes()
        sp_model = SentencePieceProcessor(model_proto=b_proto)
        a_entries = _byte_level_entries(json.loads(a_json))
        b_entries = [_piece_bytes(sp_model, id_) for id_ in range(len(sp_model))]
        # When a byte has both a regular piece and a byte-fallback token, B uses the regular piece.
        b_ids = {
            b_entries[id_]: id_
            for id_ in sorted(range(len(sp_model)), key=sp_model.is_byte, reverse=True)
        }
        a_to_b_ids = np.array(
            [b_ids.get(entry, NO_EQUIVALENT_ID) for entry in a_entries]
        )
        return cls(
            a_json, b_proto, Vocabulary(a_entries), Vocabulary(b_entries), a_to_b_ids
        )

    def encoder(self) -> Callable[[pa.Array], tuple[Tokens, Tokens]]:
        """Build an encoder for both tokenizers. Texts that are null, empty or fail either round trip get no tokens."""
        # Each task has one core, but the tokenizers library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        bpe_tokenizer = Tokenizer.from_str(self.a_file)
        sp_model = SentencePieceProcessor(model_proto=self.b_file)
        bpe_tokenizer.encode_special_tokens = True
        bpe_tokenizer.no_truncation()
        bpe_tokenizer.no_padding()

        def encode_a(prefixed: list[str]) -> list[list[int]]:
            return [
                bpe_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for text in prefixed
            ]

        def encode_b(prefixed: list[str]) -> list[list[int]]:
            return [sp_model.encode(text[1:]) for text in prefixed]

        # A's pattern always splits at word boundaries. B only merges across one if it has a piece that spans it.
        b_splits_on_words = not pc.any(
            pc.match_substring_regex(self.b.entries, "[!-~] ")
        ).as_py()

        def encode(texts: pa.Array) -> tuple[Tokens, Tokens]:
            # Skip texts containing B's space marker: it decodes to a space, which would force re-encoding the batch.
            prefixed = [
                b" " + text if text and _SPACE_MARK.encode() not in text else b""
                for text in to_utf8_bytes(texts)
            ]
            words = _DistinctWords(prefixed)
            expected = pa.array(prefixed, pa.binary())
            a = words.encode(encode_a, self.a) or Tokens.of(
                encode_a(to_strings(expected))
            )
            b = (b_splits_on_words and words.encode(encode_b, self.b)) or Tokens.of(
                encode_b(to_strings(expected))
            )
            round_trips = np.array(
                pc.and_(
                    pc.equal(self.a.spell(a), expected),
                    pc.equal(self.b.spell(b), expected),
                ),
                bool,
            )
            return a.only(round_trips), b.only(round_trips)

        return encode


class _DistinctWords:
    """Deduplicates the words in a batch of texts so that each is encoded only once.

    Texts are split before each space that follows a visible ASCII character. The distinct words are concatenated
    into lines, because the overhead of a tokenizer call exceeds the cost of encoding a word.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = counts_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_visible(data[:-1]) & (data[1:] == ord(" "))
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        self._which = words.indices.to_numpy()
        self._firsts = np.searchsorted(boundaries, text_starts)

        self._offsets = offsets = counts_to_offsets(
            pc.binary_length(words.dictionary).to_numpy()
        )
        word_buffer = pc.binary_join(
            to_list_array(words.dictionary, [len(words.dictionary)]), b""
        )[0].as_buffer()
        word_bytes = np.frombuffer(word_buffer, np.uint8)
        # The last word of a text can have trailing whitespace, which must not merge with the next word.
        is_line_end = ~_is_visible(word_bytes[offsets[1:] - 1]) | (
            np.diff(offsets // _LINE_BYTES) > 0
        )
        self._lines = _split_at_offsets(
            word_bytes, np.concatenate([[0], offsets[1:][is_line_end], offsets[-1:]])
        )

    def encode(
        self, encode_fn: Callable[[list[str]], list[list[int]]], vocabulary: Vocabulary
    ) -> Tokens | None:
        """Encode the texts. Return None if the lines fail to round-trip, as tokens then cannot be aligned to words."""
        line_tokens = Tokens.of(encode_fn(to_strings(self._lines)))
        if not vocabulary.spell(line_tokens).equals(self._lines):
            return None
        word_starts = np.searchsorted(
            counts_to_offsets(vocabulary.lengths[line_tokens.ids]), self._offsets
        )
        counts = np.diff(word_starts)[self._which]
        offsets = counts_to_offsets(counts)
        ids = line_tokens.ids[
            np.arange(offsets[-1])
            + np.repeat(word_starts[self._which] - offsets[:-1], counts)
        ]
        return Tokens(ids, np.diff(offsets[self._firsts]))


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_level_entries(config: dict) -> list[bytes]:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if config.get("normalizer") or not is_standard_byte_level:
        raise ValueError(
            "tokenizer A must be a byte-level BPE with the usual split pattern and no normalizer"
        )
    # Visible Latin-1 bytes map to their own code points; the remaining bytes map to code points starting at U+0100.
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    char_to_byte = {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    entries = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in config["model"]["vocab"].items()
    }
    return [entries.get(id_, b"") for id_ in range(max(entries) + 1)]


def _piece_bytes(sp_model: SentencePieceProcessor, id_: int) -> bytes:
    piece = sp_model.id_to_piece(id_)
    return (
        bytes.fromhex(piece[3:5])
        if sp_model.is_byte(id_)
        else piece.replace(_SPACE_MARK, " ").encode()
    )
