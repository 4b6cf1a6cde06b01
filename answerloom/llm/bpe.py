"""Byte-level byte-pair encoding (BPE) and decoding, implemented as a tree reduction.

Encodings form a monoid: the encodings of two adjacent strings can be combined by re-encoding only a window
around the split point. A text is therefore split recursively into small leaves, whose encodings are merged
bottom-up. The window extends to the nearest whitespace that follows a non-whitespace character. The split pattern
always starts a new piece there and merges never cross pieces, so tokens outside the window cannot change.

The bytes of each piece are merged in a separate tree reduction; see :mod:`answerloom.llm.piece_merging`. Decoding
concatenates the decoded bytes of both halves.
"""

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from answerloom.columns import column
from answerloom.llm.piece_merging import PieceEncoder, Ranks
from answerloom.llm.splitting import Splitter, library_splitter
from answerloom.llm.texts import select_ids_and_texts, split_batches_by_size, to_strings

ID_TYPE = np.dtype("<u4")

_FIRST_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")
_LAST_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s", regex.REVERSE)
# Together, these limits keep encoding memory below about 100 MB per task.
_BATCH_BYTES = 1 << 20
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


def load_ranks(path: str | Path) -> Ranks:
    """Load a rank file with one Base64-encoded token and its id per line. The file is only needed on the driver."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no id"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full, without special tokens, and return ``doc_id``, ``ids`` and ``n_tokens``.

    ``ids`` holds packed little-endian unsigned 32-bit integers, the format used by training shards. ``round_trip``
    adds a ``decoded`` column with the ids decoded back to bytes. No shuffle is required.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives empty output. Null
    text is treated as empty and has no tokens. Merges of equal rank apply leftmost first. Other columns are ignored.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    splitter = library_splitter()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(broadcast_ranks.value, splitter)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            ids = codec.encode_all(to_strings(batch["text"]))
            columns = {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            if round_trip:
                columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    encoded = select_ids_and_texts(docs, id_column, text_column).mapInArrow(
        encode_batches, schema
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(
    encoded: DataFrame,
    ranks: Ranks,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode packed token ids to bytes, returning ``doc_id`` and ``decoded``. Nulls stay null; unknown ids raise."""
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks)
    splitter = library_splitter()

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(broadcast_ranks.value, splitter)
        for batch in batches:
            yield pa.array(
                [
                    None if ids is None else codec.decode(ids)
                    for ids in batch.to_pylist()
                ],
                pa.binary(),
            )

    return encoded.select(
        column(id_column).alias("doc_id"),
        decode_ids(column(ids_column)).alias("decoded"),
    )


class _Seam(NamedTuple):
    """An internal tree node. The left half's ``tail`` and the right half's ``head`` form the window to re-encode."""

    left: "_Seam | str"
    right: "_Seam | str"
    tail: str
    head: str


def _join(tree: _Seam | str, encodings: dict[str, bytes]) -> bytes:
    """Concatenate the token ids of both subtrees, replacing the tail and head with the re-encoded window."""
    if isinstance(tree, str):
        return encodings[tree]
    left_ids = _join(tree.left, encodings).removesuffix(encodings[tree.tail])
    right_ids = _join(tree.right, encodings).removeprefix(encodings[tree.head])
    return left_ids + encodings[tree.tail + tree.head] + right_ids


class TreeCodec:
    """Encodes text to packed token ids and decodes them. Leaf sizes affect performance only."""

    def __init__(
        self,
        ranks: Ranks,
        splitter: Splitter,
        leaf_size: int = 2048,
        piece_leaf_size: int = 8,
    ):
        id_to_token = dict(zip(ranks.values(), ranks, strict=True))
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._lengths = np.array(
            [
                len(id_to_token.get(token_id, b""))
                for token_id in range(len(self._spellings))
            ]
        )
        self._ranks, self._splitter = ranks, splitter
        self._leaf_size = leaf_size
        self._piece_leaf_size = piece_leaf_size
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode a batch of texts, processing all of their uncached pieces in a single reduction."""
        segments: set[str] = set()
        trees = [self._halve(text, segments.update) for text in texts]
        encodings = dict(zip(segments, self._encode_stretches(segments), strict=True))
        return [_join(tree, encodings) for tree in trees]

    def decode(self, ids: bytes) -> bytes:
        n_ids = len(ids) // ID_TYPE.itemsize
        if n_ids > self._leaf_size:
            middle = n_ids // 2 * ID_TYPE.itemsize
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        tokens = self._spellings.take(np.frombuffer(ids, ID_TYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        return data[: np.frombuffer(offsets, np.int32)[n_ids]].to_pybytes()

    def byte_lengths(self, ids: bytes) -> np.ndarray:
        """Return the decoded length of each token in bytes."""
        return self._lengths[np.frombuffer(ids, ID_TYPE)]

    def _halve(
        self, text: str, register_segments: Callable[[list[str]], None]
    ) -> _Seam | str:
        """Recursively split a text into a tree, passing the leaves and windows to encode to ``register_segments``."""
        if len(text) <= self._leaf_size or not _FIRST_BOUNDARY_PATTERN.search(text):
            register_segments([text])
            return text
        left = text[: len(text) // 2]
        right = text[len(text) // 2 :]
        left_boundary = _LAST_BOUNDARY_PATTERN.search(left)
        right_boundary = _FIRST_BOUNDARY_PATTERN.search(right)
        tail = left[left_boundary.start() :] if left_boundary else left
        head = right[: right_boundary.start()] if right_boundary else right
        register_segments([tail, head, tail + head])
        return _Seam(
            self._halve(left, register_segments),
            self._halve(right, register_segments),
            tail,
            head,
        )

    def _encode_stretches(self, segments: Iterable[str]) -> list[bytes]:
        """Split each segment into pieces and encode them, reusing cached piece encodings."""
        cache = self._known
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        segment_pieces = list(map(self._splitter.split, segments))
        uncached = list(set(chain.from_iterable(segment_pieces)).difference(cache))
        ids, offsets = self._piece_encoder.encode(list(map(str.encode, uncached)))
        packed = ids.astype(ID_TYPE).tobytes()
        byte_offsets = (offsets * ID_TYPE.itemsize).tolist()
        cache.update(
            zip(
                uncached,
                [packed[start:end] for start, end in pairwise(byte_offsets)],
                strict=True,
            )
        )
        encoded = [
            b"".join(map(cache.__getitem__, pieces)) for pieces in segment_pieces
        ]
        for piece in [
            piece for piece in uncached if len(piece) > _MAX_CACHED_PIECE_LENGTH
        ]:
            del cache[piece]
        return encoded

    @cached_property
    def _piece_encoder(self) -> PieceEncoder:
        return PieceEncoder(self._ranks, self._piece_leaf_size)
