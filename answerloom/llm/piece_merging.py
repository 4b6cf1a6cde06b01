"""BPE encoding as a tree reduction over each piece's bytes, vectorized across pieces one level at a time.

Leaves are encoded with standard BPE merges. Two encoded halves are joined by re-encoding a window of tokens around
their split point, doubling the window until its outermost tokens are unchanged. This guarantees that the remaining
tokens are stable: a token sequence is the encoding of its bytes if and only if each adjacent pair is, and by then
every pair has already been adjacent in some encoding.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd

from answerloom.llm.arrays import expand_runs, counts_to_offsets, is_run_start

Ranks = dict[bytes, int]

_NO_TOKEN = -1
_NO_MERGE = (1 << 31) - 1
# Each vectorized step applies one merge per window, so the rare long windows, caused by repeated patterns, are
# encoded individually.
_MAX_VECTORIZED_LENGTH = 64


class _TokenBuffer(NamedTuple):
    """The concatenated bytes of all pieces, and the id of the token starting at each byte offset."""

    data: np.ndarray
    tokens: np.ndarray


class PieceEncoder:
    def __init__(self, ranks: Ranks, leaf_size: int):
        self._ranks, self._leaf_size = ranks, leaf_size
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if (left := ranks.get(token[:split])) is not None
            and (right := ranks.get(token[split:])) is not None
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each piece's offset into them. Pieces in the vocabulary are not split."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        buf = _TokenBuffer(data, np.full(len(data), _NO_TOKEN))
        offsets = counts_to_offsets(list(map(len, pieces)))
        buf.tokens[offsets[:-1]] = [
            self._ranks.get(piece, _NO_TOKEN) for piece in pieces
        ]
        needs_encoding = buf.tokens[offsets[:-1]] == _NO_TOKEN
        starts = offsets[:-1][needs_encoding]
        ends = offsets[1:][needs_encoding]
        child_size = self._leaf_size

        piece_idx, leaf_idx = expand_runs(
            (ends - starts + child_size - 1) // child_size
        )
        node_starts = starts[piece_idx] + leaf_idx * child_size
        self._encode_windows(
            buf, node_starts, np.minimum(node_starts + child_size, ends[piece_idx])
        )
        while (ends - starts > child_size).any():
            piece_idx, node_idx = expand_runs(
                (ends - starts + child_size - 1) // (2 * child_size)
            )
            node_starts = starts[piece_idx] + node_idx * 2 * child_size
            self._join(
                buf,
                node_starts,
                node_starts + child_size,
                np.minimum(node_starts + 2 * child_size, ends[piece_idx]),
            )
            child_size *= 2
        boundaries = np.flatnonzero(buf.tokens != _NO_TOKEN)
        return buf.tokens[boundaries], np.searchsorted(boundaries, offsets)

    def _join(
        self,
        buf: _TokenBuffer,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Join the encoded halves around each split point. Byte offsets are first converted to token indices."""
        boundaries = np.append(np.flatnonzero(buf.tokens != _NO_TOKEN), len(buf.data))
        old_tokens = buf.tokens[boundaries[:-1]]
        starts, splits, ends = np.searchsorted(boundaries, [starts, splits, ends])
        radius = 2
        while len(splits):
            first = np.maximum(splits - radius, starts)
            last = np.minimum(splits + radius, ends) - 1
            self._encode_windows(buf, boundaries[first], boundaries[last + 1])
            left_changed = (first > starts) & (
                buf.tokens[boundaries[first]] != old_tokens[first]
            )
            right_changed = (last < ends - 1) & (
                buf.tokens[boundaries[last]] != old_tokens[last]
            )
            starts, splits, ends = (
                indices[left_changed | right_changed]
                for indices in (starts, splits, ends)
            )
            radius *= 2

    def _encode_windows(
        self, buf: _TokenBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Re-encode disjoint byte ranges from single bytes by repeatedly merging the leftmost lowest-rank pair."""
        is_long = ends - starts > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            buf.tokens[start:end] = _merge_with_heap(
                buf.data[start:end].tobytes(), self._ranks
            )
        window_idx, local_offsets = expand_runs(np.where(is_long, 0, ends - starts))
        offsets = starts[window_idx] + local_offsets
        buf.tokens[offsets] = self._byte_ids[buf.data[offsets]]

        def lookup_merge_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(offsets) - 1)
            ranks = self._merged[
                self._pairs.get_indexer(
                    buf.tokens[offsets[left]] << 32 | buf.tokens[offsets[right]]
                )
            ]
            return np.where(
                (window_idx[left] == window_idx[right]) & (left < right),
                ranks,
                _NO_MERGE,
            )

        merge_ranks = lookup_merge_ranks(np.arange(len(offsets)))
        while len(offsets):
            window_starts = np.flatnonzero(is_run_start(window_idx))
            best = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(offsets)), window_starts
            )
            has_merge = best >> 32 != _NO_MERGE
            merge_idx = best[has_merge] & 0xFFFFFFFF
            buf.tokens[offsets[merge_idx]], buf.tokens[offsets[merge_idx + 1]] = (
                merge_ranks[merge_idx],
                _NO_TOKEN,
            )
            is_active = np.repeat(
                has_merge, np.diff(window_starts, append=len(offsets))
            )
            is_active[merge_idx + 1] = False
            merge_ranks[merge_idx] = merge_ranks[merge_idx - 1] = _NO_TOKEN
            active_idx = np.flatnonzero(is_active)
            window_idx, offsets, merge_ranks = (
                window_idx[active_idx],
                offsets[active_idx],
                merge_ranks[active_idx],
            )
            stale_idx = np.flatnonzero(merge_ranks == _NO_TOKEN)
            merge_ranks[stale_idx] = lookup_merge_ranks(stale_idx)


def _merge_with_heap(data: bytes, ranks: Ranks) -> list[int]:
    """Encode one window and return the id of the token starting at each byte offset, or ``_NO_TOKEN`` if none does."""
    size = len(data)
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(data[i : i + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(data[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := ranks.get(data[start : token_ends[end]])) is not None
        ):
            heapq.heappush(pairs, (rank, start, end, token_ends[end]))
    return [
        ranks[data[start:end]] if end else _NO_TOKEN
        for start, end in enumerate(token_ends[:size])
    ]
