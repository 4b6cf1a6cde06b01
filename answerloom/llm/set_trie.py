"""A prefix tree of globally ordered sets for Jaccard similarity search.

Token ids follow the global order, and a token's weight is the number of elements it represents. Elements unique to
one set are not stored; they only count towards that set's size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from answerloom.llm.arrays import find_sorted

MAX_PROBE_CELLS = 4 << 20


@dataclass
class _Node:
    """A trie node. ``label`` holds the incoming edge's tokens. The three bounds cover all sets in the subtree."""

    label: np.ndarray
    min_size: int
    max_remaining: int = 0
    max_number: int = -1
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class SetTrie:
    """A trie over the entries of ``sets`` selected by ``indexed_ids``. ``sizes`` gives each set's full size."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        indexed_ids: np.ndarray,
    ):
        self._sets = sets
        self._sizes = sizes
        self._weights = weights
        self._root = _Node(np.zeros(0, np.int64), 0)
        for set_id in indexed_ids.tolist():
            self._add(set_id)

    def similar_pairs(
        self, probes: np.ndarray, threshold: Fraction, is_owned: np.ndarray
    ) -> np.ndarray:
        """Return a 2 x N array pairing each probe with every higher-id indexed set at least ``threshold`` similar.

        Only pairs whose first common token is flagged in ``is_owned`` are returned, so the work can be partitioned
        across several tries.
        """
        matches = [
            np.stack(np.broadcast_arrays(*pair))
            for pair in self._search(probes, threshold, is_owned)
        ]
        return np.concatenate([np.zeros((2, 0), np.int64), *matches], axis=1)

    def _add(self, number: int) -> None:
        node = self._root
        tokens = self._sets[number]
        size = self._sizes[number]
        remaining = self._weights[tokens].sum()
        while len(tokens):
            first_token = int(tokens[0])
            child = node.children.setdefault(first_token, _Node(tokens, size))
            prefix_length = _common_prefix_length(child.label, tokens)
            if prefix_length < len(child.label):
                child = node.children[first_token] = self._split(child, prefix_length)
            node, tokens = child, tokens[prefix_length:]
            remaining -= self._weights[node.label].sum()
            node.min_size = min(node.min_size, size)
            node.max_remaining = max(node.max_remaining, remaining)
            node.max_number = max(node.max_number, number)
        node.members.append(number)

    def _split(self, node: _Node, at: int) -> _Node:
        """Move the first ``at`` tokens of the node's label to a new parent node and return that parent."""
        prefix, node.label = node.label[:at], node.label[at:]
        remaining = node.max_remaining + self._weights[node.label].sum()
        return _Node(
            prefix,
            node.min_size,
            remaining,
            node.max_number,
            children={int(node.label[0]): node},
        )

    def _search(
        self, probes: np.ndarray, threshold: Fraction, is_owned: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Traverse the trie with all probes at once, comparing each edge only once for all sets below it."""
        if not len(probes):
            return
        vocabulary, token_indices = np.unique(
            np.concatenate([self._sets[probe] for probe in probes]), return_inverse=True
        )
        if len(vocabulary) * len(probes) > MAX_PROBE_CELLS and len(probes) > 1:
            for half in np.array_split(probes, 2):
                yield from self._search(half, threshold, is_owned)
            return
        membership = np.zeros((len(vocabulary), len(probes)), bool)
        membership[
            token_indices,
            np.repeat(
                np.arange(len(probes)), [len(self._sets[probe]) for probe in probes]
            ),
        ] = True
        suffix_weights = np.zeros((len(vocabulary) + 1, len(probes)), np.int64)
        np.cumsum(
            (membership * self._weights[vocabulary, None])[::-1],
            axis=0,
            out=suffix_weights[-2::-1],
        )

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            union = self._sizes[probes[active]] + size - overlap
            return overlap * threshold.denominator >= union * threshold.numerator

        all_probes = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [
            (child, all_probes, zero_overlap) for child in self._root.children.values()
        ]
        while stack:
            node, active, overlap = stack.pop()
            is_candidate = probes[active] < node.max_number
            in_vocabulary, rows = find_sorted(vocabulary, node.label)
            if in_vocabulary.any():
                tokens = node.label[in_vocabulary]
                hits = membership[rows[in_vocabulary]].take(active, axis=1)
                edge_overlap = np.einsum("t,tp->p", self._weights[tokens], hits)
                newly_matched = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
                is_candidate[newly_matched] &= is_owned[
                    tokens[hits[:, newly_matched].argmax(axis=0)]
                ]
                overlap = overlap + edge_overlap
            remaining = suffix_weights[
                np.searchsorted(vocabulary, node.label[-1], "right"), active
            ]
            is_candidate &= meets_threshold(
                overlap + np.minimum(remaining, node.max_remaining),
                active,
                node.min_size,
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for member in node.members:
                    similar = probes[
                        active[meets_threshold(overlap, active, self._sizes[member])]
                    ]
                    yield similar[similar < member], member
                stack.extend(
                    (child, active, overlap) for child in node.children.values()
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
