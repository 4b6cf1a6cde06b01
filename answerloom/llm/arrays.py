"""NumPy and Arrow building blocks for the work inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An order-dependent hash of each short run ``hashes[start:end]``, in constant time per run."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), GOLDEN_RATIO).cumprod(), out=sums[1:])
    return mix(
        (sums[ends] - sums[starts]) * np.full(len(hashes), inverse).cumprod()[starts]
    )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of the given lengths, its run and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any key."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return opens


def find_sorted(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array ``known``, and if so, at which place."""
    if not len(known):
        return np.zeros(values.shape, bool), np.zeros(values.shape, np.int64)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[places] == values, places


def to_list_array(values: pa.Array, counts: np.ndarray | Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def padded(
    values: np.ndarray, counts: np.ndarray, filler: int = 0, min_width: int = 1
) -> np.ndarray:
    """Consecutive runs of values as the rows of a matrix, filled up on the right."""
    matrix = np.full((len(counts), counts.max(initial=min_width)), filler, values.dtype)
    matrix[expand_runs(counts)] = values
    return matrix


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )
