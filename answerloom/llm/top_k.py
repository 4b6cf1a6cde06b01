"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are partitioned into shards, and each task searches a few shards for one block of queries. Within a shard,
each dimension is a sorted list that a query scans in descending or ascending order, depending on the sign of its
component. Each scanned entry is added once to its candidate's running sums. These give a lower bound on the score and,
together with the last values scanned, an upper bound. A query terminates as soon as no candidate outside its top k has
an upper bound that reaches the k-th lower bound, and exact scores are computed only for the remaining candidates. The
k-th score is reused as a pruning threshold in the next shard, allowing earlier termination. Each task emits up to k
rows per query.
"""

from collections.abc import Iterable, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from answerloom.llm.arrays import flatten_lists, padded
from answerloom.llm.vectors import select_ids_and_vectors, is_finite
from answerloom.session import task_slots
from answerloom.storage.scratch import materialize_with_count

MAX_SHARDS_PER_TASK = 8

_INT64_INFO = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    exclude_own: bool = True,
    rows_per_shard: int = 4096,
    queries_per_block: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``, so scores are exact and independent of
    summation order. Ties go to the smaller id. ``exclude_own`` excludes the candidate with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded, and values are clamped to the 64-bit range. A query
    returns fewer than ``k`` rows if there are too few candidates, and the result is empty if either input is empty.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries = _quantize_vectors(queries, id_column, vector_column, scale)
    candidates, n_candidates = _quantize_vectors(
        candidates, id_column, vector_column, scale
    )
    n_blocks = ceil(n_queries / queries_per_block) or 1
    n_shards = ceil(n_candidates / rows_per_shard) or 1
    n_groups = max(
        ceil(n_shards / MAX_SHARDS_PER_TASK),
        min(n_shards, task_slots(queries.sparkSession) // n_blocks),
    )

    def search_shard_group(block: pa.Table, group: pa.Table) -> pa.Table:
        group, n_splits = group.sort_by("id"), ceil(len(group) / rows_per_shard) or 1
        shards = (
            group[len(group) * i // n_splits : len(group) * (i + 1) // n_splits]
            for i in range(n_splits)
        )
        return _search_shards(block, shards, k, exclude_own)

    query_blocks = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "stack": _explode_partition_ids(n_groups),
        }
    )
    shard_groups = candidates.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "stack": _hash_partition_id(n_groups),
        }
    )
    cogrouped = query_blocks.groupBy("block", "stack").cogroup(
        shard_groups.groupBy("block", "stack")
    )
    local_top_k = cogrouped.applyInArrow(
        search_shard_group, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shards(
    block: pa.Table, shards: Iterable[pa.Table], k: int, exclude_own: bool
) -> pa.Table:
    """Merge each query's top k across shards. Shards are sorted by id, so later candidates lose k-th score ties."""
    query_ids, thresholds = block["id"].to_numpy(), {}
    top_k = np.zeros((3, 0), np.int64)
    for shard in shards:
        ids = shard["id"].to_numpy()
        vectors = padded(
            *flatten_lists(
                pa.concat_tables(
                    [table.select(["vector"]) for table in (block, shard)]
                )["vector"]
            )
        )
        allowed = (query_ids[:, None] != ids) | (not exclude_own)
        query_idx, match_idx, scores = no_random_access(
            vectors[: len(block)], vectors[len(block) :], allowed, k, thresholds
        )
        query_idx, vec_ids, scores = top_k = np.concatenate(
            [top_k, [query_idx, ids[match_idx], scores]], axis=1
        )
        query_idx, vec_ids, scores = top_k = top_k[
            :, np.lexsort((vec_ids, ~scores, query_idx))
        ]
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        thresholds = dict(
            zip(
                query_idx[ranks == k - 1].tolist(),
                scores[ranks == k - 1].tolist(),
                strict=True,
            )
        )
        top_k = top_k[:, ranks < k]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def no_random_access(
    queries: np.ndarray,
    vectors: np.ndarray,
    allowed: np.ndarray,
    k: int,
    thresholds: Mapping[int, int] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores for each query's top ``k`` ``allowed`` candidates.

    Ties go to the lower index. If ``thresholds`` has a score for a query, candidates that cannot exceed it may be pruned.
    """
    sorted_lists = SortedLists(vectors, _max_abs_value(queries))
    results = [np.zeros((3, 0), np.int64)]
    for i, query in enumerate(queries.astype(sorted_lists.dtype)):
        sorted_lists.begin(query)
        rows = _prune_candidates(
            sorted_lists,
            np.flatnonzero(allowed[i]),
            k,
            thresholds.get(i) if thresholds else None,
        )
        scores = (
            (vectors[rows].astype(sorted_lists.dtype) @ query)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        results.append(np.stack([np.full(len(rows), i), rows, scores]))
    return tuple(np.concatenate(results, axis=1))


def _prune_candidates(
    sorted_lists: "SortedLists", rows: np.ndarray, k: int, threshold: int | None
) -> np.ndarray:
    """Advance the scan and prune ``rows`` by their score bounds until at most ``k`` remain."""
    while len(rows) > k:
        sorted_lists.read_on()
        lower, upper = sorted_lists.bounds(rows)
        if threshold is not None and not (is_viable := upper > threshold).all():
            rows = rows[is_viable]
            lower = lower[is_viable]
            upper = upper[is_viable]
        if len(rows) > k and lower.max() >= upper.min():
            # Encode the row index in the bounds as a tiebreaker, which makes them all distinct.
            rows = rows[
                upper * sorted_lists.n_rows - rows
                >= np.partition(lower * sorted_lists.n_rows - rows, -k)[-k]
            ]
    return rows


class SortedLists:
    """Two descending lists per dimension (components and their negations), plus the current query's scan state.

    The scan tracks two sums per candidate: its weighted entries and their weights. Both are packed into one integer,
    with the weights in the low bits, so each entry costs one multiplication and one addition. Entries are centered on
    their list's median to make lists comparable. Falls back to Python integers if int64 could overflow.
    """

    def __init__(self, vectors: np.ndarray, max_weight: int):
        self.n_rows, n_dimensions = vectors.shape
        self._weight_bits = (max_weight * n_dimensions).bit_length()
        max_sum = (8 * _max_abs_value(vectors) + 1) << self._weight_bits
        self.dtype = (
            np.int64
            if max_sum * max(1 << self._weight_bits, self.n_rows) < _INT64_INFO.max
            else object
        )
        sort_order = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, sort_order, axis=1).astype(self.dtype)
        values = np.ascontiguousarray(np.concatenate([values[:, ::-1], -values]))
        self._rows = np.ascontiguousarray(
            np.concatenate([sort_order[:, ::-1], sort_order])
        )
        self._middles = values[:, self.n_rows // 2 :][:, :1].sum(axis=1)
        self._entries = ((values - self._middles[:, None]) << self._weight_bits) + 1
        self._stops = _depths(self.n_rows)

    def begin(self, query: np.ndarray) -> None:
        """Start a new scan over the lists in which the query has a positive weight."""
        weights = np.concatenate([query, -query])
        self._own = np.flatnonzero(weights > 0)
        self._weights = weights[self._own]
        self._sums = np.zeros(self.n_rows, self.dtype)
        self._depths, self.depth = iter(self._stops), 0

    def read_on(self) -> None:
        """Scan the query's lists to the next depth and update the running sums."""
        scan_range = slice(self.depth, depth := next(self._depths))
        weighted = self._entries[self._own, scan_range]
        weighted *= self._weights[:, None]
        np.add.at(
            self._sums, self._rows[self._own, scan_range].ravel(), weighted.ravel()
        )
        self.depth = depth

    def bounds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds. An unread entry lies between its list's minimum and the last entry read.

        Only the total weight of a candidate's unread lists is known. Their contribution is capped by the smaller of
        two values: that weight times the largest last-read entry, and the weighted sum of all last-read entries minus
        the minimum that the other lists contribute to that sum.
        """
        last_read, minimums = (
            self._entries[self._own, pos] >> self._weight_bits
            for pos in (self.depth - 1, -1)
        )
        max_last_read, min_last_read = (
            (last_read.max(), last_read.min()) if len(last_read) else (0, 0)
        )
        sums = self._sums[rows]
        partial_scores = (sums >> self._weight_bits) + self._weights @ self._middles[
            self._own
        ]
        read_weight = sums & ((1 << self._weight_bits) - 1)
        unread_weight = self._weights.sum() - read_weight
        max_remaining = np.minimum(
            unread_weight * max_last_read,
            self._weights @ last_read - read_weight * min_last_read,
        )
        return (
            partial_scores + unread_weight * minimums.min(initial=0),
            partial_scores + max_remaining,
        )


def _depths(n_rows: int) -> list[int]:
    """Return the depths at which to check bounds: early, where skewed data terminates, and more often near the end."""
    fractions = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
    return sorted({ceil(fraction * n_rows) for fraction in fractions})


def _max_abs_value(vectors: np.ndarray) -> int:
    return max(-int(vectors.min(initial=0)), int(vectors.max(initial=0)))


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> tuple[DataFrame, int]:
    """Quantize the valid vectors to integers. Return the materialized DataFrame and its row count."""
    valid_df = select_ids_and_vectors(df, id_column, vector_column).filter(
        is_finite(col("vector"))
    )
    quantized = transform("vector", lambda component: floor(component * scale))
    return materialize_with_count(
        valid_df.select("id", quantized.alias("vector")), "quantized"
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
