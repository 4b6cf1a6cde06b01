"""Align the tokens of two tokenizers over a corpus for cross-vocabulary distillation.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is a token of A and a token of B whose
byte ranges overlap. Most groups consist of one token and its *twin*, the byte-identical token in the other vocabulary.
The identity map detects those with one array lookup, and they are counted in vocabulary-sized vectors that are summed
by tree aggregation. Only the links of irregular groups are shuffled as id pairs, after map-side aggregation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    shiftright,
)

from answerloom.functions.expressions import constant
from answerloom.llm.arrays import (
    find_sorted,
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    is_run_start,
)
from answerloom.llm.texts import (
    BATCH_BYTES,
    select_ids_and_texts,
    split_batches_by_size,
)
from answerloom.llm.tokenizer_pair import TokenizerPair
from answerloom.storage.scratch import materialize, materialize_with_count

# The counts of this many pairs are serialized with every task, which takes 4 MB.
MAX_FREQUENT_PAIRS = 1 << 18

_ID_BITS = 32
_PAIRS_PER_TALLY = 1 << 19
_VECTORS_PER_SUM = 64
_LINK_COUNTS_SCHEMA = "twin_counts array<long>, pairs array<long>, counts array<long>"
_GROUPS_SCHEMA = "row_key long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_SCORES_SCHEMA = "row_key long, n_best long, count_sum long, rare array<long>"
# Separator after an id in the groups string: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> "TokenAlignment":
    """Encode each full text once with both tokenizers, adding a leading space and treating special tokens as text.

    A text has no tokens if it is null or empty, or if either side's tokens do not round-trip to its bytes. Each input
    row produces one row in every result and is counted separately, even if it is a duplicate or has a null id;
    ``row_key`` distinguishes such rows. Empty input gives empty results, and other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches_by_size(batches):
            encode = encode or tokenizers.encoder()
            a, b = encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "a": tokenizers.a.pack(a),
                    "b": tokenizers.b.pack(b),
                }
            )

    encoded = select_ids_and_texts(docs, id_column, text_column).mapInArrow(
        encode_batches, "doc_id long, a binary, b binary"
    )
    keyed = encoded.withColumn("row_key", monotonically_increasing_id())
    return TokenAlignment(materialize(keyed, "token-ids"), tokenizers)


@dataclass(frozen=True)
class _LinkCounts:
    """Link counts for each A id with its twin and for every other ``pair``, plus the maximum count per B id."""

    of_twins: np.ndarray
    irregular: DataFrame
    n_irregular: int
    highest: np.ndarray

    def is_best(self) -> Column:
        return col("count") == get(
            constant(self.highest.tolist(), "array<long>"), _unpack_b_id()
        )


@dataclass(frozen=True)
class TokenAlignment:
    """Materialized token ids of both sides, from which all results are derived without rereading the texts."""

    tokens: DataFrame
    tokenizers: TokenizerPair

    def groups(self) -> DataFrame:
        """Return each text's token, group and link counts, and its ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``."""
        tokenizers = self.tokenizers

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_strings = _spellings(max(len(tokenizers.a), len(tokenizers.b)))
            for batch, links in _align_batches(batches, tokenizers):
                n_a, n_b, n_links = (
                    n.astype(np.int64)
                    for n in (links.a.counts, links.b.counts, links.counts)
                )
                sizes = {
                    "n_a": n_a,
                    "n_b": n_b,
                    "n_groups": n_a + n_b - n_links,
                    "n_links": n_links,
                }
                ids = {name: batch[name] for name in ("row_key", "doc_id")}
                yield pa.record_batch(
                    ids | sizes | {"groups": links.listing(id_strings)}
                )

        return self.tokens.mapInArrow(summarize_batches, _GROUPS_SCHEMA)

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` per ``a_id`` and ``b_id``. ``is_best`` flags the maximum for each ``b_id``."""
        counts = self._counts
        seen_ids = np.flatnonzero(counts.of_twins)
        twins = pa.table(
            {
                "pair": seen_ids << _ID_BITS | self.tokenizers.twins[seen_ids],
                "count": counts.of_twins[seen_ids],
            }
        )
        pairs = counts.irregular.union(self.tokens.sparkSession.createDataFrame(twins))
        a_id = shiftright("pair", _ID_BITS).cast("int")
        return pairs.select(
            a_id.alias("a_id"),
            _unpack_b_id().alias("b_id"),
            "count",
            counts.is_best().alias("is_best"),
        )

    def link_scores(self, max_frequent_pairs: int = MAX_FREQUENT_PAIRS) -> DataFrame:
        """Return, per ``row_key``, the number of best-pair links (including ties) and the sum of all links' counts.

        Twins and the most frequent other pairs use a map-side lookup. The remaining links are joined with their
        counts. Skew is bounded, as none of those pairs can account for more than one in ``max_frequent_pairs`` links.
        """
        tokenizers, counts = self.tokenizers, self._counts
        top_pairs = (
            counts.irregular.orderBy(desc("count"), "pair")
            .limit(max_frequent_pairs)
            .toArrow()
            .sort_by("pair")
        )
        frequent_pairs = top_pairs["pair"].to_numpy()
        frequent_counts = top_pairs["count"].to_numpy()
        twin_counts = counts.of_twins
        max_counts = counts.highest

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, links in _align_batches(batches, tokenizers):
                link_counts = np.where(links.is_twin, twin_counts[links.a_ids], 0)
                irregular = np.flatnonzero(~links.is_twin)
                is_frequent, positions = find_sorted(
                    frequent_pairs, links.pairs(irregular)
                )
                link_counts[irregular[is_frequent]] = frequent_counts[
                    positions[is_frequent]
                ]
                scores = {
                    "row_key": batch["row_key"],
                    "n_best": links.per_text(link_counts == max_counts[links.b_ids]),
                    "count_sum": links.per_text(link_counts),
                    "rare": to_list_array(
                        pa.array(links.pairs(link_counts == 0)),
                        links.per_text(link_counts == 0),
                    ),
                }
                yield pa.record_batch(scores)

        scored = self.tokens.mapInArrow(score_batches, _SCORES_SCHEMA)
        if counts.n_irregular <= max_frequent_pairs:
            return scored.drop("rare")
        scored = materialize(scored, "link-scores")
        rare_links = scored.select("row_key", explode("rare").alias("pair")).join(
            counts.irregular.hint("merge"), "pair"
        )
        partial_scores = scored.drop("rare").union(
            rare_links.select("row_key", counts.is_best().cast("long"), "count")
        )
        return partial_scores.groupBy("row_key").agg(
            *(F.sum(name).alias(name) for name in ("n_best", "count_sum"))
        )

    @cached_property
    def _counts(self) -> _LinkCounts:
        tokenizers = self.tokenizers
        partial_counts = self.tokens.select("a", "b").mapInArrow(
            lambda batches: _count_links(batches, tokenizers), _LINK_COUNTS_SCHEMA
        )
        partial_counts, n_partials = materialize_with_count(
            partial_counts, "link-tallies"
        )
        twin_counts = _tree_sum(
            partial_counts.select("twin_counts"), n_partials, len(tokenizers.a)
        )
        exploded = partial_counts.select(inline(arrays_zip("pairs", "counts"))).toDF(
            "pair", "count"
        )
        irregular, n_irregular = materialize_with_count(
            exploded.groupBy("pair").agg(F.sum("count").alias("count")), "pairs"
        )

        max_counts = np.zeros(len(tokenizers.b), np.int64)
        seen_ids = np.flatnonzero(twin_counts)
        max_by_b_id = irregular.groupBy(_unpack_b_id()).agg(F.max("count")).toArrow()
        max_counts[max_by_b_id[0].to_numpy()] = max_by_b_id[1].to_numpy()
        np.maximum.at(max_counts, tokenizers.twins[seen_ids], twin_counts[seen_ids])
        return _LinkCounts(twin_counts, irregular, n_irregular, max_counts)


class _AlignmentLinks:
    """Links for a batch of texts. Both sides cover the same bytes, so a link ends wherever either side's token ends."""

    def __init__(self, batch: pa.RecordBatch, tokenizers: TokenizerPair):
        self.a = tokenizers.a.unpack(batch["a"])
        self.b = tokenizers.b.unpack(batch["b"])
        a_offsets = counts_to_offsets(tokenizers.a.lengths[self.a.ids])
        end_flags = np.zeros(a_offsets[-1] + 1, np.uint8)
        end_flags[a_offsets[1:]] = 1
        end_flags[np.cumsum(tokenizers.b.lengths[self.b.ids])] += 2
        ends = np.flatnonzero(end_flags > 0)
        self._ends_a = end_flags[ends] != 2
        self._ends_b = end_flags[ends] != 1
        self.a_ids, self.b_ids = (
            self.a.ids[counts_to_offsets(self._ends_a)[:-1]],
            self.b.ids[counts_to_offsets(self._ends_b)[:-1]],
        )
        self.counts = np.diff(
            np.searchsorted(ends, a_offsets[counts_to_offsets(self.a.counts)], "right")
        )
        # Twins can also partially overlap inside an irregular group. The id pair is the same, so they count as twins.
        self.is_twin = tokenizers.twins[self.a_ids] == self.b_ids

    def pairs(self, selection: np.ndarray) -> np.ndarray:
        return self.a_ids[selection] << _ID_BITS | self.b_ids[selection]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.counts)])

    def listing(self, id_strings: pa.Array) -> pa.Array:
        a_ends_group = self._ends_b[self._ends_a]
        b_ends_group = self._ends_a[self._ends_b]
        b_codes = self.b.ids * len(_SEPARATORS) + 2 * b_ends_group
        b_codes[np.cumsum(self.b.counts)[self.b.counts > 0] - 1] += 1
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(ends_group), prepend=-1)
                for ends_group in (a_ends_group, b_ends_group)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_a), np.int64)
        codes[is_a], codes[~is_a] = (
            self.a.ids * len(_SEPARATORS) + a_ends_group,
            b_codes,
        )
        return pc.binary_join(
            to_list_array(id_strings.take(codes), self.a.counts + self.b.counts), ""
        )


def _unpack_b_id() -> Column:
    return col("pair").bitwiseAND((1 << _ID_BITS) - 1).cast("int")


def _spellings(n_ids: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string, followed by each of the separators."""
    digits = pa.array(np.repeat(np.arange(n_ids), len(_SEPARATORS))).cast(pa.string())
    return pc.binary_join_element_wise(digits, pa.array(_SEPARATORS * n_ids), "")


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, _AlignmentLinks]]:
    """Yield batch slices with their links. Each slice has a few hundred thousand links, or a single text."""
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch["a"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(starts // (BATCH_BYTES // 8))), len(batch)]
        ):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, _AlignmentLinks(batch_slice, tokenizers)


def _count_links(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's link counts, flushing a row whenever it reaches ``_PAIRS_PER_TALLY`` distinct pairs."""
    aligned = _align_batches(batches, tokenizers)
    while True:
        twin_counts = np.zeros(len(tokenizers.a), np.int64)
        pairs = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for _, links in aligned:
            twin_counts += np.bincount(
                links.a_ids[links.is_twin], minlength=len(twin_counts)
            )
            batch_pairs, batch_counts = np.unique(
                links.pairs(~links.is_twin), return_counts=True
            )
            is_known, positions = find_sorted(pairs, batch_pairs)
            counts[positions[is_known]] += batch_counts[is_known]
            insert_at = np.searchsorted(pairs, batch_pairs[~is_known])
            pairs = np.insert(pairs, insert_at, batch_pairs[~is_known])
            counts = np.insert(counts, insert_at, batch_counts[~is_known])
            if len(pairs) >= _PAIRS_PER_TALLY:
                break
        if not (len(pairs) or twin_counts.any()):
            return
        yield pa.record_batch(
            {"twin_counts": [twin_counts], "pairs": [pairs], "counts": [counts]}
        )


def _tree_sum(vectors: DataFrame, n_vectors: int, length: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            flatten_lists(batch[0])[0].reshape(-1, length).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"total": [sum(batch_sums, np.zeros(length, np.int64))]})

    while n_vectors > 1:
        n_vectors = ceil(n_vectors / _VECTORS_PER_SUM)
        vectors = vectors.repartition(n_vectors).mapInArrow(
            sum_partition, "total array<long>"
        )
    return flatten_lists(vectors.toArrow()[0])[0].reshape(-1, length).sum(axis=0)
