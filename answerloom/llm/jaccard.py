"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Count all shingles to get a global order from rare to common. To keep sets short, shingles that occur in exactly
   the same documents are merged into one weighted token, and those unique to a document only count toward its size.
2. Apply prefix filtering: two similar sets must share a token in their prefixes. Each token has an owner, the
   smallest id of a document containing it, and a set is sent to the group of each owner in its prefix. A cluster
   of near duplicates has few owners, so its sets are barely replicated; a mostly unique set has none and is pruned.
3. Within each tile of a group, build a trie from one block of sets and probe it with the other. A pair is emitted
   only by the group that owns its first common token, so it is found exactly once. Tiles return link counts and a
   spanning forest.

Identical sets are deduplicated by digest before any shingle is shuffled, and are joined as one. Shingles, tokens and
sets are compared by hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from answerloom.columns import column
from answerloom.llm.arrays import (
    find_sorted,
    flatten_lists,
    mix,
    counts_to_offsets,
    is_run_start,
)
from answerloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarize_links,
)
from answerloom.llm.identity import has_duplicate_ids, deduplicate_by_id, row_as_struct
from answerloom.llm.parcels import PackedRecordLayout
from answerloom.llm.set_trie import SetTrie
from answerloom.llm.texts import (
    Words,
    distinct_per_text,
    select_ids_and_texts,
    split_batches_by_size,
    to_utf8_bytes,
)
from answerloom.llm.tiles import group_by_tile, assign_blocks
from answerloom.operators.dedup import deduplicate_rows
from answerloom.operators.lookup import join_lookup
from answerloom.session import shuffle_partitions
from answerloom.storage.scratch import materialize, materialize_measured

SHINGLES_PER_BUCKET = 1_500_000
TOKENS_PER_BLOCK = 250_000
MAX_BLOCK_GROWTH = 8
SETS_PER_GROUP = 256
# A shingle found in this many documents of one batch is a potential hot key. The most frequent ones are broadcast
# with their counts (24 bytes each), and their postings are salted across all buckets.
MIN_BATCH_FREQUENCY = 4
MAX_FREQUENT_SHINGLES = 1 << 18
# The sets whose duplicates contain the most shingles are broadcast (24 bytes each, regardless of duplicate count), and
# only their first document emits postings. Other duplicates emit redundant postings, which do not affect the result.
MAX_COPIED_SETS = 1 << 19

_POSTINGS = PackedRecordLayout(shingle=np.int64, doc_id=np.int64)
_TOKEN_COLUMNS = ["token", "owner"]
_HASH_BITS = 57


class _FrequentShingles(NamedTuple):
    """Sorted shingles with their counts and owners. The counts are lower bounds, which is enough for ordering."""

    shingles: np.ndarray
    n_docs: np.ndarray
    owners: np.ndarray


class _DuplicateSets(NamedTuple):
    """Sets shared by multiple documents, each with its smallest document id, sorted by the digest's high half."""

    high: np.ndarray
    low: np.ndarray
    first_ids: np.ndarray

    def are_surplus(
        self, ids: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        is_duplicate, positions = find_sorted(self.high, high)
        matched = np.flatnonzero(is_duplicate)
        is_duplicate[matched] = (self.low[positions[matched]] == low[matched]) & (
            self.first_ids[positions[matched]] != ids[matched]
        )
        return is_duplicate


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct n-grams of
    ``shingle_words`` words; a shorter text is a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is greater than or equal to ``threshold``. ``n_links`` counts a document's direct links, and
    ``component_id`` is the smallest id in its connected component, including its own.

    Null texts and texts without words have an empty set and no links. Texts are never truncated. Rows with a null
    id are dropped, and rows with the same id are deduplicated, keeping the smallest text. Empty input returns no
    rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(
        select_ids_and_texts(docs, id_column, text_column), "doc_id"
    )
    sizes, n_shingles, frequent = _compute_shingle_stats(docs, shingle_words)
    distinct_sets, duplicate_sets, n_skipped = _deduplicate_sets(sizes)
    tokens = _shared_tokens(
        docs, shingle_words, n_shingles - n_skipped, frequent, duplicate_sets
    )
    candidates = _candidate_sets(distinct_sets, tokens, min_similarity)
    candidates, metrics = materialize_measured(
        candidates, "sets", n_members=F.sum(size("prefix_owners"))
    )
    n_groups = ceil((metrics["n_members"] or 1) / SETS_PER_GROUP)
    link_summaries = materialize(
        _join_in_tries(candidates, n_groups, min_similarity, sets_per_block), "findings"
    )
    linked = assign_components(distinct_sets, link_summaries).filter(col("n_links") > 0)
    return sizes.join(linked, "copy_key", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    Rows with the same id are deduplicated, keeping one with the smallest text. All rows with a null id are kept.
    """
    clusters = cluster_by_jaccard(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicates = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id", "component_id"
    )
    rows = docs.select(
        column(id_column).cast("long").alias("doc_id"), row_as_struct(docs)
    )
    deduped = join_lookup(rows, duplicates, ["doc_id"], "left").filter(
        isnull("component_id")
    )
    if has_duplicate_ids(rows, "doc_id"):
        with_id = deduped.dropna(subset="doc_id").withColumn(
            "text", col("row")[text_column]
        )
        deduped = (
            deduplicate_rows(with_id, ["doc_id"], "text")
            .drop("text")
            .union(deduped.filter(isnull("doc_id")))
        )
    return deduped.select("row.*")


def _shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text and the row index of each shingle."""
    words = Words.of([text.lower() for text in to_utf8_bytes(batch["text"])])
    shingles, counts = words.grams(words.hashes(), shingle_words)
    return distinct_per_text(shingles.view(np.int64), counts)


def _hash_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Compute a 128-bit digest of each set as two 64-bit sums."""
    return [
        np.diff(counts_to_offsets(terms)[counts_to_offsets(sizes)])
        for terms in (shingles, mix(shingles).view(np.int64))
    ]


def _compute_shingle_stats(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, int, _FrequentShingles]:
    """Compute set sizes and digests, the total size and frequent shingles in one pass, without shuffling postings."""
    names = ["shingle", "doc_id", "n", "high", "low"]

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids = batch["doc_id"].to_numpy()
            shingles, rows = _shingle_sets(batch, shingle_words)
            sizes = np.bincount(rows, minlength=len(ids))
            yield pa.record_batch(
                [
                    pa.nulls(len(ids), pa.int64()),
                    ids,
                    sizes,
                    *_hash_sets(shingles, sizes),
                ],
                names,
            )

            distinct, counts = np.unique(shingles, return_counts=True)
            frequent_mask = counts >= MIN_BATCH_FREQUENCY
            is_frequent, positions = find_sorted(distinct[frequent_mask], shingles)
            owners = np.full(frequent_mask.sum(), ids.max())
            np.minimum.at(owners, positions[is_frequent], ids[rows[is_frequent]])
            null_digest = pa.nulls(len(owners), pa.int64())
            yield pa.record_batch(
                [
                    distinct[frequent_mask],
                    owners,
                    counts[frequent_mask],
                    null_digest,
                    null_digest,
                ],
                names,
            )

    is_size_row = col("shingle").isNull()
    stats = docs.mapInArrow(
        compute_batch_stats, ", ".join(f"{name} long" for name in names)
    )
    stats, metrics = materialize_measured(
        stats, "census", n_postings=F.sum(when(is_size_row, col("n")))
    )
    doc_freqs = (
        stats.filter(~is_size_row)
        .groupBy("shingle")
        .agg(F.sum("n").alias("n_docs"), F.min("doc_id"))
    )
    top = (
        doc_freqs.orderBy(desc("n_docs"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    copy_key = struct("high", "low").alias("copy_key")
    sizes = stats.filter(is_size_row).select(
        "doc_id", col("n").alias("n_shingles"), copy_key
    )
    return (
        sizes,
        metrics["n_postings"] or 0,
        _FrequentShingles(*(values.to_numpy() for values in top.columns)),
    )


def _deduplicate_sets(sizes: DataFrame) -> tuple[DataFrame, _DuplicateSets, int]:
    """Return the distinct non-empty sets, the top duplicated sets, and the number of shingles in those duplicates."""
    by_set = sizes.filter(col("n_shingles") > 0).groupBy("copy_key", "n_shingles")
    distinct_sets = materialize(
        by_set.agg(F.min("doc_id").alias("id"), count("*").alias("n_copies")),
        "distinct-sets",
    )
    n_skipped = ((col("n_copies") - 1) * col("n_shingles")).alias("n_spared")
    duplicate_sets = distinct_sets.filter(col("n_copies") > 1).select(
        "copy_key.*", "id", n_skipped
    )
    top = (
        duplicate_sets.orderBy(desc("n_spared"), "id")
        .limit(MAX_COPIED_SETS)
        .toArrow()
        .sort_by("high")
    )
    *set_columns, skipped_counts = (values.to_numpy() for values in top.columns)
    return distinct_sets, _DuplicateSets(*set_columns), int(skipped_counts.sum())


def _shared_tokens(
    docs: DataFrame,
    shingle_words: int,
    n_postings: int,
    frequent: _FrequentShingles,
    copied: _DuplicateSets,
) -> DataFrame:
    """Return the tokens each document shares with another, weighted by the number of shingles they represent."""
    n_buckets = max(
        ceil(n_postings / SHINGLES_PER_BUCKET), shuffle_partitions(docs.sparkSession)
    )
    frequent_bc, duplicates_bc = (
        docs.sparkSession.sparkContext.broadcast(tuple(table))
        for table in (frequent, copied)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids = batch["doc_id"].to_numpy()
            shingles, rows = _shingle_sets(batch, shingle_words)
            digests = _hash_sets(shingles, np.bincount(rows, minlength=len(ids)))
            should_emit = ~_DuplicateSets(*duplicates_bc.value).are_surplus(
                ids, *digests
            )[rows]
            shingles = shingles[should_emit]
            ids = ids[rows[should_emit]]
            needs_salt, _ = find_sorted(
                _FrequentShingles(*frequent_bc.value).shingles, shingles
            )
            partition_keys = shingles.astype(np.uint64)
            partition_keys[needs_salt] ^= mix(ids[needs_salt])
            yield _POSTINGS.pack(partition_keys, n_buckets, shingles, ids)

    def assign_tokens(packed_postings: pa.Table) -> pa.Table:
        return _assign_bucket_tokens(
            *_POSTINGS.unpack(packed_postings), _FrequentShingles(*frequent_bc.value)
        )

    postings = _POSTINGS.shuffle(docs, emit_postings, n_buckets)
    partial_weights = postings.applyInArrow(
        assign_tokens, "doc_id long, token long, owner long, weight long"
    )
    # Weights are pre-aggregated per bucket, so one shuffle covers this sum and all later per-document steps.
    return (
        partial_weights.repartition("doc_id")
        .groupBy("doc_id", *_TOKEN_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )


def _assign_bucket_tokens(
    shingles: np.ndarray, ids: np.ndarray, frequent: _FrequentShingles
) -> pa.Table:
    """Map each shared shingle to a token by hashing its document ids. Each frequent shingle gets its own token.

    A token's top bits encode the log2 of its document frequency, so sorting tokens gives the global order.
    """
    order = np.argsort(shingles)
    shingles, ids = shingles[order], ids[order]
    run_starts = np.flatnonzero(is_run_start(shingles))
    run_lengths = np.diff(run_starts, append=len(ids))
    n_docs = run_lengths.copy()
    tokens = np.add.reduceat(mix(ids), run_starts).view(np.int64)
    owners = np.minimum.reduceat(ids, run_starts)
    is_frequent, positions = find_sorted(frequent.shingles, shingles[run_starts])
    for values, frequent_values in zip((tokens, n_docs, owners), frequent, strict=True):
        values[is_frequent] = frequent_values[positions[is_frequent]]

    is_shared = n_docs > 1
    magnitudes = np.frexp(n_docs[is_shared] - 1)[1].astype(np.int64)
    sortable_tokens = (magnitudes << _HASH_BITS) | (
        tokens[is_shared] & ((1 << _HASH_BITS) - 1)
    )
    token_columns = (
        np.repeat(values, run_lengths[is_shared])
        for values in (sortable_tokens, owners[is_shared])
    )
    postings = pa.table(
        [ids[np.repeat(is_shared, run_lengths)], *token_columns],
        ["doc_id", *_TOKEN_COLUMNS],
    )
    weighted = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return weighted.rename_columns({"count_all": "weight"})


def _candidate_sets(
    distinct_sets: DataFrame, tokens: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return sets with enough shared shingles to reach the threshold, with their sorted tokens and prefix owners."""
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("token"))
    tokens = tokens.withColumn("remaining", F.sum("weight").over(suffix_window))
    entries = sort_array(collect_list(struct(*_TOKEN_COLUMNS, "weight", "remaining")))
    sets = tokens.groupBy("doc_id").agg(
        entries.alias("tokens"), F.sum("weight").alias("n_shared")
    )
    sets = sets.join(distinct_sets, col("doc_id") == col("id"))

    scaled_min_overlap = col("n_shingles") * min_similarity.numerator
    prefix = F.filter(
        "tokens",
        lambda token: token["remaining"] * min_similarity.denominator
        >= scaled_min_overlap,
    )
    return sets.filter(
        col("n_shared") * min_similarity.denominator >= scaled_min_overlap
    ).select(
        "id",
        "n_copies",
        "n_shingles",
        col("tokens.token").alias("tokens"),
        col("tokens.weight").cast("array<int>").alias("weights"),
        col("tokens.owner").alias("owners"),
        array_distinct(prefix["owner"]).alias("prefix_owners"),
    )


def _join_in_tries(
    sets: DataFrame, n_groups: int, min_similarity: Fraction, sets_per_block: int
) -> DataFrame:
    def hash_to_groups(owners_column: str) -> Column:
        return transform(
            owners_column, lambda owner: pmod(xxhash64(owner), lit(n_groups))
        )

    def join_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("block")
        tokens, counts = flatten_lists(members["tokens"])
        weights, is_owned = (
            flatten_lists(members[name])[0] for name in ("weights", "owned")
        )
        _, first_indices, ranks = np.unique(
            tokens, return_index=True, return_inverse=True
        )
        ordered_sets = np.split(ranks, counts_to_offsets(counts)[1:-1])
        sizes = members["n_shingles"].to_numpy()
        probe_rows, build_rows = (
            np.flatnonzero(pc.equal(members["block"], members[side]))
            for side in ("low", "high")
        )
        trie = SetTrie(
            ordered_sets, sizes, weights[first_indices].astype(np.int64), build_rows
        )
        probe_batches = np.array_split(
            probe_rows, len(probe_rows) // sets_per_block or 1
        )
        links = (
            trie.similar_pairs(batch, min_similarity, is_owned[first_indices])
            for batch in probe_batches
        )
        return summarize_links(
            members["id"].to_numpy(), members["n_copies"].to_numpy(), links
        )

    with_groups = sets.withColumn("groups", hash_to_groups("owners"))
    with_groups = with_groups.withColumn(
        "group", explode(array_distinct(hash_to_groups("prefix_owners")))
    )
    is_owned = transform("groups", lambda group: group == col("group"))
    members = with_groups.select(
        "group",
        "id",
        "n_copies",
        "n_shingles",
        "tokens",
        "weights",
        is_owned.alias("owned"),
    )
    load = greatest(
        lit(1 / sets_per_block), least(size("tokens") / TOKENS_PER_BLOCK, lit(1))
    )
    return group_by_tile(
        assign_blocks(members, "group", load, MAX_BLOCK_GROWTH), "group"
    ).applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)
