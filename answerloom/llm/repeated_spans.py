"""Remove duplicate passages from a corpus by hashing sliding spans of sentences.

A span of sentences qualifies for deduplication if it meets both a minimum sentence count and a minimum word count
(which excludes text like "Yes. No. Yes."), or a higher word count alone. For every sentence, the shortest qualifying
span that starts with it and the shortest that ends with it are hashed. Those spans cover every longer one, so a
sentence is removed if and only if it is part of a qualifying span that occurred earlier.

A passage can also start or end mid-sentence, so long word windows that occurred earlier are removed too. Shuffling
all windows would cost one record per word. Instead, each window gets an anchor (its minimizer: the half-length n-gram
with the lowest hash), and consecutive windows with the same anchor are shuffled as one segment. A duplicate segment
is removed entirely. Equal windows have equal anchors, so only distinct segments that share an anchor have to be
compared window by window.

Texts are joined with their byte ranges twice. A Bloom filter on the affected ids lets other texts skip both joins.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from answerloom.columns import column, with_column_evaluated_once
from answerloom.llm.arrays import (
    GOLDEN_RATIO,
    expand_runs,
    flatten_lists,
    hash_runs,
    mix,
    is_run_start,
)
from answerloom.llm.id_filter import build_bloom_filter
from answerloom.llm.identity import row_as_struct
from answerloom.llm.parcels import PackedRecordLayout
from answerloom.llm.texts import (
    Words,
    select_ids_and_texts,
    split_batches_by_size,
    to_utf8_bytes,
)
from answerloom.session import session_settings, shuffle_partitions
from answerloom.storage.scratch import materialize, materialize_with_count

TEXT_BYTES_PER_BUCKET = 16 << 20
REMOVED_SPANS = "removed_spans"

# A span is identified by a 128-bit hash and located by its document id, text hash and byte range.
_SPAN_FIELDS = dict(
    high=np.uint64,
    low=np.uint64,
    doc_id=np.int64,
    text_hash=np.int64,
    start=np.int32,
    stop=np.int32,
    repeat=np.bool_,
)
_SPAN_LAYOUT = PackedRecordLayout(**_SPAN_FIELDS)
_SEGMENT_LAYOUT = PackedRecordLayout(**_SPAN_FIELDS, anchor=np.uint64, shared=np.bool_)
_RANGES_SCHEMA = "doc_id long, text_hash long, start int, end int"
# Without this, Spark keeps the shuffle files of a materialized step until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
_BY_SENTENCES, _BY_WINDOW = 1, 2
_RULE_NAMES = {
    _BY_SENTENCES: "sentences",
    _BY_WINDOW: "window",
    _BY_SENTENCES | _BY_WINDOW: "both",
}
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "rule": pa.string()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SpanRule:
    """Minimum sizes for a span to qualify for deduplication.

    A span needs either ``sentences`` sentences and ``words`` words, or ``passage_words`` words alone. Any
    ``window_words`` consecutive words also qualify, regardless of sentence boundaries. A run of one repeated word is
    not a duplicate of itself; it is removed if another such run occurs earlier. If ``window_words`` is None, only
    whole sentences are removed.
    """

    sentences: int = 3
    words: int = 20
    passage_words: int = 30
    window_words: int | None = 51

    def __post_init__(self):
        if any(size is not None and size < 1 for size in astuple(self)):
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    drop_emptied: bool = False,
    name_rules: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove sentence spans and word windows that occur earlier in the corpus, keeping all rows and columns.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. A sentence ends at a line
    break or with a word that ends in ``.``, ``!`` or ``?``, optionally followed by one closing quote or bracket.
    Passages are compared word by word, case-sensitively and ignoring whitespace. ``removed_spans`` lists the UTF-8 byte
    ranges removed from the original text, and replaces any column of that name. A text with no removals is preserved
    byte for byte. With ``name_rules``, each range includes the ``rule`` that matched: ``sentences``, ``window`` or
    ``both``.

    Null and empty texts and rows with a null id pass through unchanged, and empty input gives empty output. A fully
    duplicated text becomes empty, or its row is dropped if ``drop_emptied`` is set. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by hash. Long texts
    are never truncated.
    """
    texts = (
        select_ids_and_texts(docs, id_column, text_column)
        .dropna()
        .withColumn("text_hash", xxhash64("text"))
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        ceil(n_bytes / TEXT_BYTES_PER_BUCKET), shuffle_partitions(docs.sparkSession)
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sentence_ranges = _find_duplicate_spans(
            texts, lambda words, _: _hash_spans(words, rule), n_buckets
        )
        duplicates = materialize(sentence_ranges, "sentences").withColumn(
            "rule", lit(_BY_SENTENCES)
        )
        if rule.window_words:
            window_ranges = _find_duplicate_windows(texts, rule.window_words, n_buckets)
            duplicates = duplicates.union(
                window_ranges.withColumn("rule", lit(_BY_WINDOW))
            )
        removals, n_affected = materialize_with_count(
            _collect_ranges_per_text(duplicates, "cuts", "rule"), "cuts"
        )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_ranges(originals: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(originals, ranges, strict=True)
        return pa.array(
            [
                (
                    _remove_byte_ranges(text.as_py(), text_ranges.as_py())
                    if text_ranges.is_valid
                    else None
                )
                for text, text_ranges in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    text = col("row")[text_column].cast("string")
    join_condition = (col("row")[id_column].cast("long") == col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )
    affected_text = when(col("cuts").isNotNull(), text.cast("binary"))
    is_candidate = build_bloom_filter(removals, "doc_id", n_affected)(
        column(id_column).cast("long")
    )
    joined = (
        docs.where(is_candidate)
        .select(row_as_struct(docs))
        .join(removals.hint("merge"), join_condition, "left")
    )
    edited = with_column_evaluated_once(
        joined, "cut", remove_ranges(affected_text, "cuts")
    ).select("row", "cut")
    edited = edited.unionByName(
        docs.where(~is_candidate).select(row_as_struct(docs)), allowMissingColumns=True
    )
    if drop_emptied:
        edited = edited.where(~octet_length("cut.text").eqNullSafe(0))
    columns = {
        name: col("row")[name] for name in docs.columns if name.lower() != REMOVED_SPANS
    }
    columns[text_column] = coalesce(col("cut.text").cast("string"), text)
    spans = coalesce("cut.spans", array())
    columns[REMOVED_SPANS] = (
        spans if name_rules else transform(spans, lambda span: span.dropFields("rule"))
    )
    return edited.select(*(value.alias(name) for name, value in columns.items()))


def _collect_ranges_per_text(
    ranges: DataFrame, output_column: str, *extra_columns: str
) -> DataFrame:
    sorted_ranges = sort_array(collect_list(array("start", "end", *extra_columns)))
    return ranges.groupBy("doc_id", "text_hash").agg(sorted_ranges.alias(output_column))


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition so that a retried task sees the same row order, as a span's bucket depends on its batch."""
    return texts.sortWithinPartitions("doc_id", "text_hash")


def _find_duplicate_spans(
    texts: DataFrame,
    extract_spans: Callable[[Words, pa.RecordBatch], tuple[np.ndarray, ...]],
    n_buckets: int,
) -> DataFrame:
    """Return the byte ranges of all occurrences of each span except the first.

    Duplicates within a batch are flagged before the shuffle and salted across buckets. This avoids skew: even a passage
    shared by a third of all documents sends just one span per batch to the bucket that finds its first occurrence.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            high, low, rows, starts, ends = extract_spans(
                Words.of(to_utf8_bytes(batch["text"])), batch
            )
            spans = [
                high,
                low,
                batch["doc_id"].to_numpy()[rows],
                batch["text_hash"].to_numpy()[rows],
                starts,
                ends,
            ]
            order, is_duplicate = _flag_repeat_occurrences(*spans[:5])
            shuffle_keys = high[order] + np.where(
                is_duplicate, mix(order), np.uint64(0)
            )
            yield _SPAN_LAYOUT.pack(
                shuffle_keys,
                n_buckets,
                *(values[order] for values in spans),
                is_duplicate,
            )

    def select_duplicates(packed: pa.Table) -> pa.Table:
        high, low, ids, text_hashes, starts, ends, duplicate_in_batch = (
            _SPAN_LAYOUT.unpack(packed)
        )
        order, is_duplicate = _flag_repeat_occurrences(
            high, low, ids, text_hashes, starts
        )
        spans = pa.table(
            {"doc_id": ids, "text_hash": text_hashes, "start": starts, "end": ends}
        )
        return spans.take(order[is_duplicate | duplicate_in_batch[order]])

    return _SPAN_LAYOUT.shuffle(
        _sort_deterministically(texts), hash_spans, n_buckets
    ).applyInArrow(select_duplicates, _RANGES_SCHEMA)


def _find_duplicate_windows(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return byte ranges that cover exactly the windows of ``width`` words that occurred earlier."""
    segments = materialize(
        _find_candidate_segments(texts, width, n_buckets), "stretches"
    )
    unresolved, n_unresolved = materialize_with_count(
        _collect_ranges_per_text(segments.where(~col("repeat")), "stretches"),
        "undecided",
    )
    candidate_texts = texts.where(
        build_bloom_filter(unresolved, "doc_id", n_unresolved)(col("doc_id"))
    )
    # Force a sort-merge join: Spark estimates the ranges by their compressed size and might broadcast them.
    joined = candidate_texts.join(unresolved.hint("merge"), ["doc_id", "text_hash"])
    windows = _find_duplicate_spans(
        joined,
        lambda words, batch: _hash_windows(words, batch["stretches"], width),
        n_buckets,
    )
    return (
        segments.where("repeat").drop("repeat").union(materialize(windows, "windows"))
    )


def _find_candidate_segments(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return segments that duplicate an earlier one (flagged ``repeat``) or share an anchor with a different one.

    Each batch sends one segment per anchor to that anchor's bucket. The rest are already classified within the
    batch and can go to any bucket, so a very common anchor does not cause skew.
    """

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            anchors, high, low, rows, starts, ends = _anchor_segments(
                Words.of(to_utf8_bytes(batch["text"])), width
            )
            spans = [
                high,
                low,
                batch["doc_id"].to_numpy()[rows],
                batch["text_hash"].to_numpy()[rows],
                starts,
                ends,
            ]
            order, is_duplicate = _flag_repeat_occurrences(*spans[:5])
            anchors = anchors[order]
            first_indices, is_shared = _find_shared_anchors(anchors, is_duplicate)
            shuffle_keys = high[order] + np.where(
                is_duplicate, mix(order), np.uint64(0)
            )
            shuffle_keys[first_indices] = anchors[first_indices]
            yield _SEGMENT_LAYOUT.pack(
                shuffle_keys,
                n_buckets,
                *(values[order] for values in spans),
                is_duplicate,
                anchors,
                is_shared,
            )

    def classify_segments(packed: pa.Table) -> pa.Table:
        (
            high,
            low,
            ids,
            text_hashes,
            starts,
            ends,
            duplicate_in_batch,
            anchors,
            shared_in_batch,
        ) = _SEGMENT_LAYOUT.unpack(packed)
        order, is_duplicate = _flag_repeat_occurrences(
            high, low, ids, text_hashes, starts
        )
        is_shared = _find_shared_anchors(anchors[order], is_duplicate)[1] | np.isin(
            anchors[order], anchors[shared_in_batch]
        )
        is_duplicate |= duplicate_in_batch[order]
        spans = pa.table(
            {"doc_id": ids, "text_hash": text_hashes, "start": starts, "end": ends}
        )
        return (
            spans.take(order)
            .append_column("repeat", pa.array(is_duplicate))
            .filter(is_duplicate | is_shared)
        )

    segments = _SEGMENT_LAYOUT.shuffle(
        _sort_deterministically(texts), hash_segments, n_buckets
    )
    return segments.applyInArrow(classify_segments, f"{_RANGES_SCHEMA}, repeat boolean")


def _find_shared_anchors(
    anchors: np.ndarray, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each anchor's first segment and, per segment, whether distinct segments share its anchor."""
    _, first_indices, anchor_ids = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    return (
        first_indices,
        np.bincount(anchor_ids[~is_duplicate], minlength=len(first_indices))[anchor_ids]
        > 1,
    )


def _flag_repeat_occurrences(
    high: np.ndarray, low: np.ndarray, *location: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one span index per distinct hash and location, and whether that hash occurs at an earlier location."""
    order = np.lexsort((*reversed(location), low, high))
    order = order[is_run_start(*(values[order] for values in (high, low, *location)))]
    return order, ~is_run_start(high[order], low[order])


def _sentence_boundaries(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    is_boundary = np.append(
        True,
        np.isin(last_byte, _SENTENCE_TERMINATORS)
        | (
            np.isin(last_byte, _CLOSING_PUNCTUATION)
            & np.isin(prev_byte, _SENTENCE_TERMINATORS)
        ),
    )
    is_boundary[
        np.searchsorted(
            words.starts, np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
        )
    ] = True
    return np.flatnonzero(is_boundary)


def _hash_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return the high and low hash halves, text index and byte range of each sentence span."""
    boundaries = _sentence_boundaries(words)
    _, position_in_sentence = expand_runs(np.diff(boundaries))
    sentence_hashes = np.add.reduceat(
        mix(words.hashes() + position_in_sentence.view(np.uint64) * GOLDEN_RATIO),
        boundaries[:-1],
    )
    text_indices = np.searchsorted(words.firsts, boundaries[:-1], "right") - 1

    forward_ends = _min_span_ends(boundaries, rule)
    backward_starts = (
        len(sentence_hashes) - _min_span_ends(-boundaries[::-1], rule)[::-1]
    )
    sentence_indices = np.arange(len(sentence_hashes))
    starts = np.concatenate([sentence_indices, backward_starts])
    ends = np.concatenate([forward_ends, sentence_indices + 1])
    is_valid = (starts >= 0) & (ends <= len(sentence_hashes))
    is_valid[len(sentence_hashes) :] &= (
        forward_ends.take(backward_starts, mode="clip") != sentence_indices + 1
    )
    is_valid[is_valid] = (
        text_indices[starts[is_valid]] == text_indices[ends[is_valid] - 1]
    )
    starts, ends = starts[is_valid], ends[is_valid]

    text_offsets = words.text_starts[text_indices[starts]]
    return (
        hash_runs(sentence_hashes, starts, ends),
        hash_runs(mix(sentence_hashes), starts, ends),
        text_indices[starts],
        words.starts[boundaries[starts]] - text_offsets,
        words.ends[boundaries[ends] - 1] - text_offsets,
    )


def _min_span_ends(boundaries: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the exclusive end index of the shortest qualifying span that starts at each sentence."""
    ends_by_words = np.searchsorted(boundaries, boundaries[:-1] + rule.words)
    ends_by_words_and_sentences = np.maximum(
        ends_by_words, np.arange(len(boundaries) - 1) + rule.sentences
    )
    return np.minimum(
        ends_by_words_and_sentences,
        np.searchsorted(boundaries, boundaries[:-1] + rule.passage_words),
    )


def _anchor_segments(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, followed by its hash and location from :func:`_locate_word_spans`."""
    hashes = words.hashes()
    half_width = (width + 1) // 2
    positions = np.arange(len(hashes) - half_width + 1)
    ngram_hashes = hash_runs(hashes, positions, positions + half_width)
    text_indices, offsets = expand_runs(
        np.maximum(np.diff(words.firsts) - width + 1, 0)
    )
    window_starts = words.firsts[text_indices] + offsets
    anchors = _sliding_minima(ngram_hashes, width - half_width + 1)[window_starts]
    # A recurring anchor starts a new segment, so that no segment contains the same window twice.
    first_windows = np.flatnonzero(
        is_run_start(text_indices, anchors)
        | (ngram_hashes[window_starts + width - half_width] == anchors)
    )
    starts = window_starts[first_windows]
    n_windows = np.diff(first_windows, append=len(window_starts))
    return mix(anchors[first_windows]), *_locate_word_spans(
        words, hashes, starts, starts + n_windows + width - 1
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_windows(
    words: Words, segments: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Hash and locate every window within the byte ranges listed for each text."""
    text_offsets = np.repeat(
        words.text_starts[:-1], segments.value_lengths().to_numpy()
    )
    ranges = flatten_lists(segments.flatten())[0].reshape(-1, 2) + text_offsets[:, None]
    segment_starts, segment_ends = np.searchsorted(words.starts, ranges).T
    segment_indices, offsets = expand_runs(segment_ends - segment_starts - width + 1)
    starts = segment_starts[segment_indices] + offsets
    return _locate_word_spans(words, words.hashes(), starts, starts + width)


def _locate_word_spans(
    words: Words, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the high and low hash halves, text index and byte range of each word span.

    All spans within a run of one repeated word get the range of the whole run, so they count as a single occurrence.
    """
    text_indices = np.searchsorted(words.firsts, starts, "right") - 1
    text_offsets = words.text_starts[text_indices]
    high = hash_runs(hashes, starts, ends)
    low = hash_runs(mix(hashes), starts, ends)
    boundaries = np.append(
        np.flatnonzero(is_run_start(hashes, expand_runs(np.diff(words.firsts))[0])),
        len(hashes),
    )
    next_run = np.searchsorted(boundaries, starts, "right")
    starts, ends = np.where(
        ends <= boundaries[next_run],
        (boundaries[next_run - 1], boundaries[next_run]),
        (starts, ends),
    )
    return (
        high,
        low,
        text_indices,
        words.starts[starts] - text_offsets,
        words.ends[ends - 1] - text_offsets,
    )


def _remove_byte_ranges(text: bytes, ranges: list[list[int]]) -> dict:
    """Remove sorted byte ranges, keeping the whitespace from one side of each gap and preferring line breaks."""
    spans: list[list[int]] = []
    for start, end, rule in ranges:
        if spans and not text[spans[-1][1] : start].strip():
            spans[-1][1:] = max(spans[-1][1], end), spans[-1][2] | rule
        else:
            spans.append([start, end, rule])
    boundaries = [0, *(boundary for span in spans for boundary in span[:2]), len(text)]
    first, *rest = (
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    parts = [first]
    for after in rest:
        before = parts.pop()
        left, right = before.rstrip(), after.lstrip()
        separators = before[len(left) :], after[: len(after) - len(right)]
        parts += [
            left,
            (
                max(separators, key=lambda sep: sep.count(b"\n"))
                if left and right
                else b""
            ),
            right,
        ]
    return {
        "text": b"".join(parts),
        "spans": [(start, end, _RULE_NAMES[rule]) for start, end, rule in spans],
    }
