"""Exact-size uniform sampling that is deterministic regardless of storage layout or partitioning.

Each row gets a random sort key derived from its id and a salt. A sample of size ``n`` is the ``n`` rows
with the lowest keys, which also define its order. The ``n``-th key is computed from the ids alone, so
sampling reduces to a filter: the rows themselves are neither sorted nor shuffled.
"""

from collections.abc import Sequence
from math import ceil, sqrt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    least,
    lit,
    md5,
    regexp_extract,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from answerloom.columns import ROW_ID, ROW_ORDER, column, quoted
from answerloom.functions.seeding import random_sort_key
from answerloom.functions.text import LOSSLESS_JSON_OPTIONS
from answerloom.operators.dedup import deduplicate_rows
from answerloom.operators.lookup import join_lookup
from answerloom.operators.numbering import hash_ranges, number_rows
from answerloom.session import shuffle_partitions
from answerloom.storage.scratch import materialize_with_count, materialize_measured

# The source cap ignores the job's seed, so that jobs with different seeds start from the same rows.
CAP_SALT = "src:42"

MAX_FETCHED_KEYS = 100_000
MAX_LISTED_FILES = 10_000
COPIES_PER_SLICE = 50_000

_KEY_SPACE = 16**32


def sample_salt(seed: int) -> str:
    return f"gen:{seed}"


def sample_size(limit: int | None, n_rows: int) -> int:
    """Return the size of a sample of ``n_rows`` without replacement. A ``limit`` of None or 0 means no limit."""
    check_limit(limit)
    return min(limit, n_rows) if limit else n_rows


def check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"a sample cannot have {limit} rows")


def cap_source(
    df: DataFrame, max_samples: int | None, n_rows: int | None = None
) -> DataFrame:
    """Downsample a source to at most ``max_samples`` rows, selecting the same rows in every job."""
    return draw(df, max_samples, CAP_SALT, n_rows)


def sample_rows(
    df: DataFrame, num_samples: int | None, seed: int, n_rows: int | None = None
) -> DataFrame:
    """Sample ``num_samples`` rows using the job's seed."""
    return draw(df, num_samples, sample_salt(seed), n_rows)


def draw(
    df: DataFrame, limit: int | None, salt: str, n_rows: int | None = None
) -> DataFrame:
    """Sample ``limit`` rows by row id and randomize ``ROW_ORDER``. Input within the limit is returned unchanged.

    Pass the input row count as ``n_rows`` to avoid a count.
    """
    check_limit(limit)
    if not limit:
        return df
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= limit:
        return df
    key = random_sort_key(salt, col(ROW_ID))
    return _prune_unused_files(
        _take_lowest_keys(df, key, limit, n_rows), limit
    ).withColumn(ROW_ORDER, key)


class Cutoff(NamedTuple):
    """The ``n``-th lowest key, the number of rows tied on it, and how many of those are among the first ``n``."""

    key: str
    n_tied: int
    n_taken: int


def find_cutoff(
    df: DataFrame, key: Column, n: int, n_rows: int, max_keys: int = MAX_FETCHED_KEYS
) -> Cutoff:
    """Find the exact ``n``-th lowest sort key, collecting at most about ``max_keys`` keys to the driver.

    Keys are uniformly distributed, so the ``n``-th almost certainly lies in a narrow window around its expected
    value. Each pass counts the keys on either side of that window and collects those inside, or only counts
    them if there are too many. The search then narrows to the range containing the key. 250 million rows take
    one pass, and any dataset small enough to store takes at most two.
    """
    low, high, n_candidates = 0, _KEY_SPACE, n_rows
    while high - low > 1:
        width = high - low
        margin = ceil(3 * sqrt(n_candidates)) + 8
        start = low + width * max(n - margin, 0) // n_candidates
        stop = low - (-width * min(n + margin, n_candidates) // n_candidates)
        # Only duplicate ids can put many rows in a range with few distinct keys.
        if n_candidates > max_keys >= n_rows * width / _KEY_SPACE:
            start, stop = low, high
        collect_keys = (start, stop) == (low, high) or n_rows * (
            stop - start
        ) / _KEY_SPACE <= max_keys
        for range_low, range_high, n_in_range in _count_key_ranges(
            df, key, (low, start, stop, high), collect_keys
        ):
            if n <= n_in_range:
                low = range_low
                high = range_high
                n_candidates = n_in_range
                break
            n -= n_in_range
        else:
            raise RuntimeError("the table has lost rows while it was being sampled")
    return Cutoff(_to_hex_key(low), n_candidates, n)


def _count_key_ranges(
    df: DataFrame, key: Column, bounds: tuple[int, ...], collect_keys: bool
) -> list[tuple[int, int, int]]:
    """Return ``(low, high, count)`` before, inside and after a window. ``collect_keys`` splits the window by key."""
    low, start, stop, high = bounds
    key_col = col("key")
    range_label = when(key_col < _to_hex_key(start), "before").when(
        key_col > _to_hex_key(stop - 1), "after"
    )
    keys_df = df.select(key.alias("key"))
    if high - low < _KEY_SPACE:
        keys_df = keys_df.filter(
            key_col.between(_to_hex_key(low), _to_hex_key(high - 1))
        )
    counts = (
        keys_df.groupBy(range_label.otherwise(key_col if collect_keys else "window"))
        .count()
        .toArrow()
    )
    bounds_by_label = {
        "before": (low, start),
        "window": (start, stop),
        "after": (stop, high),
    }
    return sorted(
        (*(bounds_by_label.get(label) or (int(label, 16), int(label, 16) + 1)), count)
        for label, count in zip(*counts.to_pydict().values())
    )


def _to_hex_key(number: int) -> str:
    return f"{number:032x}"


def _take_lowest_keys(df: DataFrame, key: Column, n: int, n_rows: int) -> DataFrame:
    cutoff = find_cutoff(df, key, n, n_rows)
    if cutoff.n_taken == cutoff.n_tied:
        return df.filter(key <= cutoff.key)
    earliest_ties_df = (
        df.filter(key == cutoff.key).orderBy(ROW_ORDER).limit(cutoff.n_taken)
    )
    return df.filter(key < cutoff.key).unionByName(earliest_ties_df)


def _prune_unused_files(sample_df: DataFrame, n_samples: int) -> DataFrame:
    """Restrict the scan to files containing sampled rows when there are fewer sampled rows than input files.

    A filter on a hash allows no data skipping, so even a small sample would otherwise scan the entire text column.
    """
    if n_samples > MAX_LISTED_FILES or len(sample_df._jdf.inputFiles()) <= n_samples:
        return sample_df
    try:
        file_path = sample_df.metadataColumn("_metadata")["file_path"]
        used_files_df = sample_df.select(file_path).distinct()
    except AnalysisException:
        return sample_df
    return sample_df.filter(
        file_path.isin([uri for (uri,) in used_files_df.collect()]) | file_path.isNull()
    )


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], limit: int | None, salt: str
) -> DataFrame:
    """Apply :func:`draw` to every group at once, regardless of the number or size of the groups.

    Keys are bucketed by their first significant digits, so buckets get finer towards zero, where the cutoff
    of a very large group lies. Only buckets that overlap a sample are shuffled, each as its own window partition.
    """
    check_limit(limit)
    if not limit:
        return df
    key = random_sort_key(salt, col(ROW_ID))
    keyed_df = df.withColumn("__key", key).withColumn(
        "__bucket", regexp_extract("__key", "^0*.{0,2}", 0)
    )
    group_cols = [column(name) for name in group_by]
    group_window = Window.partitionBy(*group_cols)
    bucket_size = F.count("*")
    buckets_df = keyed_df.groupBy(*group_cols, "__bucket").agg(
        (F.sum(bucket_size).over(group_window.orderBy("__bucket")) - bucket_size).alias(
            "__before"
        ),
        (F.sum(bucket_size).over(group_window) > limit).alias("__shuffled"),
    )
    candidates_df = join_lookup(
        keyed_df, buckets_df.filter(col("__before") < limit), [*group_by, "__bucket"]
    )
    bucket_window = Window.partitionBy("__bucket", *group_cols).orderBy(
        "__key", ROW_ORDER
    )
    row_order = struct(
        when(col("__shuffled"), col("__key")).alias("key"),
        col(ROW_ORDER).alias("earlier"),
    )
    return (
        candidates_df.withColumn(
            "__place", col("__before") + row_number().over(bucket_window)
        )
        .filter(col("__place") <= limit)
        .withColumn(ROW_ORDER, row_order)
        .select(*map(column, df.columns))
    )


def sample_unkeyed_rows(
    df: DataFrame,
    num_samples: int | None,
    seed: int,
    copies_per_slice: int = COPIES_PER_SLICE,
) -> DataFrame:
    """Sample rows that have no id or ordering. Each duplicate is sampled as a separate row.

    A row's id is its content hash plus its index among its duplicates. Duplicates are aggregated to a count
    and then exploded again in slices, so that no single task handles all copies of a frequent row.
    """
    check_limit(num_samples)
    if not num_samples:
        return df
    counts_df, metrics = materialize_measured(
        _count_copies(df), "copies", n_rows=F.sum("n_copies")
    )
    n_rows = metrics["n_rows"] or 0
    if n_rows <= num_samples:
        return df
    slice_start = col("first")
    n_copies = col("n_copies")
    slices_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), n_copies - 1, lit(copies_per_slice)))
    )
    is_frequent = n_copies > copies_per_slice
    frequent_df = slices_df.filter(is_frequent).repartition(
        shuffle_partitions(df.sparkSession), "content", "first"
    )
    exploded_df = (
        slices_df.filter(~is_frequent)
        .union(frequent_df)
        .withColumn(
            ROW_ORDER,
            explode(
                sequence(
                    slice_start, least(slice_start + copies_per_slice, n_copies) - 1
                )
            ),
        )
        .withColumn(ROW_ID, concat_ws(":", "content", ROW_ORDER))
    )
    return sample_rows(exploded_df, num_samples, seed, n_rows).select("row.*")


def _count_copies(df: DataFrame) -> DataFrame:
    names = [quoted(name) for name in df.columns]
    counts_df = df.groupBy(*names).agg(F.count("*").alias("__n_copies"))
    row = struct(*names)
    content_hash = md5(to_json(row, LOSSLESS_JSON_OPTIONS))
    return counts_df.select(
        row.alias("row"),
        content_hash.alias("content"),
        col("__n_copies").alias("n_copies"),
    )


def sample_until_distinct(
    df: DataFrame, text_column: str, n_texts: int, seed: int
) -> DataFrame:
    """Deduplicate the smallest sample containing ``n_texts`` distinct texts, or all of them if there are fewer.

    Jobs sample before deduplicating, so duplicates yield fewer prompts than were sampled. The result has
    two extra columns: ``draw_no``, the row's one-based position in the sample, and ``num_samples``, the
    sample size before deduplication.
    """
    check_limit(n_texts)
    randomized_df = df.withColumn(
        ROW_ORDER, random_sort_key(sample_salt(seed), col(ROW_ID))
    )
    key = col(ROW_ORDER)
    distinct_df, n_distinct = materialize_with_count(
        deduplicate_rows(randomized_df, [text_column]), "first-draws"
    )
    n_texts = min(n_texts, n_distinct)
    in_sample = key <= (
        find_cutoff(distinct_df, key, n_texts, n_distinct).key if n_texts else ""
    )
    sample_df, num_samples = materialize_with_count(
        randomized_df.select(ROW_ORDER, ROW_ID).filter(in_sample), "drawn-ids"
    )
    numbered_df = number_rows(
        sample_df,
        [ROW_ORDER, ROW_ID],
        "draw_no",
        ranges=hash_ranges(df.sparkSession, key),
    )
    return (
        distinct_df.filter(in_sample)
        .join(numbered_df.select(ROW_ID, (col("draw_no") + 1).alias("draw_no")), ROW_ID)
        .withColumn("num_samples", lit(num_samples).cast("bigint"))
    )
