"""Consecutive row numbers without sorting a whole table or group in a single task.

Rows are split by sort key into ranges of similar size. Each range is numbered independently and offset
by the row count of the preceding ranges. The input is scanned several times, mostly for just its sort
key, so materialize it first if it is expensive to compute.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    get,
    lit,
    row_number,
    shiftright,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from answerloom.columns import column
from answerloom.functions.expressions import constant
from answerloom.session import shuffle_partitions

MAX_RANGES = 1 << 16
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8

_KEY = "__sort_key"
_RANGE = "__range"
_SIZE = "__size"
_ROWS_BEFORE = "__before"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "row_no",
    *,
    within: Sequence[str] = (),
    weight: Column | None = None,
    n_rows: int | None = None,
    ranges: Column | None = None,
) -> DataFrame:
    """Add a zero-based row number as ``output_column``, restarting for each group defined by ``within``.

    If ``weight`` is given, each row counts that many times. Pass ``n_rows`` to avoid a count. Pass ``ranges``
    to skip computing range boundaries: it must be a range id below ``MAX_RANGES`` that is non-decreasing in
    sort order, such as :func:`hash_ranges`.
    """
    ranged_df = (
        _assign_balanced_ranges(df, order_by, n_rows)
        if ranges is None
        else df.withColumn(_RANGE, ranges)
    )
    group_cols = [column(name) for name in within]
    range_window = Window.partitionBy(_RANGE, *group_cols).orderBy(
        *map(column, order_by)
    )
    if weight is None:
        size = count("*")
        local_index = row_number().over(range_window) - 1
    else:
        size = F.sum(weight)
        local_index = _exclusive_running_sum(weight, range_window)
    sizes_df = ranged_df.groupBy(_RANGE, *group_cols).agg(size.alias(_SIZE))
    offset_df = (
        _join_group_offsets(ranged_df, sizes_df, within)
        if within
        else ranged_df.withColumn(_ROWS_BEFORE, _range_offset(sizes_df))
    )
    return offset_df.withColumn(output_column, col(_ROWS_BEFORE) + local_index).drop(
        _RANGE, _ROWS_BEFORE
    )


def hash_ranges(spark: SparkSession, key: Column) -> Column:
    """Return range ids for a uniformly distributed hex sort key, whose boundaries are known without a scan."""
    return shiftright(
        conv(substring(key, 1, 4), 16, 10).cast("bigint") * _range_count(spark), 16
    ).cast("int")


def _range_count(spark: SparkSession) -> int:
    return min(shuffle_partitions(spark) * _RANGES_PER_PARTITION, MAX_RANGES)


def _assign_balanced_ranges(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None
) -> DataFrame:
    """Assign range ids using a bounded sample of sort keys. Poor boundaries cause skew but never wrong results."""
    keyed_df = df.withColumn(
        _KEY,
        column(order_by[0]) if len(order_by) == 1 else struct(*map(column, order_by)),
    )
    n_samples = _range_count(df.sparkSession) * _SAMPLES_PER_RANGE
    fraction = n_samples / max(df.count() if n_rows is None else n_rows, n_samples)
    sample_df = (
        keyed_df.select(_KEY)
        .sample(fraction, seed=0)
        .orderBy(_KEY)
        .limit(2 * n_samples)
    )
    sampled_keys = sample_df.select(to_json(array(_KEY))).collect()
    bounds = [
        json.loads(key_json)[0] for (key_json,) in sampled_keys[::_SAMPLES_PER_RANGE]
    ]
    bounds_array = constant(bounds, ArrayType(keyed_df.schema[_KEY].dataType))

    # Binary search over the boundaries, one step per projection.
    key = col(_KEY)
    range_id = col(_RANGE)
    ranged_df = keyed_df.withColumn(_RANGE, lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        ranged_df = ranged_df.withColumn(
            _RANGE,
            range_id
            + when(get(bounds_array, range_id + (step - 1)) <= key, step).otherwise(0),
        )
    return ranged_df.drop(_KEY)


def _range_offset(sizes_df: DataFrame) -> Column:
    """Return the number of rows preceding each row's range. ``sizes_df`` has one row per range."""
    size_by_range = dict(sizes_df.collect())
    offsets = accumulate(
        (size_by_range.get(i, 0) for i in range(max(size_by_range, default=0))),
        initial=0,
    )
    return get(constant(list(offsets), "array<bigint>"), col(_RANGE))


def _join_group_offsets(
    ranged_df: DataFrame, sizes_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    # This window stays small: each group has one row per range, regardless of its size.
    group_window = Window.partitionBy(*map(column, within)).orderBy(_RANGE)
    join_key = struct(_RANGE, *map(column, within))
    offsets_df = sizes_df.select(
        join_key.alias("__address"),
        _exclusive_running_sum(col(_SIZE), group_window).alias(_ROWS_BEFORE),
    )
    return ranged_df.join(offsets_df, join_key == col("__address")).drop("__address")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
