"""Deterministic prompt batching for models that use a single seed per batch.

Such a model's sampled response depends on the other prompts in the batch and on the prompt's position in it. If those
depended on the input partitioning, runs would not be reproducible. Instead, batches are derived from the data alone:
rows are hashed by id into small buckets, and each bucket is sorted by prompt length and split into batches, which also
avoids most padding. This takes one shuffle, with no hot keys regardless of how often a text repeats.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    first,
    floor,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from answerloom.columns import BATCH, PROMPT, ROW_ID, ROW_ORDER

# Each hash bucket (pool) is expected to hold 50-100% of this many batches. Only its last batch can be partial.
CALLS_PER_POOL = 128

_POOL, _CALL = "__pool", "__call"


def form_batches(
    df: DataFrame,
    batch_size: int,
    n_prompts: int,
    n_tasks: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add ``BATCH`` to roughly ``n_prompts`` rows with row ids, and sort so that each batch is contiguous.

    ``leader`` is the id of the batch's first row in dataset order, and ``slot`` is the row's index within the batch.
    Rows not matching ``where`` skip inference, so they are sorted last to keep the other batches full.
    """
    n_buckets = (
        1 << (max(ceil(n_prompts / (batch_size * CALLS_PER_POOL)), 1) - 1).bit_length()
    )
    bucketed_df = df.withColumn(_POOL, pmod(xxhash64(ROW_ID), lit(n_buckets)))
    bucketed_df = bucketed_df.repartition(n_tasks, _POOL) if n_tasks else bucketed_df
    selected_first = [] if where is None else [~where.eqNullSafe(True)]
    length_window = Window.partitionBy(_POOL).orderBy(
        *selected_first, length(PROMPT), ROW_ID
    )
    batch_window = Window.partitionBy(_POOL, _CALL).orderBy(ROW_ORDER, ROW_ID)
    batch = struct(
        first(ROW_ID).over(batch_window).alias("leader"),
        (row_number().over(batch_window) - 1).alias("slot"),
    )
    batched_df = bucketed_df.withColumn(
        _CALL, floor((row_number().over(length_window) - 1) / batch_size)
    )
    return (
        batched_df.withColumn(BATCH, batch)
        .sortWithinPartitions(_POOL, _CALL, ROW_ORDER, ROW_ID)
        .drop(_POOL, _CALL)
    )


def distribute_rows(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition rows with row ids across ``n_tasks``, keeping any assigned batches intact and in order."""
    partitioned_df = (
        df.coalesce(1) if n_tasks == 1 else df.repartition(n_tasks, call_id(df))
    )
    return (
        partitioned_df.sortWithinPartitions(BATCH)
        if BATCH in df.columns
        else partitioned_df
    )


def call_id(df: DataFrame) -> Column:
    """Return the id shared by all rows in a batch, or the row's own id if the rows are not batched."""
    return col(BATCH)["leader"] if BATCH in df.columns else col(ROW_ID)


def call_slot(df: DataFrame) -> Column:
    return col(BATCH)["slot"] if BATCH in df.columns else lit(0)
