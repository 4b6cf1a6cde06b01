"""Exact deduplication of a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` value, from the earliest micro-batch containing it. Nulls compare equal.

    Unlike in batch queries, Spark's streaming deduplication has no map-side step before the shuffle, so a hot
    key would overload the task that holds its state. To limit skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_col]), batch[key_col], skip_nulls=False)
            )

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([key_col])
