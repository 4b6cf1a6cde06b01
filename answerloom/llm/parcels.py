"""Shuffle large numbers of small records as one packed row per mapper and bucket.

A Spark row for every n-gram would cost several times the n-gram itself, in bytes and in time. A packed row holds one
binary array per field, so that repetitive fields also compress well.

The bucket count grows with the input, so a batch would eventually be split into packed rows of one record each. Large
bucket counts therefore use a two-stage shuffle, with the buckets arranged in a square grid. A mapper emits one packed
row per grid row, addressed to the relay partition in the mapper's own grid column. That relay combines the records of
many mappers and repacks them for the buckets in its grid row.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from answerloom.llm.arrays import is_run_start

# Above this many buckets, the per-row overhead of a packed batch would cost more than shuffling its records twice.
MAX_DIRECT_BUCKETS = 1 << 14

Fields = Mapping[str, DTypeLike]


class PackedRecordLayout:
    """Field names and dtypes used to pack, shuffle and unpack one record type."""

    def __init__(self, **fields: DTypeLike):
        self._fields = fields
        self._relayed = {"destination": np.int32, **fields}

    def shuffle(
        self,
        rows: DataFrame,
        pack_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        n_buckets: int,
    ) -> GroupedData:
        """Pack ``rows`` with ``pack_fn`` and group the result by bucket, with one partition per bucket."""
        if width := _row_width(n_buckets):
            n_relays = ceil(n_buckets / width) * width
            rows = rows.mapInArrow(
                pack_fn, _packed_schema(self._relayed)
            ).repartitionById(n_relays, col("bucket"))
            pack_fn = self._relay
        packed = rows.mapInArrow(pack_fn, _packed_schema(self._fields))
        return packed.repartitionById(n_buckets, col("bucket")).groupBy("bucket")

    def pack(
        self, hashes: np.ndarray, n_buckets: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records into buckets by their unsigned hashes and pack them, preserving their order."""
        buckets = hashes % np.uint64(n_buckets)
        if not (width := _row_width(n_buckets)):
            return _pack_records(buckets, self._fields, columns)
        # A retried task has the same partition id, so it routes every record to the same relay.
        relays = buckets // width * width + TaskContext.get().partitionId() % width
        return _pack_records(relays, self._relayed, [buckets, *columns])

    def unpack(self, packed: pa.Table) -> list[np.ndarray]:
        """Unpack all records into one array per field."""
        return _unpack_records(packed, self._fields)

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, *columns = _unpack_records(batch, self._relayed)
            yield _pack_records(buckets, self._fields, columns)


def _row_width(n_buckets: int) -> int | None:
    return isqrt(n_buckets - 1) + 1 if n_buckets > MAX_DIRECT_BUCKETS else None


def _packed_schema(fields: Fields) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack_records(
    buckets: np.ndarray, fields: Fields, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    packed = {"bucket": buckets[order[bucket_starts]].astype(np.int32)}
    for (name, dtype), values in zip(fields.items(), columns, strict=True):
        sorted_values = values.astype(dtype, copy=False)[order]
        offsets = (
            np.append(bucket_starts, len(order)) * sorted_values.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_values)]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch(packed)


def _unpack_records(
    packed: pa.Table | pa.RecordBatch, fields: Fields
) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in fields.items()
    ]
