"""A table of a dataset's files, which tasks open as needed. The file list is never collected to the driver."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerloom.session import task_slots
from answerloom.storage.scratch import materialize_measured
from answerloom.storage.task_files import Stretch, TaskFiles

# A file is ``size`` bytes of ``path`` at offset ``start``. If ``packing`` is set, its content is the decompressed data
# or the named archive ``member``. ``fault`` holds the reason if the file cannot be read.
LOCATION_COLUMNS = dict(
    path="string",
    start="long",
    size="long",
    packing="string",
    member="string",
    fault="string",
)
MISSING = "missing"

BYTES_PER_TASK = 32 << 20

_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class FileTable:
    """A materialized table with one row per file. ``LOCATION_COLUMNS`` locate it; the other columns identify it."""

    rows: DataFrame
    n_files: int
    n_bytes: int
    largest: int
    n_packed: int
    n_faulty: int

    @classmethod
    def store(cls, df: DataFrame) -> "FileTable":
        """Materialize the rows and collect file metrics. Missing location columns default to null or 0."""
        missing_columns = {
            name: lit(None).cast(ddl)
            for name, ddl in LOCATION_COLUMNS.items()
            if name not in df.columns
        }
        materialized, metrics = materialize_measured(
            df.withColumns(missing_columns).fillna(0, ["start", "size"]),
            "files",
            n_files=count("*"),
            n_bytes=F.sum("size"),
            largest=F.max("size"),
            n_packed=count("packing"),
            n_faulty=count("fault"),
        )
        return cls(
            materialized, **{name: value or 0 for name, value in metrics.items()}
        )

    @property
    def keys(self) -> list[str]:
        return [name for name in self.rows.columns if name not in LOCATION_COLUMNS]

    def deal(self, df: DataFrame, n_splits: int | None = None) -> DataFrame:
        """Repartition rows that reference these files, or ``n_splits`` splits of them, based on total file size."""
        return repartition_files(df, n_splits or self.n_files, self.n_bytes)

    def contents(self, file_filter: Column) -> DataFrame:
        """Return the key columns, ``fault`` and full ``content`` of each file that matches ``file_filter``."""
        return read_files(
            self.deal(self.rows.where(file_filter)),
            _read_whole_file,
            [*self.keys, "fault"],
            "content binary",
        )


def repartition_files(df: DataFrame, n_files: int, n_bytes: int = 0) -> DataFrame:
    """Repartition based on file count and size. Spark would otherwise size tasks by the tiny metadata rows."""
    target_partitions = ceil((n_bytes + n_files * _OPEN_COST_BYTES) / BYTES_PER_TASK)
    max_partitions = ceil(
        (n_bytes + n_files * _OPEN_COST_BYTES) / (BYTES_PER_TASK // 16)
    )
    return df.repartition(
        max(
            min(
                n_files,
                max(
                    target_partitions, min(max_partitions, task_slots(df.sparkSession))
                ),
            ),
            1,
        )
    )


def map_files(
    df: DataFrame,
    func: Callable[[Iterator[dict], TaskFiles], Iterable[dict]],
    keep: Iterable[str],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition, a few megabytes at a time. The output has the columns ``keep`` and ``ddl``."""
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = TaskFiles()
        buffer = []
        bytes_at_last_flush = 0
        for row in func(
            (row for batch in batches for row in batch.to_pylist()), storage
        ):
            buffer.append(row)
            if (
                len(buffer) >= _BATCH_ROWS
                or storage.n_read - bytes_at_last_flush >= _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, bytes_at_last_flush = [], storage.n_read
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def read_files(
    df: DataFrame,
    reader: Callable[[Stretch, dict], Iterable[dict]],
    keep: Iterable[str],
    ddl: str,
) -> DataFrame:
    """Like :func:`map_files`, but open each row's file for ``reader``. Rows with a ``fault`` pass through unchanged."""

    def read_partition(files: Iterator[dict], storage: TaskFiles) -> Iterator[dict]:
        for file in files:
            if file["fault"]:
                yield file
                continue
            with storage.open(file["path"], file["start"], file["size"]) as opened:
                yield from (file | result for result in reader(opened, file))

    return map_files(df, read_partition, keep, ddl)


def _read_whole_file(opened: Stretch, file: dict) -> Iterator[dict]:
    yield {"content": opened.between(0, opened.size)}
