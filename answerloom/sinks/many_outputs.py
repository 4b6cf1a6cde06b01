"""Write and read the lines of a large number of outputs that consist mostly of small files.

Spark's writer spends more time on per-file overhead than on the rows, and the driver then commits the folders serially.
Its reader requires all paths as a list. Here, tasks open the files directly and the paths stay in a DataFrame.
"""

import gzip
import io
from collections.abc import Iterator
from contextlib import nullcontext
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from answerloom.sinks.json_arrays import iter_output_runs
from answerloom.sinks.publication import entry_name
from answerloom.sources.file_table import (
    FileTable,
    repartition_files,
    map_files,
    read_files,
)
from answerloom.storage.filesystem import unique_name
from answerloom.storage.scratch import materialize
from answerloom.storage.task_files import Stretch, TaskFiles
from answerloom.storage.task_folders import TaskFolders

_PIECES_PER_BATCH = 1000


def write_lines(lines_df: DataFrame, folder: str, compression: str | None) -> DataFrame:
    """Write a DataFrame of JSON objects and their output names under the fully qualified path ``folder``.

    Returns each output ``name`` with its ``pieces``: one folder, containing a single part file, per task that had rows
    for it. Each task attempt writes to its own path, and only the attempt that Spark accepts is listed.
    """

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        storage = TaskFolders()
        attempt_id = unique_name(f"{TaskContext.get().partitionId():05d}")
        file_name = f"part-{attempt_id}.json{'.gz' if compression else ''}"
        for index, (name, runs) in enumerate(
            groupby(iter_output_runs(batches), lambda run: run[0])
        ):
            storage.make_folder(part_folder := f"{folder}/{attempt_id}/{index}")
            with (
                storage.create(f"{part_folder}/{file_name}") as file,
                (
                    gzip.open(file, "wb", compresslevel=1)
                    if compression
                    else nullcontext(file)
                ) as stream,
            ):
                for _, records in runs:
                    stream.write(
                        b"\n".join([*records.cast(pa.binary()).to_pylist(), b""])
                    )
            yield {"name": name, "piece": part_folder}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_entries = write_part_files(batches)
        while chunk := list(islice(manifest_entries, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    line_column, name_column = lines_df.columns
    keyed_df = lines_df.select(
        line_column, coalesce(col(name_column).cast("string"), lit("")).alias("output")
    )
    sorted_df = keyed_df.withColumn(
        "place", monotonically_increasing_id()
    ).sortWithinPartitions("output", "place")
    manifest_df = materialize(
        sorted_df.drop("place").mapInArrow(
            write_partition, "name string, piece string"
        ),
        "pieces",
    )
    return manifest_df.groupBy("name").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )


def read_lines(
    outputs_df: DataFrame, n_outputs: int, root: str, output_format: str
) -> DataFrame:
    """Read the outputs listed by ``name`` in ``outputs_df`` from a fully qualified ``root``, one line per ``value``."""

    def list_parts(
        partition_outputs: Iterator[dict], storage: TaskFiles
    ) -> Iterator[dict]:
        for output in partition_outputs:
            yield from _list_part_files(
                storage, f"{root}/{entry_name(output['name'], output_format)}"
            )

    part_files = FileTable.store(
        map_files(
            repartition_files(outputs_df, n_outputs),
            list_parts,
            [],
            "path string, size long",
        )
    )
    return read_files(
        part_files.deal(part_files.rows), _read_part_lines, [], "value binary"
    ).select(col("value").cast("string"))


def _list_part_files(storage: TaskFiles, folder: str) -> Iterator[dict]:
    for name, size in storage.list_folder(folder):
        if not name.startswith((".", "_")):
            path = f"{folder}/{name}"
            yield from (
                _list_part_files(storage, path)
                if size is None
                else [{"path": path, "size": size}]
            )


def _read_part_lines(opened: Stretch, part: dict) -> Iterator[dict]:
    stream = io.BufferedReader(opened, min(opened.size + 1, 1 << 20))
    for line in gzip.open(stream) if part["path"].endswith(".gz") else stream:
        yield {"value": line.removesuffix(b"\n")}
