"""Stage files from file systems that only Spark can access, such as ``viewfs``.

Tasks cannot open these files directly, so Spark's ``binaryFile`` reader is used to copy the required data to scratch
storage. That reader loads each file as a single value, which limits the file size to 2 GB.
"""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    least,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from answerloom.session import create_local_dataframe, map_concurrently
from answerloom.sources.file_table import MISSING, FileTable
from answerloom.sources.packing import copy_to_scratch, detect_compression
from answerloom.sources.positions import relative_name_from_path
from answerloom.storage.filesystem import FileSystem, literal_path
from answerloom.storage.scratch import AppendOnlyTable

PATHS_PER_SCAN = 10_000

_STAGED_FILE_SCHEMA = (
    "original string, path string, start long, size long, is_hidden boolean"
)


def stage_listed_files(manifest_df: DataFrame, storage: FileSystem) -> FileTable:
    """Copy the file at each distinct ``path`` to scratch storage. Unlisted files are never accessed.

    Spark's reader needs explicit paths, so they are fetched to the driver in batches, one per scan. The reader skips
    names starting with a dot or an underscore; for those files, ``fault`` is set to ``hidden``.
    """
    spark = manifest_df.sparkSession
    staging_table = AppendOnlyTable(spark, "copies")
    paths = (
        row.path
        for row in manifest_df.select("path").dropna().distinct().toLocalIterator()
    )
    while batch := list(islice(paths, PATHS_PER_SCAN)):
        staging_table.add(_copy_files(spark, storage, batch))
    staged_df = staging_table.read(StructType.fromDDL(_STAGED_FILE_SCHEMA)).drop(
        AppendOnlyTable.PART
    )
    joined_df = manifest_df.withColumnRenamed("path", "original").join(
        staged_df, "original", "left"
    )
    error_code = when(col("is_hidden").isNull(), MISSING).when(
        col("is_hidden"), "hidden"
    )
    files_df = joined_df.withColumns(
        {"packing": detect_compression(col("original")), "fault": error_code}
    )
    return FileTable.store(files_df.drop("original", "is_hidden"))


def stage_footers(spark: SparkSession, path: str) -> FileTable:
    """Stage only the footer of each Parquet file, recording its ``file_name`` and ``original`` path."""
    # A Parquet file ends with a 4-byte little-endian footer length followed by a 4-byte magic number.
    length_bytes = concat(
        *(substring("content", offset, 1) for offset in (-5, -6, -7, -8))
    )
    n_bytes = least(
        conv(F.hex(length_bytes), 16, 10).try_cast("long") + 8, "length"
    ).cast("int")
    footers_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            relative_name_from_path(spark, path, col("path")).alias("file_name"),
            col("path").alias("original"),
            substr(col("content"), -n_bytes).alias("content"),
        )
    )
    return FileTable.store(copy_to_scratch(footers_df))


def _copy_files(
    spark: SparkSession, storage: FileSystem, paths: list[str]
) -> DataFrame:
    """Copy files to scratch storage, returning one ``_STAGED_FILE_SCHEMA`` row per existing file."""

    def get_file_status(path: str) -> tuple[str, str, int, bool] | None:
        if not storage.is_file(path):
            return None
        return (
            path,
            storage.qualify(path),
            storage.size_in_bytes(path),
            _is_hidden(path.rpartition("/")[2]),
        )

    statuses = list(filter(None, map_concurrently(spark, get_file_status, paths)))
    files_df = create_local_dataframe(
        spark, statuses, "original string, path string, size long, is_hidden boolean"
    )
    contents_df = files_df.filter((col("size") == 0) | col("is_hidden")).withColumn(
        "content", lit(b"")
    )
    if readable_paths := {
        literal_path(path)
        for _, path, size, is_hidden in statuses
        if size and not is_hidden
    }:
        scan_df = spark.read.load(
            sorted(readable_paths), "binaryFile", recursiveFileLookup=True
        ).select("path", "content")
        contents_df = contents_df.coalesce(1).unionByName(
            scan_df.join(broadcast(files_df), "path")
        )
    return copy_to_scratch(contents_df.drop("path", "size"))


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
