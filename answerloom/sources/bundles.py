"""Locate the files of a bundle: a list of CSV files stored in a directory or in their original ZIP archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from answerloom.config import DatasetConfig
from answerloom.sources.file_table import MISSING, FileTable
from answerloom.sources.listing import check_paths, find_files, is_accessible_from_tasks
from answerloom.sources.packing import list_members
from answerloom.sources.staging import stage_listed_files
from answerloom.storage.filesystem import FileSystem, literal_path
from answerloom.storage.scratch import materialize


class MissingFileError(FileNotFoundError):
    """A file listed in a bundle does not exist."""

    def __init__(self, bundle: str, file_name: str):
        super().__init__(
            f"the bundle {bundle!r} lists the file {file_name!r}, which does not exist"
        )
        self.file_name = file_name


def locate_entries(
    entries: DataFrame, n_entries: int, dataset: DatasetConfig
) -> FileTable:
    """Resolve each (``file_no``, ``file_name``) entry to a file, raising an error for the first missing one."""
    files = (
        _locate_in_archives(entries, dataset)
        if dataset.archives
        else _locate_in_folder(entries, n_entries, dataset.download_dir)
    )
    if files.n_faulty and (
        first_missing := files.rows.filter(col("fault") == MISSING)
        .orderBy("file_no")
        .first()
    ):
        raise MissingFileError(
            dataset.dataset_name or dataset.download_dir, first_missing.file_name
        )
    return files


def _locate_in_folder(entries: DataFrame, n_entries: int, directory: str) -> FileTable:
    spark = entries.sparkSession
    fs = FileSystem(spark, directory)
    paths_df = entries.withColumn(
        "path", concat(lit(fs.qualify(directory).removesuffix("/") + "/"), "file_name")
    )
    return (
        check_paths(paths_df, n_entries)
        if is_accessible_from_tasks(spark, directory)
        else stage_listed_files(paths_df, fs)
    )


def _locate_in_archives(entries: DataFrame, dataset: DatasetConfig) -> FileTable:
    """Match entries to archive members. Duplicate names resolve to the last archive, as if extracted in order.

    An archive with a corrupt central directory could contain any of the files, so it gets a row with a null ``file_no``.
    """
    try:
        archives = find_files(
            entries.sparkSession,
            f"{literal_path(dataset.download_dir)}/{dataset.archives}",
        )
    except FileNotFoundError:
        return FileTable.store(entries.withColumn("fault", lit(MISSING)))
    members = materialize(list_members(archives), "members")
    last_archive_df = members.groupBy("member").agg(
        F.max(struct("file_name", "path", "start", "size")).alias("archive")
    )
    resolved_df = entries.join(
        last_archive_df, col("file_name") == col("member"), "left"
    ).select(
        *entries.columns,
        *(f"archive.{name}" for name in ("path", "start", "size")),
        lit("zip").alias("packing"),
        "member",
        when(col("member").isNull(), MISSING).alias("fault"),
    )
    return FileTable.store(
        resolved_df.unionByName(
            members.select("file_name", "fault").dropna(), allowMissingColumns=True
        )
    )
