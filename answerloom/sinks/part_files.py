"""Rename part files from Spark's text writer, which always uses the ``.txt`` extension."""

from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from answerloom.session import map_concurrently
from answerloom.sources.file_table import map_files
from answerloom.sources.listing import find_files, is_accessible_from_tasks
from answerloom.storage import task_folders
from answerloom.storage.filesystem import FileSystem, literal_path
from answerloom.storage.task_folders import TaskFolders


def set_part_file_extension(
    spark: SparkSession, directories: Iterable[str], extension: str
) -> None:
    """Change the extension of newly written part files in the given directories and their partitions.

    Large numbers of files are listed and renamed in Spark tasks. A retried task skips files it already renamed.
    """
    for directory in directories:
        fs = FileSystem(spark, directory)
        if fs.count_below(
            directory
        ).n_files > task_folders.MAX_HANDLED_DIRECTLY and is_accessible_from_tasks(
            spark, directory
        ):
            _rename_in_tasks(spark, directory, extension)
        else:
            renames = [
                (fs, path, _replace_extension(path, extension))
                for path in _list_part_files(fs, directory)
            ]
            map_concurrently(spark, lambda args: FileSystem.rename(*args), renames)


def _rename_in_tasks(spark: SparkSession, directory: str, extension: str) -> None:
    def rename_files(part_files: Iterator[dict], _) -> list[dict]:
        fs = TaskFolders()
        for part_file in part_files:
            if fs.exists(part_file["path"]):
                fs.move_file(
                    part_file["path"], _replace_extension(part_file["path"], extension)
                )
        return []

    file_table = find_files(
        spark,
        literal_path(directory),
        only=col("path").rlike(r"/part-[^/]*\.txt[^/]*\z"),
    )
    # Object stores implement rename as a copy, so balance the partitions by file size.
    map_files(file_table.deal(file_table.rows), rename_files, [], "path string").count()


def _list_part_files(fs: FileSystem, directory: str) -> Iterator[str]:
    for name in fs.list_names(directory):
        if "=" in name:
            yield from _list_part_files(fs, f"{directory}/{name}")
        elif name.startswith("part-"):
            yield f"{directory}/{name}"


def _replace_extension(path: str, extension: str) -> str:
    return extension.join(path.rsplit(".txt", 1))
