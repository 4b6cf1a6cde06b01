"""List a dataset's files on the executors, including empty files, which Spark's readers silently skip."""

import glob
import re
from collections.abc import Iterator
from dataclasses import replace
from fnmatch import fnmatchcase
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from answerloom.session import create_local_dataframe, task_slots
from answerloom.sources.file_table import (
    MISSING,
    FileTable,
    repartition_files,
    map_files,
)
from answerloom.sources.packing import copy_to_scratch, detect_compression
from answerloom.sources.positions import relative_name_from_path
from answerloom.storage.filesystem import FileSystem, unescape_path
from answerloom.storage.task_files import TaskFiles, tasks_can_open

# Folder rows have ``patterns``, the remaining globs to match, one per level. File rows have a ``size``.
_LISTING_SCHEMA = "path string, size long, patterns array<string>"
_WILDCARD = re.compile(r"(?:\\.|[^\\*?\[])*+[*?\[]", re.DOTALL)
_BRACE_GROUP = re.compile(r"((?:\\.|[^\\])*?)\{([^{}]*)\}(.*)", re.DOTALL)


def find_files(
    spark: SparkSession, *paths: str, only: Column | None = None
) -> FileTable:
    """List the files Spark would read for the given files, folders or glob patterns, each with its ``file_name``.

    A folder expands to its files and those of its ``name=value`` partition folders, excluding names that start with a
    dot or an underscore. Each folder level is listed in parallel. ``only`` is a predicate on ``path``. If only Spark
    can access the file system, the files are first copied to scratch storage, and empty files are omitted.
    """
    file_filter = lit(True) if only is None else only
    metadata_columns = {
        "file_name": relative_name_from_path(spark, paths[0], col("path")),
        "packing": detect_compression(col("path")),
    }
    if not all(is_accessible_from_tasks(spark, path) for path in paths):
        scan = spark.read.format("binaryFile").load(list(paths)).filter(file_filter)
        return FileTable.store(
            copy_to_scratch(
                scan.select("path", "content")
                .withColumns(metadata_columns)
                .drop("path")
            )
        )

    roots = list(
        dict.fromkeys(
            _resolve_glob_prefix(spark, pattern)
            for path in paths
            for pattern in _expand_braces(path)
        )
    )
    is_file = col("patterns").isNull()

    def materialize_listing(entries: DataFrame) -> FileTable:
        filtered = entries.filter(file_filter | ~is_file).withColumns(metadata_columns)
        return FileTable.store(filtered.withColumn("fault", when(~is_file, "folder")))

    current_level = create_local_dataframe(spark, roots, _LISTING_SCHEMA)
    n_folders = sum(size is None for _, size, _ in roots)
    listings = [materialize_listing(current_level)] if n_folders < len(roots) else []
    while n_folders:
        folders = current_level.filter(~is_file)
        folders = (
            folders.repartition(min(n_folders, 4 * task_slots(spark)))
            if n_folders > 1
            else folders.coalesce(1)
        )
        listings.append(
            materialize_listing(map_files(folders, _list_folders, [], _LISTING_SCHEMA))
        )
        current_level = listings[-1].rows
        n_folders = listings[-1].n_faulty
    if len(listings) > 1 or len(roots) > 1:
        listings = [
            materialize_listing(
                reduce(DataFrame.union, (listing.rows for listing in listings))
                .filter(is_file)
                .distinct()
            )
        ]
    files = replace(listings[0], rows=listings[0].rows.drop("patterns"))
    if only is None and not files.n_files and all(patterns for _, _, patterns in roots):
        raise FileNotFoundError(f"no file matches {', '.join(paths)}")
    return files


def check_paths(manifest: DataFrame, n_paths: int) -> FileTable:
    """Stat each row's ``path`` on the executors, whatever its name, without listing folders or touching other files."""

    def stat_files(files: Iterator[dict], storage: TaskFiles) -> Iterator[dict]:
        return (
            file | {"size": file["path"] and storage.size_of(file["path"])}
            for file in files
        )

    with_sizes = map_files(
        repartition_files(manifest, n_paths), stat_files, manifest.columns, "size long"
    )
    fault = when(col("size").isNull(), MISSING)
    return FileTable.store(
        with_sizes.withColumns(
            {"packing": detect_compression(col("path")), "fault": fault}
        )
    )


def is_accessible_from_tasks(spark: SparkSession, path: str) -> bool:
    return tasks_can_open(FileSystem(spark, path).qualify(path))


def _expand_braces(pattern: str) -> list[str]:
    if not (match := _BRACE_GROUP.fullmatch(pattern)):
        return [pattern]
    return [
        expanded
        for option in match[2].split(",")
        for expanded in _expand_braces(match[1] + option + match[3])
    ]


def _resolve_glob_prefix(
    spark: SparkSession, pattern: str
) -> tuple[str, int | None, tuple[str, ...] | None]:
    """Resolve the path segments before a pattern's first wildcard to a ``_LISTING_SCHEMA`` row."""
    fs = FileSystem(spark, pattern)
    segments = fs.qualify(pattern).split("/")
    literal_segments = list(takewhile(lambda name: not _WILDCARD.match(name), segments))
    path = unescape_path("/".join(literal_segments))
    if fs.is_folder(path):
        return (
            path,
            None,
            tuple(map(_to_python_glob, segments[len(literal_segments) :])),
        )
    if literal_segments != segments or not fs.exists(path):
        raise FileNotFoundError(f"{pattern} does not exist")
    return path, fs.size_in_bytes(path), None


def _to_python_glob(name: str) -> str:
    return re.sub(
        r"\\(.)|\[\^", lambda match: glob.escape(match[1]) if match[1] else "[!", name
    )


def _list_folders(folders: Iterator[dict], storage: TaskFiles) -> Iterator[dict]:
    for folder in folders:
        pattern, *remaining_patterns = folder["patterns"] or ["*"]
        for name, size in storage.list_folder(folder["path"]):
            is_hidden = name.startswith(".") or (
                name.startswith("_") and "=" not in name
            )
            if not fnmatchcase(name, pattern) or (is_hidden and name[0] != pattern[0]):
                continue
            if size is None and (folder["patterns"] or "=" in name):
                yield {
                    "path": f"{folder['path']}/{name}",
                    "patterns": remaining_patterns,
                }
            elif size is not None and not remaining_patterns:
                yield {"path": f"{folder['path']}/{name}", "size": size}
