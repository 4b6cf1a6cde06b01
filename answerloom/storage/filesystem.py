"""File and folder operations on any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    n_files: int
    n_folders: int


class FileSystem:
    """Wrapper for the Hadoop file system containing ``root``. Handles metadata and small marker files, not records."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def modification_times(self, folder: str) -> dict[str, float]:
        """Map each entry name in a folder to its modification time in seconds, using the storage system's clock."""
        statuses = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def size_in_bytes(self, path: str) -> int:
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def count_below(self, folder: str) -> ContentSummary:
        """Count files and subfolders recursively without fetching their names."""
        summary = self._hadoop.getContentSummary(self._path(folder))
        return ContentSummary(summary.getFileCount(), summary.getDirectoryCount() - 1)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small file, which must not exist yet."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bytes(self, path: str, offset: int, n_bytes: int) -> bytes:
        """Read a small byte range, stopping early at the end of the file."""
        stream = self._hadoop.open(self._path(path))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def new_folder(self, parent: str, label: str) -> "OwnPath":
        """Create a uniquely named folder and return its handle. Paths can only be deleted through such a handle."""
        folder = f"{parent}/{unique_name(label)}"
        self.make_folder(folder)
        return OwnPath(folder, self._hadoop, self._path(folder))

    def new_file(self, parent: str, label: str, text: str = "") -> "OwnPath":
        """Like :meth:`new_folder`, but create a small file."""
        path = f"{parent}/{unique_name(label)}"
        self.write_text(path, text)
        return OwnPath(path, self._hadoop, self._path(path))


class OwnPath:
    """Handle to a folder or file that this run created and can therefore safely delete."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove_at_exit(self) -> None:
        self._hadoop.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._hadoop.delete(self._hadoop_path, True)


def worker_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to one that Arrow can open in a Python worker."""
    qualified_path = FileSystem(spark, path).qualify(path)
    return re.sub(r"\As3a:", "s3:", qualified_path.removeprefix("file:"))


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:16]}"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unescape_path(path: str) -> str:
    """Remove the escaping added by :func:`literal_path`."""
    return re.sub(r"\\(.)", r"\1", path)


def list_partition_folders(storage: FileSystem, folder: str) -> dict[str, str]:
    """Map each partition value that ``partitionBy`` wrote directly under ``folder`` to its partition path."""
    values = {
        entry: parse_partition_value(entry) for entry in storage.list_names(folder)
    }
    return {
        value: f"{folder}/{entry}"
        for entry, value in values.items()
        if value is not None
    }


def parse_partition_value(folder_name: str) -> str | None:
    """Parse the value from a Hive-style partition folder name, or return None for any other name."""
    _, is_partition, escaped = folder_name.partition("=")
    if not is_partition:
        return None
    return "" if escaped == "__HIVE_DEFAULT_PARTITION__" else unquote(escaped)
