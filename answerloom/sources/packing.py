"""Decompress files and extract archives.

Tasks extract each file once into scratch storage. This detects corruption before any of the file's records are used,
and lets a large file be parsed in parallel even though only a single task can decompress it.
"""

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from answerloom.sources.file_table import FileTable, map_files, read_files
from answerloom.storage.filesystem import FileSystem, unique_name
from answerloom.storage.scratch import scratch_path
from answerloom.storage.task_files import Stretch, TaskFiles

_DECOMPRESSORS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zst": lambda raw: pa.CompressedInputStream(raw, "zstd"),
}
_EXTENSION_PATTERN = r"\.(zip|tar|(?:tar\.)?(?:" + "|".join(_DECOMPRESSORS) + r"))\z"
_CORRUPTION_ERRORS = (
    OSError,
    ValueError,
    NotImplementedError,
    zipfile.BadZipFile,
    tarfile.TarError,
    lzma.LZMAError,
    zlib.error,
)
_ZIP_ENCRYPTED_FLAG = 1
_LOCATION_SCHEMA = "path string, start long, size long, fault string"
_BUFFER_BYTES = 256 << 10


class _UnusableArchiveError(Exception):
    """Raised when an archive is valid but a single target file cannot be extracted from it."""


def detect_compression(path: Column) -> Column:
    """Return the compression or archive extension (e.g. ``zip``, ``gz``, ``tar.xz``), or null. Case-insensitive."""
    return nullif(regexp_extract(lower(path), _EXTENSION_PATTERN, 1), lit(""))


def unpack(files: FileTable) -> FileTable:
    """Replace each compressed file or archive with its extracted content.

    An archive must contain exactly one file unless ``member`` is set. If extraction fails, ``fault`` is set to
    ``cut_off``, ``several_files``, ``empty_archive``, ``encrypted`` or ``bad_archive``.
    """
    if not files.n_packed:
        return files
    folder = _create_scratch_folder(files.rows.sparkSession)
    needs_extraction = col("packing").isNotNull() & col("fault").isNull()

    def extract_partition(
        partition: Iterator[dict], storage: TaskFiles
    ) -> Iterator[dict]:
        # Each task attempt appends to its own file, and its output rows are valid only once that file is closed.
        with storage.create(path := f"{folder}/{unique_name('part')}") as sink:
            for location, archive_entries in groupby(
                partition, itemgetter("path", "start", "size")
            ):
                with storage.open(*location) as opened:
                    unpacker = _Unpacker(opened)
                    for file in archive_entries:
                        start = sink.tell()
                        error_code = unpacker.copy(
                            file["packing"], file["member"], sink
                        )
                        size = 0 if error_code else sink.tell() - start
                        yield file | {
                            "path": path,
                            "start": start,
                            "size": size,
                            "fault": error_code,
                        }

    archives_df = files.deal(files.rows.filter(needs_extraction)).sortWithinPartitions(
        "path", "start"
    )
    return FileTable.store(
        files.rows.filter(~needs_extraction).unionByName(
            map_files(archives_df, extract_partition, files.keys, _LOCATION_SCHEMA),
            True,
        )
    )


def list_members(archives: FileTable) -> DataFrame:
    """Return one row per ZIP ``member``, or one ``fault`` row per corrupt archive. Reads only the central directory."""

    def read_members(opened: Stretch, archive: dict) -> list[dict]:
        try:
            return [{"member": name} for name in zipfile.ZipFile(opened).namelist()]
        except _CORRUPTION_ERRORS:
            return [{"fault": "bad_archive"}]

    passthrough_columns = [*archives.keys, "path", "start", "size"]
    return read_files(
        archives.deal(archives.rows),
        read_members,
        passthrough_columns,
        "member string, fault string",
    )


def copy_to_scratch(contents_df: DataFrame) -> DataFrame:
    """Write each row's ``content`` to scratch storage and replace it with its path, offset and size."""
    folder = _create_scratch_folder(contents_df.sparkSession)

    def write_partition(files: Iterator[dict], storage: TaskFiles) -> Iterator[dict]:
        with storage.create(path := f"{folder}/{unique_name('part')}") as sink:
            for file in files:
                start, content = sink.tell(), file.pop("content")
                yield file | {"path": path, "start": start, "size": sink.write(content)}

    return map_files(
        contents_df,
        write_partition,
        contents_df.drop("content").columns,
        _LOCATION_SCHEMA,
    )


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = scratch_path(spark, "unpacked")
    storage = FileSystem(spark, folder)
    storage.make_folder(folder)
    return storage.qualify(folder)


class _Unpacker:
    """Streaming extractor for one compressed file or archive. A ZIP's central directory is read once and reused."""

    def __init__(self, opened: Stretch):
        self._opened = opened
        self._archive: zipfile.ZipFile | None = None

    def copy(self, compression: str, member: str | None, sink: BinaryIO) -> str | None:
        """Extract to ``sink`` and return an error code, or None on success. A failure may leave partial output."""
        try:
            if compression == "zip":
                self._copy_member(member, sink)
            else:
                self._copy_stream(compression, sink)
        except _UnusableArchiveError as error:
            return str(error)
        except EOFError:
            return "cut_off"
        except _CORRUPTION_ERRORS:
            return "bad_archive"
        return None

    def _copy_member(self, member: str | None, sink: BinaryIO) -> None:
        archive = self._archive = self._archive or zipfile.ZipFile(self._opened)
        entries = (
            [entry for entry in archive.infolist() if not entry.is_dir()]
            if member is None
            else [archive.getinfo(member)]
        )
        _require_single_file(len(entries))
        if entries[0].flag_bits & _ZIP_ENCRYPTED_FLAG:
            raise _UnusableArchiveError("encrypted")
        with archive.open(entries[0]) as content:
            copyfileobj(content, sink, _BUFFER_BYTES)

    def _copy_stream(self, compression: str, sink: BinaryIO) -> None:
        with ExitStack() as stack:
            stream = stack.enter_context(
                io.BufferedReader(self._opened.from_start(), _BUFFER_BYTES)
            )
            if decompress := _DECOMPRESSORS.get(compression.removeprefix("tar.")):
                stream = stack.enter_context(decompress(stream))
            if not compression.startswith("tar"):
                copyfileobj(stream, sink, _BUFFER_BYTES)
                return
            archive, n_files = (
                stack.enter_context(tarfile.open(fileobj=stream, mode="r|")),
                0,
            )
            for n_files, entry in enumerate(filter(tarfile.TarInfo.isfile, archive), 1):
                _require_single_file(n_files)
                copyfileobj(archive.extractfile(entry), sink, _BUFFER_BYTES)
            _require_single_file(n_files)
            # Drain the stream to verify the compression checksum, which follows the tar end-of-archive marker.
            while stream.read(_BUFFER_BYTES):
                pass


def _require_single_file(n_files: int) -> None:
    if n_files != 1:
        raise _UnusableArchiveError("several_files" if n_files else "empty_archive")
