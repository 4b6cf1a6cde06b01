"""File access from within Spark tasks, for readers driven by a DataFrame of paths.

Paths use Spark's fully qualified form, such as ``file:/data/a.csv`` or ``s3a://bucket/a.csv``. Arrow opens them using
the credentials in the executor's environment.
"""

import errno
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

# Maps the supported Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    scheme: scheme for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "s3")
} | {"s3a": "s3"}
_QUALIFIED = re.compile(r"([^:/]+):(//[^/]*)?(.*)", re.DOTALL)


class StorageError(RuntimeError):
    """A storage failure. Deliberately not an ``OSError``, so decompressors cannot mistake it for corrupt data."""


class Entry(NamedTuple):
    """A directory entry. ``size`` is None for subdirectories."""

    name: str
    size: int | None


def tasks_can_open(path: str) -> bool:
    return _QUALIFIED.fullmatch(path)[1] in _ARROW_SCHEMES


class TaskFiles:
    """File system access for a single task. ``n_read`` tracks the number of bytes read."""

    def __init__(self):
        self.n_read = 0
        self._systems: dict[tuple, tuple[fs.FileSystem, str]] = {}

    def size_of(self, path: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file."""
        filesystem, fs_path = self._resolve(path)
        try:
            return filesystem.get_file_info(fs_path).size
        except (pa.ArrowInvalid, OSError) as error:
            if isinstance(error, OSError) and error.errno != errno.ENAMETOOLONG:
                raise
            return None

    def list_folder(self, folder: str) -> list[Entry]:
        filesystem, fs_path = self._resolve(folder)
        return [
            Entry(info.base_name, info.size)
            for info in filesystem.get_file_info(fs.FileSelector(fs_path))
        ]

    @contextmanager
    def open(self, path: str, start: int, size: int) -> Iterator["Stretch"]:
        """Open a byte range of a file as a file-like object."""
        filesystem, fs_path = self._resolve(path)
        with filesystem.open_input_file(fs_path) as file:
            yield Stretch(self, file, start, size)

    def create(self, path: str) -> BinaryIO:
        filesystem, fs_path = self._resolve(path)
        return filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        )

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = _QUALIFIED.fullmatch(path).groups("")
        if scheme not in _ARROW_SCHEMES:
            raise StorageError(
                f"tasks cannot open {path}; they know the schemes {', '.join(_ARROW_SCHEMES)}"
            )
        if (scheme, authority) not in self._systems:
            self._systems[scheme, authority] = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES[scheme]}:{authority or '//'}/"
            )
        filesystem, root = self._systems[scheme, authority]
        return filesystem, root.rstrip("/") + uri_path


class Stretch(io.RawIOBase):
    """A seekable reader over a range of ``size`` bytes in an open file."""

    def __init__(self, owner: TaskFiles, file: pa.NativeFile, start: int, size: int):
        self.size = size
        self._owner = owner
        self._file = file
        self._start = start
        self._at = 0

    def from_start(self) -> "Stretch":
        """Return a new stream over the same byte range, which can be closed without affecting this one."""
        return Stretch(self._owner, self._file, self._start, self.size)

    def between(self, begin: int, end: int) -> bytes:
        """Read the bytes in ``[begin, end)``, clamped to the end of the range."""
        n_bytes = min(end, self.size) - begin
        try:
            data = (
                self._file.read_at(n_bytes, self._start + begin) if n_bytes > 0 else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        if len(data) < n_bytes:
            raise StorageError("a file has become shorter since it was listed")
        self._owner.n_read += len(data)
        return data

    def readinto(self, buffer: memoryview) -> int:
        data = self.between(self._at, self._at + len(buffer))
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self.size}[whence]
        )
        if position < 0:
            raise OSError(errno.EINVAL, "that is before the start of the file")
        self._at = position
        return position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True
