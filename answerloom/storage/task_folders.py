"""Folder operations from inside a task, for jobs that have more files or outputs than one process should handle."""

from collections.abc import Callable
from typing import NamedTuple

from pyarrow import fs

from answerloom.storage.filesystem import FileSystem, unique_name
from answerloom.storage.task_files import TaskFiles

# Up to this many files or folders are handled by the application itself, which is quicker than starting a job for them.
MAX_HANDLED_DIRECTLY = 64


def tasks_can_move_folders(path: str) -> bool:
    """Object stores have no folders, and Arrow moves only single files in them."""
    return path.startswith(("file:", "hdfs:"))


class OwnedFile(NamedTuple):
    """A file that this task created, and therefore may remove."""

    path: str
    remove: Callable[[], None]


class TaskFolders(TaskFiles):
    """What leases and publications need of a :class:`FileSystem`, with the same meanings, on qualified paths."""

    def exists(self, path: str) -> bool:
        system, inner = self._resolve(path)
        return system.get_file_info(inner).type != fs.FileType.NotFound

    def modification_times(self, folder: str) -> dict[str, float]:
        system, inner = self._resolve(folder)
        found = system.get_file_info(fs.FileSelector(inner, allow_not_found=True))
        return {info.base_name: info.mtime_ns / 1e9 for info in found}

    def make_folder(self, folder: str) -> None:
        system, inner = self._resolve(folder)
        system.create_dir(inner)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        self.move_file(source, target)

    def move_file(self, source: str, target: str) -> None:
        """Like :meth:`rename` within an existing folder, without asking the storage anything first."""
        system, inner = self._resolve(source)
        system.move(inner, self._resolve(target)[1])

    def write_text(self, path: str, text: str = "") -> None:
        """This replaces whatever part of the file an earlier attempt of the task has written."""
        self.make_folder(path.rpartition("/")[0])
        with self.create(path) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        system, inner = self._resolve(path)
        with system.open_input_file(inner) as stream:
            return stream.read().decode()

    def new_file(self, parent: str, label: str, text: str = "") -> OwnedFile:
        path = f"{parent}/{unique_name(label)}"
        self.write_text(path, text)
        system, inner = self._resolve(path)
        return OwnedFile(path, lambda: system.delete_file(inner))


Folders = FileSystem | TaskFolders
