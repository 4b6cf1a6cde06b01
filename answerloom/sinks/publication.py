"""Replace an existing output with a staged one, tolerating concurrent writers and crashes at any point.

Publishing takes two renames, between which the output path does not exist. Both run under a lease whose claim records
the staged and archive paths. Readers use the claim to find the previous output, and the next writer completes the move.
"""

import json
import re
from contextlib import suppress
from datetime import UTC, datetime
from typing import NamedTuple

from answerloom.storage.filesystem import unique_name
from answerloom.storage.leases import Claim, Lease
from answerloom.storage.task_folders import Folders

SCHEMA_FILE = "_SCHEMA"

_UNSAFE_CHARS = re.compile(r"\A[._]|[/\\:%\x00-\x1f]")


class PublishError(OSError):
    """An output was fully written but not moved to its final path. Its files remain under ``_staging``."""


def entry_name(name: str, output_format: str) -> str:
    """Build an output's directory name, percent-encoding unsafe characters to prevent path traversal and hidden names."""
    return _UNSAFE_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", f"{name}.{output_format}"
    )


def new_publication_label() -> str:
    """Generate a unique, timestamped label under which to archive a replaced output."""
    return unique_name(datetime.now(UTC).strftime("%Y%m%dT%H%M%S"))


class _Move(NamedTuple):
    """The new output's staged path and the previous output's archive path, both relative to the output root."""

    staged: str | None = None
    replaced: str | None = None

    @classmethod
    def parse(cls, intent: str) -> "_Move":
        """Parse a lease intent. A truncated intent yields an empty move, since its writer has not renamed anything."""
        with suppress(ValueError):
            return cls(*json.loads(intent))
        return cls()


class OutputLocation:
    """The path of a single output, with writes guarded by a lease."""

    def __init__(self, files: Folders, path: str, lease_seconds: float):
        self._files, self._path = files, path
        self._root, _, self._name = path.rpartition("/")
        self._lease = Lease(files, f"{self._root}/_leases/{self._name}", lease_seconds)

    def current(self) -> str | None:
        """Return the current path of the last fully published output, or ``None`` if there is none. Read-only."""
        archived = None
        while not self._files.exists(self._path):
            # A miss is conclusive only if no other output was archived in the meantime.
            previously_archived = archived
            archived = self._files.list_names(f"{self._root}/_replaced/{self._name}")
            if archived == previously_archived or not archived:
                return None
            for move in map(_Move.parse, self._lease.intents()):
                if move.staged and self._files.exists(f"{self._root}/{move.replaced}"):
                    return f"{self._root}/{move.replaced}"
        return self._path

    def replace(self, staged: str | None) -> str | None:
        """Archive the existing output and publish ``staged``, if given. Return the archive path, if any."""
        return self._replace(staged, new_publication_label(), may_be_done=False)

    def replace_once(self, staged: str, label: str) -> str | None:
        """Idempotent :meth:`replace`: a retry with the same arguments completes the first call and returns its result."""
        return self._replace(staged, label, may_be_done=True)

    def add(self, staged: str, name: str) -> bool:
        """Move a file or directory into the output, unless an entry with that name already exists."""
        claim = self._lease.acquire("", self._finish)
        try:
            if is_new := not self._files.exists(f"{self._path}/{name}"):
                self._files.rename(staged, f"{self._path}/{name}")
            return is_new
        finally:
            claim.release()

    def recover(self) -> None:
        """Wait for any in-progress publication, and complete it if its writer has crashed."""
        if self._lease.intents():
            self._lease.acquire("", self._finish).release()

    def _replace(self, staged: str | None, label: str, may_be_done: bool) -> str | None:
        move = _Move(
            staged and staged.removeprefix(f"{self._root}/"),
            f"_replaced/{self._name}/{label}",
        )
        replaced_path = f"{self._root}/{move.replaced}"
        is_done = False
        claim = self._lease.acquire(json.dumps(move), self._finish)
        try:
            if is_done := may_be_done and not self._files.exists(staged):
                return replaced_path if self._files.exists(replaced_path) else None
            if had_output := self._files.exists(self._path):
                claim.confirm()
                self._files.rename(self._path, replaced_path)
            if staged:
                self._move_in(staged, replaced_path if had_output else None, claim)
            is_done = True
        finally:
            claim.abandon()
            if is_done or self._files.exists(self._path):
                claim.release()
        return replaced_path if had_output else None

    def _move_in(self, staged: str, replaced_path: str | None, claim: Claim) -> None:
        claim.confirm()
        try:
            self._files.rename(staged, self._path)
        except Exception:
            if replaced_path:
                self._files.rename(replaced_path, self._path)
            raise

    def _finish(self, intent: str) -> None:
        move = _Move.parse(intent)
        if move.staged and not self._files.exists(self._path):
            if recovery_path := next(
                filter(self._files.exists, (f"{self._root}/{path}" for path in move)),
                None,
            ):
                self._files.rename(recovery_path, self._path)
