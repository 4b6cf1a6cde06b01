"""Single-writer leases for any storage with list-after-write consistency.

A writer creates a uniquely named claim file in the lease folder, then lists the folder. If it finds another active
claim, it deletes its own and retries with backoff. Of any two concurrent writers, at least one sees the other, which
guarantees mutual exclusion. A claim expires unless its writer renews it, as measured by the storage system's clock.
It also records the writer's intent, so the next lease holder can complete the work of a writer that crashed.
"""

import random
import threading
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError

from answerloom.storage.filesystem import OwnPath
from answerloom.storage.task_folders import Folders, OwnedFile

LEASE_SECONDS = 120.0

_ENDED_SUFFIX = ".ended"


class LeaseLost(OSError):
    """Raised when the lease has expired and been taken over by another writer."""


class Lease:
    """Exclusive write lease on one resource. Other writers' expired claims are marked as ended, never deleted."""

    def __init__(self, files: Folders, folder: str, seconds: float = LEASE_SECONDS):
        self._files = files
        self._folder = folder
        self._seconds = seconds

    def acquire(self, intent: str, recover: Callable[[str], None]) -> "Claim":
        """Block until the lease is acquired, calling ``recover`` with each expired claim's intent before returning."""
        backoff_seconds = 0.05
        while True:
            claim_file = self._files.new_file(self._folder, "claim", intent)
            renewal_times = self._last_renewals()
            now = renewal_times.pop(claim_file.path)
            if all(
                now - renewed_at > self._seconds
                for renewed_at in renewal_times.values()
            ):
                break
            claim_file.remove()
            time.sleep(random.uniform(backoff_seconds / 2, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, self._seconds / 8)
        claim = Claim(self._files, claim_file, self._seconds)
        try:
            for path in sorted(renewal_times, key=renewal_times.get):
                recover(self._intent_of(path))
                self._files.write_text(path + _ENDED_SUFFIX)
        except BaseException:
            claim.release()
            raise
        return claim

    def intents(self) -> list[str]:
        """Return the pending intents of active and expired claims, most recently renewed first."""
        renewal_times = self._last_renewals()
        return list(
            map(
                self._intent_of,
                sorted(renewal_times, key=renewal_times.get, reverse=True),
            )
        )

    def _last_renewals(self) -> dict[str, float]:
        mtimes = self._files.modification_times(self._folder)
        renewal_times = {}
        for name, mtime in mtimes.items():
            claim = name.partition(".")[0]
            if claim in mtimes and claim + _ENDED_SUFFIX not in mtimes:
                renewal_times[claim] = max(renewal_times.get(claim, mtime), mtime)
        return {
            f"{self._folder}/{claim}": mtime for claim, mtime in renewal_times.items()
        }

    def _intent_of(self, path: str) -> str:
        """Read a claim's intent, or return an empty string if the claim was deleted concurrently."""
        try:
            return self._files.read_text(path)
        except (Py4JJavaError, OSError):
            if self._files.exists(path):
                raise
            return ""


class Claim:
    """An acquired lease, renewed by a heartbeat thread until it is released or abandoned."""

    def __init__(self, files: Folders, claim_file: OwnPath | OwnedFile, seconds: float):
        self._files = files
        self._own = claim_file
        self._is_over = threading.Event()
        self._renewing = threading.Thread(
            target=self._renew, args=(seconds / 4,), daemon=True
        )
        self._renewing.start()

    def confirm(self) -> None:
        """Raise ``LeaseLost`` if the lease was taken over. Call before any step that could affect a new holder."""
        if self._files.exists(self._own.path + _ENDED_SUFFIX):
            raise LeaseLost(f"the claim {self._own.path} has been taken for dead")

    def release(self) -> None:
        self.abandon()
        self._own.remove()

    def abandon(self) -> None:
        """Stop renewing the claim and let it expire, so that a later writer recovers its work."""
        self._is_over.set()
        self._renewing.join()

    def _renew(self, seconds: float) -> None:
        folder, _, name = self._own.path.rpartition("/")
        renewals = []
        while not self._is_over.wait(seconds):
            renewals.append(self._files.new_file(folder, f"{name}.renewal"))
        for renewal in renewals:
            renewal.remove()
