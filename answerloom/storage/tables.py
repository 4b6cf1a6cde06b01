"""Versioned Parquet tables that support reads concurrent with writes.

Each change is written to its own directory and then committed with an empty marker file. Readers only
load committed directories, so commits are atomic, even on object stores. A table supports one writer
at a time. Nothing is ever deleted: :meth:`VersionedTable.superseded` lists the directories eligible for cleanup.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from answerloom.storage.filesystem import FileSystem, literal_path, unique_name

# Version kinds: a full snapshot, a rollup of all changes since the last snapshot, or a single delta.
_SNAPSHOT = "snapshot"
_ROLLUP = "rollup"
_CHANGES = "changes"


class CommitLog:
    """A log of keyed commits, each visible only after all of its files are written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    def commit(self, key: str, writer: DataFrameWriter | None = None) -> None:
        """Write the data for ``key``, if any, and mark it as committed."""
        self.confirm(self.stage(key, writer))

    def stage(self, key: str, writer: DataFrameWriter | None) -> str:
        """Stage the data for ``key`` in a new directory, which readers ignore until it is confirmed."""
        staged_dir = f"{self._path}/{unique_name(key)}"
        if writer is not None:
            writer.parquet(staged_dir)
        return staged_dir

    def confirm(self, staged_dir: str) -> None:
        self._files.write_text(f"{self._path}/_commits/{staged_dir.rpartition('/')[2]}")

    def committed(self) -> dict[str, str]:
        """Return the directory of each commit, ordered by key."""
        markers = self._files.list_names(f"{self._path}/_commits")
        return {
            marker.rpartition("-")[0]: f"{self._path}/{marker}" for marker in markers
        }

    def size_in_bytes(self, *folders: str) -> int:
        return sum(map(self._files.size_in_bytes, folders))

    def read(self, *folders: str, schema: StructType | None = None) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"nothing has been committed at {self._path}")
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(*map(literal_path, folders))


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str


class VersionedTable:
    """A table where each write replaces the contents with a new snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return max((version.number for version in self._versions()), default=-1)

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        return self._scan(self._current())

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as the next version. They may be derived from the current version."""
        self._commit(rows, self.version() + 1, _SNAPSHOT)

    def superseded(self) -> list[str]:
        """List the directories of obsolete versions, which can be deleted once their readers have finished."""
        active_versions = self._current()
        return [
            version.folder
            for version in self._versions()
            if version not in active_versions
        ]

    def _versions(self) -> list[_Version]:
        commits = (
            (key.partition("-"), folder)
            for key, folder in self._log.committed().items()
        )
        return [
            _Version(int(number), kind, folder) for (number, _, kind), folder in commits
        ]

    def _current(self) -> list[_Version]:
        """Return the latest snapshot, followed by any rollup and deltas to apply to it."""
        active_versions: list[_Version] = []
        for version in self._versions():
            active_versions = [
                *{
                    _SNAPSHOT: [],
                    _ROLLUP: active_versions[:1],
                    _CHANGES: active_versions,
                }[version.kind],
                version,
            ]
        return active_versions

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self._log.read(*(version.folder for version in versions))

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        self._log.commit(f"{version:012d}-{kind}", rows.write)


class UpsertTable(VersionedTable):
    """A keyed merge-on-read table that supports small upserts without a full rewrite.

    ``merge_fn`` reduces any union of existing and new rows to one row per key. Upserts are stored as deltas
    and merged on read. After ``max_pending`` deltas they are compacted into one rollup. The full table is
    rewritten only once they have reached half the size of the last snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge_fn
        self._max_pending = max_pending

    def read(self) -> DataFrame:
        active_versions = self._current()
        return (
            self._scan(active_versions)
            if len(active_versions) == 1
            else self._merge(self._scan(active_versions))
        )

    def upsert(self, updates_df: DataFrame, version: int) -> bool:
        """Upsert ``updates_df`` as ``version``. Return False without writing if that is already the latest version."""
        active_versions = self._current()
        if active_versions and active_versions[-1].number > version:
            raise ValueError(
                f"the table is past version {version}, so it was written from another checkpoint"
            )
        if active_versions and active_versions[-1].number == version:
            return False
        kind = self._next_kind(active_versions)
        to_compact = {
            _SNAPSHOT: active_versions,
            _ROLLUP: active_versions[1:],
            _CHANGES: [],
        }[kind]
        self._commit(
            self._merge(
                updates_df.unionByName(self._scan(to_compact))
                if to_compact
                else updates_df
            ),
            version,
            kind,
        )
        return True

    def _next_kind(self, active_versions: list[_Version]) -> str:
        if not active_versions or not self._max_pending:
            return _SNAPSHOT
        snapshot_dir, *pending_dirs = (version.folder for version in active_versions)
        if len(pending_dirs) < self._max_pending:
            return _CHANGES
        return (
            _SNAPSHOT
            if 2 * self._log.size_in_bytes(*pending_dirs)
            >= self._log.size_in_bytes(snapshot_dir)
            else _ROLLUP
        )
