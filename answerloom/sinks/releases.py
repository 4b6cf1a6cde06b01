"""Publish any number of outputs written by a single Spark job.

Small sets are published on the driver. Large sets are processed as a DataFrame: one task lists the outputs, a prepare
step writes their schemas, and a publish step moves each to its final path under the same lease as any other writer.
Both steps are safe to retry. A task that crashes between its two renames leaves a claim, which the next attempt uses to
complete the move. :mod:`answerloom.sinks.many_outputs` already returns a DataFrame, so its outputs need no listing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from answerloom.session import create_local_dataframe, map_concurrently
from answerloom.sinks.publication import (
    SCHEMA_FILE,
    OutputLocation,
    PublishError,
    entry_name,
    new_publication_label,
)
from answerloom.sources.file_table import repartition_files, map_files
from answerloom.storage import task_folders
from answerloom.storage.filesystem import (
    FileSystem,
    list_partition_folders,
    parse_partition_value,
)
from answerloom.storage.scratch import materialize, materialize_with_count
from answerloom.storage.task_files import TaskFiles
from answerloom.storage.task_folders import Folders, TaskFolders, tasks_can_move_folders

_STAGED_SCHEMA = "name string, staged string"
_PUBLISHED_SCHEMA = "name string, replaced string"


@dataclass(frozen=True)
class OutputPublisher:
    """Prepares and publishes each output of a job whose partitions are staged in ``{staging}/rows``."""

    root: str
    staging: str
    output_format: str
    schema_json: str | None
    lease_seconds: float
    label: str

    def prepare(self, fs: Folders, name: str, staged_path: str | None) -> str:
        """Write an output's schema file, if any, first creating an empty directory if the output has no rows."""
        if staged_path is None:
            fs.make_folder(
                staged_path := f"{self.staging}/empty/{sha256(name.encode()).hexdigest()}"
            )
        if self.schema_json:
            fs.write_text(f"{staged_path}/{SCHEMA_FILE}", self.schema_json)
        return staged_path

    def gather(self, fs: TaskFolders, name: str, staged_dirs: list[str] | None) -> str:
        """Merge an output's staged directories into the first one, then :meth:`prepare` it."""
        target_dir, *source_dirs = staged_dirs or [None]
        for source_dir in source_dirs:
            for part_file, _ in fs.list_folder(source_dir):
                fs.move_file(f"{source_dir}/{part_file}", f"{target_dir}/{part_file}")
        return self.prepare(fs, name, target_dir)

    def publish(self, fs: Folders, name: str, staged_path: str) -> str | None:
        """Publish a staged output. Return the previous output's archive path relative to ``root``, if any."""
        location = OutputLocation(
            fs,
            f"{self.root}/{entry_name(name, self.output_format)}",
            self.lease_seconds,
        )
        replaced_path = location.replace_once(staged_path, self.label)
        return replaced_path and replaced_path.removeprefix(f"{self.root}/")


def should_publish_in_tasks(
    spark: SparkSession, root: str, names_df: DataFrame
) -> bool:
    """Return whether single-column ``names_df`` lists too many outputs for the driver, and tasks can move them."""
    driver_limit = task_folders.MAX_HANDLED_DIRECTLY
    can_move = tasks_can_move_folders(FileSystem(spark, root).qualify(root))
    return (
        can_move and names_df.distinct().limit(driver_limit + 1).count() > driver_limit
    )


def publish_outputs(
    spark: SparkSession,
    root: str,
    staging_dir: str,
    output_format: str,
    schema_json: str | None,
    lease_seconds: float,
    expected_df: DataFrame | None,
    written_df: DataFrame | None = None,
) -> DataFrame:
    """Publish each partition of ``{staging_dir}/rows``, plus an empty output for every other name in ``expected_df``.

    If tasks wrote the rows directly, ``written_df`` (columns ``name`` and ``pieces``) replaces the partition listing.
    Returns one row per output: its ``name`` and the path of the ``replaced`` output, relative to ``root``.
    """
    fs = FileSystem(spark, root)
    driver_limit = task_folders.MAX_HANDLED_DIRECTLY
    qualified_paths = fs.qualify(root), fs.qualify(staging_dir)
    publisher = OutputPublisher(
        *qualified_paths,
        output_format,
        schema_json,
        lease_seconds,
        new_publication_label(),
    )
    # Spark writes null and empty-string names to the same partition.
    expected_df = expected_df and expected_df.toDF("name").fillna("").distinct()
    try:
        if written_df:
            outputs_df, n_outputs = materialize_with_count(
                _join_expected_outputs(written_df, expected_df), "pieces"
            )
            return _prepare_and_publish(
                outputs_df.withColumnRenamed("pieces", "staged"),
                n_outputs,
                publisher.gather,
                publisher,
            )
        if not tasks_can_move_folders(publisher.root):
            return _publish_on_driver(spark, fs, publisher, _collect_names(expected_df))
        n_staged = fs.count_below(f"{staging_dir}/rows").n_folders
        if (
            n_staged <= driver_limit
            and len(
                names := _collect_names(
                    expected_df and expected_df.limit(driver_limit + 1)
                )
            )
            <= driver_limit
        ):
            return _publish_on_driver(spark, fs, publisher, names)
        return _publish_in_tasks(
            spark,
            publisher,
            expected_df,
            max(n_staged, expected_df.count() if expected_df else 0),
        )
    except Exception as error:
        raise PublishError(
            f"could not move all finished outputs from {staging_dir} to {root}"
        ) from error


def _collect_names(expected_df: DataFrame | None) -> list[str]:
    return [name for (name,) in expected_df.collect()] if expected_df else []


def _publish_on_driver(
    spark: SparkSession,
    fs: FileSystem,
    publisher: OutputPublisher,
    expected_names: list[str],
) -> DataFrame:
    staged_paths = dict.fromkeys(expected_names) | list_partition_folders(
        fs, f"{publisher.staging}/rows"
    )

    def publish(name: str) -> tuple[str, str | None]:
        return name, publisher.publish(
            fs, name, publisher.prepare(fs, name, staged_paths[name])
        )

    return create_local_dataframe(
        spark, map_concurrently(spark, publish, staged_paths), _PUBLISHED_SCHEMA
    )


def _publish_in_tasks(
    spark: SparkSession,
    publisher: OutputPublisher,
    expected_df: DataFrame | None,
    n_outputs: int,
) -> DataFrame:
    def list_partitions(directories: Iterator[dict], fs: TaskFiles) -> Iterator[dict]:
        for directory in directories:
            for entry, _ in fs.list_folder(directory["path"]):
                if (name := parse_partition_value(entry)) is not None:
                    yield {"name": name, "staged": f"{directory['path']}/{entry}"}

    base_path_df = create_local_dataframe(
        spark, [(f"{publisher.staging}/rows",)], "path string"
    ).coalesce(1)
    # Materialize each step so that executor loss cannot recompute it against directories that have since moved.
    staged_df = materialize(
        map_files(base_path_df, list_partitions, [], _STAGED_SCHEMA), "partitions"
    )
    return _prepare_and_publish(
        _join_expected_outputs(staged_df, expected_df),
        n_outputs,
        publisher.prepare,
        publisher,
    )


def _join_expected_outputs(
    staged_df: DataFrame, expected_df: DataFrame | None
) -> DataFrame:
    return staged_df.join(expected_df, "name", "full") if expected_df else staged_df


def _prepare_and_publish(
    outputs_df: DataFrame,
    n_outputs: int,
    prepare: Callable[..., str],
    publisher: OutputPublisher,
) -> DataFrame:
    def run_step(
        df: DataFrame, step: Callable[..., str | None], result_column: str
    ) -> DataFrame:
        def process_partition(rows: Iterator[dict], _) -> Iterator[dict]:
            fs = TaskFolders()
            return (
                row | {result_column: step(fs, row["name"], row["staged"])}
                for row in rows
            )

        return materialize(
            map_files(
                repartition_files(df, n_outputs),
                process_partition,
                ["name"],
                f"{result_column} string",
            ),
            result_column,
        )

    return run_step(
        run_step(outputs_df, prepare, "staged"), publisher.publish, "replaced"
    )
