"""Output directory for experiments, each saved as ``<experiment_name>.<output_format>``.

An output is a plain directory of part files. It is written under ``_staging`` and renamed to its final path only
once complete, so a failed run changes nothing. The previous output is archived under
``_replaced``: responses are expensive to generate, so the library never deletes the results of an earlier run.
:mod:`answerloom.sinks.publication` serializes concurrent writers of the same output and handles crash recovery.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, to_json
from pyspark.sql.types import StructType

from answerloom.session import is_single_machine
from answerloom.sinks.formats import (
    FORMATS,
    check_compression,
    check_format,
    common_columns,
    to_named_lines,
    parse_json_lines,
    read_records,
    write_records,
)
from answerloom.sinks.many_outputs import read_lines, write_lines
from answerloom.sinks.publication import (
    SCHEMA_FILE,
    OutputLocation,
    PublishError,
    entry_name,
)
from answerloom.sinks.releases import should_publish_in_tasks, publish_outputs
from answerloom.storage.filesystem import FileSystem, list_partition_folders
from answerloom.storage.leases import LEASE_SECONDS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A saved experiment. ``schema`` is ``None`` if an external tool wrote the output."""

    name: str
    output_format: str
    path: str
    schema: StructType | None = None
    n_rows: int | None = None
    replaced_path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:
            raise ValueError(
                f"{self.path} has no saved schema; use load_output to infer one"
            )
        return read_records(spark, [self.path], self.output_format, self.schema)


@dataclass(frozen=True)
class OutputSet:
    """Experiments with the same format and schema, saved together under ``root``.

    ``listing`` has one row per experiment: its ``name`` and the path of the ``replaced`` output, relative to ``root``.
    """

    root: str
    listing: DataFrame
    output_format: str
    schema: StructType

    @cached_property
    def outputs(self) -> list[Output]:
        """Collect the listing to the driver. Needed for Spark's readers, which take a path list, but not for writes."""
        outputs = []
        for name, replaced in self.listing.collect():
            path = f"{self.root}/{entry_name(name, self.output_format)}"
            replaced_path = replaced and f"{self.root}/{replaced}"
            outputs.append(
                Output(
                    name,
                    self.output_format,
                    path,
                    self.schema,
                    replaced_path=replaced_path,
                )
            )
        return outputs

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all outputs in a single scan."""
        names = self.listing.select("name")
        if "json" in self.output_format and should_publish_in_tasks(
            spark, self.root, names
        ):
            root = FileSystem(spark, self.root).qualify(self.root)
            lines = read_lines(names, names.count(), root, self.output_format)
            return parse_json_lines(lines, self.output_format, self.schema)
        return read_records(
            spark,
            [output.path for output in self.outputs],
            self.output_format,
            self.schema,
        )


class OutputFolder:
    """Saves, lists and locates experiments under ``root``. A writer's lease expires after ``lease_seconds`` of inactivity.

    Part files are written with the given ``compression``. Reads do not need this setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lease_seconds: float = LEASE_SECONDS,
        compression: str | None = None,
    ):
        check_compression(compression)
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._lease_seconds = lease_seconds
        self._compression = compression
        is_relative_and_local = not root.startswith(
            ("/", "file:")
        ) and self._files.qualify(root).startswith("file:")
        if is_relative_and_local and not is_single_machine(spark):
            raise ValueError(
                f"{root!r} is another folder on each machine; set output_dir to one that all share"
            )

    def path_of(self, name: str, output_format: str) -> str:
        return f"{self.root}/{entry_name(name, output_format)}"

    def save(self, rows: DataFrame, name: str, output_format: str = "jsonl") -> Output:
        """Save ``rows`` as one experiment, replacing any existing output with the same name and format."""
        check_format(output_format)
        with self._staging() as staging_dir:
            staged, n_rows = self._stage(rows, staging_dir, output_format)
            output = self._publish(staged, name, output_format, rows.schema, n_rows)
        log.info("saved %d rows to %s", n_rows, output.path)
        return output

    def save_each(
        self,
        rows: DataFrame,
        name_column: str,
        output_format: str = "jsonl",
        expected: DataFrame | None = None,
    ) -> OutputSet:
        """Save one experiment per value of ``name_column`` in a single Spark job, dropping that column.

        ``expected`` is a single-column DataFrame of experiment names. Those without rows are saved as empty outputs,
        so stale data is not mistaken for their result.
        """
        check_format(output_format)
        schema = rows.drop(name_column).schema
        with self._staging() as staging_dir:
            rows_dir, written_df = f"{staging_dir}/rows", None
            if (
                output_format == "jsonl"
                and expected
                and should_publish_in_tasks(self.spark, self.root, expected)
            ):
                written_df = write_lines(
                    to_named_lines(rows, name_column),
                    self._files.qualify(rows_dir),
                    self._compression,
                )
            else:
                write_records(
                    rows, rows_dir, output_format, name_column, self._compression
                )
            publish_args = output_format, _schema_json(schema), self._lease_seconds
            listing = publish_outputs(
                self.spark, self.root, staging_dir, *publish_args, expected, written_df
            )
        log.info("saved experiments as %s in %s", output_format, self.root)
        return OutputSet(self.root, listing, output_format, common_columns(schema))

    def save_foreign(
        self, rows: DataFrame, name_column: str, format_column: str
    ) -> None:
        """Restore outputs in unsupported formats, keeping their original names but writing the records as JSONL."""
        with self._staging() as staging_dir:
            keyed_df = rows.withColumn(
                name_column, to_json(array(name_column, format_column))
            ).drop(format_column)
            write_records(
                keyed_df, f"{staging_dir}/rows", "jsonl", split_by=name_column
            )
            for key, partition_dir in list_partition_folders(
                self._files, f"{staging_dir}/rows"
            ).items():
                self._publish(
                    partition_dir, *json.loads(key), keyed_df.drop(name_column).schema
                )

    def append(
        self, rows: DataFrame, name: str, output_format: str, batch_id: int
    ) -> bool:
        """Idempotently append a streaming micro-batch to an experiment. Return ``False`` if it already exists."""
        if self.has_batch(name, output_format, batch_id):
            return False
        location = self._place(name, output_format)
        with self._staging() as staging_dir:
            staged, n_rows = self._stage(rows, staging_dir, output_format)
            if not self._files.exists(
                f"{self.path_of(name, output_format)}/{SCHEMA_FILE}"
            ):
                self._files.write_text(
                    f"{staging_dir}/{SCHEMA_FILE}", rows.schema.json()
                )
                location.add(f"{staging_dir}/{SCHEMA_FILE}", SCHEMA_FILE)
            if is_new := location.add(staged, _batch_name(batch_id)):
                log.info(
                    "appended %d rows to %s", n_rows, self.path_of(name, output_format)
                )
        return is_new

    def has_batch(self, name: str, output_format: str, batch_id: int) -> bool:
        path = self.path_of(name, output_format)
        if self._files.exists(f"{path}/{_batch_name(batch_id + 1)}"):
            raise ValueError(
                f"{path} is ahead of this stream, so it was written from another checkpoint"
            )
        return self._files.exists(f"{path}/{_batch_name(batch_id)}")

    def retire(self, name: str, output_format: str = "jsonl") -> str | None:
        """Archive an output under ``_replaced`` and return its new path, or ``None`` if it does not exist."""
        location = self._place(name, output_format)
        return location.current() and location.replace(None)

    def recover(self) -> None:
        """Complete all publications interrupted by a writer crash. The next save of an output also recovers it."""
        for entry in self._files.list_names(f"{self.root}/_leases"):
            OutputLocation(
                self._files, f"{self.root}/{entry}", self._lease_seconds
            ).recover()

    def locate(self, name: str, output_format: str | None = None) -> Output:
        """Find an experiment in the given format or, by default, in the first of ``FORMATS`` that exists.

        Returns the previous output if a replacement is in progress or was interrupted by a writer crash.
        """
        for candidate in [output_format] if output_format else FORMATS:
            if path := self._place(name, candidate).current():
                return Output(name, candidate, path, self._saved_schema(path))
        raise FileNotFoundError(f"experiment {name!r} was not found in {self.root}")

    def entries(self) -> list[tuple[str, str]]:
        """List the name and format of every output, including those in unsupported formats."""
        visible_entries = (
            unquote(entry)
            for entry in self._files.list_names(self.root)
            if entry[0] not in "._"
        )
        return [
            tuple(entry.rsplit(".", 1)) for entry in visible_entries if "." in entry
        ]

    @property
    def quarantine(self) -> "OutputFolder":
        """Directory for rejected files, lines and rows."""
        return OutputFolder(self.spark, f"{self.root}/_quarantine")

    @property
    def reports(self) -> "OutputFolder":
        """Directory for reports with one row per experiment."""
        return OutputFolder(self.spark, f"{self.root}/_reports")

    @property
    def progress(self) -> "OutputFolder":
        """Directory where unfinished runs checkpoint the responses generated so far."""
        return OutputFolder(self.spark, f"{self.root}/_progress")

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a new staging directory and remove it on exit, unless a completed output failed to publish."""
        staging_dir = self._files.new_folder(f"{self.root}/_staging", "write")
        try:
            yield staging_dir.path
        except PublishError:
            raise
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.remove()

    def _stage(
        self, rows: DataFrame, staging_dir: str, output_format: str
    ) -> tuple[str, int]:
        # Count rows in the write tasks. Spark accepts each task's result once, so retries are not double-counted.
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("n_rows"))
        write_records(
            observed_df,
            f"{staging_dir}/rows",
            output_format,
            compression=self._compression,
        )
        n_rows = observation.get["n_rows"]
        if n_rows or output_format != "json":
            return f"{staging_dir}/rows", n_rows
        self._files.write_text(f"{staging_dir}/empty/part-00000.json", "[]\n")
        return f"{staging_dir}/empty", 0

    def _publish(
        self,
        staged: str,
        name: str,
        output_format: str,
        schema: StructType,
        n_rows: int | None = None,
    ) -> Output:
        path = self.path_of(name, output_format)
        try:
            if schema_json := _schema_json(schema):
                self._files.write_text(f"{staged}/{SCHEMA_FILE}", schema_json)
            replaced_path = self._place(name, output_format).replace(staged)
        except Exception as error:
            raise PublishError(
                f"could not move the finished output {staged} to {path}"
            ) from error
        return Output(name, output_format, path, schema, n_rows, replaced_path)

    def _place(self, name: str, output_format: str) -> OutputLocation:
        return OutputLocation(
            self._files, self.path_of(name, output_format), self._lease_seconds
        )

    def _saved_schema(self, path: str) -> StructType | None:
        if not (
            self._files.is_folder(path) and self._files.exists(f"{path}/{SCHEMA_FILE}")
        ):
            return None
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{path}/{SCHEMA_FILE}"))
        )


def _schema_json(schema: StructType) -> str | None:
    """Return the schema as JSON, or ``None`` if columns vary by row and no single schema describes the files."""
    return schema.json() if common_columns(schema) == schema else None


def _batch_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"
