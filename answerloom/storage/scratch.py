"""Scratch tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, so losing an executor never reruns the model calls or parsing behind it.
Each application uses its own folder, which is deleted when the application exits.
"""

import tempfile
import threading
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from answerloom.session import is_single_machine
from answerloom.storage.filesystem import FileSystem, literal_path, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: dict[tuple[str, str | None], str] = {}
_folders_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _folders_lock:
        if key not in _folders:
            root = (checkpoint_dir or _local_scratch_root(spark)).rstrip("/")
            folder = FileSystem(spark, root).new_folder(root, "answerloom")
            folder.remove_at_exit()
            _folders[key] = folder.path
    return f"{_folders[key]}/{unique_name(label)}"


def _local_scratch_root(spark: SparkSession) -> str:
    if not is_single_machine(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage and return a DataFrame that reads them back."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named transformations in order, materializing each result and then deleting the previous one."""
    spark, previous_folder = rows.sparkSession, None
    root = scratch_path(spark, "steps")
    for label, step in steps:
        result_df = step(rows)
        folder = FileSystem(spark, root).new_folder(root, label)
        result_df.write.parquet(f"{folder.path}/rows")
        rows = spark.read.schema(result_df.schema).parquet(
            literal_path(f"{folder.path}/rows")
        )
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


def materialize_measured(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    df, metrics = materialize_measured(rows, label, n_rows=count("*"))
    return df, metrics["n_rows"]


class AppendOnlyTable:
    """A scratch table that jobs can append partitions to concurrently. All partitions are read in a single scan."""

    PART = "scratch_part"

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = scratch_path(spark, label)
        FileSystem(spark, self._root).make_folder(self._root)

    def add(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Append ``rows`` of any schema as a new partition. Return its name and a DataFrame that reads it back."""
        partition_name = unique_name("rows")
        path = f"{self._root}/{self.PART}={partition_name}"
        rows.write.parquet(path)
        return partition_name, self._spark.read.schema(rows.schema).parquet(
            literal_path(path)
        )

    def read(self, data_schema: StructType) -> DataFrame:
        """Read all current partitions with ``data_schema``, followed by ``PART``. Missing columns are read as null."""
        schema = StructType([*data_schema]).add(self.PART, "string")
        return self._spark.read.schema(schema).parquet(literal_path(self._root))
