"""Utilities for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from answerloom.session import session_settings, task_slots
from answerloom.storage.filesystem import (
    FileSystem,
    literal_path,
    list_partition_folders,
)
from answerloom.storage.scratch import scratch_path

StreamJob = Callable[[DataFrame], DataStreamWriter]

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default rename implementation spawns several processes per checkpoint file.
MOUNTED_STORAGE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_DELIVERY_COLUMN = "answerloom_delivery"
_BATCH_BYTES_PER_SLOT = 128 << 20


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories, using the declared schema."""
    rate_limit_options = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(literal_path(input_dir))
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_dir`` if it contains a checkpoint.

    The number of state partitions is fixed on the first run and defaults to the session's shuffle partitions.
    """
    is_mounted = (
        FileSystem(spark, checkpoint_dir).qualify(checkpoint_dir).startswith("file:")
    )
    defaults = STATE_DEFAULTS | (MOUNTED_STORAGE_DEFAULTS if is_mounted else {})
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if n_partitions:
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int, int], None]
) -> DataStreamWriter:
    """Call ``write_batch(batch_df, n_rows, batch_id)`` for each micro-batch of a stateful stream.

    Spark commits a batch's state when the batch is consumed. Each batch is cached and fully evaluated here, so
    ``write_batch`` can safely reuse it, or skip a batch that it already wrote before a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, batch_df.count(), batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_batch)


def replay(source_df: DataFrame, job: StreamJob, n_deliveries: int = 3) -> None:
    """Replay a Parquet table through a streaming job, restarting the query before the last delivery.

    Rows are hash-partitioned into deliveries by file name and row index, which spreads duplicates and late rows
    across deliveries. Each delivery is one micro-batch, or several if it is large.
    """
    spark = source_df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    n_slots = task_slots(spark)
    filesystem = FileSystem(spark, replay_dir)
    input_dir = f"{replay_dir}/inbox"
    checkpoint_dir = f"{replay_dir}/checkpoint"
    *initial_dirs, last_dir = _write_deliveries(
        source_df, filesystem, f"{replay_dir}/waiting", n_deliveries
    )
    filesystem.make_folder(input_dir)
    writer = job(
        watch_folder(
            spark, input_dir, source_df.schema, n_slots * _BATCH_BYTES_PER_SLOT
        )
    )

    query = start(spark, writer, checkpoint_dir, n_slots)
    try:
        for index, delivery_dir in enumerate(initial_dirs):
            filesystem.rename(delivery_dir, f"{input_dir}/{index}")
            query.processAllAvailable()
    finally:
        query.stop()

    filesystem.rename(last_dir, f"{input_dir}/last")
    start(
        spark, writer.trigger(availableNow=True), checkpoint_dir, n_slots
    ).awaitTermination()


def _write_deliveries(
    source_df: DataFrame, filesystem: FileSystem, staging_dir: str, n_deliveries: int
) -> list[str]:
    """Write one partition directory per delivery and return the paths. An empty table yields one empty delivery."""
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    source_df.withColumn(
        _DELIVERY_COLUMN, pmod(position_hash, lit(n_deliveries))
    ).write.partitionBy(_DELIVERY_COLUMN).parquet(staging_dir)
    if partition_dirs := list_partition_folders(filesystem, staging_dir):
        return list(partition_dirs.values())
    source_df.write.parquet(f"{staging_dir}/empty")
    return [f"{staging_dir}/empty"]
