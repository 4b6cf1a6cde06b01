"""Hourly metrics tables, updated incrementally from a stream of lines or endpoint replies.

Each micro-batch is aggregated by hour and merged into the stored table, using the batch id as the
version. Late rows are therefore counted in their event-time hour, and a batch replayed after a restart is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from answerloom.functions.completions import is_http_error
from answerloom.functions.times import hour_start
from answerloom.sources.json_lines import (
    BLANK,
    LOADED,
    MALFORMED,
    has_status,
    parse_lines,
)
from answerloom.storage.tables import UpsertTable
from answerloom.streaming.dedup import deduplicate_stream


class _HourlyCountsTable:
    """A table of running counts per key, updated by each micro-batch."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        # The table is small enough to rewrite in full on every batch.
        self.table = UpsertTable(spark, path, self._add_up, max_pending=0)

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in self.keys
        )
        return counts_df.groupBy(*self.keys).agg(*sum_exprs)

    def _add_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(counts_df, batch_id):
            # Force evaluation: Spark only commits a batch's state if the batch is consumed.
            counts_df.write.format("noop").mode("append").save()


class LoadCounts(_HourlyCountsTable):
    """Received, duplicate, loaded and rejected counts for a stream of ``line_id``, ``written_at`` and ``raw_line``."""

    keys = ("hour_start",)

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        with_hour_df = lines_df.select(
            "line_id", hour_start(col("written_at")).alias("hour_start"), "raw_line"
        )
        parsed_df = parse_lines(with_hour_df, StructType()).select(
            "line_id", "hour_start", "status"
        )
        # Emit a null-status event for every received line, plus an event with the status for its first occurrence.
        events_df = deduplicate_stream(parsed_df, "line_id").unionByName(
            with_hour_df.select("hour_start"), allowMissingColumns=True
        )
        counts_df = events_df.select(
            "hour_start",
            _indicator(col("status").isNull()).alias("n_received"),
            *(
                _indicator(has_status(status)).alias(f"n_{status}")
                for status in (BLANK, LOADED, MALFORMED)
            ),
        )
        return counts_df.writeStream.foreachBatch(self._add_batch)

    def read(self) -> DataFrame:
        n_repeated = (
            col("n_received") - col("n_blank") - col("n_loaded") - col("n_malformed")
        )
        return self.table.read().select(
            "hour_start",
            "n_received",
            n_repeated.alias("n_repeated"),
            "n_blank",
            "n_loaded",
            "n_malformed",
        )


class EndpointHealth(_HourlyCountsTable):
    """Calls, timeouts, errors, throttling and latency per experiment, from a stream of endpoint replies."""

    keys = ("experiment_name", "hour_start")

    def follow(self, replies_df: DataFrame) -> DataStreamWriter:
        calls_df = deduplicate_stream(replies_df.drop("reply_body"), "call_id")
        status_code = col("status_code")
        latency = when(status_code.isNotNull(), col("latency_ms")).cast("bigint")
        counts_df = calls_df.select(
            "experiment_name",
            hour_start(col("sent_at")).alias("hour_start"),
            lit(1).cast("bigint").alias("n_calls"),
            _indicator(status_code.isNull()).alias("n_timeouts"),
            _indicator(is_http_error(status_code)).alias("n_http_errors"),
            _indicator(status_code == 429).alias("n_throttled"),
            _indicator(latency.isNotNull()).alias("n_timed"),
            latency.alias("total_latency_ms"),
        )
        return counts_df.writeStream.foreachBatch(self._add_batch)

    def read(self) -> DataFrame:
        mean_latency = try_divide("total_latency_ms", "n_timed")
        return (
            self.table.read()
            .withColumn("mean_latency_ms", mean_latency)
            .drop("total_latency_ms", "n_timed")
        )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0).cast("bigint")
