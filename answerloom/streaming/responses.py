"""Maintain the current response per prompt from a stream of endpoint replies that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from answerloom.columns import RESPONSE
from answerloom.reports.replies import with_completions
from answerloom.storage.tables import UpsertTable

_PROMPT_KEY_COLUMNS = ("record_id", "experiment_name")
_CALL_COLUMNS = ("call_id", "sent_at", "status_code", RESPONSE)


class CurrentResponses:
    """One row per experiment and record: its latest successful call, or its latest call if none succeeded.

    The ranking depends only on the calls' own values, so the stream is stateless and the result is
    unaffected by arrival order or duplicate deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _select_best_calls)

    def follow(self, replies_df: DataFrame) -> DataStreamWriter:
        calls = (
            with_completions(replies_df)
            .withColumnRenamed("completion", RESPONSE)
            .select(*_PROMPT_KEY_COLUMNS, *_CALL_COLUMNS)
        )
        return calls.writeStream.foreachBatch(self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()


def _select_best_calls(calls: DataFrame) -> DataFrame:
    ranking_struct = struct(
        col(RESPONSE).isNotNull().alias("succeeded"),
        "sent_at",
        "call_id",
        "status_code",
        RESPONSE,
    )
    best_calls_df = calls.groupBy(*_PROMPT_KEY_COLUMNS).agg(
        F.max(ranking_struct).alias("call")
    )
    return best_calls_df.select(
        "experiment_name",
        "record_id",
        *(col("call")[name].alias(name) for name in _CALL_COLUMNS)
    )
