"""Reports on a log of endpoint replies.

The log has one row per delivery of a call: ``call_id``, ``experiment_name``, ``record_id``, ``sent_at``,
``status_code``, ``latency_ms`` and ``reply_body``. Rows with the same ``call_id`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from answerloom.columns import with_column_evaluated_once
from answerloom.functions.completions import extract_first_completion, classify_response
from answerloom.operators.dedup import deduplicate_rows
from answerloom.operators.lookup import join_lookup
from answerloom.storage.scratch import materialize


def with_completions(replies_df: DataFrame) -> DataFrame:
    """Add a ``completion`` column, which is null unless the call succeeded. Supports streaming DataFrames."""
    return with_column_evaluated_once(
        replies_df,
        "completion",
        extract_first_completion(col("status_code"), col("reply_body")),
    )


def call_outcomes(replies_df: DataFrame) -> DataFrame:
    """Return one row per call with its ``completion``, or an ``outcome`` explaining why it has none."""
    outcome = classify_response(
        col("status_code"), col("reply_body"), col("completion")
    )
    classified_df = with_completions(replies_df).withColumn("outcome", outcome)
    return classified_df.select(
        "call_id", "experiment_name", "record_id", "outcome", "completion"
    ).distinct()


def earliest_completions(replies_df: DataFrame) -> DataFrame:
    """Return the ``call_id`` and ``completion`` of the earliest successful call for each ``record_id`` that has one."""
    successful_df = with_completions(replies_df).filter(col("completion").isNotNull())
    with_sort_key_df = successful_df.select(
        "record_id", "call_id", "completion", struct("sent_at", "call_id").alias("when")
    )
    return deduplicate_rows(with_sort_key_df, ["record_id"], "when").drop("when")


def report_failures(replies_df: DataFrame) -> DataFrame:
    """Report each experiment's failed calls, unanswered prompts, and where a run without retries would abort.

    Such a run processes records in ascending order and stops at the first whose earliest call failed.
    ``abort_index`` is that record's zero-based position.
    """
    failed = col("completion").isNull().alias("failed")
    calls_df = (
        with_completions(replies_df)
        .select("experiment_name", "record_id", "call_id", "sent_at", failed)
        .distinct()
    )
    prompts_df = calls_df.groupBy("experiment_name", "record_id").agg(
        count("*").alias("n_calls"),
        count_if("failed").alias("n_failed"),
        F.min(struct("sent_at", "call_id", "failed"))["failed"].alias("aborts"),
    )
    prompts_df = materialize(prompts_df, "prompt-calls")
    aborts_df = (
        prompts_df.filter("aborts")
        .groupBy("experiment_name")
        .agg(F.min("record_id").alias("abort_record_id"))
    )
    return (
        join_lookup(prompts_df, aborts_df, ["experiment_name"], "left")
        .groupBy("experiment_name")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_failed").alias("n_failed"),
            count("*").alias("n_prompts"),
            count_if(col("n_failed") == col("n_calls")).alias("n_unanswered"),
            F.sum((col("record_id") < col("abort_record_id")).cast("bigint")).alias(
                "abort_index"
            ),
            F.min("abort_record_id").alias("abort_record_id"),
        )
    )
