"""Incrementally sync an experiment's table with a growing or changing source.

Both jobs diff the source against the table in one join, call the backend only for rows that need a response, and
commit the result as a new table version. Both are idempotent: rerunning them changes no saved record.

Rows that fail generation are quarantined and counted as ``failed``. The table retains any existing record for
them, so the next run retries them.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, struct, when, xxhash64

from answerloom.columns import FAILURE, RESPONSE, ROW_ID, ROW_ORDER, column
from answerloom.operators.lookup import join_null_safe
from answerloom.plans.generation import GenerationJob
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize
from answerloom.storage.tables import VersionedTable

log = logging.getLogger(__name__)

# Column stored with each table version, recording the merge action applied to each row.
ACTION = "action"
KEPT, FAILED = "kept", "failed"

_SAVED = "__saved"


class MergeResult(NamedTuple):
    """The merged table, including its ``action`` column, and the row count per action."""

    rows: DataFrame
    counts: dict[str, int]


def add_new_texts(
    job: GenerationJob, table: VersionedTable, source: Source | None = None
) -> MergeResult:
    """Generate responses for source texts that are not in the table (``inserted``) or have no response (``filled``).

    Both the table and the job's selection must have one row per text. No rows are deleted.
    """
    existing = col("saved")
    incoming = col("fresh")
    action = (
        when(existing.isNull(), "inserted")
        .when(incoming.isNotNull() & existing[RESPONSE].isNull(), "filled")
        .otherwise(KEPT)
    )
    result = _merge_changes(
        job,
        table,
        source,
        job.config.dataset.text_column,
        "full",
        action,
        ["inserted", "filled"],
    )
    log.info("merged new texts: %s", result.counts)
    return result


def refresh_from_source(
    job: GenerationJob, table: VersionedTable, key: str, source: Source | None = None
) -> MergeResult:
    """Sync the table to contain exactly the source's rows, matching on the ``key`` column.

    New rows are ``inserted``, rows whose text has changed are ``updated``, and rows no longer in the
    source are ``deleted``.
    """
    existing = col("saved")
    incoming = col("fresh")
    text_column = job.config.dataset.text_column
    action = (
        when(existing.isNull(), "inserted")
        .when(existing[text_column].eqNullSafe(incoming[text_column]), KEPT)
        .otherwise("updated")
    )
    n_before = table.read().count()
    result = _merge_changes(
        job, table, source, key, "left", action, ["inserted", "updated"]
    )
    result.counts["deleted"] = (
        n_before + result.counts["inserted"] - result.rows.count()
    )
    log.info("refreshed from the source: %s", result.counts)
    return result


def _merge_changes(
    job: GenerationJob,
    table: VersionedTable,
    source: Source | None,
    key: str,
    join_type: str,
    action: Column,
    upsert_actions: list[str],
) -> MergeResult:
    target_df = table.read().drop(ACTION)
    selection = job.select(job.load(source))
    value_columns = [name for name in target_df.columns if name != key]
    incoming_df = job.prompt(selection).select(
        column(key),
        struct(*map(column, value_columns)).alias("fresh"),
        ROW_ID,
        ROW_ORDER,
    )
    existing_df = target_df.select(
        column(key), struct(*map(column, value_columns)).alias("saved")
    )

    diff_df = join_null_safe(incoming_df, existing_df, [key], join_type).withColumn(
        ACTION, action
    )
    record = when(col(ACTION) == KEPT, col("saved")).otherwise(col("fresh"))
    # Rows that exist only in the target also need an ID, or they would all land in the same partition.
    row_id = coalesce(ROW_ID, xxhash64(column(key)).cast("string")).alias(ROW_ID)
    values = (record[name].alias(name) for name in value_columns)
    previous_record = when(col(ACTION) != KEPT, col("saved")).alias(_SAVED)
    merged_df = diff_df.select(
        column(key), *values, ACTION, previous_record, row_id, ROW_ORDER
    )
    responses = job.answer(merged_df, selection.n_sampled, where=col(ACTION) != KEPT)

    failure_counts = {}
    if FAILURE in responses.columns:
        responses = materialize(responses, "answers")
        failure_counts[FAILED] = job.quarantine_failures(responses.drop(_SAVED)).n_rows
        responses = _revert_failed_rows(responses, value_columns)

    observation = Observation()
    action_counts = (
        count_if(col(ACTION) == name).alias(name) for name in [KEPT, *upsert_actions]
    )
    table.replace(
        responses.select(*map(column, target_df.columns), ACTION).observe(
            observation, *action_counts
        )
    )
    job.mark_published()
    return MergeResult(table.read(), observation.get | failure_counts)


def _revert_failed_rows(responses: DataFrame, value_columns: list[str]) -> DataFrame:
    """Revert each failed row to its existing record, or drop the row if it has none."""
    is_failed = col(FAILURE).isNotNull()
    existing = col(_SAVED)
    restored = {
        name: when(is_failed, existing[name]).otherwise(column(name))
        for name in value_columns
    }
    restored[ACTION] = when(is_failed, FAILED).otherwise(col(ACTION))
    return responses.filter(~is_failed | existing.isNotNull()).withColumns(restored)
