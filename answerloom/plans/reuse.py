"""Jobs that avoid redundant backend calls by reusing responses across duplicate texts or from an aborted run."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, struct

from answerloom.columns import (
    DETAILS,
    FAILURE,
    RESPONSE,
    ROW_ID,
    ROW_ORDER,
    column,
    find_field,
    with_detail,
)
from answerloom.operators.dedup import to_comparable, deduplicate_rows
from answerloom.operators.lookup import join_lookup
from answerloom.plans.generation import GenerationJob, JobResult
from answerloom.reports.replies import earliest_completions
from answerloom.sinks.outputs import Output
from answerloom.sources.source import Source

log = logging.getLogger(__name__)

_TEXT = "__text"
_REUSED = "__reused"


def run_once_per_text(job: GenerationJob, source: Source | None = None) -> Output:
    """Save every selected row, but call the backend only for the first row of each distinct text.

    The job should have deduplication disabled. The output's ``asked_id`` column holds the ID of the row that
    the response was generated for.
    """
    selection = job.select(job.load(source))
    text_field = find_field(
        selection.rows, job.config.dataset.text_column, "text_column"
    )
    keyed_df = selection.rows.withColumn(
        _TEXT, to_comparable(column(text_field.name), text_field.dataType)
    )

    deduplicated_df = deduplicate_rows(
        keyed_df.select(column(text_field.name), ROW_ID, ROW_ORDER),
        [job.config.dataset.text_column],
    )
    deduplicated_df = deduplicated_df.withColumn(
        _TEXT, to_comparable(column(text_field.name), text_field.dataType)
    )
    responses = job.answer(
        job.prompt(replace(selection, rows=deduplicated_df)), selection.n_sampled
    )
    responses = with_detail(responses, "asked_id", col(ROW_ID))
    metadata_columns = [
        name for name in (DETAILS, FAILURE) if name in responses.columns
    ]
    response_lookup = responses.select(
        _TEXT, col(RESPONSE).alias(_REUSED), *metadata_columns
    )

    joined = job.prompt(
        replace(selection, rows=join_lookup(keyed_df, response_lookup, [_TEXT]))
    )
    return job.publish(joined.withColumn(RESPONSE, col(_REUSED)).drop(_TEXT, _REUSED))


class ResumeResult(NamedTuple):
    result: JobResult
    n_reused: int
    n_requested: int


def resume_from_replies(
    job: GenerationJob, replies: DataFrame, source: Source | None = None
) -> ResumeResult:
    """Resume an aborted endpoint run from its reply log, requesting only the missing responses.

    Replies for this experiment are joined to rows by matching ``record_id`` to the row ID. The output's
    ``call_id`` column identifies the earliest usable call and is null for newly generated responses.
    """
    selection = job.select(job.load(source))
    completions = earliest_completions(
        replies.filter(col("experiment_name") == job.config.experiment_name)
    )
    row_id = col("record_id").cast("string")
    reused = col(_REUSED)
    completions = completions.select(
        row_id.alias(ROW_ID), struct("call_id", "completion").alias(_REUSED)
    )
    prompts = job.prompt(
        replace(selection, rows=selection.rows.join(completions, ROW_ID, "left"))
    )
    prompts = prompts.withColumn(RESPONSE, reused["completion"])
    responses = job.answer(prompts, selection.n_sampled, where=reused.isNull())

    observation = Observation()
    responses = responses.observe(observation, count(reused).alias("n_reused"))
    result = job.save(
        with_detail(responses, "call_id", reused["call_id"]).drop(_REUSED), selection
    )
    n_reused = observation.get["n_reused"]
    n_requested = result.counts.prompted - n_reused
    log.info("reused %d responses and requested %d", n_reused, n_requested)
    return ResumeResult(result, n_reused, n_requested)
