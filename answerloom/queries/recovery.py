"""Queries that resume, extend and refresh experiments without regenerating saved responses."""

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, md5

from answerloom.backends.stand_ins import (
    DigestModel,
    FailingModel,
    LoggingSession,
    stand_in_endpoint,
)
from answerloom.columns import PROMPT, RESPONSE
from answerloom.operators.dedup import deduplicate_rows
from answerloom.plans.chunks import RunAborted, RunStopped
from answerloom.plans.generation import GenerationJob
from answerloom.plans.incremental import add_new_texts, refresh_from_source
from answerloom.plans.resumable import run_resumable
from answerloom.plans.reuse import resume_from_replies
from answerloom.presets import DETAILED_TEMPLATE
from answerloom.queries import sql
from answerloom.queries.common import (
    instructions_source,
    read_table,
    ceil_fraction,
    make_stub_job,
    table_source,
)
from answerloom.storage.filesystem import FileSystem
from answerloom.storage.scratch import materialize_measured, scratch_path
from answerloom.storage.tables import VersionedTable

log = logging.getLogger(__name__)


def run_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run halfway, then resume it in a new job using only the checkpoint.

    The rows match those of an uninterrupted run. ``attempt`` indicates whether a response was generated before or
    after the restart.
    """
    progress_dir = scratch_path(spark, "progress")
    stopped_job = make_stub_job(spark, "instruction")
    with suppress(RunStopped):
        source = instructions_source(spark, data_dir)
        run_resumable(
            stopped_job,
            progress_dir,
            source,
            should_stop=lambda frac: frac >= 0.5,
            record_attempts=True,
        )
    run_resumable(
        GenerationJob(spark, stopped_job.config, DigestModel()),
        progress_dir,
        record_attempts=True,
    )
    # The run is complete, so another restart succeeds even with a model that always fails.
    return run_resumable(
        GenerationJob(spark, stopped_job.config, FailingModel()), progress_dir
    ).read(spark)


def run_endpoint_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage near the end of an endpoint run, resume the run, and count duplicate requests.

    At most a tenth of the prompts are sent but not yet checkpointed at any time, which bounds the duplicates.
    ``saved_in`` is the attempt that saved a response, and ``times_sent`` is the row's request count in the endpoint's
    access log.
    """
    source = table_source(spark, data_dir, "hub_records")
    n_tasks = 2
    n_prompts = source.rows.select("instruction").distinct().count()
    max_unsaved = ceil_fraction(n_prompts, 1, 10)
    progress_dir, output_dir, log_dir = (
        scratch_path(spark, label) for label in ("progress", "outputs", "access-log")
    )
    fs = FileSystem(spark, log_dir)
    fs.make_folder(log_dir)

    def job(**outage_kwargs: int) -> GenerationJob:
        transport = partial(LoggingSession, fs.qualify(log_dir), **outage_kwargs)
        endpoint = stand_in_endpoint(
            transport=transport, max_tasks=n_tasks, max_attempts=1, patience_seconds=0
        )
        settings = {
            "prompt_template": DETAILED_TEMPLATE,
            "max_unsaved_prompts": max_unsaved,
        }
        return make_stub_job(
            spark, "instruction", endpoint, output_dir=output_dir, **settings
        )

    try:
        # The outage must begin within one chunk, because a session may not last longer than that.
        failing_job = job(
            outage_after=n_prompts - max_unsaved, n_more=job().window.chunk_size // 4
        )
        run_resumable(failing_job, progress_dir, source, record_attempts=True)
    except RunAborted as error:
        log.warning("the first run was aborted: %s", error)
    saved_df = run_resumable(job(), progress_dir, record_attempts=True).read(spark)

    request_counts_df = (
        spark.read.text(log_dir)
        .groupBy("value")
        .agg(count("*").cast("int").alias("times_sent"))
    )
    result_df = saved_df.join(
        request_counts_df, md5(col("record_id").cast("string")) == col("value"), "left"
    )
    result_df = result_df.select(
        "record_id", RESPONSE, PROMPT, col("attempt").alias("saved_in"), "times_sent"
    )
    result_df, metrics = materialize_measured(
        result_df, "counted", n_twice=count_if(col("times_sent") == 2)
    )
    return result_df.withColumn("n_sent_twice", lit(metrics["n_twice"]).cast("bigint"))


def resume_from_api_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the endpoint run ``api_main``, reusing the completions in its reply log.

    ``call_id`` identifies the logged call that a response came from, and is null where a new request was needed.
    """
    job = make_stub_job(
        spark,
        "instruction",
        stand_in_endpoint(),
        experiment_name="api_main",
        prompt_template=DETAILED_TEMPLATE,
    )
    resumed = resume_from_replies(
        job,
        read_table(spark, data_dir, "api_replies"),
        instructions_source(spark, data_dir),
    )
    return resumed.result.rows


RESUMED_RUN_SQL = f"""
WITH paid AS (
    SELECT record_id, call_id, completion FROM {sql.CALLS} WHERE experiment_name = 'api_main' AND completion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at, call_id) = 1
)
SELECT record_id, instruction, coalesce(completion, 'resp:' || md5(prompt)) AS generated_response, prompt, call_id
FROM {sql.first_instructions(sql.DETAILED_PROMPT_PREFIX)} LEFT JOIN paid USING (record_id)
"""


def _create_saved_table(
    spark: SparkSession, data_dir: str, name: str, output_format: str, key: str
) -> VersionedTable:
    """Create a versioned table from a saved output, keeping the first record per ``key`` by ``saved_id``."""
    saved_df = read_table(spark, data_dir, "saved_outputs")
    records_df = saved_df.filter(
        (col("experiment_name") == name) & (col("output_format") == output_format)
    )
    table = VersionedTable(spark, scratch_path(spark, name))
    table.replace(
        deduplicate_rows(records_df, [key], "saved_id").select(
            "record_id", "instruction", RESPONSE, PROMPT
        )
    )
    return table


def merge_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses for hub instructions that are missing or unanswered in the experiment ``baseline``.

    Returns the merged table, whose ``action`` is ``kept``, ``filled`` or ``inserted``.
    """
    table = _create_saved_table(spark, data_dir, "baseline", "jsonl", key="instruction")
    changes = add_new_texts(
        make_stub_job(spark, "instruction"), table, instructions_source(spark, data_dir)
    )
    return changes.rows.select("instruction", "record_id", RESPONSE, PROMPT, "action")


MERGED_TEXTS_SQL = f"""
WITH saved AS (
    SELECT * FROM saved_outputs WHERE experiment_name = 'baseline' AND output_format = 'jsonl'
    QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY saved_id) = 1
),
generated AS (
    SELECT fresh.instruction, fresh.record_id, 'resp:' || md5(fresh.prompt) AS generated_response, fresh.prompt,
           CASE WHEN saved_id IS NULL THEN 'inserted' ELSE 'filled' END AS action
    FROM {sql.first_instructions()} AS fresh LEFT JOIN saved ON fresh.instruction IS NOT DISTINCT FROM saved.instruction
    WHERE saved.generated_response IS NULL
)
SELECT * FROM generated
UNION ALL
SELECT instruction, record_id, generated_response, prompt, 'kept'
FROM saved ANTI JOIN generated ON saved.instruction IS NOT DISTINCT FROM generated.instruction
"""


def refresh_revised_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the experiment ``candidate`` with the current hub records.

    Returns one row per current record, whose ``action`` is ``kept``, ``updated`` or ``inserted``.
    """
    table = _create_saved_table(
        spark, data_dir, "candidate", "parquet", key="record_id"
    )
    job = make_stub_job(spark, "instruction", deduplicate=False)
    return refresh_from_source(
        job, table, "record_id", instructions_source(spark, data_dir)
    ).rows


REFRESHED_RECORDS_SQL = f"""
WITH saved AS (
    SELECT * FROM saved_outputs WHERE experiment_name = 'candidate' AND output_format = 'parquet'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY saved_id) = 1
),
compared AS (
    SELECT record_id, hub.instruction, saved.generated_response AS old_response, saved.prompt AS old_prompt,
           {sql.STANDARD_PROMPT_PREFIX} || coalesce(hub.instruction, 'None') AS new_prompt,
           CASE WHEN saved_id IS NULL THEN 'inserted'
                WHEN hub.instruction IS NOT DISTINCT FROM saved.instruction THEN 'kept' ELSE 'updated' END AS action
    FROM hub_records AS hub LEFT JOIN saved USING (record_id)
)
SELECT record_id, instruction, if(action = 'kept', old_response, 'resp:' || md5(new_prompt)) AS generated_response,
       if(action = 'kept', old_prompt, new_prompt) AS prompt, action
FROM compared
"""
