"""Run and validate jobs defined in the ``job_configs`` table, and locate their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from answerloom.backends.stand_ins import DigestModel
from answerloom.columns import PROMPT, RESPONSE
from answerloom.config import HUB, JobConfig, JobError
from answerloom.plans.generation import GenerationJob, JobResult
from answerloom.plans.job_table import (
    OK,
    experiment_name,
    read_retained_responses,
    output_name,
    run_jobs,
    store_reports,
    validate_jobs,
)
from answerloom.queries import sql
from answerloom.queries.common import read_table, scratch_outputs
from answerloom.reports.outputs import locate_outputs
from answerloom.sinks.archive import restore_outputs
from answerloom.sources.hub import select_split
from answerloom.sources.source import Source
from answerloom.storage.scratch import AppendOnlyTable


def run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every submitted hub job with a stub model and return the rows from all runs as generated.

    The ``runs`` report lists each job's saved row count, or the reason it was skipped or failed. Skipped and
    failed jobs do not stop the others.
    """
    records_df = read_table(spark, data_dir, "hub_records")
    responses_table = AppendOnlyTable(spark, "answers")

    def run_stub_job(config: JobConfig) -> JobResult:
        job = GenerationJob(spark, config, DigestModel())
        dataset = config.dataset
        if dataset.type != HUB:
            raise JobError("dataset", "only hub jobs are run here")
        split_df = select_split(records_df, dataset.name, dataset.subset, dataset.split)
        return job.run_and_keep(
            responses_table, Source.from_table(split_df, "record_id")
        )

    outputs = scratch_outputs(spark)
    reports_df = store_reports(
        spark,
        run_jobs(
            read_table(spark, data_dir, "job_configs"), outputs.root, run_stub_job
        ),
    )
    outputs.reports.save(reports_df.drop("kept_part"), "runs")
    return read_retained_responses(
        reports_df,
        responses_table,
        StructType.fromDDL(f"record_id bigint, {RESPONSE} string, {PROMPT} string"),
    )


# Covers only runs whose templates use plain placeholders. SQL has no equivalent of Python's other formatting rules.
CONFIGURED_JOBS_SQL = r"""
WITH jobs AS (
    SELECT * REPLACE (coalesce(prompt_template, '{text}') AS prompt_template) FROM job_configs
    WHERE dataset_type = 'huggingface' AND text_column IN (SELECT column_name FROM (DESCRIBE hub_records))
      AND coalesce(output_format, 'jsonl') IN ('jsonl', 'csv', 'parquet', 'json')
      AND coalesce(max_samples, 0) >= 0 AND coalesce(num_samples, 0) >= 0
      AND regexp_full_match(coalesce(prompt_template, ''), '([^{}]|\{\{|\}\}|\{text\})*')
),
source AS (
    SELECT jobs.*, record_id, to_json(hub) ->> text_column AS text,
           CASE WHEN count(*) OVER (PARTITION BY run_id) > nullif(max_samples, 0)
                THEN md5('src:42:' || record_id) END AS cap_key
    FROM jobs JOIN hub_records AS hub ON hub.dataset_name = jobs.dataset_name
     AND hub.subset_name = coalesce(jobs.subset_name, 'default') AND hub.split_name = coalesce(jobs.split_name, 'train')
),
capped AS (
    SELECT * FROM source
    QUALIFY cap_key IS NULL OR row_number() OVER (PARTITION BY run_id ORDER BY cap_key) <= max_samples
),
keyed AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY run_id) > nullif(num_samples, 0)
                   THEN md5('gen:' || coalesce(random_state, 42) || ':' || record_id) END AS sample_key
    FROM capped
),
sampled AS (
    SELECT * FROM keyed
    QUALIFY sample_key IS NULL OR row_number() OVER (PARTITION BY run_id ORDER BY sample_key) <= num_samples
),
prompts AS (
    SELECT run_id, record_id, array_to_string([''] || [
        CASE part WHEN '{{' THEN '{' WHEN '}}' THEN '}' WHEN '{text}' THEN coalesce(text, 'None') ELSE part END
        FOR part IN regexp_extract_all(prompt_template, '\{\{|\}\}|\{text\}|[^{}]+')
    ], '') AS prompt
    FROM sampled
    QUALIFY NOT coalesce(deduplicate, true)
         OR row_number() OVER (PARTITION BY run_id, text ORDER BY sample_key, cap_key, record_id) = 1
)
SELECT run_id, record_id, 'resp:' || md5(prompt) AS generated_response, prompt FROM prompts
"""


def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each submitted job's first validation error, using the same checks as a real run.

    No source rows are read. Jobs whose ``verdict`` is ``ok`` also include their output name.
    """
    hub_columns = read_table(spark, data_dir, "hub_records").columns
    validated_df = validate_jobs(
        read_table(spark, data_dir, "job_configs"), hub_columns
    )
    return validated_df.select(
        "run_id",
        "verdict",
        when(col("verdict") == OK, output_name()).alias("output_name"),
    )


JOB_VALIDATION_SQL = r"""
WITH judged AS (
    SELECT *, CASE
        WHEN coalesce(dataset_type, '') NOT IN ('huggingface', 'kaggle', 'local') THEN 'dataset_type'
        WHEN dataset_type = 'local' AND lower(file_format) NOT IN ('csv', 'json', 'jsonl', 'parquet') THEN 'file_format'
        WHEN max_samples < 0 OR num_samples < 0 THEN 'limit'
        WHEN dataset_type = 'huggingface'
         AND coalesce(text_column, 'text') NOT IN (SELECT column_name FROM (DESCRIBE hub_records)) THEN 'text_column'
        WHEN NOT regexp_full_match(prompt_template, '([^{}]|\{\{|\}\}|\{text(\[[0-9]+\])?(![rsa])?(:[^{}]*)?\})*')
            THEN 'template'
        WHEN generation_type IS DISTINCT FROM 'api'
         AND coalesce(model_type, '') NOT IN ('hf_transformers', 'vllm', 'unsloth') THEN 'model_type'
        WHEN output_format NOT IN ('jsonl', 'csv', 'parquet', 'json') THEN 'output_format'
        ELSE 'ok' END AS verdict
    FROM job_configs
)
SELECT run_id, verdict,
       CASE WHEN verdict = 'ok' THEN coalesce(experiment_name, 'experiment') || '.' || coalesce(output_format, 'jsonl')
       END AS output_name
FROM judged
"""


def locate_experiment_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived outputs to a directory and locate each job's output in it.

    The ``not_found`` report lists the experiment and directory for each missing output.
    """
    outputs = scratch_outputs(spark)
    restore_outputs(
        read_table(spark, data_dir, "saved_outputs"), outputs, keep_unknown=True
    )
    jobs_df = read_table(spark, data_dir, "job_configs")
    requests_df = jobs_df.select(
        "run_id", experiment_name().alias("experiment_name"), "output_format"
    )
    located_df = locate_outputs(requests_df, outputs)
    outputs.reports.save(
        located_df.filter(col("message").isNotNull()).select("run_id", "message"),
        "not_found",
    )
    return located_df.select("run_id", "experiment_name", "found_format", "n_rows")


LOCATED_OUTPUTS_SQL = f"""
WITH outputs AS (
    SELECT experiment_name, output_format, count(*) AS n_rows,
           {sql.FORMAT_RANK} = min({sql.FORMAT_RANK}) OVER (PARTITION BY experiment_name) AS is_preferred
    FROM saved_outputs GROUP BY experiment_name, output_format
),
jobs AS (
    SELECT run_id, coalesce(experiment_name, 'experiment') AS experiment_name, nullif(output_format, '') AS wanted
    FROM job_configs
)
SELECT run_id, jobs.experiment_name, output_format AS found_format, n_rows
FROM jobs LEFT JOIN outputs
  ON outputs.experiment_name = jobs.experiment_name AND coalesce(output_format = wanted, is_preferred)
"""
