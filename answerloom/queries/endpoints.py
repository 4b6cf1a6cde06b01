"""Example jobs that call a completion endpoint and analyze its response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from answerloom.backends.stand_ins import (
    ThrottlingSession,
    FlakySession,
    stand_in_endpoint,
)
from answerloom.columns import PROMPT, RESPONSE
from answerloom.presets import DETAILED_TEMPLATE
from answerloom.queries import sql
from answerloom.queries.common import (
    instructions_source,
    read_table,
    make_stub_job,
    table_source,
)
from answerloom.reports.replies import call_outcomes, report_failures
from answerloom.session import task_slots


def generate_api_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job against a flaky endpoint, retrying transient errors and quarantining persistent failures.

    Returns both saved and quarantined rows, with their ``attempts`` and last ``failure``, if any.
    """
    endpoint = stand_in_endpoint(
        transport=FlakySession,
        max_attempts=3,
        set_failures_aside=True,
        max_tasks=task_slots(spark),
    )
    job = make_stub_job(
        spark,
        "instruction",
        endpoint,
        prompt_template=DETAILED_TEMPLATE,
        output_format="parquet",
    )
    result = job.run(instructions_source(spark, data_dir))
    combined_df = result.rows.unionByName(result.set_aside, allowMissingColumns=True)
    return combined_df.select("record_id", RESPONSE, PROMPT, "attempts", "failure")


RETRIED_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT record_id, prompt,
           CASE md5(prompt)[1] WHEN '1' THEN 3 WHEN '2' THEN 3 WHEN '3' THEN 2 ELSE 1 END AS attempts,
           CASE md5(prompt)[1] WHEN '0' THEN 'http_400' WHEN '1' THEN 'http_503' WHEN '4' THEN 'no_text' END AS failure
    FROM {sql.first_instructions(sql.DETAILED_PROMPT_PREFIX)}
)
SELECT record_id, CASE WHEN failure IS NULL THEN 'resp:' || md5(prompt) END AS generated_response, prompt,
       attempts, failure
FROM asked
"""


def run_endpoint_rate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each distinct instruction at a global rate limit of 10 requests per second, backing off when throttled.

    Each row includes the simulated send times of its initial request and any retry.
    """
    endpoint = stand_in_endpoint(
        transport=ThrottlingSession, requests_per_second=10, burst=64, record_times=True
    )
    job = make_stub_job(
        spark, "instruction", endpoint, prompt_template=DETAILED_TEMPLATE
    )
    saved_df = job.run(table_source(spark, data_dir, "hub_records")).rows
    retry_sent_ms = when(col("attempts") > 1, col("last_sent_ms")).alias(
        "retry_sent_ms"
    )
    return saved_df.select(
        "record_id", RESPONSE, PROMPT, "attempts", "first_sent_ms", retry_sent_ms
    )


def extract_first_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first completion from each logged response, or the failure reason if there is none."""
    return call_outcomes(read_table(spark, data_dir, "api_replies"))


CALL_OUTCOMES_SQL = f"""
SELECT call_id, experiment_name, record_id,
       CASE WHEN status_code IS NULL THEN 'timeout' WHEN status_code BETWEEN 400 AND 599 THEN 'http_error'
            WHEN body IS NULL THEN 'bad_json' WHEN completion IS NULL THEN 'no_text' ELSE 'ok' END AS outcome,
       completion
FROM {sql.CALLS}
"""


def report_api_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint run's failed calls, unanswered prompts, and where it would have aborted without retries."""
    return report_failures(read_table(spark, data_dir, "api_replies"))


API_FAILURES_SQL = f"""
WITH prompts AS (
    SELECT experiment_name, record_id, count(*) AS n_calls, count(completion) AS n_answered,
           arg_min(completion IS NULL, (sent_at, call_id)) AS aborts,
           row_number() OVER (PARTITION BY experiment_name ORDER BY record_id) - 1 AS place
    FROM {sql.CALLS} GROUP BY experiment_name, record_id
)
SELECT experiment_name, sum(n_calls)::BIGINT AS n_calls, sum(prompts.n_calls - n_answered)::BIGINT AS n_failed,
       count(*) AS n_prompts, count(*) FILTER (n_answered = 0) AS n_unanswered,
       min(place) FILTER (aborts) AS abort_index, min(record_id) FILTER (aborts) AS abort_record_id
FROM prompts GROUP BY experiment_name
"""
