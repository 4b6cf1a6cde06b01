"""Streaming jobs that each replay a full table in micro-batches and restart mid-stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerloom.columns import PROMPT, RESPONSE
from answerloom.queries import sql
from answerloom.queries.common import read_table, make_stub_job
from answerloom.storage.scratch import scratch_path
from answerloom.streaming.generation import generate_for_lines, generate_for_new_texts
from answerloom.streaming.monitoring import EndpointHealth, LoadCounts
from answerloom.streaming.responses import CurrentResponses
from answerloom.streaming.runner import replay


def stream_generate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses for a stream of JSON Lines records, saving each response exactly once.

    Redelivered lines are dropped no matter how late they arrive. Different lines with the same text are all kept.
    """
    job = make_stub_job(spark, "text")
    schema = StructType.fromDDL("text string")
    replay(
        read_table(spark, data_dir, "jsonl_lines"),
        lambda stream_df: generate_for_lines(stream_df, job, schema),
    )
    return job.outputs.locate(job.config.experiment_name).read(spark)


ANSWERED_LINES_SQL = f"""
SELECT line_id, file_name, text, 'resp:' || md5(prompt) AS generated_response, prompt
FROM (
    SELECT line_id, file_name, record ->> '$.text' AS text, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt
    FROM {sql.LINES} WHERE status = 'loaded'
)
"""


def stream_dedup_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a growing dataset, generating responses only for previously unseen instructions."""
    job = make_stub_job(spark, "instruction")
    records_df = read_table(spark, data_dir, "hub_records").select(
        "record_id", "instruction"
    )
    replay(records_df, lambda stream_df: generate_for_new_texts(stream_df, job))
    saved_df = job.outputs.locate(job.config.experiment_name).read(spark)
    return saved_df.select("instruction", "record_id", RESPONSE, PROMPT)


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of received, duplicate, loaded and rejected lines in a JSON Lines stream."""
    counts = LoadCounts(spark, scratch_path(spark, "load-counts"))
    replay(read_table(spark, data_dir, "jsonl_lines"), counts.follow)
    return counts.read()


HOURLY_LOAD_COUNTS_SQL = f"""
SELECT date_trunc('hour', written_at) AS hour_start, sum(n)::BIGINT AS n_received, sum(n - 1)::BIGINT AS n_repeated,
       count(*) FILTER (status = 'blank') AS n_blank, count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'malformed') AS n_malformed
FROM {sql.LINES} GROUP BY hour_start
"""


def stream_upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each prompt's current response from endpoint replies, handling late arrivals and duplicates.

    Keeps the latest successful call, or the latest call if none succeeded.
    """
    responses = CurrentResponses(spark, scratch_path(spark, "current-responses"))
    replay(read_table(spark, data_dir, "api_replies"), responses.follow)
    return responses.read()


CURRENT_RESPONSES_SQL = f"""
SELECT experiment_name, record_id, call_id, sent_at, status_code, completion AS generated_response FROM {sql.CALLS}
QUALIFY row_number() OVER (
    PARTITION BY experiment_name, record_id ORDER BY completion IS NULL, sent_at DESC, call_id DESC
) = 1
"""


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly timeout, error, throttling and latency metrics for endpoint runs."""
    health = EndpointHealth(spark, scratch_path(spark, "endpoint-health"))
    replay(read_table(spark, data_dir, "api_replies").drop("reply_body"), health.follow)
    return health.read()


HOURLY_HEALTH_SQL = """
SELECT experiment_name, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (status_code IS NULL) AS n_timeouts,
       count(*) FILTER (status_code BETWEEN 400 AND 599) AS n_http_errors,
       count(*) FILTER (status_code = 429) AS n_throttled,
       avg(latency_ms) FILTER (status_code IS NOT NULL) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM api_replies) GROUP BY experiment_name, hour_start
"""
