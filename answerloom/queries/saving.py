"""Save experiments, then summarize, compare and export the saved outputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, from_json, json_object_keys
from pyspark.sql.types import LongType, StringType, StructField, StructType

from answerloom.columns import with_column_evaluated_once
from answerloom.operators.prompts import to_training_pairs
from answerloom.plans.hand_over import export_pairs
from answerloom.queries import sql
from answerloom.queries.common import read_table, scratch_outputs
from answerloom.reports.outputs import compare_experiments, summarize_outputs
from answerloom.sinks.archive import restore_outputs
from answerloom.sinks.formats import STANDARD_CSV_OPTIONS


def save_experiments_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each archived experiment in its own format, rejecting unknown formats, and read them all back.

    All values round-trip, except that CSV cannot distinguish null from the empty string.
    """
    restored_outputs = restore_outputs(
        read_table(spark, data_dir, "saved_outputs"), scratch_outputs(spark)
    )
    return reduce(
        DataFrame.union, (outputs.read(spark) for outputs in restored_outputs)
    )


RESTORED_RECORDS_SQL = """
SELECT * FROM saved_outputs WHERE output_format IN ('jsonl', 'parquet', 'json')
UNION ALL
SELECT * REPLACE (
    nullif(instruction, '') AS instruction, nullif(generated_response, '') AS generated_response,
    nullif(prompt, '') AS prompt
)
FROM saved_outputs WHERE output_format = 'csv'
"""


def save_jsonl_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save typed and nested columns as JSON Lines, then parse each line as a downstream consumer would.

    Timestamps are written as epoch milliseconds, and ``key_order`` shows that keys with null values are preserved.
    """
    output = scratch_outputs(spark).save(
        read_table(spark, data_dir, "parquet_rows"), "typed_rows", "jsonl"
    )
    fields = [
        StructField(field.name, LongType()) if field.name == "created_at" else field
        for field in output.schema
    ]
    record = from_json(
        "value",
        StructType(fields),
        {"mode": "FAILFAST", "allowNonNumericNumbers": "false"},
    )
    lines_df = with_column_evaluated_once(
        spark.read.text(output.path), "record", record
    )
    return lines_df.select(
        "record.*", array_join(json_object_keys("value"), ",").alias("key_order")
    )


JSON_LINES_AS_WRITTEN_SQL = """
SELECT * REPLACE (
    CASE WHEN isfinite(score) THEN score END AS score,
    epoch_ms(date_trunc('millisecond', created_at)) AS created_at
), 'row_id,prompt,text,label,score,verified,created_at,tags,origin' AS key_order
FROM parquet_rows
"""


def save_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save typed and nested columns as standard CSV, then read the fields back as a generic CSV reader would."""
    output = scratch_outputs(spark).save(
        read_table(spark, data_dir, "parquet_rows"), "typed_rows", "csv"
    )
    fields = [
        StructField(name, LongType() if name == "row_id" else StringType())
        for name in output.schema.names
    ]
    return (
        spark.read.options(**STANDARD_CSV_OPTIONS)
        .csv(output.path, StructType(fields), mode="FAILFAST")
        .fillna("")
    )


def export_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each experiment's output by name and export it as prompt/completion pairs."""
    records_df = export_pairs(
        read_table(spark, data_dir, "saved_outputs"), scratch_outputs(spark)
    )
    return to_training_pairs(records_df, "saved_id", "experiment_name")


TRAINING_PAIRS_SQL = f"""
SELECT saved_id, experiment_name, prompt, generated_response AS completion FROM {sql.PREFERRED_RECORDS}
"""


def summarize_saved_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved output's size, duplicate texts, missing responses and echoed prompts."""
    return summarize_outputs(
        read_table(spark, data_dir, "saved_outputs"), "instruction"
    )


OUTPUT_SUMMARY_SQL = """
SELECT experiment_name, output_format, count(*) AS n_rows, count(DISTINCT [instruction]) AS n_texts,
       count(*) FILTER (generated_response IS NULL) AS n_missing, count(*) FILTER (generated_response = '') AS n_empty,
       count(*) FILTER (prompt <> '' AND starts_with(generated_response, prompt)) AS n_echoed,
       avg(length(generated_response)) AS mean_response_chars
FROM saved_outputs GROUP BY experiment_name, output_format
"""


def compare_two_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ``baseline`` and ``candidate`` responses for each instruction."""
    saved_df = read_table(spark, data_dir, "saved_outputs")
    return compare_experiments(
        saved_df, "baseline", "candidate", "instruction", order_by="saved_id"
    )


COMPARED_RESPONSES_SQL = f"""
WITH firsts AS (
    SELECT * FROM {sql.PREFERRED_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY experiment_name, instruction ORDER BY saved_id) = 1
)
SELECT coalesce(a.instruction, b.instruction) AS instruction,
       a.generated_response AS baseline_response, b.generated_response AS candidate_response,
       CASE WHEN b.saved_id IS NULL THEN 'only_baseline' WHEN a.saved_id IS NULL THEN 'only_candidate'
            WHEN a.generated_response IS NOT DISTINCT FROM b.generated_response THEN 'same'
            ELSE 'different' END AS status
FROM (SELECT * FROM firsts WHERE experiment_name = 'baseline') AS a
FULL JOIN (SELECT * FROM firsts WHERE experiment_name = 'candidate') AS b
  ON a.instruction IS NOT DISTINCT FROM b.instruction
"""
