"""End-to-end generation runs covering each source type and output format."""

import logging
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, regexp_replace

from answerloom.backends.stand_ins import (
    DigestModel,
    FailingModel,
    stand_in_endpoint,
    create_stub_model,
)
from answerloom.columns import PROMPT, RESPONSE
from answerloom.operators.prompts import render_text
from answerloom.plans.generation import GenerationJob
from answerloom.plans.hand_over import generate_and_export
from answerloom.plans.validation import choose_backend
from answerloom.presets import DETAILED_TEMPLATE, STANDARD_TEMPLATE, preset_job
from answerloom.queries import sql
from answerloom.queries.common import (
    MAIN_DATASET,
    instructions_source,
    read_table,
    scratch_outputs,
    ceil_fraction,
    make_stub_job,
    table_path,
    table_source,
)
from answerloom.session import create_local_dataframe, map_concurrently
from answerloom.sinks.outputs import Output
from answerloom.sources.csv_contents import CsvFiles
from answerloom.sources.hub import SPLIT_KEY_COLUMNS
from answerloom.sources.json_documents import load_documents
from answerloom.sources.json_lines import load_lines
from answerloom.sources.positions import (
    FILE_URI,
    add_split_metadata,
    add_global_row_index,
)
from answerloom.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)


def _make_preset_job(spark: SparkSession, overrides: dict) -> GenerationJob:
    config = preset_job({"output_dir": scratch_path(spark, "outputs"), **overrides})
    return GenerationJob(spark, config, choose_backend(config, stand_in=True))


def run_hub_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default preset on one hub split: cap at 1000 rows, sample 100, deduplicate and generate.

    Returns the saved JSON Lines rows: the source columns, followed by the response and the prompt. The mini-batch
    runtime echoes the prompt at the start of its response.
    """
    overrides = {
        "dataset.name": MAIN_DATASET,
        "dataset.catalog": table_path(data_dir, "hub_records"),
        "dataset.id_columns": ["record_id"],
    }
    return _make_preset_job(spark, overrides).run().rows


HUB_PRESET_SQL = f"""
WITH split AS (
    SELECT *, count(*) OVER () AS n FROM hub_records
    WHERE dataset_name = 'velmurra/tasks' AND subset_name = 'default' AND split_name = 'train'
),
capped AS (SELECT * FROM split ORDER BY md5('src:42:' || record_id) LIMIT 1000),
sampled AS (SELECT *, CASE WHEN n > 100 THEN md5('gen:42:' || record_id) END AS k FROM capped ORDER BY k LIMIT 100),
kept AS (
    SELECT * EXCLUDE (n, k), {sql.STANDARD_PROMPT_PREFIX} || coalesce(instruction, 'None') AS prompt FROM sampled
    QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY k, record_id) = 1
)
SELECT * EXCLUDE (prompt), prompt || 'resp:' || md5(prompt) AS generated_response, prompt FROM kept
"""


def run_hub_all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every hub split in full through the bulk runtime, saving one Parquet output per split.

    Deduplication is per split, so an instruction that appears in two splits gets a response in both.
    """
    job = make_stub_job(
        spark, "instruction", create_stub_model("vllm"), output_format="parquet"
    )
    output_name = concat_ws(
        "~", *(regexp_replace(column, "[~!]", "!$0") for column in SPLIT_KEY_COLUMNS)
    )
    return job.run_per_group(
        table_source(spark, data_dir, "hub_records"), SPLIT_KEY_COLUMNS, output_name
    ).read(spark)


HUB_ALL_SPLITS_SQL = f"""
SELECT * EXCLUDE (prompt), 'resp:' || md5(prompt) AS generated_response, prompt
FROM (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(instruction, 'None') AS prompt FROM hub_records)
QUALIFY row_number() OVER (PARTITION BY dataset_name, subset_name, split_name, instruction ORDER BY record_id) = 1
"""


def run_bundle_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each CSV bundle's distinct texts to the completion endpoint, and save one experiment per bundle.

    Files in a bundle are unioned by column name; malformed files are quarantined. Returns the first record per
    text in each bundle, with its source file and record number.
    """
    job = make_stub_job(
        spark, "text", stand_in_endpoint(), prompt_template=DETAILED_TEMPLATE
    )
    files = CsvFiles.parse(read_table(spark, data_dir, "csv_files"), "file_id")
    bundles = files.as_bundles("bundle_name", "text", keep=["file_id", "record_no"])
    outputs = job.run_per_group(bundles, ["bundle_name"], col("bundle_name"))
    return outputs.read(spark).select(
        "bundle_name", "file_id", "record_no", "text", RESPONSE, PROMPT
    )


BUNDLE_API_SQL = f"""
WITH records AS (SELECT bundle_name, file_id, record_no, {sql.csv_field("'text'")} AS text FROM {sql.CSV_RECORDS}),
prompts AS (SELECT *, {sql.DETAILED_PROMPT_PREFIX} || coalesce(text, 'nan') AS prompt FROM records)
SELECT * EXCLUDE (prompt), 'resp:' || md5(prompt) AS generated_response, prompt FROM prompts
QUALIFY row_number() OVER (PARTITION BY bundle_name, text ORDER BY file_id, record_no) = 1
"""


def run_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each CSV file as a separate user upload, saving its responses as the experiment ``upload-<file_id>``.

    Each upload keeps its own columns and is deduplicated independently. Malformed files are quarantined and, like
    files with no records, produce an empty experiment. Returns the saved rows of all uploads.
    """
    model = DigestModel()
    # With an explicit task size, a small upload runs in a single task and is saved as one file.
    model.prompts_per_task = 50_000
    uploads_df = read_table(spark, data_dir, "csv_files").withColumn(
        "upload", format_string("upload-%d", "file_id")
    )
    datasets = CsvFiles.parse(uploads_df, "file_id").as_bundles(
        "upload", "text", keep=["file_id", "record_no"]
    )
    outputs = make_stub_job(spark, "text", model).run_per_group(
        datasets, ["upload"], col("upload")
    )
    return outputs.read(spark).select("file_id", "record_no", "text", RESPONSE, PROMPT)


ANSWERED_UPLOADS_SQL = f"""
WITH records AS (SELECT file_id, record_no, {sql.csv_field("'text'")} AS text FROM {sql.CSV_RECORDS}),
prompts AS (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'nan') AS prompt FROM records)
SELECT * EXCLUDE (prompt), 'resp:' || md5(prompt) AS generated_response, prompt FROM prompts
QUALIFY row_number() OVER (PARTITION BY file_id, text ORDER BY record_no) = 1
"""


def run_csv_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as CSV, run the files through the bulk runtime, and save the result as CSV.

    Long texts with quotes and line breaks round-trip unchanged. Only CSV null tokens, such as ``NA``, become
    null.
    """
    csv_output = scratch_outputs(spark).save(
        read_table(spark, data_dir, "documents"), "documents", "csv"
    )
    overrides = {
        "dataset": "local",
        "dataset.path": csv_output.path,
        "dataset.format": "CSV",
        "dataset.schema": csv_output.schema.toDDL(),
        "dataset.id_columns": ["doc_id"],
        "model": "vllm",
        "generation.num_samples": None,
        "generation.output_format": "csv",
    }
    return _make_preset_job(spark, overrides).run().rows


CSV_TO_CSV_SQL = f"""
WITH loaded AS (
    SELECT doc_id, {sql.null_if_na_token("text")} AS text, {sql.null_if_na_token("lang")} AS lang,
           {sql.null_if_na_token("source")} AS source, n_chars
    FROM documents
),
prompts AS (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'nan') AS prompt FROM loaded)
SELECT * EXCLUDE (prompt), 'resp:' || md5(prompt) AS generated_response, prompt FROM prompts
QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1
"""


def run_jsonl_quantized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the distinct texts from raw JSON Lines through the quantized runtime, one prompt at a time.

    Malformed lines are quarantined. All record fields are saved; the result shows each record's line and text.
    Redelivered lines need no separate pass, because deduplicating by text already removes them.
    """
    job = make_stub_job(spark, "text", create_stub_model("unsloth"))
    lines_df = read_table(spark, data_dir, "jsonl_lines").select(
        "line_id", "file_name", "raw_line"
    )
    source = load_lines(lines_df, "line_id", text_column="text").with_column("text")
    saved_df = job.run(
        replace(source, rejected=source.rejected and source.rejected.distinct())
    ).rows
    return saved_df.select(
        "line_id",
        "file_name",
        render_text(saved_df, "text").alias("text"),
        RESPONSE,
        PROMPT,
    )


JSONL_QUANTIZED_SQL = f"""
WITH records AS (SELECT line_id, file_name, record ->> '$.text' AS text FROM {sql.LINES} WHERE status = 'loaded'),
prompts AS (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt FROM records)
SELECT * EXCLUDE (prompt), prompt || 'resp:' || md5(prompt) AS generated_response, prompt FROM prompts
QUALIFY row_number() OVER (PARTITION BY text ORDER BY line_id) = 1
"""


def run_json_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON documents through a custom model using the raw text as the prompt, and save JSON record arrays.

    All documents are combined into one dataset. Documents that fail to load are quarantined.
    """
    job = make_stub_job(
        spark, "text", DigestModel(), prompt_template="{text}", output_format="json"
    )
    documents_df = read_table(spark, data_dir, "json_files")
    source = load_documents(
        documents_df, "file_id", keep=["file_id", "record_no"], text_column="text"
    )
    saved_df = job.run(source.with_column("text")).rows
    return saved_df.select(
        "file_id",
        "record_no",
        render_text(saved_df, "text").alias("text"),
        RESPONSE,
        PROMPT,
    )


JSON_TO_JSON_SQL = f"""
SELECT file_id, record_no, text, 'resp:' || md5(coalesce(text, 'None')) AS generated_response,
       coalesce(text, 'None') AS prompt
FROM {sql.DOCUMENT_RECORDS}
QUALIFY row_number() OVER (PARTITION BY text ORDER BY file_id, record_no) = 1
"""


def run_parquet_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses for all Parquet rows without deduplicating, overwriting only the ``prompt`` column."""
    overrides = {
        "dataset": "local",
        "dataset.path": table_path(data_dir, "parquet_rows"),
        "dataset.format": "parquet",
        "dataset.id_columns": ["row_id"],
        "model": "vllm",
        "generation.num_samples": None,
        "generation.deduplicate": False,
        "generation.output_format": "parquet",
    }
    return _make_preset_job(spark, overrides).run().rows


PARQUET_PASSTHROUGH_SQL = f"""
SELECT *, 'resp:' || md5(prompt) AS generated_response
FROM (SELECT * REPLACE ({sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt) FROM parquet_rows)
"""


def run_and_hand_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses, look up the output by experiment name alone, and export it as training pairs.

    Each row includes the detected output format and the total number of exported pairs.
    """
    job = make_stub_job(spark, "instruction", create_stub_model("hf_transformers"))
    export = generate_and_export(
        job, scratch_outputs(spark), instructions_source(spark, data_dir)
    )
    return export.pairs.read(spark).withColumns(
        {
            "found_format": lit(export.found.output_format),
            "row_count": lit(export.pairs.n_rows).cast("bigint"),
        }
    )


EXPORTED_PAIRS_SQL = f"""
SELECT prompt, prompt || 'resp:' || md5(prompt) AS completion, 'jsonl' AS found_format, count(*) OVER () AS row_count
FROM {sql.first_instructions()}
"""


def run_replace_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one experiment three times: the second run overwrites the first, and the third fails.

    Returns the final output, which the failed run leaves unchanged: the second run's first row per context.
    """
    source = table_source(spark, data_dir, "hub_records", "instruction", "context")
    source = replace(source, n_rows=source.count())
    first_job = make_stub_job(
        spark, "context", prompt_template="{text}", deduplicate=False
    )
    first_job.run(source)
    make_stub_job(spark, "context", output_dir=first_job.config.output_dir).run(source)
    try:
        GenerationJob(spark, first_job.config, FailingModel()).run(source)
    except (PySparkException, Py4JJavaError) as error:
        if FailingModel.message not in str(error):
            raise
        log.warning(
            "the third run failed, and the output is unchanged: %s",
            FailingModel.message,
        )
    return first_job.outputs.locate(first_job.config.experiment_name).read(spark)


REPLACED_EXPERIMENT_SQL = f"""
SELECT record_id, instruction, context, 'resp:' || md5(prompt) AS generated_response, prompt
FROM (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(context, 'None') AS prompt FROM hub_records)
QUALIFY row_number() OVER (PARTITION BY context ORDER BY record_id) = 1
"""


def run_competing_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two jobs with different templates concurrently under one experiment name, and return both outputs.

    Either job may finish last. The last writer's rows form the entire output, and the other job's rows stay intact
    at the replaced path. ``n_in_output`` is the row count of the directory that each row was read from.
    """
    outputs = scratch_outputs(spark)
    source = instructions_source(spark, data_dir)

    def run_job(template: str) -> Output:
        return (
            make_stub_job(
                spark, "instruction", output_dir=outputs.root, prompt_template=template
            )
            .run(source)
            .output
        )

    (latest,) = (
        output
        for output in map_concurrently(
            spark, run_job, [STANDARD_TEMPLATE, DETAILED_TEMPLATE]
        )
        if output.replaced_path
    )
    saved_dfs = (
        output.read(spark)
        for output in (
            outputs.locate(latest.name),
            replace(latest, path=latest.replaced_path),
        )
    )
    return DataFrame.union(
        *(
            df.withColumn("n_in_output", lit(df.count()).cast("bigint"))
            for df in saved_dfs
        )
    )


BOTH_OUTPUTS_SQL = " UNION ALL ".join(
    f"""SELECT record_id, instruction, 'resp:' || md5(prompt) AS generated_response, prompt,
               count(*) OVER () AS n_in_output
        FROM {sql.first_instructions(prompt_prefix)}"""
    for prompt_prefix in (sql.STANDARD_PROMPT_PREFIX, sql.DETAILED_PROMPT_PREFIX)
)


def run_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the output in source order, then number the records by their position in the written files.

    Reading the files line by line in file name order yields globally sorted rows, so ``row_no`` is each document's
    rank.
    """
    output = (
        make_stub_job(spark, "text", ordered=True)
        .run(table_source(spark, data_dir, "documents"))
        .output
    )
    saved_df = materialize(
        add_split_metadata(spark.read.json(output.path, output.schema)), "found-records"
    )
    return add_global_row_index(saved_df, "row_no").drop(FILE_URI)


ORDERED_OUTPUT_SQL = f"""
WITH kept AS (
    SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt FROM documents
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1
)
SELECT * EXCLUDE (prompt), 'resp:' || md5(prompt) AS generated_response, prompt,
       row_number() OVER (ORDER BY doc_id) - 1 AS row_no
FROM kept
"""


def count_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage row counts for a job with a cap of 80% and a sample size of 50% of the hub records."""
    source = instructions_source(spark, data_dir)
    n_rows = source.count()
    job = make_stub_job(
        spark,
        "instruction",
        max_samples=ceil_fraction(n_rows, 4, 5),
        num_samples=ceil_fraction(n_rows, 1, 2),
    )
    counts = job.run(replace(source, n_rows=n_rows)).counts
    return create_local_dataframe(
        spark, counts._asdict().items(), "stage string, n_rows bigint"
    )


STAGE_ROWS_SQL = """
WITH source AS (SELECT record_id, instruction, count(*) OVER () AS n FROM hub_records),
loaded AS (SELECT * FROM source QUALIFY row_number() OVER (ORDER BY md5('src:42:' || record_id)) <= (4 * n + 4) // 5),
sampled AS (SELECT * FROM loaded QUALIFY row_number() OVER (ORDER BY md5('gen:42:' || record_id)) <= (n + 1) // 2)
SELECT 'source' AS stage, count(*) AS n_rows FROM source
UNION ALL SELECT 'loaded', count(*) FROM loaded
UNION ALL SELECT 'sampled', count(*) FROM sampled
UNION ALL SELECT unnest(['deduplicated', 'prompted', 'saved']), count(*) FROM (SELECT DISTINCT instruction FROM sampled)
"""
