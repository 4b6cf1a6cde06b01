"""Example inference jobs: multiple backends, seeding, custom models, sweeps and chained generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from answerloom.backends.next_word import NextWordModel
from answerloom.backends.stand_ins import (
    SeededDigestModel,
    TaggingDigestModel,
    create_sampling_stub_model,
    create_stub_model,
)
from answerloom.columns import PROMPT, RESPONSE
from answerloom.config import LOCAL, DatasetConfig
from answerloom.operators.identity import assign_row_ids
from answerloom.operators.union import stack
from answerloom.plans.reuse import run_once_per_text
from answerloom.plans.sweeps import chain_generations, sweep_backends, sweep_templates
from answerloom.plans.validation import choose_backend
from answerloom.presets import DETAILED_TEMPLATE, STANDARD_TEMPLATE, preset_job
from answerloom.queries import sql
from answerloom.queries.common import (
    ID_COLUMNS,
    instructions_source,
    union_with_labels,
    read_table,
    make_stub_job,
    table_path,
    table_source,
)
from answerloom.sources.loader import load_dataset
from answerloom.sources.source import Source
from answerloom.storage.filesystem import worker_uri

BACKEND_PRESETS = {
    "minibatch": {"model": "hf_transformers"},
    "bulk": {"model": "vllm"},
    "quantized": {"model": "unsloth"},
    "api": {"generation": "api"},
}


def generate_across_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every conversation turn through all four backends, preserving each backend's prompt echo behavior."""
    turns = load_dataset(
        spark,
        DatasetConfig(
            type=LOCAL, path=table_path(data_dir, "conversations"), format="parquet"
        ),
    )
    backends = {
        name: choose_backend(preset_job(preset), stand_in=True)
        for name, preset in BACKEND_PRESETS.items()
    }
    results = sweep_backends(
        make_stub_job(spark, "text", deduplicate=False, output_format="parquet"),
        backends,
        turns,
    )
    combined_df = union_with_labels(
        "backend", {name: result.rows for name, result in results.items()}
    )
    return combined_df.select("conv_id", "turn", "role", "backend", RESPONSE, PROMPT)


BACKEND_RESPONSES_SQL = f"""
SELECT conv_id, turn, role, backend,
       if(backend IN ('minibatch', 'quantized'), prompt, '') || 'resp:' || md5(prompt) AS generated_response, prompt
FROM (
    SELECT *, unnest(['minibatch', 'bulk', 'quantized', 'api']) AS backend,
           {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt
    FROM conversations
)
"""


def generate_row_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate with a per-row seed so that sampling is reproducible regardless of partitioning."""
    job = make_stub_job(
        spark,
        "instruction",
        SeededDigestModel(),
        deduplicate=False,
        output_format="parquet",
    )
    return job.run(instructions_source(spark, data_dir)).rows.select(
        "record_id", "row_seed", RESPONSE, PROMPT
    )


SEEDED_RESPONSES_SQL = f"""
SELECT record_id, row_seed, 'resp:' || md5(row_seed || ':' || prompt) AS generated_response, prompt
FROM (
    SELECT record_id, ('0x' || substr(md5('row:42:' || record_id), 1, 8))::BIGINT AS row_seed,
           {sql.STANDARD_PROMPT_PREFIX} || coalesce(instruction, 'None') AS prompt
    FROM hub_records
)
"""


def generate_repeatable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible responses for all hub records with the mini-batch runtime (one seed per four prompts).

    Each row includes its batch ID, position in the batch and batch seed. These are independent of the table's row
    order, storage layout and partitioning.
    """
    job = make_stub_job(
        spark,
        "instruction",
        create_sampling_stub_model(),
        deduplicate=False,
        record_batches=True,
    )
    saved_df = job.run(table_source(spark, data_dir, "hub_records")).rows
    return saved_df.select(
        "record_id",
        col("batch_id").cast("bigint"),
        "slot",
        "batch_seed",
        RESPONSE,
        PROMPT,
    )


def generate_greedy_own_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a completion for each distinct instruction using the next-word model with greedy decoding.

    ``finish_reason`` indicates whether the model stopped naturally or reached the 512-token limit.
    """
    model = NextWordModel(
        weights_path=worker_uri(spark, table_path(data_dir, "model_weights")),
        do_sample=False,
    )
    result = make_stub_job(spark, "instruction", model, output_format="parquet").run(
        instructions_source(spark, data_dir)
    )
    return result.rows.drop("instruction")


def generate_top_p_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample from the next-word model with the default temperature and top-p, seeded for reproducibility."""
    model = NextWordModel(
        weights_path=worker_uri(spark, table_path(data_dir, "model_weights"))
    )
    job = make_stub_job(
        spark, "text", model, deduplicate=False, output_format="parquet"
    )
    return job.run(table_source(spark, data_dir, "parquet_rows", "text")).rows.select(
        "row_id", RESPONSE, PROMPT
    )


def generate_within_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses for prompts within the bulk runtime's context window, and quarantine the rest untruncated.

    A single oversized prompt would otherwise fail the run. Returns both sets of rows, with ``n_tokens`` and ``fits``.
    """
    model = create_stub_model("vllm")
    job = make_stub_job(
        spark,
        "instruction",
        model,
        max_prompt_tokens=model.max_model_len,
        output_format="parquet",
    )
    result = job.run(instructions_source(spark, data_dir))
    combined_df = union_with_labels(
        "fits", {True: result.rows, False: result.set_aside.drop("failure")}
    )
    return combined_df.select("record_id", "n_tokens", "fits", RESPONSE, PROMPT)


FITTING_PROMPTS_SQL = f"""
SELECT record_id, {sql.TOKEN_COUNT} AS n_tokens, n_tokens <= 4096 AS fits,
       CASE WHEN fits THEN 'resp:' || md5(prompt) END AS generated_response, prompt
FROM {sql.first_instructions()}
"""


def generate_once_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference once per distinct instruction, keeping every hub record. ``call_tag`` identifies shared calls."""
    job = make_stub_job(
        spark,
        "instruction",
        TaggingDigestModel(),
        deduplicate=False,
        output_format="parquet",
    )
    output = run_once_per_text(
        job, table_source(spark, data_dir, "hub_records", "dataset_name", "instruction")
    )
    prompted_record_id = col("asked_id").cast("bigint").alias("asked_record_id")
    return output.read(spark).select(
        "record_id", "dataset_name", prompted_record_id, RESPONSE, PROMPT, "call_tag"
    )


def generate_from_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one experiment over three datasets with different text columns, keeping each text's first occurrence."""
    source_dfs = [
        read_table(spark, data_dir, name).select(
            lit(name).alias("source_table"),
            col(ID_COLUMNS[name]).alias("source_id"),
            col(text_col).alias("text"),
        )
        for name, text_col in (
            ("documents", "text"),
            ("parquet_rows", "text"),
            ("hub_records", "instruction"),
        )
    ]
    return (
        make_stub_job(spark, "text")
        .run(Source(stack([assign_row_ids(df, "source_id") for df in source_dfs])))
        .rows
    )


MIXED_SOURCES_SQL = f"""
WITH stacked AS (
    SELECT 0 AS table_no, 'documents' AS source_table, doc_id AS source_id, text FROM documents
    UNION ALL SELECT 1, 'parquet_rows', row_id, text FROM parquet_rows
    UNION ALL SELECT 2, 'hub_records', record_id, instruction FROM hub_records
)
SELECT source_table, source_id, text, 'resp:' || md5(prompt) AS generated_response, prompt
FROM (SELECT *, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') AS prompt FROM stacked)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY table_no, source_id) = 1
"""


def sweep_prompt_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three prompt templates as separate experiments, loading and deduplicating the documents once.

    The outputs store every text six times in total, so the JSON Lines files are gzip-compressed.
    """
    templates = {
        "plain": "{text}",
        "standard": STANDARD_TEMPLATE,
        "detailed": DETAILED_TEMPLATE,
    }
    job = make_stub_job(spark, "text", compression="gzip")
    results = sweep_templates(
        job, templates, table_source(spark, data_dir, "documents")
    )
    combined_df = union_with_labels(
        "experiment_name", {name: result.rows for name, result in results.items()}
    )
    return combined_df.select("experiment_name", "doc_id", RESPONSE, PROMPT)


TEMPLATE_SWEEP_SQL = f"""
SELECT experiment_name, doc_id, 'resp:' || md5(prompt) AS generated_response, prompt
FROM (
    SELECT min(doc_id) AS doc_id, unnest(['plain', 'standard', 'detailed']) AS experiment_name,
           unnest(['', {sql.STANDARD_PROMPT_PREFIX}, {sql.DETAILED_PROMPT_PREFIX}]) || coalesce(text, 'None') AS prompt
    FROM documents GROUP BY text
)
"""


def chain_generation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three chained generation rounds, starting with the saved responses as input.

    Each round is a separate experiment that reads the previous round's responses from storage.
    """
    job = make_stub_job(spark, RESPONSE, id_columns=("saved_id",))
    results = chain_generations(job, 3, table_source(spark, data_dir, "saved_outputs"))
    combined_df = union_with_labels(
        "round_no",
        {round_no: result.rows for round_no, result in enumerate(results, start=1)},
    )
    return combined_df.select("round_no", "saved_id", "instruction", RESPONSE, PROMPT)


def _next_step_sql(source: str) -> str:
    return f"""
    SELECT saved_id, instruction, 'resp:' || md5(asked) AS generated_response, asked AS prompt
    FROM (
        SELECT saved_id, instruction, {sql.STANDARD_PROMPT_PREFIX} || coalesce(generated_response, 'None') AS asked FROM {source}
        QUALIFY row_number() OVER (PARTITION BY generated_response ORDER BY saved_id) = 1
    )"""


CHAINED_GENERATIONS_SQL = f"""
WITH step1 AS ({_next_step_sql("saved_outputs")}),
     step2 AS ({_next_step_sql("step1")}),
     step3 AS ({_next_step_sql("step2")})
SELECT 1 AS round_no, * FROM step1 UNION ALL SELECT 2, * FROM step2 UNION ALL SELECT 3, * FROM step3
"""
