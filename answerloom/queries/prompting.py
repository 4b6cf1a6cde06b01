"""Example jobs that build prompts and requests without running inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from answerloom.backends.stand_ins import stand_in_endpoint
from answerloom.columns import with_column_evaluated_once
from answerloom.functions.completions import request_body
from answerloom.operators.prompts import render_prompt
from answerloom.presets import DETAILED_TEMPLATE
from answerloom.queries.common import read_table

RENDERED_COLUMNS = {
    "text_shown": "text",
    "label_shown": "label",
    "score_shown": "score",
    "verified_shown": "verified",
    "created_shown": "created_at",
    "tags_shown": "tags",
    "origin_shown": "origin",
}

TEMPLATES = {
    "plain": "Say: {text}",
    "twice": "{text} / {text}",
    "braced": "{{q: {text}}} 100%",
    "constant": "const",
    "clipped": "{text:.200}",
    "centered": "{text:*^80}",
    "quoted": "{text!r}",
}


def render_values_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each typed column as it would appear in a prompt if used as the text column."""
    df = read_table(spark, data_dir, "parquet_rows")
    return df.select(
        "row_id",
        *(
            render_prompt(df, name).alias(alias)
            for alias, name in RENDERED_COLUMNS.items()
        )
    )


def fill_prompt_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview templates with repeated placeholders, escaped braces, truncation, padding and quoting."""
    df = read_table(spark, data_dir, "parquet_rows")
    prompts = (
        render_prompt(df, "text", template).alias(name)
        for name, template in TEMPLATES.items()
    )
    return df.select("row_id", *prompts)


def build_completion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's JSON request body for the completion endpoint, and return it with its parsed fields."""
    df = read_table(spark, data_dir, "parquet_rows")
    endpoint = stand_in_endpoint()
    prompt = render_prompt(df, "text", DETAILED_TEMPLATE)
    body = request_body(
        prompt, endpoint.model, endpoint.max_tokens, endpoint.temperature
    )
    parsed_body = from_json(
        "request_body",
        "model string, prompt string, max_tokens int, temperature double",
    )
    requests_df = with_column_evaluated_once(
        df.select("row_id", body.alias("request_body")), "request", parsed_body
    )
    return requests_df.select("row_id", "request_body", "request.*")
