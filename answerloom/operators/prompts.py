"""Build prompts from a dataset's text column and format inference results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from answerloom.columns import (
    DETAILS,
    FAILURE,
    HELPER_COLUMNS,
    PROMPT,
    RESPONSE,
    column,
    find_field,
    alias_with_unique_names,
    spelling,
)
from answerloom.functions.templates import render_template
from answerloom.functions.text import NULL_TEXT, as_prompt_text, as_text


def render_text(rows: DataFrame, text_column: str) -> Column:
    """Render a text column of any type as a string, preserving nulls."""
    field = find_field(rows, text_column, "text_column")
    return as_text(column(field.name), field.dataType)


def render_prompt(
    rows: DataFrame,
    text_column: str,
    template: str = "{text}",
    null_text: str = NULL_TEXT,
) -> Column:
    """Render the template with each row's text. The column can have any type; no text is truncated or skipped."""
    field = find_field(rows, text_column, "text_column")
    return render_template(
        template, as_prompt_text(column(field.name), field.dataType, null_text)
    )


def build_prompts(
    rows: DataFrame,
    text_column: str = "text",
    template: str = "{text}",
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Set the ``prompt`` column, adding a null ``generated_response`` column before it if missing.

    Existing columns with these names keep their position in the schema.
    """
    rows = _rename_conflicting_columns(rows)
    response_placeholder = (
        {} if RESPONSE in rows.columns else {RESPONSE: lit(None).cast("string")}
    )
    return rows.withColumns(
        {
            **response_placeholder,
            PROMPT: render_prompt(rows, text_column, template, null_text),
        }
    )


def finalize_results(df: DataFrame) -> DataFrame:
    """Prepare results for writing: append any detail and failure columns, and drop the helper columns."""
    detail_names = df.schema[DETAILS].dataType.names if DETAILS in df.columns else []
    extra_cols = {name: col(DETAILS)[name] for name in detail_names}
    if FAILURE in df.columns:
        extra_cols["failure"] = col(FAILURE)
    return df.select("*", *alias_with_unique_names(extra_cols, taken=df.columns)).drop(
        *HELPER_COLUMNS
    )


def to_training_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the ``prompt`` and ``completion`` columns for fine-tuning, without filtering rows."""
    return df.select(
        *map(column, extra_cols), PROMPT, col(RESPONSE).alias("completion")
    )


def _rename_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Rename columns such as ``Prompt``, which Spark's case-insensitive resolution would otherwise overwrite."""
    if not any(
        name != name.lower() and name.lower() in (PROMPT, RESPONSE)
        for name in rows.columns
    ):
        return rows
    return rows.select(
        *alias_with_unique_names(
            {spelling(field): column(field.name) for field in rows.schema}
        )
    )
