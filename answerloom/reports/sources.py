"""Reports that profile a source before a job runs on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from answerloom.columns import column, data_fields, spelling
from answerloom.functions.json_values import RAW_JSON_TYPE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
report_duplicates = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "json": "string",
}


def list_cells(df: DataFrame) -> Column:
    """Build an array column with one entry per data column, showing how each row of a text format was parsed.

    Each entry has the ``column_name`` as it appears in the source files, its ``column_no`` and its ``column_type``.
    The value is stored in the field for that type, such as ``double_value``.
    """
    cells = []
    for index, field in enumerate(data_fields(df)):
        is_json = field.dataType == RAW_JSON_TYPE
        column_type = "json" if is_json else field.dataType.simpleString()
        value = column(field.name)["__json"] if is_json else column(field.name)
        typed_values = (
            value if type_name == column_type else lit(None)
            for type_name in report_duplicates
        )
        cells.append(
            struct(lit(spelling(field)), lit(index), lit(column_type), *typed_values)
        )
    value_fields_ddl = ", ".join(
        f"{type_name}_value: {ddl}" for type_name, ddl in report_duplicates.items()
    )
    cell_type = f"struct<column_name: string, column_no: int, column_type: string, {value_fields_ddl}>"
    return array(*(cell.cast(cell_type) for cell in cells)).cast(f"array<{cell_type}>")


def duplicate_report(
    df: DataFrame, text_column: str, id_column: str, location_columns: Sequence[str]
) -> DataFrame:
    """Return one row per duplicated text, with the ``kept_id`` that deduplication retains and the calls saved.

    ``n_places`` counts the distinct combinations of ``location_columns`` among the rows with that text.
    """
    text = column(text_column)
    return (
        df.groupBy(text, *map(column, location_columns))
        .agg(F.min(column(id_column)).alias("id"), count("*").alias("n"))
        .groupBy(text)
        .agg(
            F.min("id").alias("kept_id"),
            F.sum("n").alias("n_rows"),
            count("*").alias("n_places"),
        )
        .filter(col("n_rows") > 1)
        .select(
            "kept_id",
            text,
            "n_rows",
            (col("n_rows") - 1).alias("n_dropped"),
            "n_places",
        )
    )


def estimate_calls(
    df: DataFrame, text_column: str, group_column: str, max_new_tokens: int = 512
) -> DataFrame:
    """Estimate the model calls needed after deduplication, per group and as a grand total with a null group key.

    Only HyperLogLog sketches are shuffled, never texts. The total is computed by merging the per-group sketches.
    """
    # Hash first so that nulls and empty strings are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64(column(text_column)), _SKETCH_BITS)
    groups_df = df.groupBy(column(group_column)).agg(
        count("*").alias("n_rows"), sketch.alias("texts")
    )
    # Each group contributes to its own row and to the total. An empty sketch guarantees a total row for empty input.
    empty_sketch_df = df.limit(0).agg(count("*").alias("n_rows"), sketch.alias("texts"))
    expanded_df = groups_df.withColumn("is_total", explode(lit([False, True])))
    expanded_df = expanded_df.unionByName(
        empty_sketch_df.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    rollup_df = expanded_df.groupBy(
        "is_total", when(~col("is_total"), column(group_column)).alias(group_column)
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("texts", True)).alias("estimate"),
    )
    est_calls = least("estimate", "n_rows")
    return rollup_df.select(
        column(group_column),
        "n_rows",
        est_calls.alias("est_calls"),
        (est_calls * max_new_tokens).alias("est_max_tokens"),
    )


def profile_prompt_lengths(
    df: DataFrame, n_tokens: Column, group_column: str, contexts: Sequence[int]
) -> DataFrame:
    """Return per-group approximate quantiles and maximum of ``n_tokens``, and prompt counts over each context size."""
    length = col("n_tokens")
    quantiles = percentile_approx(length, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        df.select(column(group_column), n_tokens.alias("n_tokens"))
        .groupBy(column(group_column))
        .agg(
            count("*").alias("n_prompts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(length).alias("max_tokens"),
            *(
                count_if(length > context_size).alias(f"n_over_{context_size}")
                for context_size in contexts
            ),
        )
    )
