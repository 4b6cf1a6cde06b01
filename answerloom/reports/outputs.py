"""Reports on saved experiments.

Most functions take a DataFrame of saved records, in which ``experiment_name`` and ``output_format``
together identify the output that each record belongs to.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    length,
    lit,
    min_by,
    nullif,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from answerloom.columns import PROMPT, RESPONSE, column
from answerloom.operators.lookup import join_lookup
from answerloom.session import create_local_dataframe
from answerloom.sinks.formats import FORMATS, scan_without_columns
from answerloom.sinks.outputs import OutputFolder
from answerloom.sources.positions import relative_name_from_uri

OUTPUT_KEY_COLUMNS = ["experiment_name", "output_format"]


def preferred_outputs(records_df: DataFrame) -> DataFrame:
    """Return the ``output_format`` and ``n_rows`` that each experiment name resolves to, or nulls if there is none."""
    return _select_preferred_outputs(
        records_df.groupBy(*OUTPUT_KEY_COLUMNS).agg(count("*").alias("n_rows"))
    )


def _select_preferred_outputs(outputs_df: DataFrame) -> DataFrame:
    format_rank = nullif(
        array_position(lit(list(FORMATS)), col("output_format")), lit(0)
    )
    return outputs_df.groupBy("experiment_name").agg(
        *(min_by(name, format_rank).alias(name) for name in ("output_format", "n_rows"))
    )


def filter_by_outputs(records_df: DataFrame, outputs_df: DataFrame) -> DataFrame:
    """Return the records that belong to an output in ``outputs_df``."""
    return join_lookup(
        records_df, outputs_df.select(*OUTPUT_KEY_COLUMNS), OUTPUT_KEY_COLUMNS
    )


def summarize_outputs(records_df: DataFrame, text_column: str) -> DataFrame:
    """Count each output's rows, distinct texts, and responses that are missing, empty or echo the prompt."""
    response, prompt = col(RESPONSE), col(PROMPT)
    metrics = {
        "n_rows": count("*"),
        "n_missing": count_if(response.isNull()),
        "n_empty": count_if(response == ""),
        "n_echoed": count_if((prompt != "") & response.startswith(prompt)),
        "n_chars": F.sum(length(response)),
    }
    per_text_df = records_df.groupBy(*OUTPUT_KEY_COLUMNS, column(text_column)).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    totals_df = per_text_df.groupBy(*OUTPUT_KEY_COLUMNS).agg(
        count("*").alias("n_texts"), *(F.sum(name).alias(name) for name in metrics)
    )
    mean_chars = try_divide("n_chars", col("n_rows") - col("n_missing")).alias(
        "mean_response_chars"
    )
    return totals_df.select(
        *OUTPUT_KEY_COLUMNS,
        "n_rows",
        "n_texts",
        "n_missing",
        "n_empty",
        "n_echoed",
        mean_chars
    )


def compare_experiments(
    records_df: DataFrame,
    baseline: str,
    candidate: str,
    text_column: str,
    order_by: str,
) -> DataFrame:
    """Return one row per text in either experiment, with each experiment's first response and a ``status``."""
    experiments_df = records_df.filter(col("experiment_name").isin(baseline, candidate))
    preferred_df = filter_by_outputs(experiments_df, preferred_outputs(experiments_df))

    def first_response(name: str) -> Column:
        return F.min(
            when(col("experiment_name") == name, struct(column(order_by), RESPONSE))
        )

    old, new = col("old"), col("new")
    status = (
        when(new.isNull(), "only_baseline")
        .when(old.isNull(), "only_candidate")
        .when(old[RESPONSE].eqNullSafe(new[RESPONSE]), "same")
        .otherwise("different")
    )
    text = column(text_column)
    return (
        preferred_df.groupBy(xxhash64(text), text)
        .agg(
            first_response(baseline).alias("old"),
            first_response(candidate).alias("new"),
        )
        .select(
            text,
            old[RESPONSE].alias("baseline_response"),
            new[RESPONSE].alias("candidate_response"),
            status.alias("status"),
        )
    )


def list_outputs(folder: OutputFolder) -> DataFrame:
    """Return the ``experiment_name``, ``output_format`` and ``n_rows`` of every output in a folder.

    Row counts come from the data files, with one scan per format. Unknown formats are counted by line.
    """
    spark = folder.spark
    paths = {output: folder.path_of(*output) for output in folder.entries()}
    entries = [(*output, path.rpartition("/")[2]) for output, path in paths.items()]
    entries_df = create_local_dataframe(
        spark, entries, "experiment_name string, output_format string, entry string"
    )
    paths_by_format: dict[str, list[str]] = {}
    for (_, output_format), path in paths.items():
        paths_by_format.setdefault(
            output_format if output_format in FORMATS else "jsonl", []
        ).append(path)
    scans = [
        scan_without_columns(spark, format_paths, output_format)
        for output_format, format_paths in paths_by_format.items()
    ]
    per_file_df = (
        reduce(DataFrame.union, scans, create_local_dataframe(spark, [], "file string"))
        .groupBy("file")
        .count()
    )
    entry = substring_index(
        relative_name_from_uri(spark, folder.root, col("file")), "/", 1
    )
    row_counts_df = per_file_df.groupBy(entry.alias("entry")).agg(
        F.sum("count").alias("n_rows")
    )
    return entries_df.join(row_counts_df, "entry", "left").select(
        *OUTPUT_KEY_COLUMNS, coalesce("n_rows", lit(0)).alias("n_rows")
    )


def locate_outputs(requests_df: DataFrame, folder: OutputFolder) -> DataFrame:
    """Look up experiments in bulk, as :meth:`OutputFolder.locate` does for a single one.

    Each request has an ``experiment_name`` and a nullable ``output_format``. Matched requests get
    ``found_format`` and ``n_rows``; unmatched ones get a ``message`` naming the experiment and the folder.
    """
    outputs_df = list_outputs(folder)

    def build_join_key(output_format: Column) -> Column:
        entry = concat_ws(".", "experiment_name", output_format)
        return struct(
            entry.alias("entry"), output_format.isNull().alias("by_name")
        ).alias("search")

    result_columns = [col("output_format").alias("found_format"), "n_rows"]
    by_format_df = outputs_df.select(
        build_join_key(col("output_format")), *result_columns
    )
    by_name_df = _select_preferred_outputs(outputs_df).select(
        build_join_key(lit(None).cast("string")), *result_columns
    )
    requested_format = nullif("output_format", lit(""))
    keyed_requests_df = requests_df.select("*", build_join_key(requested_format))
    not_found_message = format_string(
        "experiment '%s' was not found in %s", "experiment_name", lit(folder.root)
    )
    joined_df = join_lookup(
        keyed_requests_df, by_format_df.union(by_name_df), ["search"], "left"
    ).drop("search")
    # An entry name is ambiguous when the format contains a dot, so prefer the format from the request.
    is_found = col("found_format").isNotNull()
    resolved_format = coalesce(requested_format, "found_format")
    return joined_df.withColumns(
        {
            "found_format": when(is_found, resolved_format),
            "message": when(~is_found, not_found_message),
        }
    )
