"""Load JSON Lines from files or from a table of raw lines.

A valid line is exactly one strict JSON object. Blank lines are skipped; any other line is
malformed and produces no row, even if it can be partially parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from answerloom.columns import with_column_evaluated_once
from answerloom.functions.json_text import is_blank, is_json
from answerloom.functions.json_values import parse_object_fields, cast_fields
from answerloom.operators.lookup import join_lookup
from answerloom.sources.json_records import to_columns
from answerloom.sources.line_chunks import read_chunks
from answerloom.sources.listing import find_files
from answerloom.sources.packing import detect_compression, unpack
from answerloom.sources.positions import (
    FILE_URI,
    explode_chunk_lines,
    add_split_metadata,
    add_file_row_index,
    relative_name_from_uri,
)
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize, materialize_measured

LOADED = "loaded"
BLANK = "blank"
MALFORMED = "malformed"

_CHUNK_BYTES = 1 << 20


def parse_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each ``raw_line`` into ``status`` and ``fields``, keeping the raw text only for malformed lines."""
    line = col("raw_line")
    parsed = with_column_evaluated_once(
        lines,
        "fields",
        parse_object_fields(line, None if schema is None else schema.names),
    )
    if schema is not None:
        parsed = parsed.withColumn("fields", cast_fields(col("fields"), schema))
    status = (
        when(col("fields").isNotNull(), LOADED)
        .when(is_blank(line), BLANK)
        .otherwise(MALFORMED)
    )
    return parsed.withColumn("status", status).withColumn(
        "raw_line", when(has_status(MALFORMED), line)
    )


def has_status(status: str) -> Column:
    return col("status") == status


def filter_loaded_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(has_status(LOADED)).drop("status", "raw_line")


def filter_malformed_lines(parsed: DataFrame, *key_columns: str) -> DataFrame:
    """Return the lines to quarantine, with their key columns, rejection reason and raw text."""
    reason = when(is_json(col("raw_line")), "not_an_object").otherwise("bad_json")
    return parsed.filter(has_status(MALFORMED)).select(
        *key_columns, reason.alias("reason"), "raw_line"
    )


def load_lines(
    lines: DataFrame,
    id_column: str,
    *,
    schema: StructType | None = None,
    text_column: str | None = None,
) -> Source:
    """Load a table of ``raw_line`` values with unique ids. Other input columns are kept before the record columns."""
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    parsed, counts = _parse_and_materialize(lines, schema)
    rows = to_columns(
        filter_loaded_lines(parsed),
        [id_column],
        schema,
        text_column,
        keep=passthrough_columns,
    )
    return _source(rows, filter_malformed_lines(parsed, *passthrough_columns), counts)


def load_line_files(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    text_column: str | None = None,
    exact_numbers: bool = True,
) -> Source:
    """Load JSON Lines files. Rows are identified and ordered by file name and 1-based line number.

    A file that fails to decompress is rejected as a whole, with a null line number.
    """
    custom_reader_files = unpack(
        find_files(spark, path, only=_needs_custom_reader(col("path")))
    )
    lines = add_split_metadata(
        spark.read.text(path).filter(~_needs_custom_reader(col("_metadata.file_path")))
    )
    if custom_reader_files.n_files:
        lines = lines.unionByName(
            explode_chunk_lines(
                read_chunks(custom_reader_files, col("size") > 0, _CHUNK_BYTES)
            ),
            True,
        )
    parsed, counts = _parse_and_materialize(
        lines.withColumnRenamed("value", "raw_line"), schema
    )
    numbered = add_file_row_index(parsed, "line_no").withColumns(
        {
            "file_name": relative_name_from_uri(spark, path, col(FILE_URI)),
            "line_no": col("line_no") + 1,
        }
    )
    key_columns = ["file_name", "line_no"]
    rows = to_columns(
        filter_loaded_lines(numbered),
        key_columns,
        schema,
        text_column,
        exact_numbers=exact_numbers,
    )
    malformed = filter_malformed_lines(numbered, *key_columns)
    if not custom_reader_files.n_faulty:
        return _source(rows, malformed, counts)
    unreadable_files = custom_reader_files.rows.select(
        "file_name", col("fault").alias("reason")
    ).dropna()
    return Source(
        rows,
        rejected=malformed.unionByName(unreadable_files, allowMissingColumns=True),
        n_rows=counts[LOADED],
    )


def _needs_custom_reader(path: Column) -> Column:
    """Check whether a file is compressed or hidden and must bypass Spark's text reader.

    That reader supports few compression formats, fails the job on a single corrupt file, and skips hidden files even
    when they are named explicitly.
    """
    return detect_compression(path).isNotNull() | path.rlike(r"/[._][^/]*+\z")


def _parse_and_materialize(
    lines: DataFrame, schema: StructType | None
) -> tuple[DataFrame, dict]:
    """Parse and materialize the lines so that schema inference, sampling and the job itself do not reparse them."""
    count_exprs = {
        status: count_if(has_status(status)) for status in (LOADED, MALFORMED)
    }
    return materialize_measured(parse_lines(lines, schema), "json-lines", **count_exprs)


def _source(rows: DataFrame, malformed: DataFrame, counts: dict) -> Source:
    return Source(
        rows, rejected=malformed if counts[MALFORMED] else None, n_rows=counts[LOADED]
    )


def check_files(lines: DataFrame, text_column: str = "text") -> DataFrame:
    """For each ``file_name`` in a log of lines, report whether a strict load would pass and the first malformed line.

    ``line_id`` orders the lines within a file. Redelivered lines are deduplicated.
    """
    parsed = parse_lines(lines, StructType().add(text_column, "string"))
    lacks_text = has_status(LOADED) & col("fields.value0").isNull()
    line_statuses = parsed.select(
        "file_name", "line_id", "status", lacks_text.alias("lacks_text")
    )
    line_statuses = materialize(line_statuses.distinct(), "judged-lines")
    first_malformed = (
        line_statuses.filter(has_status(MALFORMED))
        .groupBy("file_name")
        .agg(F.min("line_id").alias("first_bad_id"))
    )
    n_malformed = count_if(has_status(MALFORMED))
    return (
        join_lookup(line_statuses, first_malformed, ["file_name"], "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(has_status(BLANK)).alias("n_blank"),
            n_malformed.alias("n_malformed"),
            count_if("lacks_text").alias("n_without_text"),
            F.sum((col("line_id") <= col("first_bad_id")).cast("bigint")).alias(
                "first_bad_line"
            ),
            (n_malformed == 0).alias("loads"),
        )
    )
