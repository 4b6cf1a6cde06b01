"""Example jobs that load raw datasets, validate them and infer their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerloom.columns import ROW_ID, ROW_ORDER
from answerloom.config import HUB, LOCAL, DatasetConfig
from answerloom.operators.numbering import number_rows
from answerloom.operators.union import stack
from answerloom.queries import sql
from answerloom.queries.common import (
    MAIN_DATASET,
    union_with_labels,
    read_table,
    scratch_outputs,
    table_source,
)
from answerloom.session import map_concurrently
from answerloom.sinks.formats import FORMATS
from answerloom.sources import csv_contents, json_lines
from answerloom.sources.csv_contents import CsvFiles
from answerloom.sources.hub import stage_shards
from answerloom.sources.json_documents import load_document_files, load_documents
from answerloom.sources.json_records import describe_columns
from answerloom.sources.loader import load_dataset
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize_with_count, scratch_path


def _get_valid_rows(source: Source) -> DataFrame:
    if source.rejected is not None:
        scratch_outputs(source.rows.sparkSession).quarantine.save(
            source.rejected, "input"
        )
    return source.rows.drop(ROW_ID, ROW_ORDER)


def scan_csv_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each bundle's files by column name, in list order, and quarantine malformed files.

    Fields are kept as raw strings. ``record_no`` is the index within the file and ``row_no`` within the bundle.
    """
    files = CsvFiles.parse(
        read_table(spark, data_dir, "csv_files"), "file_id", infer_types=False
    )
    scratch_outputs(spark).quarantine.save(files.broken(), "input")
    fields = (
        files.field(name).alias(name) for name in ("text", "label", "score", "topic")
    )
    return files.numbered_records(["bundle_name"]).select(
        "bundle_name", "file_id", "record_no", "row_no", *fields
    )


CSV_BUNDLES_SQL = f"""
SELECT bundle_name, file_id, record_no,
       row_number() OVER (PARTITION BY bundle_name ORDER BY file_id, record_no) - 1 AS row_no,
       {sql.csv_field("'text'")} AS text, {sql.csv_field("'label'")} AS label,
       {sql.csv_field("'score'")} AS score, {sql.csv_field("'topic'")} AS topic
FROM {sql.CSV_RECORDS}
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each bundle's merged schema: column names, column order and types compatible with all values."""
    return csv_contents.describe_bundles(
        read_table(spark, data_dir, "csv_files"), "bundle_name", "file_id"
    )


CSV_SCHEMA_SQL = rf"""
WITH headers AS (
    SELECT DISTINCT bundle_name, file_id, column_name, list_position(header, column_name) AS place
    FROM (SELECT *, unnest(header) AS column_name FROM {sql.CSV_FILES} WHERE verdict = 'ok')
),
names AS (
    SELECT bundle_name, column_name, min([file_id, place]) AS seen, count(*) AS n_files FROM headers GROUP BY ALL
),
cells AS (
    SELECT names.*, record_no, {sql.csv_field("column_name")} AS value
    FROM names LEFT JOIN {sql.CSV_RECORDS} USING (bundle_name)
)
SELECT bundle_name, column_name, (row_number() OVER (PARTITION BY bundle_name ORDER BY seen) - 1)::INTEGER AS column_no,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf)'))
                THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS column_type,
       n_files, count(record_no) - count(value) AS n_null
FROM cells GROUP BY bundle_name, column_name, seen, n_files
"""


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV files before a run, flagging those that would fail to load or are missing the text column."""
    return csv_contents.validate_files(read_table(spark, data_dir, "csv_files"))


CSV_VALIDATION_SQL = f"""
SELECT file_id, bundle_name, file_name, verdict,
       CASE WHEN verdict = 'ok' THEN len(header)::INTEGER END AS n_columns,
       CASE WHEN verdict = 'ok' THEN len(records) END AS n_records,
       CASE WHEN verdict = 'ok' THEN len([record FOR record IN records IF len(record) < len(header)]) END AS n_short,
       CASE WHEN verdict = 'ok' THEN list_contains(header, 'text') END AS has_text
FROM {sql.CSV_FILES}
"""


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON documents in the three supported layouts into one typed DataFrame, and quarantine the rest.

    Values that do not match the schema type become null; strings are never coerced to numbers.
    """
    source = load_documents(
        read_table(spark, data_dir, "json_files"),
        "file_id",
        keep=["file_id", "record_no", "layout"],
        schema=StructType.fromDDL("text string, label bigint, score double"),
    )
    return _get_valid_rows(source)


JSON_DOCUMENTS_SQL = f"SELECT * FROM {sql.DOCUMENT_RECORDS}"


def _read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "jsonl_lines")
        .select("line_id", "file_name", "raw_line")
        .distinct()
    )


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON Lines with an explicit schema, and quarantine malformed lines.

    Redelivered lines are deduplicated. A value of the wrong type becomes null without affecting other columns.
    """
    schema = StructType.fromDDL(
        "text string, label bigint, score double, tags array<string>"
    )
    return _get_valid_rows(
        json_lines.load_lines(
            _read_distinct_lines(spark, data_dir), "line_id", schema=schema
        )
    )


JSON_LINES_SQL = f"""
SELECT line_id, file_name, {sql.typed_json("record -> '$.text'", "record -> '$.label'", "record -> '$.score'")},
       CASE WHEN json_type(record, '$.tags') = 'ARRAY'
             AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.tags[*]'))
            THEN record ->> '$.tags[*]' END AS tags
FROM {sql.LINES} WHERE status = 'loaded'
"""


def infer_jsonl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names, order and types of a JSON Lines dataset with schema drift."""
    records_df = json_lines.filter_loaded_lines(
        json_lines.parse_lines(_read_distinct_lines(spark, data_dir))
    )
    column_stats_df, n_columns = materialize_with_count(
        describe_columns(records_df, ["line_id"]), "columns"
    )
    schema_df = number_rows(
        column_stats_df, ["first_seen"], "column_no", n_rows=n_columns
    )
    return schema_df.select(
        "column_name",
        schema_df.column_no.cast("int"),
        "column_type",
        "n_present",
        "n_null",
    )


JSON_LINES_SCHEMA_SQL = f"""
WITH entries AS (
    SELECT line_id, entry.key AS column_name, min(entry.id) AS place, arg_max(entry.value, entry.id) AS value
    FROM (SELECT * FROM {sql.LINES} WHERE status = 'loaded'), json_each(record) AS entry GROUP BY ALL
),
kinds AS (
    SELECT *, CASE json_type(value)
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
        WHEN 'UBIGINT' THEN if(try_cast(value ->> '$' AS BIGINT) IS NULL, 'double', 'bigint')
        ELSE lower(json_type(value)) END AS kind
    FROM entries
)
SELECT column_name, (row_number() OVER (ORDER BY min([line_id, place])) - 1)::INTEGER AS column_no,
       CASE WHEN count(DISTINCT kind) <= 1 THEN coalesce(min(kind), 'void')
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'mixed' END AS column_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM kinds GROUP BY column_name
"""


def check_jsonl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSON Lines files before a run, reporting which would fail a strict load and at which line."""
    return json_lines.check_files(read_table(spark, data_dir, "jsonl_lines"))


JSON_LINES_VALIDATION_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'loaded' AND (record ->> '$.text') IS NULL) AS n_without_text,
       min(place) FILTER (status = 'malformed') AS first_bad_line, n_malformed = 0 AS loads
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place FROM {sql.LINES})
GROUP BY file_name
"""


def scan_hub_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all hub datasets as shards, then load one by name with the default subset and split.

    Only that split's shards are read. ``row_no`` is a record's position in the split.
    """
    cache_dir = scratch_path(spark, "hub")
    stage_shards(read_table(spark, data_dir, "hub_records"), cache_dir)
    source = load_dataset(
        spark, DatasetConfig(type=HUB, name=MAIN_DATASET, cache_dir=cache_dir)
    )
    split_df = number_rows(source.rows, ["record_id"])
    return split_df.select(
        "record_id", "row_no", "instruction", "context", "human_reply", "label"
    )


HUB_SPLIT_SQL = """
SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_no, instruction, context, human_reply, label
FROM hub_records WHERE dataset_name = 'velmurra/tasks' AND subset_name = 'default' AND split_name = 'train'
"""


def reload_local_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ``parquet_rows`` texts through each local format, using the job loader without a schema.

    This shows how each format affects the texts: only CSV is lossy, because its null tokens are read back as null.
    """
    records_df = read_table(spark, data_dir, "parquet_rows").select("row_id", "text")
    outputs = scratch_outputs(spark)

    def round_trip(file_format: str) -> DataFrame:
        path = outputs.save(records_df, "texts", file_format).path
        source = load_dataset(
            spark, DatasetConfig(type=LOCAL, path=path, format=file_format)
        )
        source.require_whole()
        return source.rows.to(records_df.schema)

    return union_with_labels(
        "file_format", dict(zip(FORMATS, map_concurrently(spark, round_trip, FORMATS)))
    )


RELOADED_TEXTS_SQL = f"""
SELECT unnest(['jsonl', 'parquet', 'json']) AS file_format, row_id, text FROM parquet_rows
UNION ALL SELECT 'csv', row_id, {sql.null_if_na_token("text")} FROM parquet_rows
"""


def reload_streamed_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hub records as large JSON arrays, then stream them back without loading whole files into memory."""
    records_df = read_table(spark, data_dir, "hub_records")
    output = scratch_outputs(spark).save(records_df, "records", "json")
    source = load_document_files(
        spark, output.path, schema=records_df.schema, max_whole_file_bytes=0
    )
    source.require_whole()
    return source.rows.select(records_df.columns)


ALL_HUB_RECORDS_SQL = "SELECT * FROM hub_records"


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three datasets with different, conflicting schemas, preserving row order and duplicates.

    ``label`` is numeric in one and a string in another, so it is cast to string. ``row_no`` is a global row index.
    """
    source_dfs = [
        table_source(spark, data_dir, name).rows
        for name in ("parquet_rows", "documents", "hub_records")
    ]
    return number_rows(stack(source_dfs), [ROW_ORDER]).drop(ROW_ID, ROW_ORDER)


UNIONED_TABLES_SQL = """
SELECT * EXCLUDE (table_no), row_number() OVER (ORDER BY table_no, row_id, doc_id, record_id) - 1 AS row_no
FROM (
    SELECT 0 AS table_no, * REPLACE (label::VARCHAR AS label) FROM parquet_rows
    UNION ALL BY NAME SELECT 1 AS table_no, * FROM documents
    UNION ALL BY NAME SELECT 2 AS table_no, * FROM hub_records
)
"""
