"""Load the dataset specified in a job config."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerloom.columns import ROW_ID, ROW_ORDER
from answerloom.config import BUNDLE, HUB, LOCAL, DatasetConfig, JobError
from answerloom.functions.csv_text import NULL_TOKENS
from answerloom.functions.text import CSV_NULL_TEXT
from answerloom.operators.identity import assign_row_ids
from answerloom.session import create_local_dataframe
from answerloom.sinks.formats import FORMATS
from answerloom.sinks.outputs import Output
from answerloom.sources.bundles import locate_entries
from answerloom.sources.csv_files import parse_files
from answerloom.sources.file_table import FileTable
from answerloom.sources.hub import select_split, split_path
from answerloom.sources.json_documents import load_document_files
from answerloom.sources.json_lines import load_line_files
from answerloom.sources.listing import find_files
from answerloom.sources.parquet_shards import load_shards
from answerloom.sources.source import Source
from answerloom.storage.filesystem import literal_path


def validate_dataset(dataset: DatasetConfig) -> None:
    """Raise ``JobError`` for an unknown dataset type or local file format. The format is case-insensitive."""
    if dataset.type not in (HUB, BUNDLE, LOCAL):
        raise JobError(
            "dataset_type",
            f"dataset.type is {dataset.type!r}, but must be {HUB}, {BUNDLE} or {LOCAL}",
        )
    if dataset.type == LOCAL and dataset.format.lower() not in FORMATS:
        raise JobError(
            "file_format",
            f"dataset.format is {dataset.format!r}, but must be one of {', '.join(FORMATS)}",
        )


def load_dataset(spark: SparkSession, dataset: DatasetConfig) -> Source:
    """Load a dataset, deriving row IDs from ``id_columns`` if set, otherwise from each row's file and position."""
    validate_dataset(dataset)
    if dataset.type == HUB:
        source = _load_hub(spark, dataset)
    elif dataset.type == BUNDLE:
        source = _load_bundle(spark, dataset)
    else:
        source = _load_local(spark, dataset)
    return _with_ids(source, dataset)


def load_listed_bundle(entries: DataFrame, dataset: DatasetConfig) -> Source:
    """Load a bundle from a manifest DataFrame instead of ``dataset.files``, allowing any number of files.

    Each entry has a unique ``file_no``, which sets the order and combines with the record number to form the row ID,
    and a ``file_name`` under ``dataset.download_dir`` or inside its archives. Tasks validate and open exactly the
    listed files, regardless of their names. Duplicate entries are not deduplicated.
    """
    return _with_ids(
        _load_entries(entries.select("file_no", "file_name"), entries.count(), dataset),
        dataset,
    )


def load_output(spark: SparkSession, output: Output) -> DataFrame:
    """Load the saved output of an experiment, including output written by another tool."""
    if output.schema is not None:
        return output.read(spark)
    source = load_dataset(
        spark,
        DatasetConfig(
            type=LOCAL, path=literal_path(output.path), format=output.output_format
        ),
    )
    source.require_whole()
    return source.rows.drop(ROW_ID, ROW_ORDER)


def _with_ids(source: Source, dataset: DatasetConfig) -> Source:
    return (
        replace(source, rows=assign_row_ids(source.rows, *dataset.id_columns))
        if dataset.id_columns
        else source
    )


def _load_hub(spark: SparkSession, dataset: DatasetConfig) -> Source:
    if dataset.name is None:
        raise JobError("settings", "a hub dataset needs dataset.name")
    split_key = dataset.name, dataset.subset, dataset.split
    if dataset.catalog:
        catalog = load_shards(spark, dataset.catalog, dataset.id_columns)
        return replace(catalog, rows=select_split(catalog.rows, *split_key))
    return load_shards(
        spark,
        literal_path(split_path(spark, dataset.cache_dir, *split_key)),
        dataset.id_columns,
    )


def _load_local(spark: SparkSession, dataset: DatasetConfig) -> Source:
    if not dataset.path:
        raise JobError("settings", "a local dataset needs dataset.path")
    schema = _declared_schema(dataset)
    json_options = {
        "schema": schema,
        "text_column": dataset.text_column,
        "exact_numbers": dataset.exact_numbers,
    }
    match dataset.format.lower():
        case "parquet":
            return load_shards(spark, dataset.path, dataset.id_columns)
        case "jsonl":
            return load_line_files(spark, dataset.path, **json_options)
        case "json":
            return load_document_files(spark, dataset.path, **json_options)
        case _:
            return _load_csv(find_files(spark, dataset.path), "file_name", dataset)


def _load_bundle(spark: SparkSession, dataset: DatasetConfig) -> Source:
    entries = create_local_dataframe(
        spark, enumerate(dataset.files), "file_no int, file_name string"
    )
    return _load_entries(entries, len(dataset.files), dataset)


def _load_entries(entries: DataFrame, n_entries: int, dataset: DatasetConfig) -> Source:
    if not n_entries:
        return Source(
            assign_row_ids(entries.sparkSession.range(0), "id").drop("id"),
            CSV_NULL_TEXT,
            n_rows=0,
        )
    return _load_csv(locate_entries(entries, n_entries, dataset), "file_no", dataset)


def _load_csv(files: FileTable, file_column: str, dataset: DatasetConfig) -> Source:
    null_tokens = NULL_TOKENS if dataset.na_values is None else dataset.na_values
    parsed = parse_files(
        files, file_column, null_tokens, infer_types=not dataset.schema
    )
    return parsed.as_source(_declared_schema(dataset))


def _declared_schema(dataset: DatasetConfig) -> StructType | None:
    return StructType.fromDDL(dataset.schema) if dataset.schema else None
