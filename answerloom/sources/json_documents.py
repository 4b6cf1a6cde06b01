"""Load JSON documents from files or from a table of file contents.

A valid document is exactly one strict JSON value in a layout from :mod:`answerloom.sources.json_layouts`. Validation
requires reading to the end, so each document is read by a single task. Large files are streamed, and for columnar
layouts Spark groups the values into records. Streaming gives the same records and validation result as a full read.
"""

from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline_outer,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from answerloom.functions.csv_text import strip_bom
from answerloom.functions.json_cursor import JsonCursor
from answerloom.functions.json_values import (
    FIELD_MAP_TYPE,
    make_strict_parser,
    cast_fields,
)
from answerloom.sources.file_table import FileTable, read_files
from answerloom.sources.json_layouts import (
    ALL_LAYOUTS,
    NAMED_LAYOUTS,
    read_document,
    stream_document,
)
from answerloom.sources.json_records import to_columns
from answerloom.sources.listing import find_files
from answerloom.sources.packing import unpack
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize_measured
from answerloom.storage.task_files import Stretch

MAX_WHOLE_FILE_BYTES = 8 << 20
BUFFER_BYTES = 1 << 20
# Parsed records take many times the memory of their text, so only about this much text is parsed at a time.
SLICE_BYTES = 256 << 10

_RECORD_SCHEMA = StructType().add("record_no", "long").add("fields", FIELD_MAP_TYPE)
_DOCUMENT_SCHEMA = (
    StructType()
    .add("layout", "string")
    .add("reason", "string")
    .add("records", ArrayType(_RECORD_SCHEMA))
)
_STREAMED_SCHEMA = f"layout string, reason string, record_no long, fields {FIELD_MAP_TYPE.simpleString()}, cell array<long>"


def parse_documents(
    documents: DataFrame, layouts: Collection[str] = NAMED_LAYOUTS
) -> DataFrame:
    """Parse each ``content`` into rows of ``layout``, ``record_no`` and ``fields``.

    A document without records yields one row with a null ``record_no``. Its ``fields`` holds the column names, if
    any, and ``reason`` is set if the document was rejected.
    """

    @arrow_udf(_DOCUMENT_SCHEMA)
    def read_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in batches:
            yield from read_in_slices(contents, layouts)

    parsed = documents.withColumn(
        "content", read_documents(col("content").cast("binary"))
    )
    return parsed.select(
        "*", "content.layout", "content.reason", inline_outer("content.records")
    ).drop("content")


def read_in_slices(contents: pa.Array, layouts: Collection[str]) -> Iterator[pa.Array]:
    """Parse documents in order, yielding a batch whenever the accumulated input size reaches ``SLICE_BYTES``."""
    parse = make_strict_parser()
    document_type = to_arrow_type(_DOCUMENT_SCHEMA)
    documents, n_bytes = [], 0
    for content in contents:
        raw = content.as_py()
        documents.append(read_document(parse, raw, layouts))
        n_bytes += len(raw or b"")
        if n_bytes >= SLICE_BYTES:
            yield pa.array(documents, document_type)
            documents, n_bytes = [], 0
    if documents:
        yield pa.array(documents, document_type)


def load_documents(
    documents: DataFrame,
    id_column: str,
    *,
    keep: Sequence[str] = (),
    schema: StructType | None = None,
    text_column: str | None = None,
    layouts: Collection[str] = NAMED_LAYOUTS,
) -> Source:
    """Load a table's ``content`` column as one dataset, ordered by the unique ``id_column``, then by ``record_no``.

    ``keep`` lists the input columns, or ``record_no`` and ``layout``, to include before the record columns.
    """
    parsed, rejected, n_records = _materialize_documents(
        parse_documents(documents, layouts), schema
    )
    rows = to_columns(parsed, [id_column, "record_no"], schema, text_column, keep)
    return Source(rows, rejected=rejected, n_rows=n_records)


def load_document_files(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    text_column: str | None = None,
    exact_numbers: bool = True,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    buffer_bytes: int = BUFFER_BYTES,
) -> Source:
    """Load JSON files of any supported layout, compressed or not, as one dataset ordered by file name."""
    files = unpack(find_files(spark, path))
    is_large = col("size") > max_whole_file_bytes
    contents = files.contents(~is_large).withColumn(
        "content", strip_bom(col("content").cast("string"))
    )
    parsed = (
        parse_documents(contents, ALL_LAYOUTS)
        .withColumn("reason", coalesce("fault", "reason"))
        .drop("fault")
    )
    if files.largest > max_whole_file_bytes:
        parsed = parsed.unionByName(_stream_files(files, is_large, buffer_bytes))
    parsed, rejected, n_records = _materialize_documents(parsed, schema)
    rows = to_columns(
        parsed,
        ["file_name", "record_no"],
        schema,
        text_column,
        exact_numbers=exact_numbers,
    )
    return Source(rows, rejected=rejected, n_rows=n_records)


def _materialize_documents(
    parsed: DataFrame, schema: StructType | None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Materialize to avoid reparsing. Return the rows, the rejected documents (or None) and the record count."""
    if schema is not None:
        parsed = parsed.withColumn("fields", cast_fields(col("fields"), schema))
    count_exprs = {"n_records": count("record_no"), "n_rejected": count("reason")}
    parsed, counts = materialize_measured(parsed, "json-documents", **count_exprs)
    rejected = parsed.where(col("reason").isNotNull()).drop(
        "layout", "record_no", "fields"
    )
    return parsed, rejected if counts["n_rejected"] else None, counts["n_records"]


def _stream_files(
    files: FileTable, file_filter: Column, buffer_bytes: int
) -> DataFrame:
    def stream_file(opened: Stretch, file: dict) -> Iterator[dict]:
        return stream_document(lambda: JsonCursor(opened.from_start(), buffer_bytes))

    streamed = read_files(
        files.deal(files.rows.where(file_filter)),
        stream_file,
        files.keys,
        _STREAMED_SCHEMA,
    )
    streamed, metrics = materialize_measured(
        streamed, "json-values", n_cells=count("cell")
    )
    records = streamed.where(col("cell").isNull()).drop("cell")
    if not metrics["n_cells"]:
        return records
    sorted_cells = sort_array(
        collect_list(struct("cell", map_entries("fields")[0].alias("entry")))
    )
    grouped = (
        streamed.dropna(subset="cell")
        .groupBy(records.drop("fields").columns)
        .agg(sorted_cells.alias("fields"))
    )
    deduped_cells = F.filter(
        "fields", lambda x, i: ~x["cell"][0].eqNullSafe(get("fields", i + 1)["cell"][0])
    )
    return records.unionByName(
        grouped.withColumn("fields", map_from_entries(deduped_cells["entry"]))
    )
