"""Compute row indices for files that have no ID columns.

Spark reads a large file as multiple splits and exposes only which split a row came from. Rows are therefore
numbered within each split, then offset by the row counts of the preceding splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    substr,
    url_decode,
    when,
)

from answerloom.operators.lookup import join_lookup
from answerloom.operators.numbering import number_rows
from answerloom.storage.filesystem import FileSystem, unescape_path
from answerloom.storage.scratch import materialize_with_count

FILE_URI = "__file_uri"
SPLIT_START = "__split_start"

_SERIAL = "__serial"


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI so that paths sort by the code points of the actual names."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def relative_name_from_uri(spark: SparkSession, path: str, uri: Column) -> Column:
    """Return the file name relative to the folder ``path``, so that IDs stay stable when a dataset is moved."""
    return relative_name_from_path(spark, path, decode_file_uri(uri))


def relative_name_from_path(
    spark: SparkSession, path: str, qualified_path: Column
) -> Column:
    """Like :func:`relative_name_from_uri`, but for a qualified path instead of a URI."""
    path = unescape_path(path)
    storage = FileSystem(spark, path)
    folder = (
        storage.qualify(path)
        if storage.is_folder(path)
        else storage.qualify(path).rpartition("/")[0]
    ) + "/"
    return when(
        qualified_path.startswith(folder), substr(qualified_path, lit(len(folder) + 1))
    ).otherwise(qualified_path)


def add_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's file URI, split offset and sequence number. Must be applied directly to a file scan."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias(FILE_URI),
        col("_metadata.file_block_start").alias(SPLIT_START),
        monotonically_increasing_id().alias(_SERIAL),
    )


def explode_chunk_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode line-aligned chunks, keyed by ``file_name`` and ``split``, into one row per line.

    The result has the same columns as :func:`add_split_metadata` applied to a text scan.
    """
    lines = regexp_extract_all("text", lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"))
    # Decode as Latin-1 so that invalid UTF-8 bytes pass through the regex unchanged.
    latin1_df = chunks_df.withColumn(
        "text", decode(col("text").cast("binary"), "ISO-8859-1")
    )
    return latin1_df.select("*", posexplode(lines).alias(_SERIAL, "line")).select(
        encode("line", "ISO-8859-1").cast("string").alias("value"),
        replace("file_name", lit("%"), lit("%25")).alias(FILE_URI),
        col("split").alias(SPLIT_START),
        _SERIAL,
    )


def add_file_row_index(df: DataFrame, index_column: str) -> DataFrame:
    """Add ``index_column`` with each row's zero-based index within its file.

    ``df`` must contain all rows from :func:`add_split_metadata` and be materialized, because a second scan
    could split the files differently.
    """
    file_window = Window.partitionBy(FILE_URI).orderBy(SPLIT_START)
    return _apply_split_offsets(
        df,
        _aggregate_splits(df).withColumn(
            "before", F.sum("size").over(file_window) - col("size")
        ),
        index_column,
    )


def add_global_row_index(df: DataFrame, index_column: str) -> DataFrame:
    """Like :func:`add_file_row_index`, but number rows consecutively across all files in file name order."""
    splits_df, n_splits = materialize_with_count(
        _aggregate_splits(df).withColumn("path", decode_file_uri(col(FILE_URI))),
        "splits",
    )
    offsets_df = number_rows(
        splits_df, ["path", SPLIT_START], "before", weight=col("size"), n_rows=n_splits
    )
    return _apply_split_offsets(df, offsets_df, index_column)


def _aggregate_splits(df: DataFrame) -> DataFrame:
    return df.groupBy(FILE_URI, SPLIT_START).agg(
        F.min(_SERIAL).alias("first"), count("*").alias("size")
    )


def _apply_split_offsets(
    df: DataFrame, splits_df: DataFrame, index_column: str
) -> DataFrame:
    offsets_df = splits_df.select(
        FILE_URI, SPLIT_START, (col("before") - col("first")).alias("__shift")
    )
    joined_df = join_lookup(df, offsets_df, [FILE_URI, SPLIT_START])
    return joined_df.withColumn(index_column, col(_SERIAL) + col("__shift")).drop(
        SPLIT_START, _SERIAL, "__shift"
    )
