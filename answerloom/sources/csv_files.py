"""Read CSV files of any size from storage, compressed or not, with any mix of headers and line endings.

Small files are read whole. Large files are split at record boundaries, so even a single huge file with quoted line
breaks is parsed in parallel. File contents are never shuffled, and a file's records and validation status are the
same either way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from answerloom.functions import csv_text
from answerloom.operators.lookup import join_lookup
from answerloom.sources.csv_contents import HEADER_RECORD_NO, CsvFiles, parse_contents
from answerloom.sources.csv_pieces import cut_into_pieces, profile_chunks, read_piece
from answerloom.sources.file_table import FileTable, read_files
from answerloom.sources.listing import find_files
from answerloom.sources.packing import unpack
from answerloom.storage.scratch import materialize_measured

MAX_WHOLE_FILE_BYTES = 8 << 20
PIECE_BYTES = 1 << 20


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    null_tokens: tuple[str, ...] = csv_text.NULL_TOKENS,
    **options: int,
) -> CsvFiles:
    """Parse files from directories or glob patterns in name order. ``options`` are passed to :func:`parse_files`."""
    return parse_files(find_files(spark, *paths), "file_name", null_tokens, **options)


def parse_files(
    files: FileTable,
    file_column: str,
    null_tokens: tuple[str, ...] = csv_text.NULL_TOKENS,
    *,
    infer_types: bool = True,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    piece_bytes: int = PIECE_BYTES,
) -> CsvFiles:
    """Parse and validate the files, keeping every column. The key ``file_column`` identifies and orders them."""
    files = unpack(files)
    is_large = col("size") > max_whole_file_bytes
    splits = files.rows.filter(~is_large).withColumn("n_before", lit(None).cast("long"))
    n_splits = files.n_files
    if files.largest > max_whole_file_bytes:
        splits = splits.unionByName(
            cut_into_pieces(profile_chunks(files, is_large, piece_bytes)), True
        )
        n_splits += files.n_bytes // piece_bytes
    raw_df = read_files(
        files.deal(splits, n_splits),
        read_piece,
        [*files.keys, "fault", "n_before"],
        "content binary",
    )
    contents = raw_df.withColumn(
        "content", coalesce(col("content").cast("string"), lit(""))
    )

    record_no = col("record_no")
    record_offset = col("n_before")
    parsed = parse_contents(
        contents, null_tokens, infer_types=infer_types, rename_repeats=True
    ).withColumns(
        {
            "verdict": coalesce("fault", "verdict"),
            "record_no": record_no
            + when(
                (record_no > HEADER_RECORD_NO) & (record_offset > 0), record_offset
            ).otherwise(0),
        }
    )
    n_invalid_splits = count_if(
        (col("verdict") == "long_record") & record_offset.isNotNull()
    )
    parsed, counts = materialize_measured(
        parsed.drop("fault"), "csv-records", bad=n_invalid_splits, **CsvFiles.counts()
    )
    if counts.pop("bad"):
        return CsvFiles(
            _propagate_file_errors(parsed, file_column),
            file_column,
            null_tokens,
            **counts,
        ).recounted()
    return CsvFiles(parsed.drop("n_before"), file_column, null_tokens, **counts)


def _propagate_file_errors(parsed: DataFrame, file_column: str) -> DataFrame:
    """Reject the whole file on a ``long_record`` error, which is detected only in the split that contains it."""
    is_invalid_split = (col("verdict") == "long_record") & col("n_before").isNotNull()
    first_error_df = (
        parsed.filter(is_invalid_split)
        .groupBy(file_column)
        .agg(F.min("n_before").alias("broken_at"))
    )
    joined_df = join_lookup(parsed, first_error_df, [file_column], "left")
    should_keep = col("broken_at").isNull() | (
        is_invalid_split & (col("n_before") == col("broken_at"))
    )
    return joined_df.filter(should_keep).drop("n_before", "broken_at")
