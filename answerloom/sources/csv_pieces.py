"""Split large CSV files on record boundaries in parallel, allowing for line breaks in quoted fields.

Whether a chunk of lines starts inside a quoted field depends on the preceding chunks, so each chunk is profiled for
both cases. Only these statistics, a few numbers per chunk, are shuffled. They determine the byte offset and index of
each chunk's first record. A record that spans a chunk boundary is then read directly from the file by the task for
the chunk in which it starts.
"""

import codecs
import re
from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from answerloom.functions import csv_text
from answerloom.sources.file_table import LOCATION_COLUMNS, FileTable
from answerloom.sources.line_chunks import map_chunks
from answerloom.storage.task_files import Stretch

_RECORD = re.compile(csv_text.RECORD_PATTERN.encode())
_CLOSED_FIELDS = re.compile(csv_text.CLOSED_FIELDS_PATTERN.encode())
_CHUNK_STATS_COLUMNS = {
    **dict.fromkeys(["is_utf8", "opens", "stays_open"], "boolean"),
    **dict.fromkeys(
        ["n_if_outside", "n_if_inside", "leading_bytes", "continued_bytes"], "long"
    ),
}


def profile_chunks(
    files: FileTable, file_filter: Column, chunk_bytes: int
) -> DataFrame:
    """Return one row per chunk of the matching files, with its file columns, byte offset ``split`` and statistics."""
    return map_chunks(
        files,
        file_filter,
        chunk_bytes,
        examine_chunk,
        ", ".join(map(" ".join, _CHUNK_STATS_COLUMNS.items())),
    )


def cut_into_pieces(chunks: DataFrame) -> DataFrame:
    """Convert the output of :func:`profile_chunks` into record-aligned byte ranges for :func:`read_piece`.

    Each range spans ``begin`` to ``end`` and is preceded by ``n_before`` records. All but the first also need the
    header bytes from ``header_begin`` to ``header_end``. A file found to be invalid yields one row with its ``fault``.
    """
    file_columns = chunks.drop("split", *_CHUNK_STATS_COLUMNS).columns
    file_window = Window.partitionBy(
        *(name for name in file_columns if name not in LOCATION_COLUMNS)
    ).orderBy("split")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens, stays_open, n_flips, n_begun, begin = map(
        col, ("opens", "stays_open", "n_flips", "n_begun", "begin")
    )

    # Each chunk either resets the quote state (same result in both cases), preserves it, or toggles it.
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + n_flips), ignorenulls=True
    ).over(running_window)
    starts_in_quotes = lag("ends_open", default=False).over(file_window)
    fault = (
        when(~F.min("is_utf8").over(full_window), "bad_encoding")
        .when(F.max("n_if_outside").over(full_window) == 0, "no_header")
        .when(last("ends_open").over(full_window), "open_quote")
    )
    is_first = row_number().over(file_window) == 1
    byte_ranges = (
        chunks.withColumn("n_flips", count_if(opens & ~stays_open).over(running_window))
        .withColumn(
            "ends_open", (coalesce(last_reset, lit(0)) + n_flips).bitwiseAND(1) == 1
        )
        .withColumn(
            "n_begun",
            when(starts_in_quotes, col("n_if_inside")).otherwise(col("n_if_outside")),
        )
        .withColumn(
            "begin",
            col("split") + when(starts_in_quotes, col("continued_bytes")).otherwise(0),
        )
        .withColumns({"fault": fault, "is_first": is_first})
        .filter(when(col("fault").isNull(), n_begun > 0).otherwise(col("is_first")))
        .withColumn("end", coalesce(lead(begin).over(file_window), "size"))
    )
    header_end = first(
        when(n_begun > 1, begin + col("leading_bytes")).otherwise(col("end"))
    ).over(running_window)
    return byte_ranges.select(
        *file_columns,
        begin,
        "end",
        greatest(F.sum(n_begun).over(running_window) - n_begun - 1, lit(0)).alias(
            "n_before"
        ),
        first(begin).over(running_window).alias("header_begin"),
        header_end.alias("header_end"),
    )


def read_piece(opened: Stretch, piece: dict) -> Iterator[dict]:
    """Read a byte range as standalone CSV ``content``. If the row has no ``begin``, read the whole file."""
    if piece.get("begin") is None:
        yield {"content": opened.between(0, opened.size)}
        return
    needs_header = piece["begin"] > piece["header_begin"]
    header = (
        opened.between(piece["header_begin"], piece["header_end"]) + b"\n"
        if needs_header
        else b""
    )
    # The parser strips one leading BOM, so prepend one to preserve a U+FEFF that is part of the first column name.
    yield {
        "content": codecs.BOM_UTF8
        + header
        + opened.between(piece["begin"], piece["end"])
    }


def examine_chunk(text: bytes) -> dict:
    """Compute a chunk's statistics for both initial states: outside and inside a quoted field.

    For each state, report how many records start in the chunk, the offset of the first record end, and whether the
    chunk ends inside quotes. The two scans agree after their first shared record boundary, so the second stops there.
    """
    record_ends = [record.end() for record in _RECORD.finditer(text)]
    ends_in_quotes = not _CLOSED_FIELDS.fullmatch(
        text, record_ends[-2] if len(record_ends) > 1 else 0
    )
    quoted = b'"' + text
    stats = {
        "is_utf8": _is_utf8(text),
        "n_if_outside": len(record_ends),
        "leading_bytes": record_ends[0] if record_ends else None,
        "opens": ends_in_quotes,
        "continued_bytes": _RECORD.match(quoted).end() - 1,
    }
    for n_started, record in enumerate(_RECORD.finditer(quoted)):
        end = record.end() - 1
        n_ended = bisect(record_ends, end)
        if n_ended and record_ends[n_ended - 1] == end < len(text):
            return stats | {
                "n_if_inside": n_started + len(record_ends) - n_ended,
                "stays_open": ends_in_quotes,
            }
    return stats | {
        "n_if_inside": n_started,
        "stays_open": not _CLOSED_FIELDS.fullmatch(record[0]),
    }


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True
