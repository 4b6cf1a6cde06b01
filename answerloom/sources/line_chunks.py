"""Read text files in parallel as line-aligned chunks. Lines end with LF, CRLF or CR."""

import codecs
import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from answerloom.sources.file_table import FileTable, read_files
from answerloom.storage.task_files import Stretch

_LINE_END = re.compile(rb"\r\n?|\n")
_SEARCH_BYTES = 8 << 10


def read_chunks(files: FileTable, file_filter: Column, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk of the matching files, with its file columns, byte offset ``split`` and ``text``.

    Each chunk contains the lines that start within its range of ``chunk_bytes`` bytes. A file's BOM is excluded.
    """
    chunks = map_chunks(
        files, file_filter, chunk_bytes, lambda text: {"text": text}, "text binary"
    )
    return chunks.withColumn("text", col("text").cast("string"))


def map_chunks(
    files: FileTable,
    file_filter: Column,
    chunk_bytes: int,
    func: Callable[[bytes], dict],
    ddl: str,
) -> DataFrame:
    """Like :func:`read_chunks`, but apply ``func`` within the task and return its ``ddl`` columns instead of text."""

    def read_chunk(opened: Stretch, file: dict) -> Iterator[dict]:
        split_end = file["split"] + chunk_bytes
        start = _find_next_line_start(opened, file["split"], split_end)
        if start < split_end:
            text = opened.between(
                start, _find_next_line_start(opened, split_end, opened.size)
            )
            text_without_bom = text if start else text.removeprefix(codecs.BOM_UTF8)
            yield {"split": start + len(text) - len(text_without_bom)} | func(
                text_without_bom
            )

    split_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(chunk_bytes)
    )
    splits = files.rows.filter(file_filter).withColumn("split", explode(split_offsets))
    repartitioned = files.deal(splits, files.n_files + files.n_bytes // chunk_bytes)
    return read_files(repartitioned, read_chunk, splits.columns, ddl)


def _find_next_line_start(opened: Stretch, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if the search reaches it without a match."""
    if not offset:
        return 0
    for block_start in range(offset - 1, min(limit, opened.size), _SEARCH_BYTES):
        line_end = _LINE_END.search(
            opened.between(block_start, block_start + _SEARCH_BYTES + 1)
        )
        if line_end and line_end.start() < _SEARCH_BYTES:
            return block_start + line_end.end()
    return limit
