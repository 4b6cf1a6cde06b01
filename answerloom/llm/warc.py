"""Derive a metadata record and a plain-text conversion record from each response in a web crawl.

Each derived record references its response in ``WARC-Refers-To``. Ids and dates depend only on the response, so a
retried task writes identical bytes. No shuffle is required.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerloom.columns import column, with_column_evaluated_once
from answerloom.llm.html_text import Page, parse_page
from answerloom.llm.texts import BATCH_BYTES
from answerloom.llm.warc_records import (
    GZIP_MAGIC,
    HTML_TYPES,
    MAX_INFLATED_BYTES,
    MEMBER_END,
    RECORD_END,
    Message,
    decode_text,
    digest_matches,
    compute_digest,
    dechunk_body,
    format_record,
    gzip_member,
    inflate,
    parse_record,
    sniff_type,
    split_records,
)
from answerloom.sinks.part_files import set_part_file_extension
from answerloom.sources.file_table import read_files
from answerloom.sources.listing import find_files
from answerloom.storage.task_files import Stretch

_DERIVED_RECORDS_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, "
    "source_payload_digest string, source_digests_match boolean, problem string, record binary"
)


class _Capture(NamedTuple):
    """A parsed response record. ``page`` is None if the payload is not text or cannot be decoded."""

    http: Message | None
    digests_match: bool | None
    page: Page | None
    problem: str | None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of any size into rows of ``file_name`` and raw ``record``.

    Each file is streamed by a single task. A truncated compressed file ends with a null record, which
    :func:`derive_records` reports.
    """
    files = find_files(spark, path)
    return read_files(
        files.deal(files.rows), _read_file_records, ["file_name"], "record binary"
    )


def write_warc(
    records: DataFrame,
    path: str,
    *,
    compressed: bool = True,
    record_column: str = "record",
) -> None:
    """Write the non-null records to a new directory in which each part file is a complete WARC file.

    Records are compressed individually, as archive tools expect, to allow random access by offset.
    """

    @arrow_udf("binary")
    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if raw is None else gzip_member(raw) for raw in batch.to_pylist()],
            pa.binary(),
        )

    output_df = records.select(
        column(record_column).cast("binary").alias("record")
    ).dropna()
    if compressed:
        output_df = with_column_evaluated_once(
            output_df, "member", compress("record")
        ).select(col("member").alias("record"))
    # The text writer appends a separator to every row, so strip the rows' common suffix and use it as the separator.
    suffix = MEMBER_END if compressed else RECORD_END
    without_suffix = substring("record", lit(1), octet_length("record") - len(suffix))
    output_df.select(without_suffix.cast("string")).write.text(
        path, compression="none", lineSep=suffix.decode()
    )
    set_part_file_extension(
        records.sparkSession, [path], ".warc.gz" if compressed else ".warc"
    )


def derive_records(
    records: DataFrame,
    *,
    max_inflated_bytes: int | None = MAX_INFLATED_BYTES,
    record_column: str = "record",
    key_column: str | None = None,
) -> DataFrame:
    """Return one row per derived record, with the raw ``record``, its main fields, and ``key_column`` as ``key``.

    Every response produces a ``metadata`` record. Its JSON contains all WARC and HTTP headers in order, the declared
    digests and whether they match, the page title and links, and the conversion record's id. HTML and plain-text
    responses also produce that ``conversion`` record, with the full text in UTF-8, even if it is empty. A missing
    content type is sniffed from the body.

    Any loss of text is reported in ``problem``. Truncated or corrupt transfer chunks and undecodable bytes still
    produce a partial conversion. To guard against decompression bombs, payloads that inflate beyond
    ``max_inflated_bytes`` are not converted; if the limit is None, any payload that fits in memory is converted.

    Other record types are skipped. A null, empty or malformed record produces one row that only reports its
    ``problem``; an undecodable payload produces a metadata row with the problem. Duplicate rows produce identical
    output, empty input produces no rows, and other columns are ignored.
    """
    key_columns = [column(key_column).alias("key")] if key_column else []
    source_df = records.select(
        *key_columns, column(record_column).cast("binary").alias("record")
    )
    output_schema = StructType(
        source_df.schema.toNullable().fields[:-1]
        + StructType.fromDDL(_DERIVED_RECORDS_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        rows = (
            row | derived
            for row in input_rows
            for derived in _build_derived_records(
                row["record"] or b"", max_inflated_bytes
            )
        )
        return _to_record_batches(rows, arrow_schema)

    return source_df.mapInArrow(derive_batches, output_schema)


def _build_derived_records(raw: bytes, max_inflated_bytes: int | None) -> list[dict]:
    try:
        source = parse_record(raw)
    except ValueError as error:
        return [{"problem": str(error), "record": None}]
    if source.get("WARC-Type", "").lower() != "response":
        return []
    capture = _parse_response(source, max_inflated_bytes)
    metadata = {"warc": {"version": source.first_line, "headers": source.fields}}
    metadata["digests"] = {
        "block": source.get("WARC-Block-Digest"),
        "payload": source.get("WARC-Payload-Digest"),
        "match": capture.digests_match,
    }
    conversions = []
    if capture.http:
        metadata["http"] = {
            "status_line": capture.http.first_line,
            "headers": capture.http.fields,
        }
    if capture.page:
        text = capture.page.text.encode(errors="replace")
        conversions.append(
            _build_linked_record(
                source, capture, "conversion", "text/plain; charset=utf-8", text
            )
        )
        metadata["page"] = {"title": capture.page.title, "links": capture.page.links}
        metadata["conversion"] = conversions[0]["record_id"]
    block = json.dumps(metadata, separators=(",", ":")).encode()
    return [
        _build_linked_record(source, capture, "metadata", "application/json", block),
        *conversions,
    ]


def _parse_response(source: Message, max_inflated_bytes: int | None) -> _Capture:
    http = Message(source.body) if source.body.startswith(b"HTTP/") else None
    message, payload, problem = (
        (http, *dechunk_body(http)) if http else (source, source.body, None)
    )
    # Crawlers disagree on whether the payload digest is computed before or after dechunking.
    declared_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(declared_digest, payload)
        or digest_matches(declared_digest, message.body),
        digest_matches(source.get("WARC-Block-Digest"), source.body),
    } - {None}
    capture = _Capture(
        http, all(digest_checks) if digest_checks else None, None, problem
    )

    content_type = message.get("Content-Type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return capture
    try:
        content = inflate(
            payload, message.get("Content-Encoding", ""), max_inflated_bytes
        )
        is_html = (media_type or sniff_type(content)) in HTML_TYPES
        text, decode_problem = decode_text(content, content_type, is_html)
        return capture._replace(
            page=parse_page(text) if is_html else Page(text),
            problem=problem or decode_problem,
        )
    except ValueError as error:
        return capture._replace(problem=problem or str(error))


def _build_linked_record(
    source: Message, capture: _Capture, warc_type: str, content_type: str, block: bytes
) -> dict:
    refers_to = source.get("WARC-Record-ID")
    target_uri = source.get("WARC-Target-URI")
    record_id, digest = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>",
        compute_digest(block),
    )
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", refers_to),
        ("WARC-Block-Digest", digest),
        ("Content-Type", content_type),
    ]
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": target_uri,
        "block_digest": digest,
        "source_payload_digest": source.get("WARC-Payload-Digest"),
        "source_digests_match": capture.digests_match,
        "problem": capture.problem,
        "record": format_record(fields, block),
    }


def _read_file_records(opened: Stretch, file: dict) -> Iterator[dict]:
    stream = io.BufferedReader(opened.from_start(), BATCH_BYTES // 4)
    try:
        for record in split_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == GZIP_MAGIC
            else stream
        ):
            yield {"record": record}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record": None}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row["record"] or b"") + 256
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
