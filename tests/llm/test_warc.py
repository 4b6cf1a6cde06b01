"""Tests for WARC processing. All pages and records are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser

import pytest

from answerloom.llm.html_text import Page, parse_page
from answerloom.llm.warc import derive_records, read_warc, write_warc
from tests.llm.corpus import documents

HTML_CONTENT_TYPE = "Content-Type: text/html; charset=utf-8"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(record_id, body, *http_headers, warc_type="response", payload=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2020-02-02T00:00:00Z\r\nWARC-Target-URI: https://example.org/{record_id}\r\n"
        "X-Note: folded\r\n over lines\r\nX-Note: again\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(payload or body)}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def opened(record):
    """Parse a WARC record into headers and content block, verifying the declared length and digest."""
    warc_header, _, remainder = record.removeprefix(b"WARC/1.1\r\n").partition(
        b"\r\n\r\n"
    )
    headers = BytesHeaderParser().parsebytes(warc_header)
    block = remainder.removesuffix(b"\r\n\r\n")
    assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return headers, block


def collect_derived_records(spark, records, **options):
    records_df = documents(spark, enumerate(records), "number int, record binary")
    return (
        derive_records(records_df, key_column="number", **options)
        .orderBy("key", "warc_type")
        .collect()
    )


@pytest.mark.parametrize(
    ("html", "page"),
    [
        (
            "<TITLE>A &amp; B</title><p>one <b>t</b>wo<br>three",
            Page("A & B\none two\nthree", "A & B"),
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><!DOCTYPE x>1 < 2',
            Page("1 < 2"),
        ),
        (
            "<a title='>' href=\"/x?a=1&amp;b\">link</a> <a href=y>\n2</a>",
            Page("link 2", None, ("/x?a=1&b", "y")),
        ),
        ("shown<script>never closed", Page("shown")),
        ("<a " * 100_000, Page("")),
    ],
    ids=["blocks", "hidden", "links", "unclosed", "hostile"],
)
def test_parse_page_extracts_visible_text(html, page):
    assert parse_page(html) == page


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    body = "<title>Caf\N{LATIN SMALL LETTER E WITH ACUTE}</title><a href='/next'>more</a>".encode()
    rows = collect_derived_records(
        spark,
        [response(1, body, HTML_CONTENT_TYPE, "Set-Cookie: a", "Set-Cookie: b")] * 2,
    )
    (conversion_headers, text), (metadata_headers, metadata) = (
        opened(row.record) for row in rows[:2]
    )
    metadata = json.loads(metadata)
    assert text.decode() == "Caf\N{LATIN SMALL LETTER E WITH ACUTE}\nmore"
    for headers, warc_type in (
        (conversion_headers, "conversion"),
        (metadata_headers, "metadata"),
    ):
        header_values = [
            headers[f"WARC-{name}"]
            for name in ("Type", "Refers-To", "Target-URI", "Date")
        ]
        assert header_values == [
            warc_type,
            "<urn:test:1>",
            "https://example.org/1",
            "2020-02-02T00:00:00Z",
        ]
    assert (
        metadata["conversion"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    assert metadata["warc"]["headers"][4:6] == [
        ["X-Note", "folded over lines"],
        ["X-Note", "again"],
    ]
    assert metadata["http"]["headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert (metadata["digests"]["payload"], metadata["page"]["links"]) == (
        sha1(body),
        ["/next"],
    )
    assert [row.record for row in rows[:2]] == [row.record for row in rows[2:]]


def test_payloads_are_fully_dechunked_decompressed_and_decoded(spark):
    gzipped_body = gzip.compress(b"<p>inflated")
    chunked_body = b"3\r\n<p>\r\n4;x\r\nsent\r\n0\r\n\r\n"
    cases = {
        response(
            0,
            chunked_body,
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            payload=b"<p>sent",
        ): "sent",
        response(
            1, gzipped_body, HTML_CONTENT_TYPE, "Content-Encoding: gzip"
        ): "inflated",
        response(
            2, b"<meta charset=latin-1>\xe9", "Content-Type: text/html"
        ): "\N{LATIN SMALL LETTER E WITH ACUTE}",
        response(
            3, b" <p>\xff", "Content-Type: text/plain; charset=unheard-of"
        ): " <p>\N{REPLACEMENT CHARACTER}",
        response(4, b"", HTML_CONTENT_TYPE): "",
        response(5, b"<p>line" * 200_000, HTML_CONTENT_TYPE): "\n".join(
            ["line"] * 200_000
        ),
        response(
            6, zlib.compress(b"wrapped"), HTML_CONTENT_TYPE, "Content-Encoding: deflate"
        ): "wrapped",
        response(
            7,
            zlib.compress(b"bare", wbits=-zlib.MAX_WBITS),
            HTML_CONTENT_TYPE,
            "Content-Encoding: deflate",
        ): "bare",
        response(8, b"", HTML_CONTENT_TYPE, "Content-Encoding: gzip"): "",
        response(9, "<p>marked".encode("utf-16"), HTML_CONTENT_TYPE): "marked",
        response(
            10, b"5 \x80", "Content-Type: text/html; charset=ISO-8859-1"
        ): "5 \N{EURO SIGN}",
    }
    conversions = [
        row
        for row in collect_derived_records(spark, cases)
        if row.warc_type == "conversion"
    ]
    assert [opened(row.record)[1].decode() for row in conversions] == list(
        cases.values()
    )
    assert all(row.source_digests_match for row in conversions)


def test_conversion_contains_full_text_or_reports_error(spark):
    plain_text = "Content-Type: text/plain"
    chunked = "Transfer-Encoding: chunked"
    html_no_charset = "Content-Type: text/html"
    cyrillic = "\N{CYRILLIC CAPITAL LETTER DE}\N{CYRILLIC SMALL LETTER A}"
    late_charset_html = f"<!-- <meta charset=big5> {'.' * 5000} --><meta name=x content='charset=gbk'><meta charset=koi8-r>"
    cases = {
        (
            b"<title>T</title><p>one</p><svg><title/></svg><p>two<script src='a.js'/>!",
            HTML_CONTENT_TYPE,
        ): ("T\none\ntwo!", None),
        (b"A first line\r\nand a second", plain_text, chunked): (
            "A first line\r\nand a second",
            None,
        ),
        (b"A\r\nstored body that was joined", plain_text, chunked): (
            "A\r\nstored body that was joined",
            None,
        ),
        (b"3\r\none\r\n9\r\n two", plain_text, chunked): ("one two", "payload_cut_off"),
        (b"3\r\none\r\n", plain_text, chunked): ("one", "payload_cut_off"),
        (b"3\r\none\r\n and the rest", plain_text, chunked): (
            "one and the rest",
            "bad_chunks",
        ),
        (
            gzip.compress(b"first ") + gzip.compress(b"second"),
            plain_text,
            "Content-Encoding: gzip",
        ): ("first second", None),
        (b"Write <meta charset=utf-16> there.", plain_text): (
            "Write <meta charset=utf-16> there.",
            None,
        ),
        (b"<meta charset=utf-16>ASCII", html_no_charset): ("ASCII", None),
        ((late_charset_html + cyrillic).encode("koi8-r"), html_no_charset): (
            cyrillic,
            None,
        ),
        (b"caf\xe9", HTML_CONTENT_TYPE): (
            "caf\N{REPLACEMENT CHARACTER}",
            "replaced_bytes",
        ),
        (b" <!DOCTYPE html><p>sniffed",): ("sniffed", None),
        (b"1 < 2",): ("1 < 2", None),
    }
    rows = collect_derived_records(
        spark, [*(response(1, *case) for case in cases), response(2, b"\x89PNG\0")]
    )
    actual = [
        (opened(row.record)[1].decode(), row.problem)
        for row in rows
        if row.warc_type == "conversion"
    ]
    assert (actual, rows[-1].problem) == (list(cases.values()), "no_content_type")


@pytest.mark.parametrize(
    ("bound", "problems"),
    [(99, ["inflates_too_far"]), (100, [None] * 2), (None, [None] * 2)],
)
def test_decompression_limit_can_be_set_or_disabled(spark, bound, problems):
    record = response(
        1, gzip.compress(b"x" * 50) * 2, HTML_CONTENT_TYPE, "Content-Encoding: gzip"
    )
    assert [
        row.problem
        for row in collect_derived_records(spark, [record], max_inflated_bytes=bound)
    ] == problems


def test_malformed_records_are_reported_without_failing_job(spark):
    truncated_gzip = gzip.compress(b"<p>the rest of this page never arrived")[:30]
    cases = {
        None: [(None, None, "not_a_record")],
        b"": [(None, None, "not_a_record")],
        b"WARC/1.0\r\n\r\n": [(None, None, "no_content_length")],
        response(1, b"whole body", HTML_CONTENT_TYPE)[:-9]: [(None, None, "cut_off")],
        response(2, b"", warc_type="request"): [],
        response(3, b"\x89PNG", "Content-Type: image/png", payload=b"other"): [
            ("metadata", False, None)
        ],
        response(4, b"plain", HTML_CONTENT_TYPE, "Content-Encoding: gzip"): [
            ("metadata", True, "bad_compression")
        ],
        response(5, truncated_gzip, HTML_CONTENT_TYPE, "Content-Encoding: gzip"): [
            ("metadata", True, "payload_cut_off")
        ],
    }
    actual = [
        (row.warc_type, row.source_digests_match, row.problem)
        for row in collect_derived_records(spark, cases)
    ]
    assert actual == sum(cases.values(), [])
    assert collect_derived_records(spark, []) == []


def test_files_are_split_by_content_length_and_round_trip_byte_for_byte(
    spark, tmp_path
):
    records = [
        response(1, b"\xff\r\n\r\n" + response(2, b"inner"), HTML_CONTENT_TYPE),
        response(3, b"\n", HTML_CONTENT_TYPE),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records))
    members = b"".join(map(gzip.compress, records))
    (tmp_path / "in" / "cut.warc.gz").write_bytes(members + members[:12])
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert sorted(row.record or b"" for row in records_df.collect()) == sorted(
        [b"", *records * 2]
    )
    write_warc(records_df, str(tmp_path / "out"))
    written = (
        gzip.decompress(part.read_bytes())
        for part in sorted(tmp_path.glob("out/part-*.warc.gz"))
    )
    assert b"".join(written) == b"".join(records * 2)
    write_warc(records_df, str(tmp_path / "plain"), compressed=False)
    assert b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("plain/part-*.warc"))
    ) == b"".join(records * 2)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        response(1, b"small", HTML_CONTENT_TYPE),
        response(2, b"large " * 3_000_000, HTML_CONTENT_TYPE),
        response(3, b"", HTML_CONTENT_TYPE),
    ]
    write_warc(
        documents(spark, enumerate(records), "number int, record binary").coalesce(1),
        str(tmp_path / "out"),
    )
    (part,) = tmp_path.glob("out/part-*.warc.gz")
    members, remainder = [], part.read_bytes()
    while remainder:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remainder))
        remainder = decompressor.unused_data
    assert [sha1(member) for member in members if member] == list(map(sha1, records))
