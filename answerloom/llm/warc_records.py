"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

HTML_TYPES = ("text/html", "application/xhtml+xml")
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
MEMBER_END = b"\0"
# Default decompressed size limit. Larger payloads are reported as errors instead of exhausting the task's memory.
MAX_INFLATED_BYTES = 128 << 20

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*+(?:;[^\r\n]*+)?(?:\r?\n|\r?\Z)")
_CHUNK_END = re.compile(rb"\r?\n|\r?\Z")
_CHARSET = re.compile(rb"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# Comments and scripts are matched only so that the search skips them.
_CHARSET_DECLARATION = re.compile(
    rb"<!--.*?(?:-->|\Z)|<script\b[^>]*+(?<!/)>.*?(?:</script|\Z)|(<meta\b[^<>]*+|\A<\?xml[^<>]*+)",
    re.IGNORECASE | re.DOTALL,
)
_META_NAME_OR_PROPERTY = re.compile(rb"\s(?:name|property)\s*=", re.IGNORECASE)
_MARKUP_START = re.compile(rb"(?:\xef\xbb\xbf)?\s*<[!?a-zA-Z]")
_BINARY_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1a]")
# Maps declared charsets to the supersets that browsers use to decode them.
_CHARSET_ALIASES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class Message:
    """A start line, header fields and a body: the format shared by WARC records and HTTP responses."""

    def __init__(self, raw: bytes):
        header_end = _HEADER_END.search(raw)
        header, self.body = (
            (raw[: header_end.start()], raw[header_end.end() :])
            if header_end
            else (raw, b"")
        )
        first_line, *lines = _HEADER_FOLD.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        self.first_line = first_line.strip()
        self.fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header with this name (case-insensitive)."""
        return self._by_name.get(name.lower(), default)

    def content_length(self) -> int | None:
        value = self.get("Content-Length", "")
        return int(value) if value.isdecimal() and len(value) < 19 else None


def parse_record(raw: bytes) -> Message:
    """Parse a record and trim its body to the content block. Raises ``ValueError`` with an error code if malformed."""
    record = Message(raw)
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not_a_record")
    if (length := record.content_length()) is None:
        raise ValueError("no_content_length")
    if len(record.body) < length:
        raise ValueError("cut_off")
    if not record.get("WARC-Record-ID"):
        raise ValueError("no_record_id")
    record.body = record.body[:length]
    return record


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields without a value."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), RECORD_END, block, RECORD_END])


def gzip_member(record: bytes) -> bytes:
    """Gzip one record. An empty member is appended to very large ones so the output always ends in ``MEMBER_END``."""
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (
        member if member.endswith(MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by ``Content-Length``. Malformed data is yielded as is, never dropped."""
    header_lines: list[bytes] = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            header_lines = []
            length = Message(header).content_length() or 0
            block = b"".join(_read_up_to(stream, length))
            yield header + block + (RECORD_END if len(block) == length else b"")
    if header_lines:
        yield b"".join(header_lines)


def _read_up_to(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length and (chunk := stream.read(min(length, 1 << 20))):
        length -= len(chunk)
        yield chunk


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a labelled hex or Base32 digest. Return None for a missing digest or unknown algorithm."""
    label, _, value = (declared_digest or "").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.lower() == actual.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(actual).decode().rstrip("=")


def dechunk_body(response: Message) -> tuple[bytes, str | None]:
    """Decode an HTTP response's chunked transfer encoding. Return the body and an error code, if any.

    Some crawlers store the body already dechunked, so a body that does not start with a valid chunk is returned as is.
    """
    body, chunks, offset = response.body, [], 0
    if not body or "chunked" not in response.get("Transfer-Encoding", "").lower():
        return body, None
    while (size_line := _CHUNK_SIZE.match(body, offset)) and (
        chunks or size_line[0].endswith(b"\n")
    ):
        if not (size := int(size_line[1], 16)):
            is_unchunked = not chunks and body[size_line.end() :].strip()
            return body if is_unchunked else b"".join(chunks), None
        if not (
            terminator := _CHUNK_END.match(body, min(size_line.end() + size, len(body)))
        ):
            break
        chunks.append(body[size_line.end() : terminator.start()])
        if (offset := terminator.end()) == len(body):
            return b"".join(chunks), "payload_cut_off"
    return (
        (b"".join([*chunks, body[offset:]]), "bad_chunks") if chunks else (body, None)
    )


def inflate(payload: bytes, content_encoding: str, max_bytes: int | None) -> bytes:
    """Decode a ``Content-Encoding``, including multi-member gzip. Raises ``ValueError`` with an error code on failure."""
    if (encoding := content_encoding.lower()) in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown_content_encoding")
    inflated = bytearray()
    while payload.strip(b"\0\r\n"):
        # Many servers send raw ``deflate`` data without the zlib header.
        has_zlib_header = (
            payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
        )
        is_raw_deflate = (
            encoding == "deflate"
            and not has_zlib_header
            and not payload.startswith(GZIP_MAGIC)
        )
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        try:
            inflated += decompressor.decompress(
                payload, 0 if max_bytes is None else max_bytes + 1 - len(inflated)
            )
        except zlib.error:
            raise ValueError("bad_compression") from None
        if max_bytes is not None and len(inflated) > max_bytes:
            raise ValueError("inflates_too_far")
        if not decompressor.eof:
            raise ValueError("payload_cut_off")
        payload = decompressor.unused_data
    return bytes(inflated)


def sniff_type(content: bytes) -> str:
    """Infer the media type of a body that declares none. Raises ``ValueError`` if it does not look like text."""
    if _BINARY_BYTE.search(content):
        raise ValueError("no_content_type")
    return HTML_TYPES[0] if _MARKUP_START.match(content) else "text/plain"


def decode_text(
    content: bytes, content_type: str, is_html: bool
) -> tuple[str, str | None]:
    """Decode a body using, in order of precedence, its byte-order mark, header charset, markup charset or UTF-8.

    Undecodable bytes are replaced with U+FFFD and reported with the error code ``replaced_bytes``.
    """
    try:
        charset = _detect_charset(content, content_type, is_html)
        text = content.decode(charset, "replace")
    except (LookupError, UnicodeError):
        charset, text = "utf-8", content.decode("utf-8", "replace")
    is_lossy = (
        "\N{REPLACEMENT CHARACTER}" in text
        and content.decode(charset, "ignore") != text
    )
    return text, "replaced_bytes" if is_lossy else None


def _detect_charset(content: bytes, content_type: str, is_html: bool) -> str:
    if content.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    tags = (
        match[1]
        for match in _CHARSET_DECLARATION.finditer(content if is_html else b"")
        if match[1]
    )
    markup_matches = (
        _CHARSET.search(tag) for tag in tags if not _META_NAME_OR_PROPERTY.search(tag)
    )
    header_match = _CHARSET.search(content_type.encode())
    charset_match = header_match or next(filter(None, markup_matches), None)
    name = codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    # Markup that was readable as ASCII cannot be UTF-16, regardless of what it declares.
    return (
        "utf-8"
        if name.startswith("utf-16") and not header_match
        else _CHARSET_ALIASES.get(name, name)
    )
