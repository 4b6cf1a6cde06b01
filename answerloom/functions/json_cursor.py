"""Incrementally parse JSON documents that do not fit in memory, using the standard library decoder."""

import codecs
import json
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

from answerloom.functions.json_values import make_strict_decoder

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# Longer than any truncated literal, escape or exponent that could be mistaken for an error or a complete value.
_LOOKAHEAD = 16


class JsonCursor:
    """Streaming JSON reader that buffers about ``buffer_bytes`` or one value, whichever is larger.

    Raises ``ValueError`` on invalid JSON or UTF-8.
    """

    def __init__(self, stream: BinaryIO, buffer_bytes: int):
        self._stream = stream
        self._buffer_bytes = buffer_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")()
        self._decoder = make_strict_decoder()
        self._text = self._utf8.decode(
            stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        )
        self._at = 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def value(self) -> Any:
        """Decode the next complete value."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos + _LOOKAHEAD > len(
                    self._text
                ) or error.msg.startswith("Unterminated string")
                if not (may_be_truncated and self._read_on()):
                    raise
            else:
                if end + _LOOKAHEAD <= len(self._text) or not self._read_on():
                    self._at = end
                    return value

    def items(self) -> Iterator[int | str]:
        """Yield each index or key of the next array or object. The caller must consume the corresponding value."""
        closing_bracket = {"[": "]", "{": "}"}[self._take("[{")]
        index = 0
        while self.peek() != closing_bracket:
            if index:
                self._take(",")
            yield index if closing_bracket == "]" else self._key()
            index += 1
        self._take(closing_bracket)

    def require_end(self) -> None:
        if self.peek():
            raise ValueError("the document goes on after its value")

    def _key(self) -> str:
        if self.peek() != '"':
            raise ValueError("a key must be a string")
        key = self.value()
        self._take(":")
        return key

    def _take(self, expected: str) -> str:
        char = self.peek()
        if not char or char not in expected:
            raise ValueError(f"expected one of {expected}")
        self._at += 1
        return char

    def _read_on(self) -> bool:
        """Refill the buffer, growing it geometrically to limit decode retries on large values. Return False at EOF."""
        chunk = self._stream.read(max(self._buffer_bytes, len(self._text) - self._at))
        decoded = self._utf8.decode(chunk, final=not chunk)
        if chunk:
            self._text, self._at = self._text[self._at :] + decoded, 0
        return bool(chunk)
