"""Extract the visible text, title and links from an HTML page in a single pass."""

import re
from html import unescape
from typing import NamedTuple

# The HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Unclosed markup matches to the end of the page, so no input causes backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|template|title)(?=[\s/>])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)
        | /?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)


class Page(NamedTuple):
    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def parse_page(html: str) -> Page:
    """Parse HTML into its text, title and links.

    The text is the title followed by one line per block, with entities unescaped and whitespace collapsed.
    """
    leading_text, *parts = _MARKUP_PATTERN.split(html)
    title, links, lines = None, [], [[leading_text]]
    for hidden_tag, content, tag, attributes, text in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1), strict=True
    ):
        tag_name = (tag or hidden_tag or "").lower()
        if tag_name in _BLOCK_TAGS:
            lines.append([])
        elif tag_name == "a" and (href := _HREF_PATTERN.search(attributes)):
            links.append(unescape(href[href.lastindex]))
        elif tag_name == "title" and hidden_tag and title is None:
            title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    visible_lines = (title, *(_normalize_text("".join(line)) for line in lines if line))
    return Page("\n".join(filter(None, visible_lines)), title, tuple(links))


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
