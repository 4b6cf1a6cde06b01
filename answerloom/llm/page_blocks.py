"""Parse a web page into a sequence of leaf text blocks, each with its DOM path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML element categories: block-level, void, raw text, and skipped (no readable prose).
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul"
).split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Page section roles, and the keywords that commonly identify them in tags, classes, ids and ARIA roles.
ROLES = {
    "content": r"article|content(?!info)|\b(?:main|post|entry|story|prose)\b",
    "header": r"header|masthead|topbar|\b(?:brand|branding|hdr|logo)\b",
    "menu": r"\bnav|nav\b|menu|breadcrumb|pagina|toolbar|\b(?:crumbs|pager|skip|tags|toc)\b",
    "footer": r"footer|contentinfo|copyright|colophon|\b(?:foot|ftr|legal|imprint)\b",
    "sidebar": r"sidebar|aside|complementary|widget|related|recommend|popular|trending|\b(?:side|rail)\b",
    "notice": r"cookie|consent|gdpr|notice|popup|modal|overlay|dialog|disclaimer|paywall|\b(?:alert|banner)\b",
    "advert": r"advert|adsby|sponsor|promo|\bad(?:s|box|slot|unit)?\b",
    "form": r"newsletter|signup|login|\b(?:form|search|subscribe|subscription)\b",
    "comments": r"comment(?!ar)|disqus|discussion|\b(?:reply|replies|respond|responses)\b",
    "sharing": r"social|\b(?:share|sharing)\b",
}
TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(BLOCK_TAGS)}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate([*ROLES, "hidden"])}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unterminated constructs match to the end of the page, so no input causes backtracking.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_ROLE_PATTERN = re.compile(
    "|".join(f"(?P<{role}>{pattern})" for role, pattern in ROLES.items())
)
# Classes such as has-sidebar or tag-cookies do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``tags`` and ``roles`` are bitmasks accumulated along its path from the root.

    ``inner_roles`` is like ``roles`` but resets at each content element. ``block`` is the enclosing block element of an
    inline element. ``is_marked`` is true if the element has a role other than content, and ``marked`` is the nearest
    such ancestor. ``n_chars`` and ``n_linked`` count the characters and link characters in all contained blocks.
    ``hides_words`` flags hidden inline elements, whose text could not be removed by block-level classification.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    tags: int = 0
    roles: int = 0
    inner_roles: int = 0
    block: "Element | None" = field(default=None, repr=False)
    marked: "Element | None" = field(default=None, repr=False)
    is_marked: bool = False
    is_linked: bool = False
    is_unseen: bool = False
    hides_words: bool = False
    n_chars: int = 0
    n_linked: int = 0
    holds_headline: bool = False


class TextBlock(NamedTuple):
    """``element`` is the text's lowest common ancestor. ``valley`` is the minimum depth since the previous block."""

    text: str
    n_linked: int
    element: Element
    valley: int


class BlockPage(NamedTuple):
    title: str
    blocks: list[TextBlock]


def parse_blocks(html: str) -> BlockPage:
    """Split a page at its block-level tags, in linear time even for deeply nested or malformed HTML.

    Character references are decoded, whitespace and line breaks collapse to one space, and empty blocks are dropped.
    """
    leading_text, *parts = _MARKUP_PATTERN.split(
        html.removeprefix("\N{BYTE ORDER MARK}")
    )
    builder, title = _TreeBuilder(), ""
    builder.add_text(leading_text)
    for raw_tag, raw_text, closing_slash, tag, attributes, text in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1), strict=True
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and not title and raw_tag.lower() == "title":
            title = " ".join(_decode_entities(raw_text).split())
        if text:
            builder.add_text(text)
    return BlockPage(title, builder.finish())


class _TreeBuilder:
    """Tracks the stack of open elements and buffers the text seen since the last block tag."""

    def __init__(self):
        self._top = Element("body")
        self._n_open: Counter[str] = Counter()
        self._blocks: list[TextBlock] = []
        self._pieces: list[str] = []
        self._n_linked = self._valley = self._entered_at = 0
        self._holder: Element | None = None
        self._shallowest = self._top

    def open(self, tag: str, attributes: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
            self._end_nearest(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        is_self_closing = (
            attributes.endswith("/") and tag not in TAG_BITS and tag != "a"
        )
        if not (
            tag in _VOID_TAGS or is_self_closing or tag in ("html", "head", "body")
        ):
            self._top = _create_child(self._top, tag, _infer_role_mask(tag, attributes))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
        # An inline end tag, such as </span> or </a>, cannot close block elements opened inside it.
        crosses_blocks = tag in TAG_BITS or tag in _SKIPPED_TAGS
        while (
            self._n_open[tag]
            and (crosses_blocks or self._top.block)
            and self._pop() != tag
        ):
            pass

    def add_text(self, text: str) -> None:
        if self._top.is_unseen or self._top.hides_words:
            return
        self._pieces.append(text := _decode_entities(text))
        if text and not text.isspace():
            if self._holder is None:
                self._shallowest, self._entered_at = self._top, self._valley
            self._holder, self._valley = self._shallowest, self._shallowest.depth
            self._n_linked += len(text) * self._top.is_linked

    def finish(self) -> list[TextBlock]:
        self._end_block()
        while self._top.parent:
            self._pop()
        return self._blocks

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            block = TextBlock(
                text, min(self._n_linked, len(text)), self._holder, self._entered_at
            )
            self._blocks.append(block)
            self._top.n_chars += len(text)
            self._top.n_linked += block.n_linked
        self._pieces, self._n_linked, self._holder = [], 0, None

    def _end_nearest(self, tags: tuple[str, ...]) -> None:
        while self._top.tag in tags or (self._top.block or self._top).tag in tags:
            self._pop()

    def _pop(self) -> str:
        closed = self._top
        self._top = parent = closed.parent
        self._n_open[closed.tag] -= 1
        parent.n_chars += closed.n_chars
        parent.n_linked += closed.n_linked
        parent.holds_headline |= closed.holds_headline
        self._valley = min(self._valley, parent.depth)
        if closed is self._shallowest:
            self._shallowest = parent
        return closed.tag


def _create_child(parent: Element, tag: str, roles: int) -> Element:
    is_content = roles == ROLE_BITS["content"]
    return Element(
        tag,
        parent,
        parent.depth + (tag in TAG_BITS),
        parent.tags | TAG_BITS.get(tag, 0),
        parent.roles | roles,
        roles if is_content else parent.inner_roles | roles,
        block=None if tag in TAG_BITS else parent.block or parent,
        marked=parent if parent.is_marked else parent.marked,
        is_marked=bool(roles) and not is_content,
        is_linked=parent.is_linked or tag == "a",
        is_unseen=parent.is_unseen or tag in _SKIPPED_TAGS,
        hides_words=tag not in TAG_BITS
        and (parent.hides_words or bool(roles & ROLE_BITS["hidden"])),
        holds_headline=tag == "h1",
    )


def _infer_role_mask(tag: str, attributes: str) -> int:
    if not attributes and len(tag) <= 2:
        return 0
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids: they are slugs of the heading text and can contain arbitrary words.
    element_id = "" if tag[0] == "h" and tag[1:].isdigit() else values.get("id", "")
    names = " ".join(
        [
            tag,
            _IGNORED_CLASS_PATTERN.sub("", values.get("class", "")),
            element_id,
            values.get("role", ""),
        ]
    )
    roles = {
        match.lastgroup
        for match in _ROLE_PATTERN.finditer(
            " ".join(_WORD_PATTERN.findall(names)).lower()
        )
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        roles.add("hidden")
    return sum(map(ROLE_BITS.get, roles))


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points have at most seven.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
