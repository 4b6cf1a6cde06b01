"""Data augmentation for the block labeller: render a page's words in random layouts with known article labels.

Training only on a crawl's well-marked pages would teach a model to look for ``<article>``. Here the same sections are
built from semantic tags, class names or generic elements, so that it also learns their order, structure and wording.
"""

import random
import string
from html import escape

# Prefix of every article block. It is a noncharacter, which Unicode reserves for such internal use.
MAIN_MARK = chr(0xFDD0)

# Semantic tags and common class names for each section role.
_ROLE_MARKUP = {
    "content": (
        "article article main",
        "content post entry-content article-body story main-content",
    ),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar breadcrumbs pagination"),
    "footer": ("footer", "footer site-footer copyright"),
    "sidebar": ("aside", "sidebar widget related-posts"),
    "notice": ("", "cookie-notice consent modal banner"),
    "advert": ("", "ad ads advertisement sponsored-content promo"),
    "form": ("form", "newsletter subscribe search"),
    "comments": ("", "comments comment-list discussion"),
    "sharing": ("", "share social-links"),
}
# Boilerplate phrases by section role.
_PHRASES = {
    "menu": "Home|About us|Contact|News|Log in|Next|Previous|Skip to content|Privacy policy|Terms of use",
    "footer": "All rights reserved.|Copyright 2024|\N{COPYRIGHT SIGN} 2021|Powered by|Privacy policy and terms of use",
    "sidebar": "Related articles|Most read|Recent posts|You may also like|Categories|Read more",
    "notice": "We use cookies to improve your experience.|By using this site you accept our cookies.|Enable JavaScript",
    "advert": "Advertisement|Sponsored|Buy now and save|Special offer",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Leave a comment",
    "comments": "Comments|Reply|3 days ago|wrote:|says:|Posted by",
    "sharing": "Share this article|Share|Follow us|Print",
}


class RandomLayout:
    """Generates one synthetic page from ``words``. The output is deterministic for a given seed."""

    def __init__(self, words: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = (
            [escape(word) for word in words]
            if len(words) > 8
            else [self._name() for _ in range(60)]
        )
        # Sampling weights for marking a section with a semantic tag, with a class name, or not at all.
        self._style = self._random.choice(
            [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (2, 2, 1)]
        )
        # Many sites mark up their page template and article, but not their sidebars and comments.
        self._unmarked = ("sidebar", "comments") * self._chance(0.25)

    def page(self) -> str:
        headline = self._text(2, 10)
        before = self._some(
            (self._notice, 0.3),
            (self._header, 0.6),
            (self._menu, 0.7),
            (self._advert, 0.3),
        )
        extras = (
            (self._comments, 0.45),
            (self._sidebar, 0.45),
            (self._advert, 0.2),
            (self._form, 0.2),
        )
        columns = [
            self._some((self._sidebar, 0.2)),
            self._article(headline),
            self._some(*extras, shuffled=True),
        ]
        after = self._some((self._footer, 0.8), (self._notice, 0.15))
        layout_weights = {
            before + "".join(columns) + after: 8,
            before + self._part("content", "".join(columns), tag="main") + after: 4,
            f"{before}<table><tr><td>{'<td>'.join(columns)}</table>{after}": 0.5,
            f"<table><tr><td>{before}<tr><td>{'<td>'.join(columns)}<tr><td>{self._line('footer', 12)}</table>": 1,
            self._part(
                self._random.choice(["form", "sidebar", "menu"]),
                before + "".join(columns) + after,
                True,
            ): 1,
            columns[1]: 1,
            self._flat_page(headline): 1,
        }
        (body,) = self._random.choices(list(layout_weights), layout_weights.values())
        title = self._random.choice(
            [headline, f"{headline} | {self._text(1, 2)}", self._text(0, 4)]
        )
        return f"<title>{title}</title><body>{self._nested(body)}</body>"

    def _flat_page(self, headline: str) -> str:
        """Build a page without containers, where only appearance and position identify the menu and footer."""
        menu_tag, footer_tag = (
            self._random.choice(["p", "div", "center", tag])
            for tag in ("center", "address")
        )
        links = " | ".join(self._link(2) for _ in range(self._random.randint(2, 6)))
        paragraphs = "".join(
            self._paragraph("p", 60) for _ in range(self._random.randint(1, 8))
        )
        footer = f"<{footer_tag}>{self._random.choice(_PHRASES['footer'].split('|'))} {self._sentence(8)}</{footer_tag}>"
        return f"<{menu_tag}>{links}</{menu_tag}><h1>{MAIN_MARK}{headline}</h1>{paragraphs}{footer * (footer_tag != 'p')}"

    def _article(self, headline: str) -> str:
        content = (
            (self._paragraph, 30),
            (self._subheading, 3),
            (self._list, 2),
            (self._table, 1),
            (self._inset, 3),
        )
        boilerplate = (
            self._advert,
            self._sidebar,
            self._form,
            self._sharing,
            self._notice,
            self._hidden,
            self._menu,
        )
        builders, weights = zip(*content, strict=True)
        tag = self._random.choice(["p"] * 7 + ["div", "div", ""])
        max_words = self._random.choice([12, 40, 90, 90])
        parts, boilerplate_rate = [
            self._paragraph(tag, max_words)
        ], self._random.choice([0.05] * 9 + [0.6])
        wrapper = self._random.choice(
            ["{}"] * 10 + ["<div>{}</div>", "<div><div>{}</div></div>"]
        )
        for build in self._random.choices(
            builders, weights, k=self._random.choice([0, 1, 2, 4, 7, 12, 20])
        ):
            parts.append(build(tag, max_words) if build == self._paragraph else build())
            if self._chance(boilerplate_rate):
                parts.append(self._random.choice(boilerplate)(marked=True))
        parts = list(map(wrapper.format, parts))
        if self._chance(0.15):
            parts = [
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, len(parts), 3)
            ]
        header = self._random.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]).format(
            MAIN_MARK + headline
        )
        has_own_header = self._chance(0.15)
        if has_own_header:
            header = self._part(
                "header", header + self._some((self._paragraph, 0.4)), marked=True
            )
        trailing_sections = (
            (self._sharing, 0.15),
            (self._footer, 0.1),
            (self._comments, 0.12),
        )
        inner = (
            self._some((self._menu, 0.05), marked=True)
            + header
            + self._some((self._sharing, 0.08), marked=True)
        )
        inner += self._nested("".join(parts)) + self._some(
            *trailing_sections, marked=True
        )
        return (
            self._part("content", inner, has_own_header)
            if has_own_header or self._chance(0.93)
            else inner
        )

    def _paragraph(self, tag: str = "p", max_words: int = 30) -> str:
        link_suffix = (
            f" {self._link()} {self._text(3, 20)}" if self._chance(0.2) else ""
        )
        text = MAIN_MARK + self._sentence(max_words) + link_suffix
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<hr>"

    def _subheading(self) -> str:
        return self._heading(MAIN_MARK + self._text(1, 7))

    def _heading(self, inner: str) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.randint(2, 6), inner)

    def _list(self) -> str:
        list_tag, item_tags = self._random.choice(
            [("ul", ["li"]), ("ol", ["li"]), ("dl", ["dt", "dd"])]
        )
        tags = item_tags * self._random.randint(1, 5)
        items = (
            f"<{tag}>{MAIN_MARK}{self._text(1, 14)} {self._some((self._link, 0.1))}</{tag}>"
            for tag in tags
        )
        return f"<{list_tag}>{''.join(items)}</{list_tag}>"

    def _table(self) -> str:
        cell_tags = ["th", *["td"] * self._random.randint(1, 3)]
        rows = (
            "<tr>" + "".join(f"<{tag}>{MAIN_MARK}{self._text(1, 3)}" for _ in range(3))
            for tag in cell_tags
        )
        return f"<table>{self._paragraph('caption', 6) * self._chance(0.3)}{''.join(rows)}</table>"

    def _inset(self) -> str:
        tag_pairs = [
            "blockquote p",
            "div blockquote",
            "div pre",
            "figure figcaption",
            "details summary",
            "center p",
        ]
        outer, inner = self._random.choice(tag_pairs).split()
        omit_wrapper = outer == "div" and self._chance(0.7)
        return (
            self._paragraph(inner)
            if omit_wrapper
            else f"<{outer}>{self._paragraph(inner)}</{outer}>"
        )

    def _header(self) -> str:
        template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<h1><a>{}</a></h1>", "<a>{}</a>"]
        )
        tagline = f"<p>{self._text(2, 12)}</p>" * self._chance(0.5)
        return self._part(
            "header",
            template.format(self._text(1, 3)) + tagline + self._some((self._menu, 0.4)),
        )

    def _menu(self, marked: bool = False) -> str:
        return self._part("menu", self._links("menu", 2), marked)

    def _sharing(self, marked: bool = False) -> str:
        return self._part(
            "sharing",
            self._line("sharing", 3) * self._chance(0.4) + self._links("sharing", 1),
            marked,
        )

    def _sidebar(self, marked: bool = False) -> str:
        n_widgets = self._random.choice([1, 1, 1, 2, 3])
        widgets = (
            self._box()
            if n_widgets == 1
            else "".join(f"<div>{self._box()}</div>" for _ in range(n_widgets))
        )
        return self._part("sidebar", widgets, marked)

    def _box(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style[2] == 0 else "div"]
        )
        has_links = self._chance(0.75)
        teasers = (
            self._heading(self._link(8)) * has_links + f"<p>{self._sentence(30)}</p>"
            for _ in range(3)
        )
        teasers_html = "".join(f"<{tag}>{teaser}</{tag}>" for teaser in teasers)
        body = self._random.choice(
            [teasers_html, self._links("sidebar", 8), self._line("sidebar", 50)]
        )
        return self._heading(self._phrase("sidebar", 3)) * self._chance(0.7) + body

    def _comments(self, marked: bool = False) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._style[2] == 0 else "div"]
        )
        has_author = self._chance(0.75)

        def build_comment() -> str:
            author = (
                f"<div><b>{self._text(1, 2)}</b> {self._phrase('comments', 2)}</div>"
                * has_author
            )
            return f"<{tag}>{author}<p>{self._sentence(70)}</p></{tag}>"

        heading = self._heading(self._phrase("comments", 2)) * self._chance(0.7)
        thread = "".join(
            build_comment() for _ in range(self._random.choice([1, 2, 3, 5, 10]))
        )
        return self._part(
            "comments", heading + thread + self._some((self._form, 0.2)), marked
        )

    def _footer(self, marked: bool = False) -> str:
        return self._part(
            "footer",
            self._links("menu", 2) * self._chance(0.5) + self._line("footer", 25),
            marked,
        )

    def _notice(self, marked: bool = False) -> str:
        return self._part(
            "notice", self._line("notice", 30) + self._some((self._link, 0.4)), marked
        )

    def _advert(self, marked: bool = False) -> str:
        return self._part(
            "advert", self._line("advert", 25) + self._some((self._link, 0.4)), marked
        )

    def _form(self, marked: bool = False) -> str:
        return self._part(
            "form",
            f"{self._line('form', 20)}<label>{self._phrase('form', 2)}</label>",
            marked,
        )

    def _hidden(self, marked: bool = True) -> str:
        return f"<div{' hidden' * marked}>{self._line('notice', 40)}</div>"

    def _part(
        self, role: str, inner: str, marked: bool = False, tag: str | None = None
    ) -> str:
        """Wrap a section in the page's markup style.

        ``marked`` forces a semantic tag or class, for sections otherwise indistinguishable from the article.
        """
        tags, classes = (names.split() for names in _ROLE_MARKUP[role])
        weights = (0, 0, 1) if role in self._unmarked else self._style
        markup = self._random.choices(
            ["tag", "class", "class" if marked else "none"], weights
        )[0]
        if role != "content" and markup != "none" and self._chance(0.1):
            inner = f'<div class="content">{inner}</div>'
        if markup == "tag" and tags:
            return "<{0}>{1}</{0}>".format(
                tag or self._random.choice(tags), self._nested(inner)
            )
        class_name = self._name() if markup == "none" else self._random.choice(classes)
        container = self._random.choice(
            ["div", "div", "div", "section" if "<" in inner else "p"]
        )
        return f'<{container} class="{class_name}">{inner if container == "p" else self._nested(inner)}</{container}>'

    def _links(self, role: str, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(role, max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, max_words: int = 4) -> str:
        return f"<a>{self._text(1, max_words)}</a>"

    def _line(self, role: str, max_words: int) -> str:
        text = (
            f"{self._phrase(role, 3)} {self._sentence(max_words) * self._chance(0.7)}"
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _phrase(self, role: str, max_words: int) -> str:
        return (
            self._random.choice(_PHRASES[role].split("|"))
            if self._chance(0.5)
            else self._text(1, max_words)
        )

    def _sentence(self, max_words: int) -> str:
        return self._text(1, max_words) + "." * self._chance(0.8)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        n_words = self._random.randint(min_words, max_words)
        return " ".join(
            [self._words[i % len(self._words)] for i in range(start, start + n_words)]
        )

    def _name(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=5))

    def _nested(self, inner: str) -> str:
        n_levels = self._random.choice([0, 0, 0, 0, 1, 2])
        return "<div>" * n_levels + inner + "</div>" * n_levels

    def _some(self, *options: tuple, shuffled: bool = False, **kwargs: bool) -> str:
        """Sample each ``(builder, probability)`` option independently and concatenate the resulting sections."""
        parts = [
            build(**kwargs)
            for build, probability in options
            if self._chance(probability)
        ]
        return "".join(self._random.sample(parts, len(parts)) if shuffled else parts)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
