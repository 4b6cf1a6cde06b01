"""Synthetic web pages for tests, with layouts written independently of the training layouts."""

TITLE = "Harbour bridge reopens after a year of repairs"
ARTICLE_PARAGRAPHS = [
    "The old harbour bridge carried its first cars again on Monday, twelve months after cracks closed it to traffic.",
    "Engineers replaced forty bearings & most of the deck. The work cost less than the council had feared.",
    "Nobody was hurt.",
    "Shop owners on the north bank, who lost a third of their trade, plan a street party for the coming weekend.",
]
_H1 = f"<h1>{TITLE}</h1>"
_BODY = "\n".join(f"<p>{text.replace('&', '&amp;')}</p>" for text in ARTICLE_PARAGRAPHS)
_FIRST, _REST = _BODY.split("\n", 1)
_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Start", "Politics", "Sport", "Weather")
)
_READER_COMMENT = "I drove over it this morning and it is just as bumpy as before, so where did all of our money go?"
_TEASER = (
    "A local baker has won a national prize for a loaf that takes three days to make."
)
_COPYRIGHT = "&copy; 2020 Harbour Gazette. All rights reserved."

# Maps each layout name to (HTML, expected article text blocks).
PAGES = {
    "semantic": (
        f"<header><h1>Harbour Gazette</h1><p>News from the coast since 1901</p></header><nav><ul>{_LINKS}</ul></nav>"
        f"<main><article>{_H1}{_BODY}</article><section id='comments'><h2>2 comments</h2>"
        f"<article><p>{_READER_COMMENT}</p></article><article><p>Well done!</p></article></section></main>"
        f"<aside><h2>Elsewhere</h2><p>{_TEASER}</p></aside><footer>{_COPYRIGHT}</footer>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "classes": (
        f"<div id='cookieBar'>This site stores cookies. <a href=/ok>OK</a></div><div class='topNav'><ul>{_LINKS}</ul>"
        f"</div><div id='page' class='has-sidebar'><div class='post'>{_H1}<div class='entry-content'>{_BODY}</div>"
        f"</div><div class='comment'><p>{_READER_COMMENT}</p></div><div id='sidebar'><p>{_TEASER}</p></div></div>"
        f"<div id='footer'>{_COPYRIGHT}</div>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "anonymous": (
        f"<div class='x1'><ul>{_LINKS}</ul></div><div class='x2'><div class='x3'>{_H1}{_BODY}</div>"
        f"<div class='x4'><h3>Most read</h3><ul>{_LINKS}</ul></div></div><div class='x5'>{_COPYRIGHT}</div>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "table": (
        f"<table><tr><td><ul>{_LINKS}</ul><td>{_H1}{_BODY}<tr><td colspan=2><small>{_COPYRIGHT}</small></table>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "interrupted": (
        f"<article><header>{_H1}</header>{_FIRST}<div class='ad-slot'>Cheap flights to the sun, from nine euros.</div>"
        f"<aside><p>{_TEASER}</p></aside>{_REST}<form><p>Get our letter every Friday.</p><input><button>Go</button>"
        f"</form><footer>Filed under traffic</footer><div class='comments'><p>{_READER_COMMENT}</p></div></article>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "structured": (
        f"<nav>{_LINKS}</nav><main>{_H1}{_FIRST}<h2 id='comments-by-officials'>What changed</h2><ul><li>New lamps"
        "<li>A <a href=/x>cycle</a> lane</ul><blockquote>It will last a century.</blockquote><pre>load =  40 t</pre>"
        f"<table><tr><th>Year<th>Cars<tr><td>2019<td>8000</table>{_REST}</main><footer>{_COPYRIGHT}</footer>",
        [
            TITLE,
            ARTICLE_PARAGRAPHS[0],
            "What changed",
            "New lamps",
            "A cycle lane",
            "It will last a century.",
            "load = 40 t",
        ]
        + ["Year", "Cars", "2019", "8000", *ARTICLE_PARAGRAPHS[1:]],
    ),
    "inside one form": (
        f"<form id='all'><div class='menu'><ul>{_LINKS}</ul></div><div id='content'>{_H1}{_BODY}</div>"
        f"<div class='footer'>{_COPYRIGHT}</div></form>",
        [TITLE, *ARTICLE_PARAGRAPHS],
    ),
    "long thread": (
        f"<div class='story'>{_H1}{_FIRST}</div><ol class='commentlist'>{f'<li><p>{_READER_COMMENT}</p>' * 60}</ol>",
        [TITLE, ARTICLE_PARAGRAPHS[0]],
    ),
    "bare": (_BODY, ARTICLE_PARAGRAPHS),
    "no article": (
        f"<nav><ul>{_LINKS}</ul></nav><aside><p>{_TEASER}</p></aside><footer>{_COPYRIGHT}</footer>",
        [],
    ),
}
