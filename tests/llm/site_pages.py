"""Synthetic web pages for tests that mimic the markup of common site builders."""

TITLE = "How to keep tomatoes alive through a dry summer"
ARTICLE_PARAGRAPHS = [
    "Tomatoes forgive many mistakes, but uneven watering is not one of them, and a hot July will show it quickly.",
    "Water deeply twice a week rather than a little every evening. The roots follow the moisture down into cool soil.",
    "A layer of straw about as thick as your hand halves what the bed loses to the sun.",
    "If the leaves curl at noon and recover by dusk, the plant is fine. If they still hang in the morning, "
    "act at once.",
    "Pick the fruit as soon as it blushes, and let it ripen indoors.",
]
_HTML_PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS]
_ALL = "".join(_HTML_PARAGRAPHS)
_H1 = f"<h1>{TITLE}</h1>"
_LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a></li>"
    for name in ("Seeds", "Soil", "Tools", "Recipes", "Shop")
)
_READER_COMMENTS = [
    "My grandmother buried clay pots next to each plant and filled them on Sundays, and she never lost a single one.",
    "Does this also work for peppers on a balcony?",
]
_TEASER = "Slugs dislike wool, copper and coffee. We tried all three for a season so that you do not have to."
_COPYRIGHT = "&copy; 2023 Green Plot Ltd. Registered in a made-up county."
_FULL_ARTICLE = [TITLE, *ARTICLE_PARAGRAPHS]

# Maps each layout name to (HTML, expected article text blocks).
SITE_PAGES = {
    "blog theme": (
        "<a class='skip-link screen-reader-text' href='#content'>Skip to content</a><div id='page' class='site'>"
        "<header id='masthead'><p class='site-title'><a href=/>Green Plot</a></p><p class='site-description'>Notes "
        "from a small garden</p></header><div id='content' class='site-content'><main id='primary'>"
        f"<article class='post-7 post hentry category-advice'><header class='entry-header'>{_H1}</header>"
        f"<div class='entry-content'>{_ALL}</div>"
        "<footer class='entry-footer'>Posted in <a href=/a>Advice</a></footer></article><div id='comments'><h2>Two "
        "thoughts on this</h2><ol>"
        + "".join(
            f"<li><article class='comment-body'><div class='comment-content'><p>{comment}"
            for comment in _READER_COMMENTS
        )
        + f"</ol></div></main><div id='secondary' class='widget-area'><section><h2>Archive</h2><ul>{_LINKS}</ul>"
        f"</section></div></div><footer id='colophon'>{_COPYRIGHT}</footer></div>",
        _FULL_ARTICLE,
    ),
    "utility classes": (
        f"<div id='root'><div class='flex h-16 items-center'><ul class='flex gap-4'>{_LINKS}</ul></div>"
        f"<div class='mx-auto max-w-2xl'>{_H1}<div class='mt-6 space-y-4'>{_ALL}</div></div>"
        f"<div class='mt-24 border-t text-sm'><ul>{_LINKS}</ul><p>{_COPYRIGHT}</p></div></div>",
        _FULL_ARTICLE,
    ),
    "landmark roles": (
        f"<div role='banner'>Green Plot</div><div role='navigation'><ul>{_LINKS}</ul></div><div role='main'>{_H1}{_ALL}"
        f"</div><div role='complementary'><p>{_TEASER}</p></div><div role='dialog'><p>May we measure how you use this "
        f"site? You can change your mind at any time.</p></div><div role='contentinfo'>{_COPYRIGHT}</div>",
        _FULL_ARTICLE,
    ),
    "manual": (
        f"<div class='wrapper'><div class='side-nav'><ul>{_LINKS * 8}</ul></div><div class='document'>"
        f"<ul class='breadcrumbs'>{_LINKS}</ul><section>{_H1}{_HTML_PARAGRAPHS[0]}"
        f"<section><h2>Watering</h2>{_HTML_PARAGRAPHS[1]}<div class='highlight'>"
        f"<pre>litres = 9 * plants</pre></div></section><section><h2>Mulch</h2>{''.join(_HTML_PARAGRAPHS[2:])}</section></section>"
        f"<footer><a href=/p>Previous</a> <a href=/n>Next</a><hr><p>{_COPYRIGHT}</p></footer></div></div>",
        [
            TITLE,
            ARTICLE_PARAGRAPHS[0],
            "Watering",
            ARTICLE_PARAGRAPHS[1],
            "litres = 9 * plants",
            "Mulch",
            *ARTICLE_PARAGRAPHS[2:],
        ],
    ),
    "wiki": (
        f"<div id='content'>{_H1}<div id='bodyContent'>{_HTML_PARAGRAPHS[0]}<div id='toc'><h2>Contents</h2><ul>{_LINKS}</ul></div>"
        f"<h2>Care</h2>{''.join(_HTML_PARAGRAPHS[1:])}<div class='navbox'><table><tr><th>Vegetables<td><ul>{_LINKS}</ul></table>"
        f"</div></div></div><div id='navigation'><h2>Navigation menu</h2><ul>{_LINKS}</ul></div>"
        "<div id='footer'><ul><li>This page was last edited on 3 May.</ul></div>",
        [TITLE, ARTICLE_PARAGRAPHS[0], "Care", *ARTICLE_PARAGRAPHS[1:]],
    ),
    "a wrapper per paragraph": (
        f"<header><ul>{_LINKS}</ul></header><main><article>{_H1}"
        + "<div class='ad-container'><span>Advertisement</span></div>".join(
            f"<div><div>{p}</div></div>" for p in _HTML_PARAGRAPHS
        )
        + f"</article><section class='recommended'><h2>More like this</h2>{f'<article><p>{_TEASER}</article>' * 4}"
        f"</section></main><footer>{_COPYRIGHT}</footer>",
        _FULL_ARTICLE,
    ),
    "grid": (
        f"<nav class='navbar'><ul>{_LINKS}</ul></nav><div class='container'><div class='row'><div class='col-md-8'>"
        f"{_H1}{_ALL}</div><div class='col-md-4'><div class='card'><h5>Topics</h5><ul>{_LINKS}</ul></div>"
        f"<div class='card'><h5>About</h5><div class='card-body'>{_TEASER}</div></div></div></div></div>"
        f"<footer>{_COPYRIGHT}</footer>",
        _FULL_ARTICLE,
    ),
    "sidebar first": (
        f"<div id='left-sidebar'><h3>Editor's pick</h3>{f'<p>{_TEASER}</p>' * 6}</div><div id='main'><h2>{TITLE}</h2>"
        f"{_HTML_PARAGRAPHS[0]}{_HTML_PARAGRAPHS[1]}</div><div class='cookie-banner'><p>We value your privacy.</p><button>Accept</button></div>",
        _FULL_ARTICLE[:3],
    ),
    "unmarked teasers": (
        f"<nav><ul>{_LINKS}</ul></nav><article>{_H1}{_ALL}</article><section><h2>Keep reading</h2>"
        + f"<article><h3><a href=/s>Three ways with slugs</a></h3><p>{_TEASER}</p></article>"
        * 3
        + f"</section><footer>{_COPYRIGHT}</footer>",
        _FULL_ARTICLE,
    ),
    "unmarked remarks": (
        f"<nav><ul>{_LINKS}</ul></nav><article>{_H1}{_ALL}</article><div><h3>What readers say</h3>"
        + "".join(
            f"<div><b>Sam</b> <time>2 May</time><p>{comment}</p></div>"
            for comment in _READER_COMMENTS
        )
        + f"</div><div>{_COPYRIGHT}</div>",
        _FULL_ARTICLE,
    ),
    "old style": (
        f"<CENTER><A HREF=/>Home</A> | <A HREF=/l>Links</A> | <A HREF=/g>Guestbook</A></CENTER><HR><H1>{TITLE}</H1>"
        + "".join(f"<P><FONT FACE=Arial>{text}</FONT>" for text in ARTICLE_PARAGRAPHS)
        + f"<HR><ADDRESS>{_COPYRIGHT}</ADDRESS>",
        _FULL_ARTICLE,
    ),
    "hidden words": (
        f"<nav><ul>{_LINKS}</ul></nav><article>{_H1}<p>{ARTICLE_PARAGRAPHS[0]}<span style='display: none'>cheap seeds online</span>"
        f"</p><p>{ARTICLE_PARAGRAPHS[1]}<span hidden>Show less</span></p>{''.join(_HTML_PARAGRAPHS[2:])}</article><footer>{_COPYRIGHT}</footer>",
        _FULL_ARTICLE,
    ),
}
