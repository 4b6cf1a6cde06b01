import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import col

from answerloom.llm import lstm
from answerloom.llm.main_text import (
    label_blocks,
    extract_main_text,
    train_block_labeller,
)
from answerloom.llm.page_blocks import parse_blocks
from answerloom.llm.queries import page_articles
from answerloom.queries.common import read_table
from tests.compare import data_dir
from tests.llm.corpus import documents
from tests.llm.sample_pages import PAGES
from tests.llm.site_pages import SITE_PAGES
from tests.support import get_executed_plan, collect_tuples


def read_pages(spark, scale):
    return read_table(spark, data_dir(scale), "pages")


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(read_pages(spark, "sf0.001"))


def extract_article_by_tag(html):
    """Extract the text blocks inside <article>. This is sufficient because the pages table uses a single layout."""
    inner_html = html.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
        for part in re.split("</?p>|</?h1>", inner_html)
    )
    return "\n\n".join(filter(None, blocks))


def extract(spark, labeller, htmls, **options):
    pages = documents(spark, enumerate(htmls), "page_id long, html string")
    return [
        text
        for _, text in sorted(
            collect_tuples(
                pages.select(
                    "page_id", extract_main_text(labeller, col("html"), **options)
                )
            )
        )
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>one <b>t</b>wo<br>three<p>\n four&nbsp;&amp;lt; &#x41;</P> 5",
            ["one two three", "four &lt; A", "5"],
        ),
        (
            "<script>a = '</p>'</script>a<!-- <p> -->b<style>p{}</style><select><option>x</select>c",
            ["abc"],
        ),
        (
            "<title>T</title><p>one</p><svg><title/><text>x</text></svg><script src='a.js'/><p>two",
            ["one", "two"],
        ),
        (
            "<p title='a>b'>1 < 2 > 0</p></div></span><?xml ?><p>open <!-- to the end",
            ["1 < 2 > 0", "open"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<div><b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        (
            "<p>a<span hidden>x<b>y</b></span>b<i style='display: none'>z<p>c",
            ["ab", "c"],
        ),
    ],
    ids=[
        "spacing",
        "not shown",
        "self-closing",
        "broken",
        "long numbers",
        "deep",
        "hidden words",
    ],
)
def test_parse_blocks_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html).blocks] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm(
        *(weight.astype(float) * 3 for weight in lstm.BiLstm.untrained(3, 4, 2, rng))
    )
    sequences = [rng.normal(size=(length, 3)) for length in (4, 1, 6)]
    labels = rng.integers(0, 2, 11)

    def loss():
        logits = np.concatenate(network.logits(sequences))
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weight, gradient in zip(network, network.gradients(sequences, labels)):
        for index in np.ndindex(weight.shape):
            base_loss = loss()
            weight[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            weight[index] -= 1e-7


def test_bilstm_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)
    boundaries = [np.sort(rng.choice(20, 2, replace=False)) for _ in range(700)]
    sequences = [
        np.isin(np.arange(20), bounds)[:, None].astype(np.float32)
        for bounds in boundaries
    ]
    labels = [
        (first < np.arange(20)) & (np.arange(20) < last) for first, last in boundaries
    ]
    network = lstm.fit(sequences[:600], labels[:600], n_epochs=20)
    assert (
        np.mean((np.array(network.logits(sequences[600:])) > 0) == labels[600:]) > 0.99
    )


def test_extracts_exact_articles_from_unseen_pages(spark, labeller):
    pages = read_pages(spark, "sf0.1").select(
        "html", extract_main_text(labeller, col("html"))
    )
    assert [
        text
        for html, text in collect_tuples(pages)
        if text != extract_article_by_tag(html)
    ] == []
    assert (
        "Exchange" not in get_executed_plan(pages)
        and get_executed_plan(pages).count("ArrowEvalPython") == 1
    )


def test_generalizes_to_unseen_layouts_and_vocabulary(spark, labeller):
    actual = dict(
        zip(PAGES, extract(spark, labeller, [html for html, _ in PAGES.values()]))
    )
    assert actual == {name: "\n\n".join(blocks) for name, (_, blocks) in PAGES.items()}


def test_block_precision_and_recall_on_common_site_layouts(spark, labeller):
    texts = extract(spark, labeller, [html for html, _ in SITE_PAGES.values()])
    actual = Counter(
        (name, block)
        for name, text in zip(SITE_PAGES, texts)
        for block in text.split("\n\n")
    )
    expected = Counter(
        (name, block) for name, (_, blocks) in SITE_PAGES.items() for block in blocks
    )
    assert (expected - actual).total() <= 0.05 * expected.total(), expected - actual
    assert (actual - expected).total() <= 0.05 * actual.total(), actual - expected


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    blocks = [
        f"Paragraph {number} of a made-up report." for number in range(20_000)
    ] + ["word " * 200_000 + "end"]
    long_html = f"<nav><a>Start</a></nav><article><p>{'<p>'.join(blocks)}</article><footer>Imprint</footer>"
    html, article = PAGES["semantic"]
    expected = ["", "", "", "\n\n".join(blocks), *["\n\n".join(article)] * 2]
    assert (
        extract(spark, labeller, [None, "", "<p> </p>", long_html, html, html])
        == expected
    )


def test_min_score_is_inclusive(spark, labeller):
    page = documents(spark, [(0, "<nav>Start</nav>")], "page_id long, html string")
    ((text, score),) = page.select(label_blocks(labeller, col("html"))).first()[0]
    assert extract(spark, labeller, ["<nav>Start</nav>"], min_score=score) == [text]


def test_training_is_independent_of_partitioning(spark):
    pages = read_pages(spark, "sf0.001")
    first, second = (
        train_block_labeller(
            pages.repartition(n), max_pages=9, n_layouts=90, n_epochs=1
        )
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first, second))


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    articles = page_articles(spark, str(tmp_path))
    assert (articles.columns, articles.collect()) == (
        ["page_id", "url", "text", "n_chars"],
        [],
    )
