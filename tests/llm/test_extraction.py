"""Tests for splitting HTML into visible text blocks and extracting the main content with a CRF."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from loadlens.llm import jobs
from loadlens.llm.extraction import main_text
from loadlens.llm.extraction.blocks import extract_leaf_blocks
from loadlens.llm.extraction.layouts import generate_synthetic_pages
from tests.llm.corpus import make_edge_case_rows, generate_text

FIRST, SECOND, CHATTER = (generate_text(45, seed) + "." for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
# Hand-written pages that differ from the CRF's training data. The reader comments are synthetic.
PAGES = {
    "semantic": f"""
        <header><h1>Daily Site</h1><nav>{MENU}</nav></header><div id="cookie-bar"><p>{CHATTER}</p></div>
        <main><article><header><h1>Title</h1></header><p>{FIRST}<aside><p>{CHATTER}</p></aside>
        <ins class="adsbygoogle">Buy now</ins><p>{SECOND}</p><footer>Filed under news</footer></article>
        <section class="comments"><article><p>{CHATTER} {CHATTER}</p></article></section></main>""",
    "named": f"""
        <body class="has-sidebar"><div class="siteHeader">Daily Site {MENU}</div><div class="post-body">
        <h2>Title</h2><div>{FIRST}</div><div class="share-links">Share this</div><div>{SECOND}</div></div>
        <ol class="comment-list"><li><div class="content"><p>{CHATTER}</p></div></ol>
        <form><p>{CHATTER}</p><input></form><div id="footer"><p>{CHATTER}</p></div>""",
    "half marked": f"""
        <form><div class="c1">{CHATTER}</div><main><article class="post tag-social"><h1>Title</h1>
        <section><p class="margin-top">{FIRST}</p></section><section><p>{SECOND}</p></section></article>
        <div class="c2"><p>{CHATTER}</p><p>{CHATTER}</p><p>{CHATTER}</p></div></main></form>""",
    "bare": f"""
        <table><tr><td>{MENU}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}</table>
        <div>&copy; 2020 Daily Site. All rights reserved.</div>""",
}


@pytest.fixture(scope="module")
def extractor(no_docs):
    return main_text.fit_extractor(no_docs.withColumn("html", col("text")))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n <B>b</b>c&nbsp;&amp;&#x41;&lt;p&gt;<br>d<p>e", ["a bc &A<p> d", "e"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<div>a<p>b</p>c</i></div>1 < 2", ["a", "b", "c", "1 < 2"]),
        (
            '<p title="x > y">a<span hidden>b</span><svg/>c<i style="display: none">d</i><a href="',
            ["ac"],
        ),
        ("<p><b>a<br><p>b</b>c<noscript><p>d</noscript>e", ["a", "bce"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=[
        "inline",
        "unseen",
        "nested",
        "attributes",
        "unclosed",
        "long reference",
        "deep",
    ],
)
def test_extract_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'!- &#x;",
                "p",
                "a",
                "li",
                "svg",
                "script",
                "<p>",
                "</a>",
                "<td>",
                "ad",
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks("".join(parts))
    )


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_text(extractor, style):
    assert extractor.main_texts([PAGES[style]]) == [f"Title\n{FIRST}\n{SECOND}"]


def test_generalizes_to_held_out_layouts(extractor):
    pages, ground_truth = zip(*generate_synthetic_pages(200, seed=7), strict=True)
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (extractor.main_texts(pages), ground_truth)
    )
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = sorted(spark.read.parquet(f"{medium_dir}/pages.parquet").collect())
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(jobs.page_texts(spark, medium_dir).collect()) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, extractor):
    html_col = concat(lit("<article><p>"), "text")
    rows = main_text.with_main_text(
        odd_docs.withColumn("html", html_col), extractor
    ).collect()
    assert [row.text for row in rows] == [
        " ".join((row["text"] or "").split()) for row in make_edge_case_rows()
    ]
    assert main_text.with_main_text(
        no_docs.withColumn("html", html_col), extractor
    ).isEmpty()
