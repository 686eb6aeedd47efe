"""Test main-text extraction on layouts with and without semantic markup. All pages are synthetic."""

import html
import re

import pytest

from cardlake.llm.html_extraction import extract_main_text, with_main_text
from cardlake.llm.jobs import page_texts
from tests.llm.corpus import generate_text
from tests.support import get_dataset_path

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 12)
MENU = "<ul>" + "<li><a href='/x'>Some other page</a>" * 40 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
COMMENT = f"<div class=x><b>Reader</b><p>{generate_text(6, 70)}</p></div>"
ARTICLE_TEXT = f"Title {FIRST} Short. {SECOND} End."

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{FIRST}</aside>",
    "bare_divs": f"<div>{MENU}</div><div>{NOISE}</div><div>{BODY}</div><div><p>{NOISE}</p></div>",
    "table": f"<table><tr><td>{MENU}<td><div>{BODY}</div><tr><td>{NOISE}</table>",
    "long_comments": f"<div>{BODY}</div><div id='readerComments'><article><p>{generate_text(4, 900)}</p></article></div>",
    "named_content": f"<div class='has-sidebar'><p>{FIRST}</p><div class='post-body'>{BODY}</div></div>",
    "wrapping_form": f"<form><p>{NOISE}</p><main>{BODY}<form><p>Sign up</p></form></main></form>",
    "teaser": f"<article>{BODY}</article><article><h2>Next</h2><p>{NOISE}</p></article>",
    "source_lines": f"<div class='cookie-notice'>{FIRST}</div><div>{BODY}</div>".replace(
        "<p>", "\n\n\n\n<p>\n"
    ),
    "inner_adverts": "<article>"
    + BODY.replace("<p>", "<div><div><div class='ad'>Buy</div></div></div><p>"),
    "unnamed_comments": f"<div class=a>{BODY}</div><div class=b><p>{NOISE}</div><div class=c>{COMMENT * 6}</div>",
    "unnamed_column_first": f"<div class=a><p>{FIRST}<p>{NOISE}</div><div class=b>{BODY}</div><div>{NOISE}</div>",
    "deep_gaps": f"<div>{NOISE}</div><div>"
    + BODY.replace("<p>", "<div><div><img></div></div><p>")
    + "</div>",
    "two_parts": f"<div class=a><h1>Title</h1><p>{FIRST}<p>Short.</div>{MENU}<div class=b><p>{SECOND}<p>End.</div>",
    "sections": f"<p>{NOISE}<div><h1>Title</h1><section><p>{FIRST}<p>Short.<p>{SECOND}</section><section>End.</div>",
    "div_paragraphs": f"<div class=a>{NOISE}</div><div>{BODY.replace('p>', 'div>')}</div><div class=b>{NOISE}</div>",
    "one_paragraph": f"<div>{NOISE}</div><div><h1>Title</h1><p>{ARTICLE_TEXT[6:]}</div><div>{NOISE}</div>",
    "unclosed": f"<article><h1>Title</h1><p class=promo>Buy<p><b>{FIRST}<br>Short.<p>{SECOND}<p>End.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a='<p>no</p>'</script></head><body>"
    assert extract_main_text(head + LAYOUTS[layout], 0.35) == ARTICLE_TEXT


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\t&lt;i&gt; un<em>broken</em><!-- no --> &#233;&eacute; <span hidden>no</span>&amp;amp; 1 < 2"
    assert extract_main_text(page, 0.35) == "a&b <i> unbroken éé &amp; 1 < 2"


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_text(5, 200_000)
    sources = [
        None,
        "",
        "<nav>Home</nav>",
        "<![x]><p>Hi",
        "plain",
        "plain",
        "<div>" * 5000 + long_text,
    ]
    pages = spark.createDataFrame(
        [(source, "old") for source in sources], "html string, text string"
    )
    assert [row.text for row in with_main_text(pages).collect()] == [
        "",
        "",
        "",
        "Hi",
        "plain",
        "plain",
        long_text,
    ]
    assert with_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_element_from_supplied_pages(spark):
    def get_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{get_dataset_path('sf0.1')}/pages.parquet").collect()
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, get_dataset_path("sf0.1")).collect()
    }
    assert actual == {
        page.page_id: (get_article_text(page.html), len(get_article_text(page.html)))
        for page in pages
    }
