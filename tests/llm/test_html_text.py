import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from tillhouse.llm import queries
from tillhouse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    with_main_text,
)
from tillhouse.llm.tables import PAGES
from tillhouse.sources.inputs import read_input

FIRST = generate_text(60, 1)
SECOND = generate_text(45, 2)
OTHER = generate_text(70, 3)
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>"
    f"<p>By someone</p></header>{BODY}<footer>Tags</footer></article><aside>{OTHER}</aside></main><footer>Ours",
    "no hints at all": f"<div>{MENU}</div><div>Welcome!</div><div><div><h1>Title</h1>{BODY}</div>"
    f"<div><h3>More</h3>{MENU}</div></div><div><span>All ours</span> since 2001</div>",
    "long comments": f'<div class="post"><h1>Title</h1>{BODY}</div><div id="readerComments">'
    + f"<article><p>{OTHER}</p></article>" * 9
    + "</div>",
    "unmarked comments": f"<div>{MENU}</div><div><h1><a href=/>Title</a></h1>{BODY}</div><div>"
    + f"<div><b>Someone</b><p>{OTHER}</p></div>" * 9,
    "furniture inside": f'<article><h1>Title</h1><div class="ad-slot">{OTHER}</div><div hidden>No</div>{BODY}'
    f'<form><label>Mail</label><input></form>{MENU}<span class="share">Share</span></article>',
    "misleading wrappers": f'<form><div class="has-sidebar"><div class="sidebar-layout"><div><h1>Title</h1>{BODY}</div>'
    f'<div class="sidebar">{generate_text(30, 4)}</div></div></div></form>',
    "title apart": f'<div role="banner">Site</div><div><div><h1>Title</h1></div><div>{BODY}</div></div>',
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>Ours</table>",
    "divs as paragraphs": f"<div>{MENU}</div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>Ours</div>",
    "sections": f"<div><h1>Title</h1><section><p>{FIRST}<p>Short.<p>{SECOND}</section><section>End.</section></div>",
    "unclosed tags": f"<title>No</title><script>a='<p>'</script><nav>{MENU}</nav></i><div><h1>Title</h1><p><b>{FIRST}"
    f"<br>Short.<!-- <p>no --><![odd]><p>{SECOND}<p>End.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_handles_entities_whitespace_and_inline_tags():
    page = '<p>\n Fish &amp;amp;\t chips&nbsp;&#x2013; un<b>bro</b>ken <a href="/">link</a> &lt;p&gt; </p>'
    assert extract_main_text(page) == "Fish &amp; chips – unbroken link <p>"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0)) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(15)[7])[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.1, 5, 0.4, 6, 4.5, 1])) == 4.5
    assert cluster_threshold(np.array([5.0, 6.0, 5.5])) == 5


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "text",
                " ",
                "<",
                "&#",
                "<![",
            ]
        )
    )
)
def test_malformed_html_produces_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
        *[("plain text", "plain text")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
    ]
    schema = f"{PAGES.ddl}, text int, expected string"
    pages = spark.createDataFrame(
        [(None, None, page, 1, expected) for page, expected in cases], schema
    )
    assert [row.text == row.expected for row in with_main_text(pages).collect()] == [
        True
    ] * len(cases)
    assert with_main_text(PAGES.empty(spark)).collect() == []


def test_page_texts_query_extracts_articles_from_sample_pages(spark, sample_data):
    rows = (
        queries.page_texts(spark, sample_data)
        .join(read_input(spark, sample_data, PAGES), "page_id")
        .collect()
    )
    assert rows
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row.n_chars == len(row.text)
