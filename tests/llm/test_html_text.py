"""The pages here are made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripple.llm.html_text import extract, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site a better place for you.</div><!-- <p>gone</p> -->
<article><h1>Caf&eacute; &amp; bar</h1><p><b>First   paragraph,
with <a href="/x">a link</a>.<br>Next line.<p>Ok.</p><ul><li>one<li>two</ul><script>var t = "</p><p>no</p>";</script>
<div class="advert"><p>Buy this now, it is the best thing that you will ever have.</p></div><p>Last one.</p></article>
<aside><p>Other stories that you may like, each of them longer than the last.</p></aside>
<section id="comments"><p>What a fine article, I read it twice and then I read it again.</p></section>
<form><label>Your name</label><textarea>text</textarea></form><footer>&copy; 2020 Site"""


def test_only_the_article_is_left():
    assert main_text(PAGE).split("\n\n") == [
        "Café & bar", "First paragraph, with a link. Next line.", "Ok.", "one", "two", "Last one.",
    ]


@pytest.mark.parametrize("wrapper", [
    '<form id="aspnetForm" method="post">{}</form>', '<div class="site has-sidebar">{}</div>',
    '<form><div class="with-comments">{}</div></form>',
])
def test_an_article_is_kept_in_a_marked_wrapper(wrapper):
    start, body = PAGE.split("<body>")
    assert main_text(f"{start}<body>{wrapper.format(body + '</footer>')}") == main_text(PAGE)
    story = "<p>" + "A story without any heading. " * 20
    menu = '<nav><a href="/">Home</a></nav>'
    assert main_text(wrapper.format(f"{menu}<div>{story}</div><div class='related'>More stories</div>")) == story[3:].strip()


def test_a_main_element_is_no_boilerplate_by_its_name():
    assert main_text('<main class="content with-comments"><p>It rains.</p><div class="comments">So it does.</div></main>') == "It rains."


def test_long_comments_do_not_wrap_a_short_article():
    comments = '<div id="comments">' + "<p>I read it twice and then I read it once again.</p>" * 50 + "</div>"
    for around in ("{}", "<form>{}</form>"):
        assert main_text(around.format(f"<h1>News</h1><p>It rains.</p>{comments}")) == "News\n\nIt rains."
    assert main_text(f"<div hidden><main>{comments}</main></div>") == ""


def test_broken_and_odd_pages():
    assert main_text("") == main_text("<p") == main_text("<script>x") == main_text("<!-- <p>x</p>") == ""
    assert main_text("plain text &lt;b") == "plain text <b"
    assert main_text("</div></p><p>a</section>b") == "a\n\nb"
    assert main_text("<p>word " * 3000).count("\n\n") == 2999


def test_a_row_for_every_page(spark):
    rows = [(1, "u", "<p>é"), (2, None, None), (2, None, None), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as text", "1 as n_chars")
    assert [tuple(r) for r in extract(pages).collect()] == [(1, "u", "é", 1), (2, None, "", 0), (2, None, "", 0), (None, "u", "", 0)]
    assert extract(pages.limit(0)).count() == 0


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=1, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 4)), max_size=12),
)
def test_no_other_labelling_costs_less(spare, edges):
    edges = [(a, b, c) for a, b, c in edges if a < len(spare) and b < len(spare) and a != b]

    def cost(labels):
        own = sum(max(s, 0) if not content else max(-s, 0) for s, content in zip(spare, labels))
        return own + sum(c for a, b, c in edges if labels[a] != labels[b])

    assert cost(minimum_cut(spare, edges)) == min(map(cost, product([False, True], repeat=len(spare))))
