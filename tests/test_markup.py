"""Tests for the HTML parser. All markup is synthetic, including the deliberately malformed cases."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.sources.markup import Page
from tests.brute_force import markup as tree

HTML_FRAGMENTS = [
    *("<div>", "</div>", "<DIV class='a b'>", "</DIV >", "<div/>", '<div class="a"/>'),
    *("<p>", "</p>", "<b>", "</b>", "<br>", "</br>", "<img alt='>' src=x>"),
    *(
        '<a href="x?a&amp;b">',
        "<a href=/y/>",
        "<a HREF = 'z' class>",
        "<a href>",
        "<a>",
        "</a>",
    ),
    *(
        "<!-- <p>no</p> -->",
        "<script>'</div><p>'</script>",
        "<STYLE>p>b{}</STYLE>",
        "<!DOCTYPE x>",
    ),
    *("żółw", " ", "1 < 2", "&amp;lt;", "&#x17c;", "&nbsp;", "a > b", "\n"),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_elements_and_text_match_reference_parser(html):
    page, root = Page(html), tree.parse(html)
    for selector in ("div", "div.a", "p", "b"):
        elements, expected = page.select(selector), tree.find(
            root, *selector.split(".")
        )
        assert [page.text(element) for element in elements] == list(
            map(tree.text, expected)
        )
        for element, node in zip(elements, expected):
            link = page.first_link(element)
            assert bool(link) == bool(tree.anchors(node))
            assert not link or link[1] == tree.anchors(node)[0].get("href")


def test_truncated_trailing_tag_is_dropped():
    page = Page('<p>kept<a href="https://oferty.exa')
    assert page.text(0) == "kept"
    assert page.first_link(0) is None


def test_multi_class_selector_requires_exact_attribute_match():
    page = Page('<ul class="a b c"></ul><ul class="b a"></ul><ul class="a b">this</ul>')
    assert [page.text(element) for element in page.select("ul.a b")] == ["this"]


def test_pathological_html_parses_in_linear_time():
    start_time = time.perf_counter()
    Page("<b>" * 50_000 + "</i>" * 50_000)
    for unclosed_fragment in ("<a x='", "<!--", "<script>", "<"):
        Page(unclosed_fragment * 200_000)
    assert time.perf_counter() - start_time < 10


def test_unescaped_ampersand_in_href_is_kept_as_query_separator():
    page = Page(
        '<p><a href="?page=2&region_id=7&copy=1&amp;a=&#x17c;&lt">&region</a></p>'
    )
    assert page.first_link(0)[1] == "?page=2&region_id=7&copy=1&a=ż<"
    assert page.text(0) == "®ion"
