"""Tests for HTML text extraction on synthetic pages with hand-written expected output."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from shelfcast.llm import queries
from shelfcast.llm.html_text import extract_text, extract_page_text
from tests.llm.corpus import physical_plan, with_conflicting_columns
from tests.support import collect_sorted_rows, table

PAGES = {
    "white space": (" a \r\n <b> b</b>c<i> </i> d&nbsp; e ", "a bc d\xa0 e"),
    "entities": ("&lt;p&gt; &amp &#x41;&#000000000066; 1 < 2", "<p> & AB 1 < 2"),
    "blocks": ("<h1>a</h1><div><p>b</p></div><div>c</div>d", "a\n\nb\n\nc\nd"),
    "line breaks": ("<div>a<br>b<br></div><div>c<br><br>d</div>", "a\nb\nc\n\nd"),
    "implied paragraphs": ("<p><b>a<br><p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "misnested": ("<b hidden><p>a</b></p>b</span></div>c", "bc"),
    "scripts": (
        '<script>a="</p><!--"</script><style>p{}</style>b<!-- <p>c -->d<?e?>',
        "bd",
    ),
    "hidden": (
        "<p hidden>a<p>b<i style='x:y; DISPLAY: none'>c</i><template><p>d</template>",
        "b",
    ),
    "head": ("<html><head hidden><meta charset=utf-8><title>a</title>b<body>c", "bc"),
    "visibility": (
        "<p style=visibility:hidden>a<i style=visibility:visible>b</i>c",
        "b",
    ),
    "closed": (
        "<details><summary>a</summary>b</details><details open>c<dialog>d",
        "a\nc",
    ),
    "display": (
        "<i style=display:block>a</i>b<div style=display:inline-block>c</div>",
        "a\nbc",
    ),
    "important": ("a<p style='display:none ! important;display:block'>b</p>c", "ac"),
    "last declaration": ("a<i style='display:none;display:inline'>b</i>", "ab"),
    "transparent": (
        "a<i style=opacity:0.0>b<u>c</u></i>d <i style=opacity:0.5>e",
        "a d e",
    ),
    "styled cells": (
        "<i style=display:table-cell>a</i><i style=display:table-cell>b",
        "a\nb",
    ),
    "kept lines": ("<p style=white-space:pre-line>a   b\n   c\n\nd", "a b\nc\n\nd"),
    "attributes": (
        "<a title='a > hidden' href=\"x\">b</a><svg><title/><path/></svg>c",
        "bc",
    ),
    "preformatted": ("a<pre>\n b\n\n  <b>c</b></pre>", "a\n\n b\n\n  c"),
    "lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d<li hidden>e</ul><li value=1>f</ol>g",
        "9. a\n   b\n10. c\n    - d\n1. f\n\ng",
    ),
    "reversed": ("<ol reversed><li>a<li>b", "2. a\n1. b"),
    "indented": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "table": (
        "<table><caption>t<tfoot><td>end<tbody><tr><th>name<th>n<tr><td>a<br>b<td>1<tr><td><td>2",
        "t\nname  n\na     1\nb\n      2\nend",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>e\u0301<td>b",
        "日本  a\ne\u0301     b",
    ),
    "nested": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e",
        "a  b   c  e\n   dd",
    ),
    "stray in a table": ("<table>a<tr><b>b</b><td>c</table><td>d", "ab\n\nc\n\nd"),
    "cut off": ("a<p>b<a href='", "a\n\nb"),
}
PATHOLOGICAL_HTML = {
    "deep blocks": "<div>x",
    "deep lists": "<ul><li>x",
    "deep tables": "<table><td colspan=999999999>x",
    "deep misnesting": f"{'<b>' * 20}<div>{'</b>' * 20}x",
    "open quotes": "x<a b='",
    "long numbers": "x&#" + "9" * 5000,
}
TAGS = "p div b li ul ol table tr td caption tbody pre h1 dd a select option button svg br".split()
TAG_SOUP_TOKENS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [""] * 9


@pytest.mark.parametrize(("markup", "text"), PAGES.values(), ids=PAGES)
def test_extracted_text_matches_expected_layout(markup, text):
    assert extract_page_text(markup)[1] == text


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(strategies.sampled_from(TAG_SOUP_TOKENS)),
    strategies.sampled_from([1, 1, 40]),
)
def test_tag_soup_does_not_drop_or_duplicate_words(tokens, repeats):
    markup = "".join(
        token or f" w{index}w " for index, token in enumerate(tokens * repeats)
    )
    actual, expected = (
        sorted(re.findall(r"w\d+w", text))
        for text in (extract_page_text(markup)[1], markup)
    )
    assert actual == expected


@pytest.mark.parametrize("piece", PATHOLOGICAL_HTML.values(), ids=PATHOLOGICAL_HTML)
def test_extracts_text_from_pathological_html(piece):
    assert "x" in extract_page_text(piece * 2000)[1]


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> a &amp;\nb</title>c"),
        (None, "<p>word" * 100_000),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", rows * 2), "text _record"
    )
    extracted = extract_text(pages)
    assert extracted.columns == [
        "page_id",
        "html",
        "_record",
        "odd.name",
        "title",
        "text",
    ]
    long_text = "\n\n".join(["word"] * 100_000)
    expected = [
        (None, None, long_text),
        (1, None, ""),
        (2, None, ""),
        (3, "a & b", "c"),
    ]
    actual = collect_sorted_rows(extracted, "page_id", "title", "text")
    assert actual[::2] == actual[1::2] == expected
    assert "Exchange" not in physical_plan(extracted)
    assert extract_text(pages.limit(0)).collect() == []


def test_preserves_all_visible_words_in_sample_data(spark, test_data):
    sample_dir = str(test_data / "sf0.01")
    texts = dict(
        collect_sorted_rows(queries.page_texts(spark, sample_dir), "page_id", "text")
    )
    for page_id, markup in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        body = re.sub(r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->", "", markup)
        words = html.unescape(re.sub("<[^>]*>", " ", body)).split()
        assert [word for word in texts[page_id].split() if word != "-"] == [
            word for word in words if word != "-"
        ]
