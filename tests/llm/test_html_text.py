"""Test HTML text extraction. The markup is synthetic, and much of it is deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retally.llm import queries
from retally.llm.html_text import extract_text, render_text
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

LONG_TEXT = "word " * 20

EXPECTED_TEXT_BY_HTML = {
    "<h1>Title</h1><p>One\n  <b>two</b> <i> three</i>.<p>Four<div>five</div>six": (
        "Title\n\nOne two three.\n\nFour\n\nfive\nsix"
    ),
    "a<br>b<br><br>c<br><p>d</p></br>e</p>f": "a\nb\n\nc\n\nd\n\ne\n\nf",
    "<p><b>bold<p>still</b> on": "bold\n\nstill on",
    "<b><p>one</b> line</p>next": "one line\n\nnext",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<pre>\n a  b\r\n\n\tc\n</pre>d": " a  b\n\n\tc\n\nd",
    "a &amp;lt; b &copy &#x1F600;&nbsp;&nbsp;1 < 2": "a &lt; b © 😀  1 < 2",
    '<!DOCTYPE html><?x y?><a title="a>b" href=x/>link</a><!-- <p>no --><!-->!': "link!",
    "<head><title>no</title><meta x><body><script>a='</p>'</SCRIPT >yes<style>p{}": "yes",
    "<template><p>no</template><noscript><p>no</noscript><textarea>a <b> &amp;</textarea>": "a <b> &",
    '<p hidden>no<p>yes<span style="color:red; DISPLAY : none">no</span><dialog>no</dialog>': "yes",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    "<details><summary>yes</summary>no<p>no</details><details open>too</details>": "yes\ntoo",
    "<style>.ad, i {display:none} #b{display:block} @media print {p{display:none}}</style>"
    '<p class="x ad">no<p class=ad id=b>yes<i>no</i><p>too': "yes\n\ntoo",
    "<style>DIV.ad.top{display:none}</style><div class='top ad'>no</div><div class=ad>a</div><i class='ad top'>b": (
        "a\nb"
    ),
    "<style>.menu .sub{display:none}</style><ul class=menu><li>a<ul class=sub><li>no</ul></ul><i class=sub>b": (
        "- a\n\nb"
    ),
    "<style>div>i{display:none}</style><div><i>no</i><b><i>yes</i></b></div>": "yes",
    "<style>.wide > .home td i{display:none}</style><html class=wide><body class=home><table><td>a<i>no</i>": "a",
    "<style>p .a{display:inline} .a{display:none}</style><p><i class=a>yes</i></p><i class=a>no</i>": "yes",
    "<style>.a{display:none !important; display:block} #b{display:block}</style>"
    "<p class=a id=b style=display:block>no<p class=a style=display:block!important>yes": "yes",
    "<style>a:hover, a[x], b + a, > a, a >, body {display:none}</style><a>yes</a>": "yes",
    '<span style="display:block">a</span><div style="display:inline">b</div>c': "a\nbc",
    '<i style="display:table-cell">a</i><div style="display:revert">b</div>c': "a\nb\nc",
    '<div style="white-space: pre-wrap">a  b\n<i style="white-space:normal">c\nd</i></div>': "a  b\nc d",
    "<svg><title/><text>drawn</text></svg> on": "drawn on",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol><li></ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  1. f\n\ng"
    ),
    "<ol><li>a<li hidden>no<li><ul><li>b</ul><li>c": "1. a\n2. - b\n3. c",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said</blockquote>": "term\n  meaning\nother\n\n  said",
    "<table><caption>Fruit<thead><th>Name<th>N<tbody><td>fig<td>12<tr><td>banana<td>7</table>end": (
        "Fruit\nName    N\nfig     12\nbanana  7\n\nend"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>d<tr><td><td>e</table>": (
        "a  wide one  z\n   b  c      d\n   e"
    ),
    "<table>stray<tr><td>a<br>long<td>b<td hidden>no<td><table><td>x<td>y</table></table>": (
        "stray\na     b  x  y\nlong"
    ),
    f"<table><td>menu<td>{LONG_TEXT}<br>more</table>": f"menu\n{LONG_TEXT.strip()}\nmore",
    f"<table><td>{LONG_TEXT}<td>b<tr><td>c<td>d</table>": f"{LONG_TEXT} b\nc  d",
    "<div>a<table><td></div>b<td>c</table></div><td>d<tr>e": "a\n\nb  c\n\nde",
    '\ufeffcut <a href="never closed>lost': "cut",
    "&#" + "9" * 5000 + ";": "\ufffd",
    "": "",
}


@pytest.mark.parametrize(
    "page, text", EXPECTED_TEXT_BY_HTML.items(), ids=range(len(EXPECTED_TEXT_BY_HTML))
)
def test_renders_expected_text(page, text):
    assert render_text(page) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td rowspan=9999 colspan=9999>x<tr>",
        "</b>x",
        "< x",
    ],
)
def test_deep_and_wide_markup_preserves_text_with_bounded_output_size(piece):
    text = render_text(f"<table>{piece * 5000}")
    assert text.count("x") == 5000
    assert len(text) < 200 * 5000


@pytest.mark.parametrize("wrapper", ["<font>", "<div>", "<table><td>"])
@pytest.mark.parametrize("depth", [150, 5000])
def test_visibility_and_layout_are_independent_of_nesting_depth(wrapper, depth):
    page = "<div hidden><p>no</p></div><table><tr><td>12<td>34</table><ol><li>a<ul><li>b</ul><li>c</ol>"
    assert render_text(wrapper * depth + page) == "12  34\n\n1. a\n   - b\n2. c"


@pytest.mark.parametrize(
    "pieces",
    [["<b>", "<div>", "</b>x"], ["<table><td>x"], ["<ul><li>", "x"], ["<i>", "</u>x"]],
)
def test_deep_markup_takes_linear_time(pieces):
    start_time = time.process_time()
    assert render_text("".join(piece * 20_000 for piece in pieces)).count("x") == 20_000
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "&#", "<style>/*{"]
)
def test_unclosed_markup_takes_linear_time(piece):
    start_time = time.process_time()
    render_text(piece * 300_000)
    assert time.process_time() - start_time < 5


def test_selector_matching_scales_to_large_stylesheets():
    stylesheet = "".join(f".c{i} p, p.d{i} {{display:none}}" for i in range(10_000))
    start_time = time.process_time()
    assert (
        render_text(f"<style>{stylesheet}</style>{'<p>x' * 10_000}<p class=d7>x").count(
            "x"
        )
        == 10_000
    )
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "p b a ul ol li table tr td caption tbody div br pre h1 dd option".split()
        )
    ),
    st.data(),
)
def test_tag_soup_renders_each_visible_word_exactly_once(tags, data):
    page = "".join(
        f"<{data.draw(st.sampled_from(['', '', '/']))}{tag}> w{i} "
        for i, tag in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_text(page)))) == list(
        range(len(tags))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, html string"
    rows = [(1, None), (2, ""), (3, "<p>é"), (3, "<p>é"), (None, "<p>a" * 100_000)]
    extracted = extract_text(
        with_conflicting_columns(create_dataframe(spark, rows, schema), "Text")
    )
    expected = [
        (None, "\n\n".join("a" * 100_000)),
        (1, ""),
        (2, ""),
        (3, "é"),
        (3, "é"),
    ]
    assert collect_sorted_rows(extracted, "page_id", "text") == expected
    assert extract_text(create_dataframe(spark, [], schema)).collect() == []


def test_extracts_exactly_the_visible_words_from_sample_pages(spark, medium_data):
    text_by_page_id = dict(
        collect_sorted_rows(queries.page_texts(spark, medium_data), "page_id", "text")
    )
    pages = table(medium_data, "pages")
    assert len(text_by_page_id) == len(pages)
    for page_id, page in zip(pages.page_id, pages.html):
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", "", page).replace(
            "<li>", " - "
        )
        assert (
            text_by_page_id[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
