"""Tests for HTML parsing and selection. All pages, including malformed ones, are synthetic."""

import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from feedtide.functions.markup import (
    extract_elements_with_class,
    decode,
    build_rule_selector,
)
from tests.support import brute_force


def select_by_rule(html, tag=None, **attributes):
    rule = {
        "attributes": {name.rstrip("_"): value for name, value in attributes.items()}
    }
    return build_rule_selector([rule | ({"tag": tag} if tag else {})])(html)[0]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<P>a<b>b</b> &amp; &#x41;</P>", ["ab & A"]),
        ("<div><p>a<p>b</div>c", ["ab", "b"]),
        ("<p>a</i></br>b</p>", ["ab"]),
        ("<p/>a<p>b<br>c<img src=x>d</p>", ["", "bcd"]),
        ("<p title=a/>b</p>", ["b"]),
        ("<p title='a>b'>c < d</p>", ["c < d"]),
        ("<p>a<!-- <p>no</p> -->b</p>", ["ab"]),
        ("<p>a<script>'</p><p>'</SCRIPT><style>p>a{}</style>b</p>", ["ab"]),
        ("<p>a<script/>b</p>", ["ab"]),
        ("<p>cut of", ["cut of"]),
        ("<p>a<a href='/x", ["a"]),
        ("<p>a<!-- <p>no", ["a"]),
        (None, []),
    ],
)
def test_element_texts(html, expected):
    assert select_by_rule(html, "p") == expected


def test_class_matches_token_or_full_value():
    html = '<a class="big lede">1</a><b CLASS=lede>2</b><a class="ledes">3</a><a class="Lede">4</a>'
    assert select_by_rule(html, class_="lede") == ["1", "2"]
    assert select_by_rule(html, "a", class_="big lede") == ["1"]
    assert select_by_rule(html, class_="lede big") == []


def test_decodes_character_references_of_any_length():
    oversized_ref, padded_ref = f"&#{'9' * 5_000};", f"&#{'0' * 5_000}65;"
    html = f'<a href="{oversized_ref}"><p id="{padded_ref}{oversized_ref}">{oversized_ref}{padded_ref}</p>'
    assert select_by_rule(html, id="A\ufffd") == ["\ufffdA"]


def test_nested_element_output_is_linear_in_page_size(spark):
    html = "".join(f'<li class="a b c">\n story number {i}' for i in range(4_000))
    elements = (
        spark.range(1).select(inline(extract_elements_with_class(lit(html)))).toArrow()
    )
    assert elements.num_rows == 4_000 and elements.nbytes < 3 * len(html)
    expected_hash = sha256(b"story number 3998  story number 3999")
    assert elements["digest"][-2].as_py() == expected_hash.digest()


def test_non_class_attributes_must_all_match_exactly():
    html = '<a rel="x y" id="1">1</a><a rel="x">2</a><a id=1 rel="&#120;">3</a>'
    assert select_by_rule(html, rel="x", id="1") == ["3"]


@pytest.mark.parametrize(
    "head, encoding",
    [
        ("", "utf-8"),
        ("", "windows-1252"),
        ("", "utf-16"),
        ('<meta charset="windows-1252">', "utf-8-sig"),
        ("<META CHARSET=macintosh>", "macintosh"),
        (
            '<meta http-equiv="Content-Type" content="text/html; charset=MACINTOSH">',
            "macintosh",
        ),
        (" " * 100_000 + '<meta charset="macintosh">', "macintosh"),
        ('<!-- <meta charset="macintosh"> -->', "utf-8"),
        ('<meta charset="no such thing">', "utf-8"),
        ('<meta charset="utf-16">', "utf-8"),
    ],
    ids=range(10),
)
def test_decoding(head, encoding):
    assert decode(f"{head}é – x".encode(encoding)) == f"{head}é – x"


def test_truncated_character_does_not_override_declared_encoding():
    assert decode('<meta charset="utf-8">éé'.encode()[:-1]).endswith(">é�")


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "</x>", "<i>", "<", "= "]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.perf_counter()
    select_by_rule("<p>" + piece * 200_000, "p")
    assert time.perf_counter() - start_time < 5


HTML_FRAGMENTS = [
    *"<p> </p> <DIV> </div> <b> </B> </i> <br> <p/> <hr/> &amp; &nbsp; &#233; text é".split(),
    *[
        '<p class="a b">',
        "<div class=a id='1'>",
        '<b id="1" title="x>y">',
        " ",
        "\n",
        " < ",
    ],
    *[
        "<!-- <p> -->",
        "<!DOCTYPE html>",
        "<script>'<p>&amp;'</script>",
        "<style class=a></style>",
    ],
]
RULES = [
    ("p", {}),
    ("script", {}),
    (None, {"class": "a"}),
    ("div", {"id": "1"}),
    (None, {}),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_selection_matches_standard_parser(html):
    elements = brute_force.parse_elements(html.encode())
    for tag, attributes in RULES:
        expected = [
            element.text for element in elements if element.matches((tag, attributes))
        ]
        assert select_by_rule(html.encode(), tag, **attributes) == expected
