"""Tests for HTML parsing. All markup is synthetic, and much of it is deliberately malformed."""

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfspark.functions.elements import Elements, Tag
from shelfspark.functions.markup import (
    Attribute,
    Classes,
    Each,
    Present,
    Text,
    from_html,
)
from shelfspark.operators.extract import (
    drop_empty_pages,
    explode_json_records,
    extract_records,
)
from tests.brute_force import html_tree
from tests.compare import assert_rows_equal, collect_rows

FRAGMENTS = [
    "<div>",
    "<DIV class='a b'>",
    '<div class="b  a" id=x>',
    "</div>",
    "</Div >",
    "<div/>",
    "<p>",
    "</p>",
    "<b>",
    "</b>",
    '<b class="a" title="1 > 0">',
    "</span>",
    "<br>",
    "</br>",
    "<img src='/a'/>",
    "<!-- <div class='a'> -->",
    "<script>'</p><div>'</script>",
    "<STYLE>b>p{}</style>",
    "<!DOCTYPE html>",
    "茶",
    " \n",
    "&amp;lt;",
    "&#127873;",
    "a < 1 > ",
    "<div class='&#97;'>",
    "<div class=ab>",
]
PAGES = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)


def read(field, *pages):
    elements = Elements([page.encode() for page in pages])
    return field.read(elements, elements.roots).to_pylist()


def extract_texts(markup, tag):
    return [item["text"] for item in read(Each((), tag, {"text": Text()}), markup)[0]]


@HYPOTHESIS_SETTINGS
@given(st.lists(PAGES, min_size=1, max_size=4))
def test_matches_standard_library_parser(pages):
    fields = {
        "text": Text(),
        "title": Attribute("title"),
        "some_class": Text(Tag("div", has_class="a")),
        "all_classes": Text(Tag("div", classes="a b", nth=-1)),
        "second_child": Text(Tag("b", child=True, nth=2)),
        "children": Each((), Tag("div", child=True), {"text": Text()}),
    }

    def build_expected_record(element):
        bold_texts = [child.text for child in element.children if child.name == "b"]
        return {
            "text": element.text,
            "title": element["title"],
            "some_class": element.one("div", has="a").text,
            "all_classes": element.one("div", -1, exactly="a b").text,
            "second_child": bold_texts[1] if len(bold_texts) > 1 else None,
            "children": [
                {"text": child.text}
                for child in element.children
                if child.name == "div"
            ],
        }

    trees = [html_tree.parse(page) for page in pages]
    assert read(Text(), *pages) == [tree.text for tree in trees]
    for name in ("div", "p", "b", "br"):
        expected = [
            [build_expected_record(element) for element in tree.each(name)]
            for tree in trees
        ]
        assert read(Each((), Tag(name), fields), *pages) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("<>/!-=\"' &#;ab\n茶", max_size=30), min_size=1, max_size=4))
def test_parses_arbitrary_text_independently_per_page(pages):
    field = Each((), Tag("a"), {"text": Text(), "value": Attribute("b")})
    assert read(field, *pages) == [read(field, page)[0] for page in pages]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<p class='x", ["a"]),
        ("<p>a</p", ["a"]),
        ("<p>a<!-- <p>b", ["a"]),
        ("<p>a<script><p>b", ["a"]),
        ("<p>&am<b></b>p;", ["&amp;"]),
        ("<p title=a/>b</p>", ["b"]),
        ("<p title=a='/>b'</p>", ["b'"]),
        ("<p title=a />b<p title='c'/>d", ["", ""]),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_parses_truncated_and_malformed_markup(markup, expected):
    assert extract_texts(markup, Tag("p")) == expected


@pytest.mark.parametrize(
    "piece", ["<p>", "<p></b>", "<a ", '<a b="', "<!--", "<script>", "<", "<a b=c "]
)
def test_pathological_pages_take_linear_time(piece):
    start_time = time.perf_counter()
    extract_texts(piece * 100_000 + ">" + "</p>" * 100_000, Tag("a", id="x"))
    assert time.perf_counter() - start_time < 5


@pytest.mark.parametrize(
    ("attributes", "expected"),
    [
        (' HREF = "/a?x=1&amp;y=2"', "/a?x=1&y=2"),
        (" title='href=\"no\"' data-href=no hreflang=no href=/yes", "/yes"),
        (" href title=x", ""),
        (" href=first href=second", "first"),
        (" title=href", None),
    ],
)
def test_attribute_values(attributes, expected):
    links = Each((), Tag("a"), {"href": Attribute("href")})
    assert read(links, f"<a{attributes}>") == [[{"href": expected}]]


def test_nth_supports_positive_and_negative_indices():
    fields = {str(nth): Text(Tag("li", nth=nth)) for nth in (1, 3, -1, -3, 4, -4)}
    markup = "<li>0</li><ul><li>1</li><li>2</li><li>3</ul><li>4"
    (records,) = read(Each((), Tag("ul"), fields), markup)
    assert list(records[0].values()) == ["1", "3", "3", "1", None, None]


def test_from_html_returns_nested_structs(spark):
    cells = Each((), Tag("td"), {"text": Text()})
    fields = {
        "rows": Each(Tag("table"), Tag("tr"), {"css": Classes(), "cells": cells}),
        "has_form": Present(Tag("form")),
    }
    invalid_utf8 = b"<table><tr class='a b'><td>1</td><td>\xff</td></tr><tr></table>"
    df = spark.createDataFrame([(invalid_utf8,), (b"<p>",), (None,)], "html BINARY")
    parsed_df = df.select(
        from_html(col("html").cast("string"), fields, require=[Tag("table")])
    )
    expected_rows = [(["a", "b"], [("1",), ("\ufffd",)]), (None, [])]
    assert collect_rows(parsed_df) == [((expected_rows, None),), (None,), (None,)]


def test_extract_records_supports_custom_field_specs(spark):
    listing_html = "<i>out</i><ol id=shelf><i sku=1>tea</i><i>no sku</i></ol>"
    bodies = [(1, listing_html), (2, "<ol id=shelf>"), (3, "<ol>")]
    pages_df = spark.createDataFrame(bodies, "id INT, body STRING")
    fields = {"sku": Attribute("sku"), "name": Text()}
    records_df = extract_records(
        pages_df, "body", Tag("ol", id="shelf"), Tag("i"), fields, ["sku"]
    )
    assert records_df.columns == ["id", "item_no", "sku", "name", "error"]
    assert_rows_equal(
        records_df,
        [
            (1, 1, "1", "tea", None),
            (1, 2, None, "no sku", "bad_item"),
            (3, 0, None, None, "no_container"),
        ],
    )
    with pytest.raises(ValueError, match="price"):
        extract_records(pages_df, "body", (), Tag("i"), fields, ["price"])


def test_explode_json_records_tolerates_malformed_input(spark):
    bodies = [
        (1, '{"data": [{"a.b": "x"}, 7, {"a.b": 1}]}'),
        (2, '{"data": [{"a.b": "y"}'),
    ]
    df = spark.createDataFrame([*bodies, (3, None)], "id INT, body STRING")
    records_df = explode_json_records(df, "body", "data", {"name": "a.b"})
    assert_rows_equal(records_df, [(1, 1, "x"), (1, 2, None), (1, 3, "1")])


def test_drop_empty_pages_keeps_null_bodies(spark):
    pages_df = spark.createDataFrame(
        [("<p>nothing found",), ("<p>tea",), (None,)], "body STRING"
    )
    assert_rows_equal(
        drop_empty_pages(pages_df, "body", "nothing found"), [("<p>tea",), (None,)]
    )


def test_decodes_numeric_character_references_with_leading_zeros(spark):
    pages_df = spark.createDataFrame(
        [(f"<i>&#{'0' * 5000}65;&#{'1' * 5000};</i>",)], "body STRING"
    )
    assert (
        extract_records(pages_df, "body", (), Tag("i"), {"text": Text()}).first().text
        == "A\ufffd"
    )
