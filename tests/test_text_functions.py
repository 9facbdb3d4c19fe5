import pytest
from pyspark.sql.functions import col

from shelfspark.functions import json_text, json_values, measures, text, urls


@pytest.fixture
def check(spark):
    def assert_cases(func, cases):
        df = spark.createDataFrame([(value,) for value in cases], "value STRING")
        assert dict(df.select("value", func(col("value"))).collect()) == cases

    return assert_cases


def test_remove_whitespace_keeps_ideographic_spaces(check):
    check(text.remove_whitespace, {" a\tb\r\n　c": "ab　c", "": "", None: None})


def test_remove_marker_trims_before_removal(check):
    cases = {
        "　【店】 沙拉油\u00a0\n": " 沙拉油",
        "【店】a【店】": "a",
        " ": "",
        None: None,
    }
    check(lambda title: text.remove_marker(title, "【店】", trim=True), cases)
    check(lambda title: text.remove_marker(title, "."), {" a.b ": " ab "})


def test_first_int(check):
    valid_cases = {
        "$99元": 99,
        "$1,299": 1,
        "2件99元": 2,
        "39.9": 39,
        "-5": 5,
        "007": 7,
        "１２9元": 129,
    }
    check(text.first_int, valid_cases | dict.fromkeys(["售完", "", "9" * 20, None]))


def test_extract_quantity(check):
    valid_cases = {
        "橄欖油1.5L": "1.5l",
        "醬油 500 ML x2": "500 ml",
        "鹽2Kg": "2kg",
        "果凍20g*12入240g": "20g",
        "5 large": "5 l",
        "1,000ml": "000ml",
        "茶５００　ml": "５００　ml",
    }
    check(
        text.extract_quantity,
        valid_cases | dict.fromkeys(["600公克", "500mg", "", None]),
    )


def test_split_name_spec(check):
    split_cases = {
        "鮮乳(936ml)": ("鮮乳", "936ml"),
        "綠茶(無糖)(600ml)": ("綠茶(無糖)", "600ml"),
        "布丁(100g(3入))": ("布丁", "100g(3入)"),
        "布丁(100g(3入))特價": ("布丁", "100g(3入))特"),
        "布丁(1(2))🎁": ("布丁", "1(2))"),
        "鮮乳 (1L)": ("鮮乳 ", "1L"),
        "鮮乳\r(1L)\n": ("鮮乳\r", "1L"),
        "鮮乳()": ("鮮乳", ""),
    }
    unsplit_titles = [
        "鮮乳（936ml）",
        "茶(a(b)c)",
        "茶(1L)特價",
        "茶))",
        "茶\n(1L)",
        "",
        None,
    ]
    check(
        text.split_name_spec,
        split_cases | {title: (title, None) for title in unsplit_titles},
    )


def test_price_amount(check):
    valid_cases = {"$1,299": 1299, "99.0": 99, "４３元": 43, "999999999": 999_999_999}
    invalid_inputs = ["補貨中", "0", "1000000000", "9" * 20, None]
    check(measures.price_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_net_content(check):
    valid_cases = {
        "1.5L*6入": ("ml", 1500, 6),
        "茶１,０００毫升": ("ml", 1000, 1),
        "120Gx12": ("g", 120, 12),
        "80　g(3入)": ("g", 80, 3),
        "1.1公斤(2025新版)": ("g", 1100, 1),
        "2 large 45g": ("g", 45, 1),
    }
    invalid_inputs = ["12入", "0g", "5g*0", "9" * 30 + "g", "1g*" + "9" * 12, "", None]
    check(measures.net_content, valid_cases | dict.fromkeys(invalid_inputs))
    check(measures.without_net_content, {"山泉　綠茶 (600ml*6入)": "山泉綠茶"})


def test_rewrite_share_link(check):
    cases = {
        "https://f.example/d/ID/preview": (
            "https://f.example/d/ID/view",
            "ID",
            "get?id=ID",
        ),
        "apreview/preview": ("aview/view", "aview", "get?id=aview"),
        "noslash": ("noslash", None, None),
        None: (None, None, None),
    }
    check(lambda link: urls.rewrite_share_link(link, "get?id={file_id}"), cases)


def test_fill_template_does_not_escape(check):
    cases = {"茶/a b": "/zh/茶/a b?a=%s", None: None}
    check(lambda _: urls.fill_template("/zh/{value}?a=%s"), cases)


def test_query_in_handler(check):
    valid_cases = {"go('/x?start=24')": "start=24", "go('/x?a?b=1', 'c?d')": "b=1"}
    invalid_inputs = ["go('/x?a", "go('/x')", "go('/x?')", "go(1)", None]
    check(urls.query_in_handler, valid_cases | dict.fromkeys(invalid_inputs))


def test_json_member_requires_a_single_valid_document(check):
    # Synthetic malformed documents.
    invalid_inputs = [
        "",
        "{",
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": [b]}',
        '{"a": "\n"}',
        None,
    ]
    invalid_inputs += [
        '{"a": 1},"b":{}',
        '{"a": NaN}',
        '{"a": 1}},"all":{"b":{"a": 1}',
        '{"a": 1',
    ]
    valid_cases = {
        '{"a": [1, {"b": null}]}': '[1,{"b":null}]',
        ' {"a": 7, "all": false}\n': "7",
    }
    check(
        lambda document: json_text.json_member(document, "a"),
        dict.fromkeys(invalid_inputs) | valid_cases,
    )


def test_duplicate_json_keys_keep_first_position_and_last_value():
    members = json_values.parse(
        '{"b": "1", "a": {"x": "1"}, "b": "2", "c": null, "b": "3"}'
    )
    assert list(members.items()) == [("b", "3"), ("a", {"x": "1"}), ("c", None)]
