import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfspark.operators import keywords
from tests.brute_force import labels
from tests.compare import assert_rows_equal

RULE_SCHEMA = "priority BIGINT, keyword STRING, value STRING, manufacturer STRING"
MATCH_STRATEGIES = {
    "case": {},
    "automaton": {"max_inline_rules": -1},
    "in tasks": {"max_broadcast_rules": 0},
}


def make_rules_df(spark, *rules):
    rows = [(priority, *rule, None)[:4] for priority, rule in enumerate(rules, -2)]
    return spark.createDataFrame(rows[::-1], RULE_SCHEMA)


def names(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "name STRING")


@pytest.mark.parametrize("method", MATCH_STRATEGIES)
@pytest.mark.parametrize(
    "catch_all", [[], [("", "anything", None)]], ids=["plain", "catch-all"]
)
def test_every_strategy_returns_first_matching_rule(spark, method, catch_all):
    rng = random.Random(7)

    def random_word(min_length, max_length):
        return "".join(
            rng.choices("aA茶🎁.%'\\", k=rng.randint(min_length, max_length))
        )

    rules = [
        (random_word(2, 3), f"v{n}", rng.choice(["${m}", None])) for n in range(50)
    ]
    rules[40:40] = catch_all
    rows = [
        (random_word(0, 12), rng.choice([random_word(0, 3), None])) for _ in range(300)
    ]
    rows += [(None, None)] * 2
    df = spark.createDataFrame(rows, "name STRING, hint STRING")
    rules_df = make_rules_df(spark, *rules)

    matched_df = keywords.first_match(
        df, df.columns, rules_df, "rule", **MATCH_STRATEGIES[method]
    )

    expected = [
        (*row, *(labels.match_first_rule(rules, *row) or (None, None))) for row in rows
    ]
    assert_rows_equal(
        matched_df.select("name", "hint", "rule.value", "rule.manufacturer"), expected
    )


@pytest.mark.parametrize(
    "max_automaton_bytes", [2**20, 700], ids=["one pass", "several"]
)
def test_rules_apply_per_scope_and_skewed_scope_is_split(
    spark, capsys, max_automaton_bytes
):
    rng = random.Random(9)
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)

    def random_word(length):
        return "".join(rng.choices("ab茶🎁", k=length))

    site_rules = {
        site: [(random_word(3), f"{site}{n}", None) for n in range(40)]
        for site in ("big", "x", None)
    }
    rules = [
        (site, n, *rule)
        for site in site_rules
        for n, rule in enumerate(site_rules[site])
    ]
    rows = [
        (site, random_word(n % 9))
        for site in ("big", None, "no rules")
        for n in range(50)
    ]
    rows += [("big", random_word(9))] * 1000
    matched_df = keywords.first_rule_in_scope(
        no_aqe_session.createDataFrame(rows, "site STRING, name STRING"),
        ["name"],
        no_aqe_session.createDataFrame(rules, f"site STRING, {RULE_SCHEMA}"),
        "rule",
        ["site"],
        max_task_rows=50,
        max_automaton_bytes=max_automaton_bytes,
    )

    expected = [
        (site, name, labels.label(site_rules.get(site, []), name) or None)
        for site, name in rows
    ]
    assert_rows_equal(matched_df.select("site", "name", "rule.value"), expected)
    assert (
        max(n for _, n in matched_df.groupBy(spark_partition_id()).count().collect())
        < 400
    )
    matched_df.explain()
    assert "regexp" not in capsys.readouterr().out


def test_rule_too_long_to_broadcast_still_matches(spark):
    long_keyword = "茶" * 1000
    rules_df = make_rules_df(spark, (long_keyword, "long"), ("茶", "short"))
    classified_df = keywords.classify_by_keyword(
        names(spark, f"a{long_keyword}", "茶"), "name", rules_df
    )
    assert_rows_equal(classified_df.select("category"), [("long",), ("short",)])


def test_empty_ruleset_yields_empty_labels(spark):
    resolved_df = keywords.resolve_brand(
        names(spark, "茶"), "name", make_rules_df(spark)
    )
    assert_rows_equal(resolved_df, [("茶", "", "")])


def test_rule_priority_overrides_match_length_and_position(spark):
    rules_df = make_rules_df(
        spark, ("茶", "茶"), ("咖啡", "咖啡"), ("油", "油"), ("醬油", "醬油")
    )
    products_df = names(spark, "薄鹽醬油", "咖啡紅茶", "", None)
    classified_df = keywords.classify_by_keyword(products_df, "name", rules_df)
    assert_rows_equal(
        classified_df, [("薄鹽醬油", "油"), ("咖啡紅茶", "茶"), ("", ""), (None, "")]
    )


@pytest.mark.parametrize(("chained", "category"), [(False, ""), (True, "乳品")])
def test_second_level_matches_on_name_unless_chained(spark, chained, category):
    subcategory_rules = make_rules_df(spark, ("鮮奶", "鮮乳"))
    category_rules = make_rules_df(spark, ("鮮乳", "乳品"))
    products_df = names(spark, "低脂鮮奶")
    classified_df = keywords.classify_two_level(
        products_df, "name", subcategory_rules, category_rules, chained
    )
    assert_rows_equal(classified_df, [("低脂鮮奶", "鮮乳", category)])


def test_hint_is_matched_and_used_as_fallback(spark):
    expected = [
        ("tea", "Acme Plus", "Acme", None),
        ("Acme tea", "Bolt", "Acme", None),
        ("tea", "Bolt", "Bolt", "Bolt"),
        ("tea", None, "", ""),
        ("", "Acme", "", ""),
        (None, "Bolt", "", ""),
    ]
    cards_df = spark.createDataFrame(
        [row[:2] for row in expected], "name STRING, hint STRING"
    )
    rules_df = make_rules_df(spark, ("Acme", "Acme"))
    assert_rows_equal(
        keywords.resolve_brand_with_hint(cards_df, "name", "hint", rules_df), expected
    )
