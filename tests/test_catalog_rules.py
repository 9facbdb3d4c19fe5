"""Tests for rules derived from catalogs, with hand-computed expected results."""

from shelfspark.queries import rules
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES
from shelfspark.sources.rule_files import load_saved_rules
from tests.compare import assert_rows_equal
from tests.sites import TablesBuilder, at, promo_card


def add_catalog_entry(
    tables, brand, product="茶", category="飲品", company="甲", day=1
):
    entry = {
        "brand": brand,
        "product": product,
        "category": category,
        "company": company,
    }
    tables.add("catalog_entries", exported_at=at(day * 1440), **entry)


def test_adds_rules_for_unknown_brands_with_single_manufacturer(spark, tmp_path):
    tables = TablesBuilder()
    tables.rules(BRAND_RULES, ("山泉", "山泉", "山泉食品"))
    for brand in ("大山泉", "川", "川", "川味", "乙牌", "共用", "", None):
        add_catalog_entry(tables, brand)
    add_catalog_entry(tables, "停產", day=0)
    add_catalog_entry(tables, "共用", company="乙", day=0)
    titles = ["川味麵", "川味麵", "四川茶", "山泉川茶", "共用茶"]
    tables.crawl("promos").land(
        "promo_page", "/unlinked", "".join(map(promo_card, titles))
    )

    report_df = rules.brand_rules_from_catalogs(
        spark, tables.write(tmp_path), f"{tmp_path}/rules"
    )

    added = [("乙牌", 1, 0), ("川味", 2, 2), ("川", 3, 1)]
    skipped = [("大山泉", 1, "known", "山泉食品"), ("共用", 2, "ambiguous", None)]
    expected = [(brand, 1, "added", "甲", *counts) for brand, *counts in added]
    assert_rows_equal(report_df, expected + [(*row, None, None) for row in skipped])
    new_rules = [
        (BRAND_RULES, 10 + rank, brand, brand, "甲") for brand, rank, _ in added
    ]
    existing_rule = (BRAND_RULES, 10, "山泉", "山泉", "山泉食品")
    assert_rows_equal(
        load_saved_rules(spark, f"{tmp_path}/rules"), [existing_rule, *new_rules]
    )


def test_suggests_only_cross_brand_category_specific_keywords(spark, tmp_path):
    tables = TablesBuilder()
    tables.rules(CATEGORY_RULES, ("茶", "飲品"), ("米", "主食"))
    for brand in "ABCDEFGHI":
        add_catalog_entry(tables, brand, f"{brand}豆漿 1")
    for brand in ("A", "B", None, ""):
        add_catalog_entry(tables, brand, "🍜拉麵２包　裝", "主食")
        add_catalog_entry(tables, brand, "原味", "飲品" if brand else "主食")
        add_catalog_entry(tables, brand, "未追蹤", "雜貨")
        add_catalog_entry(tables, brand and "A", "私房")
    add_catalog_entry(tables, "A", "豆漿米", "主食")

    report_df = rules.suggest_category_keywords(
        spark, tables.write(tmp_path), str(tmp_path)
    )

    assert_rows_equal(
        report_df, [(1, "豆漿", "飲品", 10, 9, 9), (2, "🍜拉麵", "主食", 3, 3, 3)]
    )
    saved_rules_df = load_saved_rules(spark, f"{tmp_path}/suggested_rules")
    expected = [(21, "豆漿", "飲品"), (22, "🍜拉麵", "主食")]
    assert_rows_equal(
        saved_rules_df, [(CATEGORY_RULES, *rule, None) for rule in expected]
    )
