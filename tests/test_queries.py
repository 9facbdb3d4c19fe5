"""Check every query against its SQL or brute-force reference, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.queries import (
    all_queries,
    cards,
    crawling,
    extraction,
    offers,
    rules,
    stored,
)
from shelfspark.storage import checkpoint
from tests.brute_force import crawl_results, price_results, rule_results
from tests.compare import assert_matches_sql, assert_rows_equal

REFERENCE_SQL = {
    cards.classify_by_keyword: cards.CARD_CATEGORIES_SQL,
    cards.dedup_first_seen: cards.FIRST_SEEN_CARDS_SQL,
    cards.exclude_known: cards.NEW_CARDS_SQL,
    cards.extract_quantity: cards.PACK_SIZES_SQL,
    cards.first_int: cards.PRICE_NUMBERS_SQL,
    cards.normalize_missing: cards.STATED_BRANDS_SQL,
    cards.remove_marker: cards.UNTAGGED_TITLES_SQL,
    cards.remove_whitespace: cards.TITLES_WITHOUT_WHITESPACE_SQL,
    cards.resolve_brand: cards.CARD_BRANDS_SQL,
    cards.resolve_brand_with_hint: cards.HINTED_BRANDS_SQL,
    cards.split_name_spec: cards.NAMES_AND_SPECS_SQL,
    cards.to_load_rows: cards.PROMO_LOAD_ROWS_SQL,
    crawling.attach_responses: crawling.SEED_RESPONSES_SQL,
    crawling.page_changes: crawling.PAGE_CHANGES_SQL,
    crawling.seed_requests: crawling.SEED_REQUESTS_SQL,
    extraction.drop_empty_pages: extraction.PAGES_WITH_RESULTS_SQL,
    extraction.explode_json_records: extraction.JSON_PRODUCT_RECORDS_SQL,
    offers.last_wins_by_key: offers.LATEST_OFFERS_SQL,
    offers.price_history: offers.PRICE_PERIODS_SQL,
    offers.price_outliers: offers.PRICE_OUTLIERS_SQL,
    rules.list_keywords: rules.ACTIVE_KEYWORDS_SQL,
    rules.relabel_stored_products: rules.STALE_LABELS_SQL,
    rules.rule_coverage: rules.RULE_COVERAGE_SQL,
    rules.suggest_category_keywords: rules.SUGGESTED_KEYWORDS_SQL,
    stored.append_table: stored.APPENDED_PROMO_CARDS_SQL,
    stored.catalog_changes: stored.CATALOG_CHANGES_SQL,
    stored.classify_two_level: stored.CATALOG_CATEGORIES_SQL,
    stored.conform_schema: stored.CATALOG_AS_LISTINGS_SQL,
    stored.keep_classified: stored.CLASSIFIED_PRODUCTS_SQL,
    stored.scan_table: stored.PRODUCT_TABLE_SQL,
    stored.select_rename: stored.PRODUCTS_AS_CATALOG_SQL,
    stored.write_csv: stored.CATALOG_CSV_SQL,
}

BRUTE_FORCE_REFERENCES = {
    **vars(crawl_results),
    **vars(rule_results),
    **vars(price_results),
}
BRUTE_FORCE_QUERIES = [
    query for query in all_queries().values() if query not in REFERENCE_SQL
]


def query_name(query):
    return query.__name__


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the selected queries concurrently, as each is a series of jobs too small to saturate a core."""

    def run_query(query, data_dir):
        return checkpoint(query(spark, data_dir))

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    cases = [
        (params["query"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=query_name)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES, ids=query_name)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_query_matches_brute_force(result_of, data_dir, query):
    expected = list(BRUTE_FORCE_REFERENCES[query.__name__](data_dir))
    assert expected
    assert_rows_equal(result_of(query, data_dir), expected)


@pytest.mark.parametrize("query", all_queries().values(), ids=query_name)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(result_of, data_dir, query):
    assert_rows_equal(result_of(query, data_dir), [])
