"""Build manufacturer catalogs from brand directory entries or from a crawl's seed requests.

Every catalog has the ``CATALOG_ORDER`` columns, which form a unique key and sort rows in site
order, followed by the six columns of ``schemas.CATALOG``. Duplicate products on a site are kept.
Missing or malformed pages and invalid items yield no rows; ``frontier`` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfspark.functions.text import remove_marker, remove_whitespace
from shelfspark.operators.keywords import classify_two_level, ruleset
from shelfspark.operators.ordered import ordered_groups
from shelfspark.operators.shape import conform_schema, union_catalogs
from shelfspark.plans import layouts
from shelfspark.plans.pages import build_requests, join_page_fields, join_page_items
from shelfspark.schemas import CATALOG, PARENT_CATEGORY_RULES, SUBCATEGORY_RULES

CATALOG_LAYOUTS = [
    layouts.BRAND_API,
    layouts.TABBED,
    layouts.COLLECTIONS,
    layouts.BRAND_PAGES,
]

# ``entry_no`` is the brand's position in the directory, or the category's position in the crawl.
CATALOG_ORDER = ["crawl_id", "entry_no", "item_no"]


def catalog_from_brand_api(brands: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a catalog from JSON endpoints for every brand in a listed category."""
    return _to_catalog_rows(join_page_items(brands, pages, layouts.BRAND_PRODUCTS))


def catalog_from_tabbed_site(brands: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a catalog from brand pages, using the tab as both category and subcategory.

    The pack size comes from a separate response. Products without it are kept with a null spec.
    """
    products = join_page_fields(
        build_spec_requests(brands, pages), pages, layouts.SPEC_REPLY
    )
    return _to_catalog_rows(products, subcategory=col("category"))


def build_spec_requests(brands: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the pack size request for each product on a tabbed site."""
    return build_requests(
        join_page_items(brands, pages, layouts.TAB_BRAND), layouts.SPEC_REPLY
    )


def catalog_from_collections(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a catalog from category collections, with the company as brand and an empty spec."""
    products = join_page_items(seeds, pages, layouts.COLLECTION)
    return _to_catalog_rows(
        products.withColumnRenamed("category_no", "entry_no"),
        category=col("label"),
        subcategory=col("label"),
        brand=col("company"),
        spec="",
    )


def catalog_from_brand_pages(
    brands: DataFrame, pages: DataFrame, rules: DataFrame, chained: bool = False
) -> DataFrame:
    """Build a catalog from brand pages, classifying by keyword as the site has no categories."""
    products = join_page_items(brands, pages, layouts.BRAND_PAGE)
    classified = classify_two_level(
        products,
        "product",
        ruleset(rules, SUBCATEGORY_RULES),
        ruleset(rules, PARENT_CATEGORY_RULES),
        chained,
    )
    spec = remove_marker(remove_whitespace(col("detail")), layouts.PACK_SIZE_LABEL)
    return _to_catalog_rows(classified, spec=spec)


def build_combined_catalog(
    brands: DataFrame, seeds: DataFrame, pages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Union all four layouts' catalogs; ``source_no`` is the position in ``CATALOG_LAYOUTS``."""
    return union_catalogs(
        catalog_from_brand_api(brands, pages),
        catalog_from_tabbed_site(brands, pages),
        catalog_from_collections(seeds, pages),
        catalog_from_brand_pages(brands, pages, rules),
    )


def detect_catalog_changes(entries: DataFrame) -> DataFrame:
    """Return the products ``added`` or ``removed`` between each company's consecutive exports.

    ``entries`` are catalog rows with ``exported_at``. Products are keyed by brand, name and spec.
    """
    export_key = ["company", "exported_at"]
    product_key = ["brand", "product", "spec"]
    export_pairs = (
        ordered_groups(
            entries.select(*export_key).distinct(), ["company"], ["exported_at"]
        )
        .with_previous("previous", col("exported_at"))
        .rows()
        .filter("previous IS NOT NULL")
    )
    unpivoted_pairs = export_pairs.selectExpr(
        "company",
        "exported_at AS changed_at",
        "stack(2, exported_at, true, previous, false) AS (exported_at, is_later)",
    )
    return (
        entries.join(unpivoted_pairs, export_key)
        .groupBy("company", "changed_at", *product_key)
        .agg(expr("some(is_later) AS is_in"), expr("some(NOT is_later) AS was_in"))
        .filter("is_in != was_in")
        .selectExpr(
            "company",
            "changed_at AS exported_at",
            *product_key,
            "if(is_in, 'added', 'removed') AS change",
        )
    )


def _to_catalog_rows(products: DataFrame, **constants: object) -> DataFrame:
    numbered = products.withColumn("entry_no", expr("bigint(entry_no)"))
    return conform_schema(numbered, CATALOG, constants, keep=CATALOG_ORDER)
