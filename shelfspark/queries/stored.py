"""Queries that read, reshape and write the product table and the catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.operators import keywords, shape
from shelfspark.plans import catalogs
from shelfspark.queries.cards import PROMO_LOAD_ROWS_SQL, to_load_rows
from shelfspark.queries.inputs import read_ruleset
from shelfspark.schemas import (
    CATALOG,
    CATALOG_HEADERS,
    LISTING,
    LOAD_ROW_SCHEMA,
    PARENT_CATEGORY_RULES,
    SUBCATEGORY_RULES,
)
from shelfspark.sources import csv_export
from shelfspark.sources.product_table import ParquetTable
from shelfspark.sources.tables import read_table, table_path
from shelfspark.storage import scratch_folder

PRODUCT_TABLE_SQL = "SELECT * FROM stored_products"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full product table."""
    return ParquetTable(table_path(data_dir, "stored_products")).read(spark)


APPENDED_PROMO_CARDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY card_id) AS id, * EXCLUDE (card_id)
    FROM ({PROMO_LOAD_ROWS_SQL})
"""


def append_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ``products`` table from the retained promotion cards and return the table."""
    table = ParquetTable(f"{output_dir or scratch_folder(spark, 'back-fill')}/products")
    table.append(to_load_rows(spark, data_dir), order=["card_id"])
    return table.read(spark).select("id", *LOAD_ROW_SCHEMA.names)


CATALOG_CSV_SQL = """
    SELECT nullif(COLUMNS(['category', 'subcategory', 'company', 'brand', 'product', 'spec']), '')
    FROM catalog_entries
"""


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``catalog`` CSV export with the stored catalogs and return its contents."""
    folder = f"{output_dir or scratch_folder(spark, 'export')}/catalog"
    entries = read_table(spark, data_dir, "catalog_entries").select(*CATALOG.names)
    csv_export.write_csv(entries, folder, CATALOG_HEADERS, overwrite=True)
    return csv_export.read_csv(spark, folder, CATALOG)


CLASSIFIED_PRODUCTS_SQL = """
    SELECT * FROM stored_products WHERE category IS DISTINCT FROM '' AND brand IS DISTINCT FROM ''
"""


def keep_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products, excluding those with an empty category or brand."""
    return shape.keep_classified(
        read_table(spark, data_dir, "stored_products"), require_brand=True
    )


PRODUCTS_AS_CATALOG_SQL = """
    SELECT id, category, manufacturer AS company, brand, product_name AS product, spec
    FROM stored_products
"""


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored product columns to the catalog column names so the two can be compared."""
    column_mapping = {
        "id": "id",
        "category": "category",
        "manufacturer": "company",
        "brand": "brand",
        "product_name": "product",
        "spec": "spec",
    }
    return shape.select_rename(
        read_table(spark, data_dir, "stored_products"), column_mapping
    )


CATALOG_AS_LISTINGS_SQL = """
    SELECT exported_at, category, company AS manufacturer, brand, product AS product_name, spec,
           NULL::VARCHAR AS price, NULL::VARCHAR AS promo, NULL::VARCHAR AS request_url
    FROM catalog_entries
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored catalogs to the listing schema so they can be unioned with listings."""
    derived_columns = {"manufacturer": col("company"), "product_name": col("product")}
    entries = read_table(spark, data_dir, "catalog_entries")
    return shape.conform_schema(entries, LISTING, derived_columns, keep=["exported_at"])


CATALOG_CATEGORIES_SQL = """
    SELECT company, product,
           coalesce(arg_min(value, priority) FILTER (ruleset = 'product2subcategory'), '')
               AS subcategory,
           coalesce(arg_min(value, priority) FILTER (ruleset = 'subcategory2category'), '')
               AS category
    FROM (SELECT DISTINCT company, product FROM catalog_entries)
    LEFT JOIN keyword_rules ON product <> '' AND contains(product, keyword)
    GROUP BY company, product
"""


def classify_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog products into the shared taxonomy, ignoring manufacturer categories."""
    entries = read_table(spark, data_dir, "catalog_entries")
    return keywords.classify_two_level(
        entries.select("company", "product").distinct(),
        "product",
        read_ruleset(spark, data_dir, SUBCATEGORY_RULES),
        read_ruleset(spark, data_dir, PARENT_CATEGORY_RULES),
    )


CATALOG_CHANGES_SQL = """
    WITH exports AS (
        SELECT *, lag(exported_at) OVER (PARTITION BY company ORDER BY exported_at) AS previous
        FROM (SELECT DISTINCT company, exported_at FROM catalog_entries)
        QUALIFY previous IS NOT NULL
    ), later AS (
        SELECT company, exported_at, brand, product, spec
        FROM exports JOIN catalog_entries USING (company, exported_at)
    ), earlier AS (
        SELECT exports.company, exports.exported_at, brand, product, spec
        FROM exports JOIN catalog_entries AS entries
          ON entries.company = exports.company AND entries.exported_at = exports.previous
    )
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each manufacturer added or removed between consecutive exports."""
    return catalogs.detect_catalog_changes(
        read_table(spark, data_dir, "catalog_entries")
    )
