"""Open-catalogue jobs: category vocabulary, category-brand reports, current versions, trusted copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.catalog import (
    brand_lists,
    category_brand_pairs,
    category_rows,
    largest_share,
    pair_counts,
    top_n_per_group,
)
from sheenlab.operators.upserts import input_version, upsert_latest
from sheenlab.session import job_folder
from sheenlab.sources.tables import overwrite_table, read_input, read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "beauty_catalog")


def catalog_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category piece of every catalogue row: code, last_modified_t, position, category."""
    return category_rows(_catalog(spark, tables_dir), keep=["code", "last_modified_t"])


def category_vocabulary(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Distinct category labels in ascending code-point order, first ``limit``."""
    return category_rows(_catalog(spark, tables_dir).select("categories")).select("category").distinct().orderBy(
        "category"
    ).limit(limit)


def valid_category_brand_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (category, brand) occurrence with a present, non-empty brand."""
    return category_brand_pairs(_catalog(spark, tables_dir))


def category_brand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per (category, brand)."""
    return pair_counts(category_brand_pairs(_catalog(spark, tables_dir)))


def top_brands_per_category(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` brands of every category by occurrences, ties by brand."""
    ranked = top_n_per_group(pair_counts(category_brand_pairs(_catalog(spark, tables_dir))), "category", "brand", n)
    return ranked.select("category", "rank", "brand", "n")


def category_brand_report(spark: SparkSession, tables_dir: str, n: int = 10, limit: int = 100) -> DataFrame:
    """Categories by number of top brands (at most ``n``), with the brands listed in rank order."""
    ranked = top_n_per_group(pair_counts(category_brand_pairs(_catalog(spark, tables_dir))), "category", "brand", n)
    return brand_lists(ranked).orderBy(F.col("n_brands").desc(), F.col("category").asc()).limit(limit)


def approx_brands_per_category(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact and estimated distinct brands per category.

    The estimate is a DataSketches HLL sketch per category (``2^lg_k``
    buckets, relative standard error about ``1.04 / 2^(lg_k/2)``: 0.8% at 14,
    at most 8 KB per category, near-exact list mode for small categories),
    merged map-side; the exact figure counts the distinct (category, brand)
    pairs first, so no category's brands are ever held in one buffer.
    """
    pairs = category_brand_pairs(_catalog(spark, tables_dir))
    approx = pairs.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("brand", lg_k)).cast("double").alias("n_brands_approx")
    )
    exact = pairs.distinct().groupBy("category").agg(F.count(F.lit(1)).alias("n_brands_exact"))
    return exact.join(approx, "category").select("category", "n_brands_exact", "n_brands_approx")


def copy_catalog_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy beauty_catalog unchanged into the trusted zone (replacing it) and return the copy."""
    path = job_folder(spark, tables_dir, "copy_catalog_to_trusted") + "/trusted/catalog/beauty_catalog"
    overwrite_table(_catalog(spark, tables_dir), path)
    return read_table(spark, path)


def catalog_latest_by_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the catalogue into a trusted table keyed by barcode, newest version winning; return the table.

    A changed dump is a new batch and is merged with the earlier ones; the same dump again changes nothing.
    """
    path = job_folder(spark, tables_dir, "catalog_latest_by_barcode") + "/trusted/catalog/beauty_catalog_current"
    return upsert_latest(spark, _catalog(spark, tables_dir), path, input_version(spark, f"{tables_dir.rstrip('/')}/beauty_catalog.parquet"), key="code")


def catalog_category_brand_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category's rows that its most frequent brand holds, to find hot brands before heavy joins."""
    return largest_share(category_brand_counts(spark, tables_dir))


# DuckDB SQL over the raw tables (registered as views) stating the same results, used as an
# independent check of the jobs above.
_CATALOG_PAIRS_SQL = """
WITH tokens AS (
    SELECT trim(unnest(string_split(categories, ',')), ' ') AS category, trim(brands, ' ') AS brand
    FROM beauty_catalog WHERE categories IS NOT NULL
), pairs AS (
    SELECT category, brand FROM tokens WHERE brand IS NOT NULL AND brand <> ''
), counts AS (
    SELECT category, brand, count(*)::BIGINT AS n FROM pairs GROUP BY category, brand
), ranked AS (
    SELECT category, brand, n,
           row_number() OVER (PARTITION BY category ORDER BY n DESC, brand)::INTEGER AS rank
    FROM counts
)
"""

CATEGORY_VOCABULARY_SQL = """
SELECT DISTINCT trim(unnest(string_split(categories, ',')), ' ') AS category
FROM beauty_catalog WHERE categories IS NOT NULL
ORDER BY category LIMIT 1000
"""

CATEGORY_BRAND_COUNTS_SQL = _CATALOG_PAIRS_SQL + "SELECT category, brand, n FROM counts"

TOP_BRANDS_PER_CATEGORY_SQL = _CATALOG_PAIRS_SQL + "SELECT category, rank, brand, n FROM ranked WHERE rank <= 10"

CATEGORY_BRAND_REPORT_SQL = _CATALOG_PAIRS_SQL + """
SELECT category, count(*)::BIGINT AS n_brands, string_agg(brand, ', ' ORDER BY rank) AS top_brands
FROM ranked WHERE rank <= 10
GROUP BY category ORDER BY n_brands DESC, category LIMIT 100
"""

CATALOG_CATEGORY_ROWS_SQL = """
SELECT code, last_modified_t, (i - 1)::INTEGER AS position, trim(string_split(categories, ',')[i], ' ') AS category
FROM (SELECT *, generate_subscripts(string_split(categories, ','), 1) AS i FROM beauty_catalog WHERE categories IS NOT NULL)
"""

VALID_CATEGORY_BRAND_PAIRS_SQL = _CATALOG_PAIRS_SQL + "SELECT category, brand FROM pairs"

COPY_CATALOG_TO_TRUSTED_SQL = "SELECT * FROM beauty_catalog"

CATALOG_LATEST_BY_BARCODE_SQL = """
SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY code
                                 ORDER BY last_modified_t DESC, completeness DESC NULLS LAST, product_name NULLS LAST) AS k
    FROM beauty_catalog
) WHERE k = 1
"""

CATALOG_CATEGORY_BRAND_SKEW_SQL = f"""
SELECT category, sum(n)::BIGINT AS n_rows, arg_min(brand, (-n, brand)) AS top_brand, max(n) AS n_top, max(n) / sum(n) AS top_share
FROM ({CATEGORY_BRAND_COUNTS_SQL}) GROUP BY category
"""
