"""Retailer product-table jobs: category and brand counts, column profiles, price distribution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators import profiling
from sheenlab.operators.cleaning import clean_table
from sheenlab.sources.tables import read_input

RAW_TABLES = (
    "product_info",
    "product_reviews",
    "beauty_catalog",
    "listing_pages",
    "detail_pages",
    "config_scripts",
    "feed_pages",
    "request_log",
    "model_samples",
    "landing_files",
)


def trusted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned product_info: all-missing rows and exact repeats dropped."""
    return clean_table(read_input(spark, tables_dir, "product_info"))


def primary_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per non-null primary_category, compared exactly, most frequent first."""
    products = trusted_products(spark, tables_dir).where(F.col("primary_category").isNotNull())
    return (
        products.groupBy("primary_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("primary_category"))
    )


def top_brands_by_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brand_name values with the most product rows, ties by name."""
    products = trusted_products(spark, tables_dir).where(F.col("brand_name").isNotNull())
    counts = products.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("brand_name")).limit(k)


def distinct_primary_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct primary_category values, null included once if present."""
    return trusted_products(spark, tables_dir).select("primary_category").distinct()


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and present values of every product_info column."""
    return profiling.schema_profile(trusted_products(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per product_info column."""
    return profiling.null_counts(trusted_products(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric product_info column."""
    return profiling.describe_numeric(trusted_products(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, distinct and most frequent values of every text product_info column."""
    return profiling.describe_categorical(trusted_products(spark, tables_dir)).select(
        "column_name", "count", "unique", "top", "freq"
    )


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.present_values(trusted_products(spark, tables_dir), "price_usd")


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """30 equal-width price bins from the lowest to the highest price."""
    return profiling.equal_width_histogram(_prices(spark, tables_dir), bins)


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Gaussian kernel density of prices at 200 points, also scaled to the 30-bin histogram."""
    return profiling.kernel_density(_prices(spark, tables_dir))


def binned_price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of prices from linearly binned prices (bounded cost, error under 1% of the peak)."""
    return profiling.binned_kernel_density(_prices(spark, tables_dir))


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles within a rank error of 1/10000."""
    return profiling.approx_quantiles(_prices(spark, tables_dir), [0.25, 0.5, 0.75])


def table_row_counts(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Rows, distinct rows and all-missing rows of every raw input table."""
    parts = [profiling.row_counts(read_input(spark, tables_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL over the raw tables (registered as views) stating the same results.
_TRUSTED_PRODUCTS_SQL = """
WITH trusted AS (
    SELECT DISTINCT * FROM product_info
    WHERE NOT (product_id IS NULL AND product_name IS NULL AND brand_id IS NULL AND brand_name IS NULL
               AND loves_count IS NULL AND (rating IS NULL OR isnan(rating)) AND reviews IS NULL
               AND size IS NULL AND (price_usd IS NULL OR isnan(price_usd)) AND primary_category IS NULL
               AND secondary_category IS NULL AND tertiary_category IS NULL AND highlights IS NULL AND ingredients IS NULL
               AND limited_edition IS NULL AND online_only IS NULL AND out_of_stock IS NULL
               AND child_count IS NULL)
)
"""

PRIMARY_CATEGORY_COUNTS_SQL = _TRUSTED_PRODUCTS_SQL + """
SELECT primary_category, count(*)::BIGINT AS n FROM trusted
WHERE primary_category IS NOT NULL GROUP BY primary_category
"""

TOP_BRANDS_BY_PRODUCTS_SQL = _TRUSTED_PRODUCTS_SQL + """
SELECT brand_name, count(*)::BIGINT AS n FROM trusted
WHERE brand_name IS NOT NULL GROUP BY brand_name ORDER BY n DESC, brand_name LIMIT 10
"""

DISTINCT_PRIMARY_CATEGORIES_SQL = _TRUSTED_PRODUCTS_SQL + "SELECT DISTINCT primary_category FROM trusted"

APPROX_PRICE_COUNT_SQL = _TRUSTED_PRODUCTS_SQL + """
SELECT count(*)::BIGINT AS n FROM trusted WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
"""

NULL_COUNTS_SQL = _TRUSTED_PRODUCTS_SQL + """
, missing AS (
    SELECT count(*) FILTER (WHERE product_id IS NULL) AS product_id,
           count(*) FILTER (WHERE product_name IS NULL) AS product_name,
           count(*) FILTER (WHERE brand_id IS NULL) AS brand_id,
           count(*) FILTER (WHERE brand_name IS NULL) AS brand_name,
           count(*) FILTER (WHERE loves_count IS NULL) AS loves_count,
           count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
           count(*) FILTER (WHERE reviews IS NULL) AS reviews,
           count(*) FILTER (WHERE size IS NULL) AS size,
           count(*) FILTER (WHERE price_usd IS NULL OR isnan(price_usd)) AS price_usd,
           count(*) FILTER (WHERE primary_category IS NULL) AS primary_category,
           count(*) FILTER (WHERE secondary_category IS NULL) AS secondary_category,
           count(*) FILTER (WHERE tertiary_category IS NULL) AS tertiary_category,
           count(*) FILTER (WHERE highlights IS NULL) AS highlights,
           count(*) FILTER (WHERE ingredients IS NULL) AS ingredients,
           count(*) FILTER (WHERE limited_edition IS NULL) AS limited_edition,
           count(*) FILTER (WHERE online_only IS NULL) AS online_only,
           count(*) FILTER (WHERE out_of_stock IS NULL) AS out_of_stock,
           count(*) FILTER (WHERE child_count IS NULL) AS child_count
    FROM trusted
)
SELECT column_name, n_missing::BIGINT AS n_missing
FROM missing UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
"""

DESCRIBE_NUMERIC_SQL = _TRUSTED_PRODUCTS_SQL + """
, wide AS (
    SELECT brand_id::DOUBLE AS brand_id, loves_count::DOUBLE AS loves_count, rating::DOUBLE AS rating,
           reviews::DOUBLE AS reviews, price_usd::DOUBLE AS price_usd, limited_edition::DOUBLE AS limited_edition,
           online_only::DOUBLE AS online_only, out_of_stock::DOUBLE AS out_of_stock, child_count::DOUBLE AS child_count
    FROM trusted
), long AS (
    SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
    FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

DESCRIBE_CATEGORICAL_SQL = _TRUSTED_PRODUCTS_SQL + """
, long AS (
    SELECT column_name, v FROM (
        SELECT product_id, product_name, brand_name, size, primary_category, secondary_category,
               tertiary_category, highlights, ingredients FROM trusted
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, v, count(*) AS n FROM long GROUP BY column_name, v
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY (v IS NULL), n DESC, v) AS k FROM counts
)
SELECT column_name,
       coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0)::BIGINT AS count,
       count(v)::BIGINT AS unique,
       max(v) FILTER (WHERE k = 1 AND v IS NOT NULL) AS top,
       max(n) FILTER (WHERE k = 1 AND v IS NOT NULL)::BIGINT AS freq
FROM ranked GROUP BY column_name
"""

PRICE_HISTOGRAM_SQL = _TRUSTED_PRODUCTS_SQL + """
, prices AS (
    SELECT price_usd AS x FROM trusted WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
), edges AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM prices HAVING count(*) > 0
), binned AS (
    SELECT x, lo, hi, (hi - lo) / 30 AS w,
           least(floor((x - lo) / ((hi - lo) / 30)), 29)::INTEGER AS i0
    FROM prices, edges
), fixed AS (
    SELECT CASE WHEN x < lo + i1 * w THEN i1 - 1 ELSE i1 END AS i1, x, lo, w FROM (SELECT *, i0 AS i1 FROM binned)
), corrected AS (
    SELECT CASE WHEN i1 < 29 AND x >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END AS bin FROM fixed
), counts AS (
    SELECT bin, count(*) AS n FROM corrected GROUP BY bin
)
SELECT b.bin::INTEGER AS bin, e.lo + b.bin * ((e.hi - e.lo) / 30) AS lo,
       CASE WHEN b.bin = 29 THEN e.hi ELSE e.lo + (b.bin + 1) * ((e.hi - e.lo) / 30) END AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM edges e, (SELECT range AS bin FROM range(30)) b LEFT JOIN counts c ON c.bin = b.bin
"""

PRICE_DENSITY_SQL = _TRUSTED_PRODUCTS_SQL + """
, prices AS (
    SELECT price_usd AS x FROM trusted WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
), s AS (
    SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM prices HAVING count(*) >= 2 AND stddev_samp(x) > 0
), grid AS (
    SELECT range::INTEGER AS j, lo + range * (hi - lo) / 199 AS x FROM s, range(200)
)
SELECT g.j, g.x, sum(exp(-pow((g.x - p.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((g.x - p.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 30 AS scaled
FROM grid g, prices p, s GROUP BY g.j, g.x, s.n, s.h, s.hi, s.lo
"""

# Columns of the raw tables (floating-point ones marked), for the row-count SQL below.
RAW_TABLE_COLUMNS = {
    "product_info": "product_id product_name brand_id brand_name loves_count rating:f reviews size price_usd:f "
    "primary_category secondary_category tertiary_category highlights ingredients limited_edition online_only "
    "out_of_stock child_count",
    "product_reviews": "review_id author_id rating is_recommended:f helpfulness:f total_feedback_count "
    "total_neg_feedback_count total_pos_feedback_count submission_time review_text review_title skin_tone "
    "skin_type product_id brand_name shard loaded_at",
    "beauty_catalog": "code product_name brands categories labels quantity countries ingredients_text created_t "
    "last_modified_t completeness:f",
    "listing_pages": "page_id url fetched_at http_status html",
    "detail_pages": "page_id url fetched_at html",
    "config_scripts": "script_id site priority url fetched_at text",
    "feed_pages": "fetch_id product_id page_offset page_limit fetched_at http_status payload",
    "request_log": "seq session_id captured_at method resource_type status url",
    "model_samples": "sample_id features label",
    "landing_files": "file_id dataset path modified_at content",
}


def _all_missing_sql(columns: str) -> str:
    parts = []
    for spec in columns.split():
        name, _, kind = spec.partition(":")
        parts.append(f"({name} IS NULL OR isnan({name}))" if kind == "f" else f"{name} IS NULL")
    return " AND ".join(parts)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS n_distinct,
       count_if({_all_missing_sql(columns)})::BIGINT AS n_all_missing
FROM {table}"""
    for table, columns in RAW_TABLE_COLUMNS.items()
)

SCHEMA_PROFILE_SQL = NULL_COUNTS_SQL.replace(
    "SELECT column_name, n_missing::BIGINT AS n_missing\nFROM missing UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))",
    """, nulls AS (
    SELECT column_name, n_missing FROM missing UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
), meta AS (
    SELECT column_index AS position, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                          WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
    FROM duckdb_columns() WHERE table_name = 'product_info'
)
SELECT m.position::INTEGER AS position, m.column_name, m.data_type,
       ((SELECT count(*) FROM trusted) - n.n_missing)::BIGINT AS non_null
FROM meta m JOIN nulls n USING (column_name)""",
)
