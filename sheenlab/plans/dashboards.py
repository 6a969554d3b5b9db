"""Reports over all reviews for dashboards and support desks: ratings with all subtotals, and free-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.functions.text import strip_whitespace
from sheenlab.functions.time import utc_month
from sheenlab.operators.search import search, write_index
from sheenlab.plans.reviews import CLEAN_REVIEW_TABLE_SQL, REVIEW_UPSERT_BY_ID_SQL, review_upsert_by_id, trusted_reviews
from sheenlab.session import job_folder
from sheenlab.sources.tables import overwrite_table, read_input, read_table

SEARCHES = ("sensitive skin redness", "greasy smell", "Crème hidratante", "glass jar")


def rating_dashboard(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Reviews, mean rating and estimated authors by category, brand and month, with the totals of every subset of the three.

    ``level`` says what a row is grouped by: 4 for category, plus 2 for brand, plus 1 for month.
    Reviews are counted once, at the finest level; all others merge those rows and their
    sketches of authors (``2^lg_k`` buckets, 0.8% standard error at 14), so the eight levels cost
    one pass over the reviews.  Written to the exploitation zone and returned.
    """
    products = read_input(spark, tables_dir, "product_info").where("product_id is not null").groupBy("product_id").agg(F.min("primary_category").alias("category"))
    reviews = trusted_reviews(spark, tables_dir).select("product_id", "brand_name", "submission_time", "rating", "author_id")
    brand = F.lower(strip_whitespace("brand_name"))
    keyed = reviews.join(products, "product_id", "left").select("category", F.when(brand != "", brand).alias("brand"), utc_month("submission_time").alias("month"), "rating", "author_id")
    finest = keyed.groupBy("category", "brand", "month").agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"), F.hll_sketch_agg("author_id", lg_k).alias("authors")
    )
    cube = finest.cube("category", "brand", "month").agg(
        (7 - F.grouping_id()).cast("int").alias("level"),
        F.sum("n").alias("n_reviews"),
        F.expr("sum(stars) / nullif(sum(rated), 0)").alias("avg_rating"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("n_authors"),
    )
    path = job_folder(spark, tables_dir, "rating_dashboard") + "/exploitation/retail/rating_dashboard"
    overwrite_table(cube.select("level", "category", "brand", "month", "n_reviews", "avg_rating", "n_authors"), path)
    return read_table(spark, path)


def review_search(spark: SparkSession, tables_dir: str, queries: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Index the current reviews and return the ten most relevant for each query.

    ``operators.search.search`` answers further queries from the saved index alone.
    """
    path = job_folder(spark, tables_dir, "review_search") + "/index"
    write_index(review_upsert_by_id(spark, tables_dir), "review_id", "review_text", path)
    return search(spark, path, list(queries)).withColumnRenamed("key", "review_id")


# DuckDB SQL over the raw tables; authors are counted exactly, so that column is compared within the sketch's error.
RATING_DASHBOARD_SQL = rf"""
WITH categories AS (SELECT product_id, min(primary_category) AS category FROM product_info GROUP BY product_id),
keyed AS (
    SELECT category, nullif(lower(regexp_replace(brand_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')), '') AS brand,
           date_trunc('month', submission_time)::DATE AS month, rating, author_id
    FROM ({CLEAN_REVIEW_TABLE_SQL}) LEFT JOIN categories USING (product_id)
)
SELECT (7 - grouping(category, brand, month))::INTEGER AS level, category, brand, month, count(*) AS n_reviews, avg(rating) AS avg_rating,
       count(DISTINCT author_id)::DOUBLE AS n_authors
FROM keyed GROUP BY CUBE (category, brand, month)
"""

_SEARCHES_SQL = ", ".join(f"('{query}')" for query in SEARCHES)
REVIEW_SEARCH_SQL = rf"""
WITH texts AS (
    SELECT review_id, regexp_extract_all(lower(review_text), '[\p{{L}}\p{{Nd}}_'']+') AS words
    FROM ({REVIEW_UPSERT_BY_ID_SQL}) WHERE review_text IS NOT NULL
), totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
uses AS (SELECT review_id, len(words) AS length, unnest(words) AS term FROM texts),
counts AS (SELECT review_id, length, term, count(*) AS f FROM uses GROUP BY ALL),
known AS (SELECT term, count(*) AS d FROM counts GROUP BY term),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\p{{L}}\p{{Nd}}_'']+')) AS term FROM (VALUES {_SEARCHES_SQL}) q(query)),
scored AS (
    SELECT query, review_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
    FROM asked JOIN counts USING (term) JOIN known USING (term), totals GROUP BY query, review_id
)
SELECT query, k::INTEGER AS rank, review_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, review_id) AS k FROM scored WHERE score > 0) WHERE k <= 10
"""
