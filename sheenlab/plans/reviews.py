"""Review jobs: trusted reviews, the one-category mart, sentiment and review-volume reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheenlab.functions.time import loaded_late, utc_month
from sheenlab.operators.cleaning import clean_table, dedup_rows, drop_empty_rows, lowercase_column
from sheenlab.operators.marts import category_product_ids, mart_counts, review_mart
from sheenlab.operators.marts import reviews_in_category as _reviews_in_category
from sheenlab.operators.sampling import preview, seeded_sample
from sheenlab.operators.sentiment import flag_reviews, positive_only, positive_share_by, sentiment_totals
from sheenlab.session import job_folder
from sheenlab.sources.tables import overwrite_table, read_csv, read_input, read_table, write_csv

CATEGORY = "Skincare"
SHARD = "reviews_0-250"


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "product_reviews")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "product_info")


def trusted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned product_reviews (not written): all-missing rows and exact repeats dropped, text lower-cased."""
    return clean_table(_reviews(spark, tables_dir))


def skincare_mart(spark: SparkSession, tables_dir: str, category: str = CATEGORY, shard: str = SHARD) -> DataFrame:
    """The one-category mart as a plan (not written)."""
    return review_mart(_reviews(spark, tables_dir), _products(spark, tables_dir), category, shard)


def drop_empty_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_reviews without the rows in which every column is missing."""
    return drop_empty_rows(_reviews(spark, tables_dir))


def dedup_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_reviews with exact repeated rows removed."""
    return dedup_rows(_reviews(spark, tables_dir))


def lowercase_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product_reviews row with review_text lower-cased."""
    return lowercase_column(_reviews(spark, tables_dir), "review_text")


def clean_review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trusted review table (replacing it) and return it as written.

    The written row count is observed during the write, so no second pass is needed.
    """
    path = job_folder(spark, tables_dir, "clean_review_table") + "/trusted/retail/product_reviews"
    rows = Observation("trusted_reviews")
    overwrite_table(trusted_reviews(spark, tables_dir).observe(rows, F.count(F.lit(1)).alias("rows")), path)
    logging.getLogger(__name__).info("trusted reviews written: %s rows", rows.get["rows"])
    return read_table(spark, path)


def late_review_share(spark: SparkSession, tables_dir: str, max_delay_days: int = 7) -> DataFrame:
    """Per export shard: trusted reviews with both times, how many loaded late, their share and the longest delay.

    A review is late when it loaded more than ``max_delay_days`` after
    submission, the same rule the streaming daily counts use to set rows aside;
    the share tells how much a per-shard stream must hold back.
    """
    trusted = trusted_reviews(spark, tables_dir).where(
        F.col("submission_time").isNotNull() & F.col("loaded_at").isNotNull()
    )
    delay_days = (F.unix_micros("loaded_at") - F.unix_micros("submission_time")) / F.lit(86_400_000_000)
    late = loaded_late(max_delay_days)
    return (
        trusted.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(late).cast("bigint").alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_reviews"))
        .select("shard", "n_reviews", "n_late", "late_share", "max_delay_days")
    )


def review_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert product_reviews into a trusted table keyed by review_id (latest loaded version wins); return it.

    A changed export is a new batch and is merged with the earlier ones; the same export again changes nothing.
    """
    from sheenlab.operators.upserts import input_version, upsert_reviews

    path = job_folder(spark, tables_dir, "review_upsert_by_id") + "/trusted/retail/reviews_by_id"
    return upsert_reviews(spark, _reviews(spark, tables_dir), path, input_version(spark, f"{tables_dir.rstrip('/')}/product_reviews.parquet"))


def skincare_products(spark: SparkSession, tables_dir: str, category: str = CATEGORY) -> DataFrame:
    """Distinct product ids whose primary_category equals the category exactly."""
    return category_product_ids(_products(spark, tables_dir), category)


def reviews_in_category(spark: SparkSession, tables_dir: str, category: str = CATEGORY) -> DataFrame:
    """Raw review rows whose product is in the category, each at most once."""
    return _reviews_in_category(_reviews(spark, tables_dir), _products(spark, tables_dir), category)


def write_mart(spark: SparkSession, mart: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the mart table and its CSV export under ``root``; return the written mart and its counts."""
    table_path = f"{root}/exploitation/skincare/reviews"
    overwrite_table(mart, table_path)
    written = read_table(spark, table_path)
    write_csv(written, f"{root}/exploitation/skincare/reviews_csv")
    counts = mart_counts(written)
    overwrite_table(counts, f"{root}/exploitation/skincare/review_counts")
    return written, counts


def skincare_review_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and export the Skincare review mart; return the written mart."""
    written, _ = write_mart(spark, skincare_mart(spark, tables_dir), job_folder(spark, tables_dir, "skincare_review_mart"))
    return written


def skincare_mart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows and distinct mart products."""
    return mart_counts(skincare_mart(spark, tables_dir))


def export_mart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the mart as a CSV folder with a header and return that folder read back."""
    path = job_folder(spark, tables_dir, "export_mart_csv") + "/skincare_reviews_csv"
    write_csv(skincare_mart(spark, tables_dir), path)
    return read_csv(spark, path, "product_id string, review_text string")


def review_sentiment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mart row with its normalised text and positive flag."""
    return flag_reviews(skincare_mart(spark, tables_dir)).select("product_id", "review_text", "clean_text", "is_positive")


def skincare_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and positive mart reviews."""
    return sentiment_totals(flag_reviews(skincare_mart(spark, tables_dir)))


def positive_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positive mart rows."""
    return positive_only(flag_reviews(skincare_mart(spark, tables_dir))).select("product_id", "review_text")


def sample_positive_reviews(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``min(n, positives)`` positive mart rows."""
    return seeded_sample(positive_reviews(spark, tables_dir), n, seed)


def preview_reviews(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` trusted reviews by review_id, product_id, review_text (nulls last)."""
    cols = ["review_id", "product_id", "review_text"]
    return preview(trusted_reviews(spark, tables_dir).select(*cols), cols, n)


def brand_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per brand (brand_name trimmed and lower-cased) over all trusted reviews."""
    from sheenlab.functions.text import strip_whitespace

    flagged = flag_reviews(trusted_reviews(spark, tables_dir).select("brand_name", "review_text"))
    keyed = flagged.withColumn("brand", F.lower(strip_whitespace("brand_name"))).where(
        F.col("brand").isNotNull() & (F.col("brand") != "")
    )
    return positive_share_by(keyed, "brand").select("brand", "n_reviews", "n_positive", "positive_share")


def category_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per primary category, each review counted once per distinct category of its product.

    Reviews are totalled per product before the join, so a product with very many reviews is one row in it.
    """
    pairs = (
        _products(spark, tables_dir)
        .select("product_id", "primary_category")
        .where(F.col("product_id").isNotNull() & F.col("primary_category").isNotNull())
        .distinct()
    )
    reviews = trusted_reviews(spark, tables_dir).select("product_id", "review_text")
    per_product = positive_share_by(flag_reviews(reviews), "product_id").join(pairs, "product_id")
    totals = per_product.groupBy("primary_category").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_positive").alias("n_positive"))
    return totals.withColumn("positive_share", F.col("n_positive") / F.col("n_reviews"))


def rating_sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share of trusted reviews at each star rating (null rating is its own row)."""
    flagged = flag_reviews(trusted_reviews(spark, tables_dir).select("rating", "review_text"))
    return positive_share_by(flagged, "rating").select("rating", "n_reviews", "n_positive", "positive_share")


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, products, authors and average rating per UTC month of submission."""
    trusted = trusted_reviews(spark, tables_dir).where(F.col("submission_time").isNotNull())
    return (
        trusted.groupBy(utc_month("submission_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("author_id").alias("n_authors"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def approx_reviewers_per_product(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact reviews and estimated distinct authors per product.

    DataSketches HLL sketches (``2^lg_k`` buckets, about 0.8% relative error
    at 14, at most 8 KB per product) are built per task and merged, so the hot
    product's authors are never gathered in one place.
    """
    trusted = trusted_reviews(spark, tables_dir).where(F.col("product_id").isNotNull())
    return trusted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).cast("double").alias("n_authors_approx"),
    )


# DuckDB SQL over the raw tables (registered as views) stating the same results.
_TRUSTED_REVIEWS_SQL = """
WITH dedup AS (
    SELECT DISTINCT * FROM product_reviews
    WHERE NOT (review_id IS NULL AND author_id IS NULL AND rating IS NULL
               AND (is_recommended IS NULL OR isnan(is_recommended))
               AND (helpfulness IS NULL OR isnan(helpfulness))
               AND total_feedback_count IS NULL AND total_neg_feedback_count IS NULL
               AND total_pos_feedback_count IS NULL AND submission_time IS NULL AND review_text IS NULL
               AND review_title IS NULL AND skin_tone IS NULL AND skin_type IS NULL AND product_id IS NULL
               AND brand_name IS NULL AND shard IS NULL AND loaded_at IS NULL)
), trusted AS (
    SELECT * REPLACE (lower(review_text) AS review_text) FROM dedup
), flagged AS (
    SELECT *, coalesce(regexp_matches(lower(regexp_replace(review_text, '[!-/:-@\\[-`{-~]', '', 'g')),
                                      'love|like|amazing|great|perfect|awesome|wonderful|excellent'), false)
              AS is_positive
    FROM trusted
), mart AS (
    SELECT product_id, review_text, is_positive FROM flagged
    WHERE shard = 'reviews_0-250'
      AND product_id IN (SELECT product_id FROM product_info WHERE primary_category = 'Skincare')
)
"""

SKINCARE_MART_COUNTS_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT count(*)::BIGINT AS n_reviews, count(DISTINCT product_id)::BIGINT AS n_products FROM mart
"""

SKINCARE_SENTIMENT_TOTALS_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT count(*)::BIGINT AS n_reviews, count_if(is_positive)::BIGINT AS n_positive FROM mart
"""

POSITIVE_REVIEWS_SQL = _TRUSTED_REVIEWS_SQL + "SELECT product_id, review_text FROM mart WHERE is_positive"

RATING_SENTIMENT_AGREEMENT_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT rating, count(*)::BIGINT AS n_reviews, count_if(is_positive)::BIGINT AS n_positive,
       count_if(is_positive) / count(*) AS positive_share
FROM flagged GROUP BY rating
"""

BRAND_SENTIMENT_REPORT_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT lower(trim(brand_name, ' ')) AS brand, count(*)::BIGINT AS n_reviews,
       count_if(is_positive)::BIGINT AS n_positive, count_if(is_positive) / count(*) AS positive_share
FROM flagged WHERE brand_name IS NOT NULL AND trim(brand_name, ' ') <> ''
GROUP BY lower(trim(brand_name, ' '))
"""

CATEGORY_SENTIMENT_REPORT_SQL = _TRUSTED_REVIEWS_SQL + """
, pairs AS (
    SELECT DISTINCT product_id, primary_category FROM product_info
    WHERE product_id IS NOT NULL AND primary_category IS NOT NULL
)
SELECT p.primary_category, count(*)::BIGINT AS n_reviews, count_if(f.is_positive)::BIGINT AS n_positive,
       count_if(f.is_positive) / count(*) AS positive_share
FROM flagged f JOIN pairs p USING (product_id) GROUP BY p.primary_category
"""

MONTHLY_REVIEW_VOLUME_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT date_trunc('month', timezone('UTC', submission_time))::DATE AS month, count(*)::BIGINT AS n_reviews,
       count(DISTINCT product_id)::BIGINT AS n_products, count(DISTINCT author_id)::BIGINT AS n_authors,
       avg(rating) AS avg_rating
FROM trusted WHERE submission_time IS NOT NULL GROUP BY 1
"""

SKINCARE_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM product_info WHERE primary_category = 'Skincare' AND product_id IS NOT NULL
"""

_RAW_REVIEW_COLUMNS = (
    "review_id, author_id, rating, is_recommended, helpfulness, total_feedback_count, total_neg_feedback_count, "
    "total_pos_feedback_count, submission_time, review_text, review_title, skin_tone, skin_type, product_id, "
    "brand_name, shard, loaded_at"
)

DROP_EMPTY_REVIEW_ROWS_SQL = f"""
SELECT {_RAW_REVIEW_COLUMNS} FROM product_reviews
WHERE NOT (review_id IS NULL AND author_id IS NULL AND rating IS NULL
           AND (is_recommended IS NULL OR isnan(is_recommended)) AND (helpfulness IS NULL OR isnan(helpfulness))
           AND total_feedback_count IS NULL AND total_neg_feedback_count IS NULL AND total_pos_feedback_count IS NULL
           AND submission_time IS NULL AND review_text IS NULL AND review_title IS NULL AND skin_tone IS NULL
           AND skin_type IS NULL AND product_id IS NULL AND brand_name IS NULL AND shard IS NULL AND loaded_at IS NULL)
"""

DEDUP_REVIEW_ROWS_SQL = f"SELECT DISTINCT {_RAW_REVIEW_COLUMNS} FROM product_reviews"

REVIEWS_IN_CATEGORY_SQL = f"""
SELECT {_RAW_REVIEW_COLUMNS} FROM product_reviews
WHERE product_id IN (SELECT product_id FROM product_info WHERE primary_category = 'Skincare')
"""

SKINCARE_REVIEW_MART_SQL = _TRUSTED_REVIEWS_SQL + "SELECT product_id, review_text FROM mart"

REVIEW_SENTIMENT_FLAGS_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT product_id, review_text, lower(regexp_replace(review_text, '[!-/:-@\\[-`{-~]', '', 'g')) AS clean_text, is_positive
FROM mart
"""

PREVIEW_REVIEWS_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT review_id, product_id, review_text FROM trusted
ORDER BY review_id NULLS LAST, product_id NULLS LAST, review_text NULLS LAST LIMIT 5
"""

CLEAN_REVIEW_TABLE_SQL = _TRUSTED_REVIEWS_SQL + f"SELECT {_RAW_REVIEW_COLUMNS} FROM trusted"

LOWERCASE_REVIEW_TEXT_SQL = f"SELECT * REPLACE (lower(review_text) AS review_text) FROM (SELECT {_RAW_REVIEW_COLUMNS} FROM product_reviews)"

REVIEW_UPSERT_BY_ID_SQL = f"""
SELECT {_RAW_REVIEW_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
                                 ORDER BY loaded_at DESC NULLS LAST, review_text NULLS LAST,
                                          author_id NULLS FIRST, rating NULLS FIRST, is_recommended NULLS FIRST,
                                          helpfulness NULLS FIRST, total_feedback_count NULLS FIRST,
                                          total_neg_feedback_count NULLS FIRST, total_pos_feedback_count NULLS FIRST,
                                          submission_time NULLS FIRST, review_title NULLS FIRST, skin_tone NULLS FIRST,
                                          skin_type NULLS FIRST, product_id NULLS FIRST, brand_name NULLS FIRST,
                                          shard NULLS FIRST) AS k
    FROM product_reviews WHERE review_id IS NOT NULL
) WHERE k = 1
"""

LATE_REVIEW_SHARE_SQL = _TRUSTED_REVIEWS_SQL + """
SELECT shard, count(*)::BIGINT AS n_reviews,
       count_if(loaded_at > submission_time + INTERVAL 7 DAY)::BIGINT AS n_late,
       count_if(loaded_at > submission_time + INTERVAL 7 DAY) / count(*) AS late_share,
       max((epoch_us(loaded_at) - epoch_us(submission_time)) / 86400000000.0) AS max_delay_days
FROM trusted WHERE submission_time IS NOT NULL AND loaded_at IS NOT NULL GROUP BY shard
"""

DAILY_REVIEW_COUNTS_SQL = """
SELECT CAST(timezone('UTC', submission_time) AS DATE) AS day, product_id,
       count_if(NOT late)::BIGINT AS n_reviews, count_if(late)::BIGINT AS n_late
FROM (
    SELECT *, loaded_at > submission_time + INTERVAL 7 DAY AS late FROM product_reviews
    WHERE product_id IS NOT NULL AND submission_time IS NOT NULL AND loaded_at IS NOT NULL
)
GROUP BY 1, 2
"""
