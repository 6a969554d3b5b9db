"""The per-category review mart: reviews of one export shard whose product is in one category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheenlab.operators.cleaning import clean_table


def category_product_ids(
    products: DataFrame, category: str = "Skincare", category_column: str = "primary_category", key: str = "product_id"
) -> DataFrame:
    """Distinct non-null product ids whose category equals ``category`` exactly (case and spaces count)."""
    return products.where(F.col(category_column) == F.lit(category)).select(key).where(F.col(key).isNotNull()).distinct()


def reviews_in_category(
    reviews: DataFrame, products: DataFrame, category: str = "Skincare", key: str = "product_id"
) -> DataFrame:
    """Review rows whose product is in the category; repeated products never multiply reviews."""
    return reviews.join(category_product_ids(products, category, key=key), key, "left_semi").select(*reviews.columns)


def review_mart(
    reviews: DataFrame,
    products: DataFrame,
    category: str = "Skincare",
    shard: str | None = "reviews_0-250",
    text_column: str = "review_text",
) -> DataFrame:
    """Cleaned reviews of one shard whose product is in one category: ``product_id, review_text``.

    Cleaning runs first as defined; the shard filter and the key semi-join only
    reference whole-row columns, so Catalyst pushes the shard filter into the
    scan and below the deduplication without changing the result.
    """
    trusted = clean_table(reviews, text_column)
    if shard is not None:
        trusted = trusted.where(F.col("shard") == F.lit(shard))
    return reviews_in_category(trusted, products, category).select("product_id", text_column)


def mart_counts(mart: DataFrame) -> DataFrame:
    """Mart rows (repeats included) and distinct products: ``n_reviews, n_products``."""
    return mart.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
    )
