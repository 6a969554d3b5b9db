"""The per-product analysis table: retailer facts beside what trusted reviews and the review feed say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.feeds import parse_pages, unique_reviews
from sheenlab.operators.sentiment import flag_reviews
from sheenlab.plans.reviews import trusted_reviews
from sheenlab.session import job_folder
from sheenlab.sources.tables import overwrite_table, read_input, read_table


def scorecard(products: DataFrame, reviews: DataFrame, feed_reviews: DataFrame) -> DataFrame:
    """One row per product id of ``products``, with or without reviews.

    Names are the smallest of a repeated product, ``declared_reviews`` the greatest.  Reviews
    are totalled per product before the joins, so repeats and hot products don't multiply rows.
    """
    facts = products.where("product_id IS NOT NULL").groupBy("product_id")
    facts = facts.agg(F.min("product_name").alias("product_name"), F.min("brand_name").alias("brand_name"), F.max("reviews").alias("declared_reviews"))
    flagged = flag_reviews(reviews.select("product_id", "rating", "review_text"))
    own = flagged.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"), F.avg(F.col("is_positive").cast("int")).alias("positive_share")
    )
    feed = feed_reviews.groupBy("product_id").agg(F.count("*").alias("n_feed_reviews"), F.avg("rating").alias("feed_avg_rating"))
    joined = facts.join(own, "product_id", "left").join(feed, "product_id", "left")
    return joined.fillna(0, ["n_reviews", "n_feed_reviews"])


def product_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scorecard of all retailer products to the exploitation zone and return it."""
    feed = unique_reviews(parse_pages(read_input(spark, tables_dir, "feed_pages")))
    path = job_folder(spark, tables_dir, "product_scorecard") + "/exploitation/product_scorecard"
    overwrite_table(scorecard(read_input(spark, tables_dir, "product_info"), trusted_reviews(spark, tables_dir), feed), path)
    return read_table(spark, path)
