"""Review streams: continuous cleaning, daily on-time and late counts, running mart sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheenlab.functions.time import loaded_late, utc_date
from sheenlab.operators.cleaning import all_missing, row_digest
from sheenlab.operators.marts import category_product_ids
from sheenlab.operators.sentiment import flag_reviews
from sheenlab.sources.tables import path_exists, read_table
from sheenlab.streaming.common import (
    BATCH_COLUMN,
    DAY_COLUMN,
    DIGEST_COLUMN,
    run_available,
    write_batch_partition,
    write_unseen,
)

REVIEW_SCHEMA = (
    "review_id bigint, author_id string, rating int, is_recommended double, helpfulness double, total_feedback_count bigint, "
    "total_neg_feedback_count bigint, total_pos_feedback_count bigint, submission_time timestamp, review_text string, review_title string, "
    "skin_tone string, skin_type string, product_id string, brand_name string, shard string, loaded_at timestamp"
)


def clean_review_stream(reviews: DataFrame) -> DataFrame:
    """Drop all-missing rows and lower-case the text; adds what :func:`write_unseen` tells repeats by."""
    day = F.coalesce(utc_date("loaded_at").cast("string"), F.lit("none"))
    kept = reviews.where(~all_missing(reviews)).withColumns({DIGEST_COLUMN: row_digest(reviews), DAY_COLUMN: day})
    return kept.withColumn("review_text", F.lower("review_text"))


def start_clean_reviews(reviews: DataFrame, trusted_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's cleaned rows to the trusted review table unless an earlier row equals them."""
    writer = clean_review_stream(reviews).writeStream.foreachBatch(lambda batch, batch_id: write_unseen(batch, trusted_path, batch_id))
    return run_available(writer, checkpoint, available_now)


def clean_reviews_table(spark: SparkSession, trusted_path: str) -> DataFrame:
    """The trusted reviews that :func:`start_clean_reviews` has written so far."""
    if not path_exists(spark, trusted_path):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.schema(REVIEW_SCHEMA).parquet(trusted_path).drop(DAY_COLUMN, BATCH_COLUMN)


def start_daily_counts(
    reviews: DataFrame, counts_path: str, late_path: str, checkpoint: str, max_delay_days: int = 7, available_now: bool = True
) -> StreamingQuery:
    """Per batch: write late rows to a side table and per (day, product) on-time and late counts.

    A row is late when it loaded more than ``max_delay_days`` after submission.
    Each batch writes only its own partition (``batch_id``), so replays are
    idempotent and the running result is the sum over batches
    (:func:`daily_counts`); no unbounded state is kept.
    """
    usable = reviews.where(
        F.col("product_id").isNotNull() & F.col("submission_time").isNotNull() & F.col("loaded_at").isNotNull()
    ).withColumn("late", loaded_late(max_delay_days))

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch_partition(batch.where("late").drop("late"), late_path, batch_id)
        counts = batch.groupBy(utc_date("submission_time").alias("day"), "product_id").agg(
            F.count_if(~F.col("late")).cast("bigint").alias("n_reviews"),
            F.count_if(F.col("late")).cast("bigint").alias("n_late"),
        )
        write_batch_partition(counts, counts_path, batch_id)
        batch.unpersist()

    return run_available(usable.writeStream.foreachBatch(body), checkpoint, available_now)


def daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current daily counts: per-batch partial counts summed."""
    parts = read_table(spark, counts_path)
    return parts.groupBy("day", "product_id").agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"), F.sum("n_late").cast("bigint").alias("n_late")
    )


def start_mart_sentiment(
    reviews: DataFrame,
    products: DataFrame,
    totals_path: str,
    checkpoint: str,
    category: str = "Skincare",
    shard: str = "reviews_0-250",
    available_now: bool = True,
) -> StreamingQuery:
    """Running all and positive review totals of the one-category mart.

    Keeps a digest and the flag of every distinct review of the shard whose product is
    in the category; :func:`mart_sentiment_totals` counts them.
    """
    cleaned = clean_review_stream(reviews.where(F.col("shard") == shard))
    mart = cleaned.join(category_product_ids(products, category), "product_id", "left_semi")
    flags = flag_reviews(mart).select("is_positive", DIGEST_COLUMN, DAY_COLUMN)
    writer = flags.writeStream.foreachBatch(lambda batch, batch_id: write_unseen(batch, totals_path, batch_id))
    return run_available(writer, checkpoint, available_now)


def mart_sentiment_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current running totals (zero before the first batch)."""
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([(0, 0)], "n_reviews bigint, n_positive bigint")
    flags = spark.read.schema("is_positive boolean").parquet(totals_path)
    return flags.agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("is_positive").cast("bigint").alias("n_positive"))
