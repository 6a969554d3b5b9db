"""Lexicon sentiment: flag positive texts and total them per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheenlab.functions.text import POSITIVE_WORDS, normalize_text, positive_flag


def flag_reviews(
    df: DataFrame, text_column: str = "review_text", words: tuple[str, ...] | list[str] = POSITIVE_WORDS
) -> DataFrame:
    """Add ``clean_text`` (punctuation deleted, lower-cased) and ``is_positive`` (never null)."""
    return df.withColumn("clean_text", normalize_text(text_column)).withColumn(
        "is_positive", positive_flag(text_column, words)
    )


def positive_only(flagged: DataFrame) -> DataFrame:
    """Keep the rows flagged positive."""
    return flagged.where(F.col("is_positive"))


def sentiment_totals(flagged: DataFrame) -> DataFrame:
    """One row: all rows and positive rows."""
    return flagged.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("is_positive")).cast("bigint").alias("n_positive"),
    )


def positive_share_by(flagged: DataFrame, *keys: str) -> DataFrame:
    """Per group: ``n_reviews, n_positive, positive_share``."""
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("is_positive")).cast("bigint").alias("n_positive"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_reviews"))
    )
