"""Listing-page jobs: card counts, pages without cards, typed card rows, price summary per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.cards import card_counts, page_cards, typed_cards
from sheenlab.operators.quantiles import exact_quantiles
from sheenlab.session import checkpointed
from sheenlab.sources.tables import read_input


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "listing_pages")


def listing_card_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards on every stored listing page, whatever its status."""
    return card_counts(_pages(spark, tables_dir).select("page_id", "url", "http_status", "html"))


def pages_without_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages that yield no product card."""
    return listing_card_counts(spark, tables_dir).where(F.col("n_cards") == 0).select("page_id", "url", "http_status")


def product_card_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per product card of every listing page."""
    return typed_cards(page_cards(_pages(spark, tables_dir)))


def card_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency (null its own group): cards, priced cards, min, median and max price."""
    cards = checkpointed(product_card_extract(spark, tables_dir).select("currency", "price"))
    stats = cards.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians = exact_quantiles(cards, "currency", "price", [0.5]).select(
        F.col("currency").alias("_mc"), F.col("quantile").alias("median_price")
    )
    return stats.join(medians, F.col("currency").eqNullSafe(F.col("_mc")), "left").select(
        "currency", "n_cards", "n_priced", "min_price", "median_price", "max_price"
    )
