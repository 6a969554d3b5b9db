"""Listing pages to product cards: parse each page once on the executors, type the fields in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from sheenlab.functions.extract import first_integer, price_amount, price_currency, star_rating
from sheenlab.shipping import ship_package

RAW_CARD = (
    "struct<name:string,brand:string,price_text:string,label:string,rating_style:string,"
    "reviews_text:string,product_url:string,image_url:string>"
)
PAGE_CARDS_SCHEMA = f"page_id bigint, n_cards int, cards array<{RAW_CARD}>"


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from sheenlab.functions.html_cards import page_cards

    for pdf in batches:
        cards = [page_cards(h, u) for h, u in zip(pdf["html"], pdf["url"])]
        yield pd.DataFrame(
            {
                "page_id": pdf["page_id"],
                "n_cards": [len(c) for c in cards],
                "cards": cards,
            }
        )


def page_cards(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, n_cards`` and the raw card fields, parsed in Arrow batches.

    Only the three needed columns enter Python; every page is parsed exactly once.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInPandas(_parse_pages, PAGE_CARDS_SCHEMA)


def _count_cards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from sheenlab.functions.html_cards import card_elements

    for batch in batches:
        counts = pa.array([len(card_elements(h)) for h in batch.column("html").to_pylist()], pa.int32())
        yield batch.drop_columns(["html"]).append_column("n_cards", counts)


def card_counts(pages: DataFrame) -> DataFrame:
    """The pages with ``n_cards``, the number of their cards, in place of ``html``."""
    ship_package(pages.sparkSession)
    schema = StructType([f for f in pages.schema if f.name != "html"]).add("n_cards", IntegerType())
    return pages.mapInArrow(_count_cards, schema)


def typed_cards(parsed: DataFrame) -> DataFrame:
    """One typed row per card: name, brand, currency, price, links, label, rating, review count."""
    raw = parsed.select("page_id", F.posexplode("cards").alias("card_index", "c"))
    return raw.select(
        "page_id",
        F.col("card_index").cast("int").alias("card_index"),
        F.col("c.name").alias("name"),
        F.col("c.brand").alias("brand"),
        price_currency("c.price_text").alias("currency"),
        price_amount("c.price_text").alias("price"),
        F.col("c.product_url").alias("product_url"),
        F.col("c.image_url").alias("image_url"),
        F.col("c.label").alias("label"),
        star_rating("c.rating_style").alias("rating"),
        first_integer("c.reviews_text").alias("reviews"),
    )
