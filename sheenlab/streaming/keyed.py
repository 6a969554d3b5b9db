"""Keyed streams: feed reviews upserted by (product, review) and review URLs kept by first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheenlab.functions.extract import REVIEW_URL_KEYWORDS, url_has_any
from sheenlab.operators.feeds import REVIEW_COLUMNS, explode_reviews, parse_pages
from sheenlab.operators.upserts import read_keyed, write_keyed
from sheenlab.streaming.common import run_available

FEED_REVIEW_SCHEMA = (
    "product_id string, review_id string, rating int, title string, text string, submission_time timestamp, nickname string, "
    "helpful_yes bigint, helpful_no bigint, context string, _neg_time bigint, _neg_fetch bigint, position int"
)
_FEED_ORDER_COLUMNS = ("_neg_time", "_neg_fetch", "position")


def _best_feed_element(df: DataFrame) -> DataFrame:
    fields = [c for c in df.columns if c not in ("product_id", "review_id")]
    order = F.struct(*[F.col(c) for c in _FEED_ORDER_COLUMNS])
    return (
        df.groupBy("product_id", "review_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in fields]), order).alias("r"))
        .select("product_id", "review_id", "r.*")
    )


def start_feed_reviews(feed_pages: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert every arriving response's reviews into a table keyed by (product_id, review_id).

    The kept element is the one from the latest fetch, then the greatest fetch
    id, then the smallest position, whatever order batches arrive in; read the
    table with :func:`feed_reviews_table`.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch).where("usable")
        elements = explode_reviews(parsed, ["product_id", "fetch_id", "fetched_at"]).where(F.col("review_id").isNotNull())
        keyed = elements.select(
            "product_id",
            *REVIEW_COLUMNS,
            (-F.unix_micros("fetched_at")).alias("_neg_time"),
            (-F.col("fetch_id")).alias("_neg_fetch"),
            "position",
        )
        write_keyed(keyed, table_path, batch_id, _best_feed_element)

    return run_available(feed_pages.writeStream.foreachBatch(body), checkpoint, available_now)


def feed_reviews_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current distinct feed reviews."""
    return read_keyed(spark, table_path, FEED_REVIEW_SCHEMA, _best_feed_element).select("product_id", *REVIEW_COLUMNS)


def _first_seq(df: DataFrame) -> DataFrame:
    return df.groupBy("url").agg(F.min("seq").alias("first_seq"))


def _smallest_first_seq(df: DataFrame) -> DataFrame:
    return df.groupBy("url").agg(F.min("first_seq").alias("first_seq"))


def start_request_triage(
    requests: DataFrame, table_path: str, checkpoint: str, keywords: tuple[str, ...] = REVIEW_URL_KEYWORDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each review-related URL once with its smallest seq, adding newly seen URLs batch by batch."""

    def body(batch: DataFrame, batch_id: int) -> None:
        kept = _first_seq(batch.where(url_has_any("url", keywords)))
        write_keyed(kept, table_path, batch_id, _smallest_first_seq)

    return run_available(requests.select("seq", "url").writeStream.foreachBatch(body), checkpoint, available_now)


def triaged_urls(spark: SparkSession, table_path: str) -> DataFrame:
    """The review-related URLs seen so far, each with its first appearance."""
    return read_keyed(spark, table_path, "url string, first_seq bigint", _smallest_first_seq)
