"""Collect review feeds end to end: from detail pages and configuration scripts to a file of reviews.

A target names a detail page and the site whose widget shows its reviews.  The
page gives the product's id, the site's scripts give the feed key, and both
together name a feed.  Answers are stored as received before any is parsed, and
a page whose answer is stored is not requested again, so a run that was
stopped goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.feeds import chosen_pages, explode_reviews, parse_pages, planned_offsets
from sheenlab.plans.discovery import PASSKEY_DISCOVERY_SQL, PRODUCT_ID_DISCOVERY_SQL, first_key_per_group, page_product_ids
from sheenlab.plans.feeds import COLLECTED_SCHEMA, PAGED_FEED_COLLECT_SQL
from sheenlab.session import checkpointed, job_folder
from sheenlab.sources.tables import append_table, overwrite_table, path_exists, read_csv, read_input, write_csv

#: Stored answers look like feed pages whose product is named by feed key and product id together.
ANSWERS_SCHEMA = (
    "fetch_id bigint, product_id struct<passkey: string, product_id: string>, page_offset bigint, page_limit int, "
    "fetched_at timestamp, http_status int, payload string"
)

#: Takes requests (product_id, page_offset, page_limit) and returns what came back, in ANSWERS_SCHEMA.
Fetch = Callable[[DataFrame], DataFrame]


def located_targets(targets: DataFrame, pages: DataFrame, scripts: DataFrame) -> DataFrame:
    """Every target with the product id found in its page and the feed key of its site; null where there is none."""
    ids = page_product_ids(pages).select("page_id", "product_id")
    keys = first_key_per_group(scripts).select("site", "passkey")
    return targets.select("page_id", "site").join(ids, "page_id", "left").join(keys, "site", "left").select("page_id", "site", "product_id", "passkey")


def answers_from(responses: DataFrame) -> Fetch:
    """Answer requests from a table of responses that were received before."""
    feed = F.struct("passkey", "product_id").alias("product_id")
    received = responses.select(F.col("request_id").alias("fetch_id"), feed, "page_offset", "fetched_at", "http_status", "payload")

    def fetch(requests: DataFrame) -> DataFrame:
        return received.join(requests, ["product_id", "page_offset"]).select("fetch_id", "product_id", "page_offset", "page_limit", "fetched_at", "http_status", "payload")

    return fetch


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(ANSWERS_SCHEMA).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], ANSWERS_SCHEMA)


def _fetch_missing(requests: DataFrame, fetch: Fetch, store: str) -> None:
    """Request the pages that have no usable answer in the store, and add what comes back."""
    answered = parse_pages(_stored(requests.sparkSession, store)).where("usable").select("product_id", "page_offset").distinct()
    append_table(fetch(checkpointed(requests.join(answered, ["product_id", "page_offset"], "left_anti"))), store)


def collect_feeds(feeds: DataFrame, fetch: Fetch, store: str, limit: int = 100) -> tuple[DataFrame, DataFrame]:
    """Read each feed's first page, then the further pages that its total requires.

    ``feeds`` has ``passkey`` and ``product_id``.  Returns the reviews and the requests left without
    a usable answer, both with these two columns and ``page_offset``.
    """
    spark = feeds.sparkSession
    wanted = checkpointed(feeds.select(F.struct("passkey", "product_id").alias("product_id")).distinct())
    size = F.lit(limit).alias("page_limit")
    _fetch_missing(wanted.select("product_id", F.lit(0).cast("bigint").alias("page_offset"), size), fetch, store)
    first = chosen_pages(parse_pages(_stored(spark, store).where("page_offset = 0")), ("declared",))
    planned = checkpointed(planned_offsets(wanted, first))
    _fetch_missing(planned.where("page_offset > 0").select("product_id", "page_offset", size), fetch, store)
    pages = chosen_pages(parse_pages(_stored(spark, store))).join(planned, ["product_id", "page_offset"], "left_semi")
    reviews = explode_reviews(pages, ["product_id", "page_offset"])
    answered = chosen_pages(parse_pages(_stored(spark, store)), ()).select("product_id", "page_offset")
    missing = planned.join(answered, ["product_id", "page_offset"], "left_anti")
    named = ["product_id.passkey", "product_id.product_id"]
    return reviews.select(*named, *reviews.columns[1:]), missing.select(*named, "page_offset")


def discovered_feed_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review of each target's feed, saved as CSV with a header and returned as saved.

    Beside the file stand the stored answers, the targets that lack a product id or
    feed key (``not_located``) and the requests without a usable answer (``unanswered``).
    """
    folder = job_folder(spark, tables_dir, "discovered_feed_collect")
    targets, pages, scripts = (read_input(spark, tables_dir, t) for t in ("feed_targets", "detail_pages", "config_scripts"))
    located = checkpointed(located_targets(targets, pages, scripts))
    lacks = F.col("product_id").isNull() | F.col("passkey").isNull()
    overwrite_table(located.where(lacks), f"{folder}/not_located")
    feeds = located.where(~lacks).select("site", "passkey", "product_id").distinct()
    reviews, missing = collect_feeds(feeds, answers_from(read_input(spark, tables_dir, "feed_responses")), f"{folder}/answers")
    overwrite_table(missing, f"{folder}/unanswered")
    collected = feeds.join(reviews, ["passkey", "product_id"]).select("site", *[c for c in reviews.columns if c != "passkey"])
    write_csv(collected, f"{folder}/reviews_csv")
    return read_csv(spark, f"{folder}/reviews_csv", f"site string, {COLLECTED_SCHEMA}")


# DuckDB SQL over the raw tables: the paged collection, with feed key and product id together as the product.
DISCOVERED_FEED_COLLECT_SQL = f"""
WITH feeds AS (
    SELECT DISTINCT t.site, k.passkey, p.product_id
    FROM feed_targets t JOIN ({PRODUCT_ID_DISCOVERY_SQL}) p USING (page_id) JOIN ({PASSKEY_DISCOVERY_SQL}) k ON k.site = t.site
    WHERE p.product_id IS NOT NULL AND k.passkey IS NOT NULL
), feed_pages AS (
    SELECT request_id AS fetch_id, {{'passkey': passkey, 'product_id': product_id}} AS product_id, page_offset,
           100 AS page_limit, fetched_at, http_status, payload
    FROM feed_responses
), collected AS ({PAGED_FEED_COLLECT_SQL})
SELECT f.site, f.product_id, c.* EXCLUDE (product_id)
FROM feeds f JOIN collected c ON c.product_id.passkey = f.passkey AND c.product_id.product_id = f.product_id
"""
