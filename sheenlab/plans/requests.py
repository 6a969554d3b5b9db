"""Captured-request jobs: review URL triage, first appearances, config and feed-call URLs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.functions.extract import (
    CONFIG_URL_KEYWORDS,
    FEED_CALL_URL_KEYWORDS,
    REVIEW_URL_KEYWORDS,
    url_has_any,
)
from sheenlab.session import job_folder
from sheenlab.sources.tables import read_input, write_lines


def first_seen(requests: DataFrame) -> DataFrame:
    """Every distinct URL (exact) with its smallest seq, earliest capture and number of rows."""
    return requests.groupBy("url").agg(
        F.min("seq").alias("first_seq"),
        F.min("captured_at").alias("first_captured_at"),
        F.count(F.lit(1)).alias("n"),
    )


def review_urls(requests: DataFrame, keywords: tuple[str, ...] = REVIEW_URL_KEYWORDS) -> DataFrame:
    """Review-related URLs (keywords on the lower-cased URL), each exact URL once with its smallest seq."""
    return requests.where(url_has_any("url", keywords)).groupBy("url").agg(F.min("seq").alias("first_seq"))


def url_kinds(requests: DataFrame) -> DataFrame:
    """One row per distinct URL and each kind it has: config, feed_call, review."""
    kinds = [("config", CONFIG_URL_KEYWORDS), ("feed_call", FEED_CALL_URL_KEYWORDS), ("review", REVIEW_URL_KEYWORDS)]
    any_kind = reduce(lambda a, b: a | b, [url_has_any("url", k) for _, k in kinds])
    per_url = requests.where(any_kind).groupBy("url").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    tags = F.filter(
        F.array(*[F.when(url_has_any("url", k), F.lit(name)) for name, k in kinds]), lambda t: t.isNotNull()
    )
    return per_url.select("url", F.explode(tags).alias("kind"), "first_seq", "n")


def review_url_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review URLs of the request log, each once; also written one per line in first-appearance order."""
    urls = review_urls(read_input(spark, tables_dir, "request_log"))
    write_lines(
        urls, "url", ["first_seq", "url"], job_folder(spark, tables_dir, "review_url_triage") + "/review_urls", single_file=True
    )
    return urls


def first_seen_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct captured URL with first seq, first capture time and count."""
    return first_seen(read_input(spark, tables_dir, "request_log"))


def config_url_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured URLs sorted into config scripts, direct feed calls and review traffic."""
    return url_kinds(read_input(spark, tables_dir, "request_log"))


# DuckDB SQL over the raw tables (registered as views) stating the same results.
FIRST_SEEN_URLS_SQL = """
SELECT url, min(seq) AS first_seq, min(captured_at) AS first_captured_at, count(*)::BIGINT AS n
FROM request_log GROUP BY url
"""

REVIEW_URL_TRIAGE_SQL = """
SELECT url, min(seq) AS first_seq FROM request_log
WHERE contains(lower(url), 'bazaarvoice') OR contains(lower(url), 'reviews.json')
   OR contains(lower(url), '/reviews') OR contains(lower(url), 'review?') OR contains(lower(url), 'ugc')
GROUP BY url
"""

CONFIG_URL_TRIAGE_SQL = """
WITH per_url AS (SELECT url, min(seq) AS first_seq, count(*)::BIGINT AS n FROM request_log GROUP BY url),
kinds AS (
    SELECT url, 'config' AS kind FROM per_url
    WHERE contains(lower(url), 'api-config.js') OR contains(lower(url), 'swat_reviews-config.js')
       OR contains(lower(url), 'rating_summary-config.js')
    UNION ALL
    SELECT url, 'feed_call' FROM per_url WHERE contains(lower(url), 'data/reviews.json')
    UNION ALL
    SELECT url, 'review' FROM per_url
    WHERE contains(lower(url), 'bazaarvoice') OR contains(lower(url), 'reviews.json')
       OR contains(lower(url), '/reviews') OR contains(lower(url), 'review?') OR contains(lower(url), 'ugc')
)
SELECT k.url, k.kind, p.first_seq, p.n FROM kinds k JOIN per_url p USING (url)
"""
