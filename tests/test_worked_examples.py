"""Jobs on a few literal rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sheenlab.functions.extract import ANY_CASE_SETTING, BARE_SETTING, KEY_NAMES, QUOTED_SETTING, setting
from sheenlab.plans import products, requests, reviews, scorecard

REVIEWS = "review_id long, author_id string, rating int, submission_time timestamp, review_text string, product_id string, brand_name string"
PRODUCTS = "product_id string, product_name string, brand_name string, reviews long, primary_category string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up tables; one review and one product stand twice."""
    folder = str(tmp_path_factory.mktemp("tables"))
    may, june = dt.datetime(2024, 5, 31, 23, 59, 59), dt.datetime(2024, 6, 1)
    rows = [
        (1, "a", 5, may, "I love it", "P1", " Glow "), (1, "a", 5, may, "I love it", "P1", " Glow "), (2, "b", 1, june, "bad", "P1", "glow"),
        (3, "a", None, june, None, "P2", ""), (4, None, 5, None, "awful", "P9", None), (None,) * 7,
    ]
    spark.createDataFrame(rows, REVIEWS).write.parquet(f"{folder}/product_reviews.parquet")
    rows = [("P1", "B", "Glow", 3, "Skin"), ("P1", "B", "Glow", 3, "Skin"), ("P1", "A", None, 4, "Hair"), ("P2", None, "Dew", None, None), (None, "x", "Dew", 1, "Skin"), (None,) * 5]
    spark.createDataFrame(rows, PRODUCTS).write.parquet(f"{folder}/product_info.parquet")
    rows = [(3, "http://x/Reviews/1", 3), (1, "http://x/cart", 1), (2, "http://x/Reviews/1", 2), (4, "http://x/api-config.js?ugc", 4)]
    log = spark.createDataFrame(rows, "seq long, url string, captured int").selectExpr("seq", "url", "timestamp_seconds(captured) as captured_at")
    log.write.parquet(f"{folder}/request_log.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "job, expected",
    [
        (reviews.brand_sentiment_report, [("glow", 2, 1, 0.5)]),
        (reviews.category_sentiment_report, [("Hair", 2, 1, 0.5), ("Skin", 2, 1, 0.5)]),
        (reviews.rating_sentiment_agreement, [(1, 1, 0, 0.0), (5, 2, 1, 0.5), (None, 1, 0, 0.0)]),
        (reviews.monthly_review_volume, [(dt.date(2024, 5, 1), 1, 1, 1, 5.0), (dt.date(2024, 6, 1), 2, 2, 2, 1.0)]),
        (products.primary_category_counts, [("Hair", 1), ("Skin", 2)]),
        (products.top_brands_by_products, [("Dew", 2), ("Glow", 1)]),
        (products.distinct_primary_categories, [("Hair",), ("Skin",), (None,)]),
        (requests.config_url_triage, [("http://x/Reviews/1", "review", 2, 2), ("http://x/api-config.js?ugc", "config", 4, 1), ("http://x/api-config.js?ugc", "review", 4, 1)]),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_reports(spark, tables, job, expected):
    assert _rows(job(spark, tables)) == expected


def test_first_seen_urls(spark, tables):
    found = {r.url: (r.first_seq, r.first_captured_at.second, r.n) for r in requests.first_seen_urls(spark, tables).collect()}
    assert found == {"http://x/Reviews/1": (2, 2, 2), "http://x/cart": (1, 1, 1), "http://x/api-config.js?ugc": (4, 4, 1)}


def test_scorecard(spark, tables):
    feed = spark.createDataFrame([("P2", 4), ("P2", None), ("P7", 1)], "product_id string, rating int")
    found = scorecard.scorecard(spark.read.parquet(f"{tables}/product_info.parquet"), reviews.trusted_reviews(spark, tables), feed)
    assert _rows(found) == [("P1", "A", "Glow", 4, 2, 3.0, 0.5, 0, None), ("P2", None, "Dew", None, 1, None, 0.0, 2, 4.0)]


@pytest.mark.parametrize(
    "text, expected",
    [  # made-up keys
        ('passkey: "k1"', ("k1", "k1", None)),
        ('apikey = "k-1"', (None, "k-1", None)),
        ('"passkey":"k1"', (None, None, "k1")),
        ('pass-key: "k1", passkey=k1 and "passkey":""', (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_setting_notations(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert tuple(df.select(*[setting("text", KEY_NAMES, n) for n in (BARE_SETTING, ANY_CASE_SETTING, QUOTED_SETTING)]).first()) == expected
