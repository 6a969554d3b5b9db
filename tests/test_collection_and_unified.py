"""Collecting feeds from discovered keys, and unifying landed product files; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sheenlab.plans import collection, unified

NOW = dt.datetime(2024, 5, 1)
RESPONSE = "request_id long, passkey string, product_id string, page_offset long, fetched_at timestamp, http_status int, payload string"


def _page(total: int | None, *ids: str) -> str:
    return json.dumps({"Results": [{"Id": i} for i in ids]} | ({} if total is None else {"TotalResults": total}))


def test_a_restart_requests_only_pages_without_an_answer(spark, tmp_path):
    rows = [
        (1, "k", "p", 0, NOW, 200, _page(250, "a", "b")),
        (2, "k", "p", 100, NOW, 500, "busy"),
        (3, "k", "p", 200, NOW, 200, _page(250, "c")),
        (4, "k", "p", 300, NOW, 200, _page(250, "never asked for")),
        (5, "other", "p", 0, NOW, 200, _page(None, "x")),
        (6, "k", "gone", 0, NOW, 404, None),
    ]
    feeds = spark.createDataFrame([("k", "p"), ("k", "p"), ("k", "gone")], "passkey string, product_id string")
    asked = []

    def served(answers: list[tuple]):
        fetch = collection.answers_from(spark.createDataFrame(answers, RESPONSE))

        def counted(requests):
            asked.extend((r.product_id.product_id, r.page_offset) for r in requests.collect())
            return fetch(requests)

        return counted

    store = str(tmp_path / "answers")
    reviews, missing = collection.collect_feeds(feeds, served(rows), store)
    assert sorted(r.review_id for r in reviews.collect()) == ["a", "b", "c"]
    assert {tuple(r) for r in missing.collect()} == {("k", "p", 100), ("k", "gone", 0)}
    assert sorted(asked) == [("gone", 0), ("p", 0), ("p", 100), ("p", 200)]
    asked.clear()
    reviews, missing = collection.collect_feeds(feeds, served([*rows, (7, "k", "p", 100, NOW, 200, _page(250, "late"))]), store)
    assert sorted(r.review_id for r in reviews.collect()) == ["a", "b", "c", "late"]
    assert {tuple(r) for r in missing.collect()} == {("k", "gone", 0)}
    assert sorted(asked) == [("gone", 0), ("p", 100)]


def test_products_are_unified_from_export_and_files(spark, tmp_path):
    files = {
        "b+ c/product_info.csv": 'product_id,price_usd,product_name\r\n1,12.5,"Two\r\nlines"\r\n2,free,B name\r\n,3,no id\r\n4,1\r\n',
        "a/product-info.csv": "Product_ID,product_id,brand_name,price_usd\nx,1,A brand,.5\nx,3,,1e3\nx,3,,\n,,,\n",
        "clash/product-info.csv": "product_id\n9\n",
        "clash/product_info.csv": "product_id\n9\n",
        "a/other.csv": "product_id\n8\n",
    }
    for name, text in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
    export = [("1", None, None, " Care ", float("nan")), ("1", None, None, "Care", 7.0), ("1", None, None, "Care", 7.0), (None, "x", None, None, 1.0), ("5", None, None, None, None)]
    table = spark.createDataFrame(export, unified.PRODUCT_SCHEMA).withColumn("source", F.lit("extra"))
    for _ in range(2):  # a rerun replaces the table
        found = {r.product_id: tuple(r)[1:] for r in unified.unified_products(spark, str(tmp_path), table).collect()}
        assert found == {
            "1": ("Two\r\nlines", "A brand", " Care ", 3, 0.5, 12.5),
            "2": ("B name", None, None, 1, None, None),
            "3": (None, None, None, 1, None, None),
            "5": (None, None, None, 1, None, None),
        }
    aside = spark.read.parquet(f"{tmp_path}/trusted/products/set_aside").collect()
    assert [tuple(r) for r in aside] == [("landing/b+ c/product_info.csv", "4,1")]
