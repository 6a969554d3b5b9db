"""Late, repeated, interrupted and malformed input: nothing is lost and no single row fails a job."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from sheenlab.functions.html_cards import page_cards
from sheenlab.operators.catalog import latest_versions
from sheenlab.operators.upserts import compact, upsert_latest, write_keyed
from sheenlab.streaming.common import write_unseen
from sheenlab.streaming.reviews import clean_review_stream, clean_reviews_table


def test_late_reviews_stay_and_late_repeats_go(spark, tmp_path):
    path = str(tmp_path / "trusted")

    def write(batch_id, *rows):
        days = [(i, f"Text {i}", day and dt.datetime(2024, 1, day)) for i, day in rows]
        batch = spark.createDataFrame(days, "review_id int, review_text string, loaded_at timestamp")
        write_unseen(clean_review_stream(batch), path, batch_id)

    write(0, (1, 20), (2, 21), (2, 21), (6, None))
    write(1, (3, 5), (1, 20), (4, 22), (6, None))  # 3 comes 16 days late; 1 and 6 repeat
    write(1, (3, 5), (1, 20), (4, 22), (6, None))  # the batch again, as after a stop
    assert sorted(map(tuple, clean_reviews_table(spark, path).select("review_id", "review_text").collect())) == [
        (i, f"text {i}") for i in (1, 2, 3, 4, 6)
    ]


def test_upsert_survives_a_stopped_write(spark, tmp_path):
    columns = "code string, product_name string, completeness double, last_modified_t timestamp"
    path = tmp_path / "catalog"

    def batch(*rows):
        return spark.createDataFrame([(code, name, 0.5, dt.datetime(2024, 1, day)) for code, name, day in rows], columns)

    upsert_latest(spark, batch(("A", "old", 1), ("B", "kept", 1)), str(path), 0)
    before = {f: f.stat().st_mtime_ns for f in path.glob("upsert_batch=0/*")}
    second = batch(("A", "new", 2), ("C", "added", 1))
    upsert_latest(spark, second, str(path), 1)
    shutil.rmtree(path / "upsert_batch=1")  # what a stop between delete and rename leaves
    got = {r["code"]: r["product_name"] for r in upsert_latest(spark, second, str(path), 1).collect()}
    assert got == {"A": "new", "B": "kept", "C": "added"}
    assert before == {f: f.stat().st_mtime_ns for f in path.glob("upsert_batch=0/*")}
    compact(spark, str(path), str(tmp_path / "compacted"), latest_versions)
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 3


def test_malformed_page_still_gives_its_cards():
    # A made-up page with an unknown declaration, a bare < in a name and a malformed link.
    page = """<![foo[ x><div class="product-card"><a href="http://[x"></a>
    <span class="product-name">Glow < Night</span></div>"""
    (card,) = page_cards(page, "https://shop.example/list")
    assert card["name"] == "Glow < Night" and card["product_url"] is None
    assert page_cards(page, "http://[x")[0]["name"] == "Glow < Night"


def test_a_second_dump_is_merged_into_the_first(spark, tmp_path):
    from sheenlab.plans.catalog import catalog_latest_by_barcode

    columns = "code string, product_name string, brands string, categories string, labels string, quantity string, countries string, ingredients_text string, created_t timestamp, last_modified_t timestamp, completeness double"

    def dump(*rows):
        spark.createDataFrame([(c, n, *[None] * 6, None, dt.datetime(2024, 1, day), 0.5) for c, n, day in rows], columns).write.mode("overwrite").parquet(f"{tmp_path}/beauty_catalog.parquet")
        return {r["code"]: r["product_name"] for r in catalog_latest_by_barcode(spark, str(tmp_path)).collect()}

    assert dump(("A", "new", 9), ("B", "b", 1)) == {"A": "new", "B": "b"}
    assert dump(("A", "older", 3), ("C", "c", 1)) == {"A": "new", "B": "b", "C": "c"}


def test_a_new_stream_adds_to_a_compacted_table(spark, tmp_path):
    from sheenlab.streaming.keyed import _smallest_first_seq, triaged_urls

    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    assert triaged_urls(spark, old).count() == 0
    for batch_id, rows in enumerate([[("u1", 1)], [("u2", 2)]]):
        write_keyed(spark.createDataFrame(rows, "url string, first_seq bigint"), old, batch_id, _smallest_first_seq)
    compact(spark, old, new, _smallest_first_seq)
    write_keyed(spark.createDataFrame([("u3", 3)], "url string, first_seq bigint"), new, 0, _smallest_first_seq)
    assert {r["url"] for r in triaged_urls(spark, new).collect()} == {"u1", "u2", "u3"}


def test_tables_of_streams_without_a_match_are_empty(spark, tmp_path):
    from sheenlab.streaming.keyed import _smallest_first_seq, triaged_urls

    path = str(tmp_path / "urls")
    write_keyed(spark.createDataFrame([], "url string, first_seq bigint"), path, 0, _smallest_first_seq)
    assert triaged_urls(spark, path).count() == 0 and clean_reviews_table(spark, str(tmp_path / "none")).count() == 0
