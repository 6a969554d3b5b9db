"""Operators on small tables built here, with repeated, empty and null rows."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheenlab.operators import profiling
from sheenlab.operators.catalog import brand_lists, category_brand_pairs, category_rows, pair_counts, top_n_per_group
from sheenlab.operators.cleaning import clean_table
from sheenlab.operators.marts import mart_counts, review_mart
from sheenlab.operators.sampling import seeded_sample
from sheenlab.operators.upserts import upsert_latest
from sheenlab.plans.discovery import first_key_per_group
from sheenlab.plans.requests import review_urls


def test_cleaning_dedups_before_lowercasing(spark):
    df = spark.createDataFrame(
        [("P1", "Love"), ("P1", "Love"), ("P1", "LOVE"), ("P2", None), (None, None)], "product_id string, review_text string"
    )
    got = sorted(clean_table(df).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("P1", "love"), ("P1", "love"), ("P2", None)], key=repr)


def test_cleaning_treats_nan_as_missing_and_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (1, float("nan")), (1, float("nan"))], "a int, b double")
    assert clean_table(df).count() == 1


def test_mart_semi_join_never_multiplies(spark):
    products = spark.createDataFrame(
        [("P1", "Skincare"), ("P1", "Skincare"), ("P2", "skincare"), ("P3", "Skincare"), (None, "Skincare")],
        "product_id string, primary_category string",
    )
    reviews = spark.createDataFrame(
        [("P1", "a", "s"), ("P1", None, "s"), ("P2", "b", "s"), ("P9", "c", "s"), (None, "d", "s")],
        "product_id string, review_text string, shard string",
    )
    mart = review_mart(reviews, products, "Skincare", "s")
    assert mart.count() == 2
    assert tuple(mart_counts(mart).first()) == (2, 1)


def test_category_tokens_and_counts(spark):
    catalog = spark.createDataFrame(
        [("Face, Cream,", " A "), ("Face,Face", "A,B"), ("face", ""), (None, "C")], "categories string, brands string"
    )
    vocab = sorted(r["category"] for r in category_rows(catalog).select("category").distinct().collect())
    assert vocab == ["", "Cream", "Face", "face"]
    counts = sorted(tuple(r) for r in pair_counts(category_brand_pairs(catalog)).collect())
    assert counts == [("", "A", 1), ("Cream", "A", 1), ("Face", "A", 1), ("Face", "A,B", 2)]


def test_top_brands_break_ties_by_name(spark):
    rows = [("cat", f"b{i:02d}") for i in range(1, 13)] + [("cat", "b12"), ("cat", "b12")]
    pairs = spark.createDataFrame(rows, "category string, brand string").repartition(5)
    ranked = top_n_per_group(pair_counts(pairs), "category", "brand", 10)
    report = brand_lists(ranked).first()
    assert report["n_brands"] == 10
    assert report["top_brands"] == ", ".join(["b12"] + [f"b{i:02d}" for i in range(1, 10)])


PRICES = [0.0, 10.0, 20.0, 30.0, None, float("nan")]


@pytest.fixture
def prices(spark):
    return spark.createDataFrame([(p,) for p in PRICES], "price_usd double")


def test_describe_numeric_example(prices):
    row = profiling.describe_numeric(prices).first()
    assert row["count"] == 4 and row["mean"] == 15.0
    assert row["std"] == pytest.approx(12.909944, abs=1e-6)
    assert (row["p25"], row["p50"], row["p75"]) == (7.5, 15.0, 22.5)
    missing = profiling.null_counts(prices).first()
    assert missing["n_missing"] == 2


def test_histogram_example(prices):
    values = profiling.present_values(prices, "price_usd")
    bins = {r["bin"]: r["n"] for r in profiling.equal_width_histogram(values).collect()}
    assert len(bins) == 30 and sum(bins.values()) == 4
    assert {b for b, n in bins.items() if n} == {0, 10, 20, 29}


def test_histogram_constant_column(spark):
    values = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = profiling.equal_width_histogram(values).orderBy("bin").collect()
    assert rows[0]["lo"] == 4.5 and rows[-1]["hi"] == 5.5 and sum(r["n"] for r in rows) == 2


def _numpy_kde(xs, points=200):
    xs = np.asarray(xs)
    n = len(xs)
    h = xs.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), points)
    dens = np.exp(-(((grid[:, None] - xs[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return h, grid, dens


def test_density_matches_numpy_and_binned_is_within_one_percent(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.lognormal(3, 0.6, 3000), [0.0, 0.0, 900.0]])
    values = spark.createDataFrame([(float(x),) for x in xs], "x double")
    h, grid, dens = _numpy_kde(xs)
    exact = sorted(profiling.kernel_density(values).collect(), key=lambda r: r["j"])
    assert np.allclose([r["x"] for r in exact], grid)
    assert np.allclose([r["density"] for r in exact], dens, rtol=1e-9, atol=1e-15)
    binned = sorted(profiling.binned_kernel_density(values).collect(), key=lambda r: r["j"])
    err = np.abs(np.array([r["density"] for r in binned]) - dens).max()
    assert err <= 0.01 * dens.max()
    assert h == pytest.approx(xs.std(ddof=1) * len(xs) ** -0.2)


def test_density_bandwidth_example(prices):
    values = profiling.present_values(prices, "price_usd")
    s = profiling.value_summary(values)
    assert s["s"] * s["n"] ** (-0.2) == pytest.approx(9.783908, abs=1e-6)
    assert profiling.kernel_density(values).count() == 200


def test_no_density_for_constant_prices(spark):
    values = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert profiling.kernel_density(values).count() == 0
    assert profiling.binned_kernel_density(values).count() == 0


def test_review_url_example(spark):
    urls = ["/Reviews/1", "/cart", "/Reviews/1", "/reviews/1", "/review?id=2", "/preview"]
    df = spark.createDataFrame(list(enumerate(urls)), "seq long, url string")
    got = sorted((r["first_seq"], r["url"]) for r in review_urls(df).collect())
    assert got == [(0, "/Reviews/1"), (3, "/reviews/1"), (4, "/review?id=2")]


def test_passkey_first_readable_script(spark):
    # Made-up configuration snippets for the test.
    rows = [
        ("s1", 1, 1, None),
        ("s1", 2, 2, '"theme":"dark"'),
        ("s1", 3, 3, '"passKey" = "eu-key"'),
        ("s1", 4, 4, '"apikey":"us-key"'),
        ("s2", 1, 5, 'passkey: "bare"'),
        ("s2", 1, 6, '"passkey":""'),
    ]
    df = spark.createDataFrame(rows, "site string, priority int, script_id long, text string")
    got = {r["site"]: (r["passkey"], r["script_id"]) for r in first_key_per_group(df).collect()}
    assert got == {"s1": ("eu-key", 3), "s2": (None, None)}


def _page(fetch_id, pid, offset, fetched, payload, status=200, limit=2):
    return (fetch_id, pid, offset, limit, fetched, status, payload)


FEED_SCHEMA = (
    "fetch_id long, product_id string, page_offset long, page_limit int, fetched_at timestamp, "
    "http_status int, payload string"
)


def test_upsert_is_order_and_split_independent(spark, tmp_path):
    import datetime as dt

    cols = "code string, product_name string, completeness double, last_modified_t timestamp"
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("A", "old", 0.9, t),
        ("A", "new", 0.1, t + dt.timedelta(days=1)),
        ("A", "tie-b", 0.5, t + dt.timedelta(days=1)),
        ("B", None, 0.5, t),
        ("B", "named", 0.5, t),
        ("C", "x", None, t),
        ("C", "y", 0.1, t),
        ("C", "y", 0.1, t),
    ]
    whole = spark.createDataFrame(rows, cols)
    one = {r["code"]: tuple(r) for r in upsert_latest(spark, whole, str(tmp_path / "one"), 0, "code").collect()}
    assert one["A"][1] == "tie-b" and one["B"][1] == "named" and one["C"][1] == "y"
    path = str(tmp_path / "split")
    for i, part in enumerate((rows[4:], rows[:2], rows[2:4])):
        table = upsert_latest(spark, spark.createDataFrame(part, cols), path, i, "code")
    split = {r["code"]: tuple(r) for r in table.collect()}
    assert split == one
    again = {r["code"]: tuple(r) for r in upsert_latest(spark, whole, path, 3, "code").collect()}
    assert again == one


def test_seeded_sample_is_stable_and_exact(spark):
    rows = [(f"P{i % 7}", f"text {i}") for i in range(200)] + [("P1", "dup")] * 3
    df = spark.createDataFrame(rows, "product_id string, review_text string")
    a = sorted(tuple(r) for r in seeded_sample(df.repartition(7), 5, 42).collect())
    b = sorted(tuple(r) for r in seeded_sample(df.orderBy(F.rand(3)).repartition(3), 5, 42).collect())
    assert a == b and len(a) == 5
    assert len(seeded_sample(df.limit(3), 5, 42).collect()) == 3
    assert sorted(tuple(r) for r in seeded_sample(df, 5, 7).collect()) != a


def test_review_upsert_by_id_batches_in_any_order(spark, odd, tmp_path):
    from sheenlab.operators.upserts import latest_loaded, upsert_reviews
    from sheenlab.sources.tables import read_input

    reviews = read_input(spark, odd, "product_reviews")
    whole = upsert_reviews(spark, reviews, str(tmp_path / "whole"), 0)
    expected = sorted((tuple(_nan(v) for v in r) for r in latest_loaded(reviews).collect()), key=repr)
    assert sorted((tuple(_nan(v) for v in r) for r in whole.collect()), key=repr) == expected
    path = str(tmp_path / "split")
    parts = reviews.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(reversed(parts)):
        table = upsert_reviews(spark, part, path, i)
    assert sorted((tuple(_nan(v) for v in r) for r in table.collect()), key=repr) == expected
    again = upsert_reviews(spark, table, path, 3)
    assert sorted((tuple(_nan(v) for v in r) for r in again.collect()), key=repr) == expected
    assert again.select("review_id").distinct().count() == again.count()


def _nan(v):
    return "NaN" if isinstance(v, float) and v != v else v


def test_review_url_list_file_in_first_seen_order(spark, odd):
    import glob

    from sheenlab.plans.requests import review_url_triage
    from sheenlab.session import job_folder

    urls = review_url_triage(spark, odd).collect()
    folder = job_folder(spark, odd, "review_url_triage") + "/review_urls"
    parts = sorted(glob.glob(folder.replace("file:", "", 1) + "/part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == [r["url"] for r in sorted(urls, key=lambda r: (r["first_seq"], r["url"]))]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_quantiles_match_pandas(spark, partitions):
    import pandas as pd

    from sheenlab.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(partitions)
    rows = [(None, 5.0), (None, 7.0), (None, 9.0), ("c", 3.0), ("d", None), ("e", 1.0), ("e", 2.0)]
    rows += [("a", float(v)) for v in rng.integers(0, 50, 600)] + [("b", float(v)) for v in rng.normal(size=9)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "x", [0.0, 0.25, 0.5, 0.9, 1.0], partitions).collect()}
    frame = pd.DataFrame(rows, columns=["g", "x"]).dropna(subset=["x"])
    want = {}
    for key, grp in frame.groupby(frame["g"].fillna("<null>")):
        for q in (0.0, 0.25, 0.5, 0.9, 1.0):
            want[(None if key == "<null>" else key, q)] = float(grp["x"].quantile(q))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_results_are_equal_with_and_without_broadcasts(spark, odd):
    from sheenlab.plans.reviews import category_sentiment_report, skincare_review_mart

    def results():
        return [sorted(map(tuple, job(spark, odd).collect()), key=repr) for job in (category_sentiment_report, skincare_review_mart)]

    usual = results()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert results() == usual
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_single_file_csv_export(spark, tmp_path):
    import glob

    from sheenlab.sources.tables import write_csv

    df = spark.range(1000).selectExpr("cast(id as string) as product_id", "repeat('x', cast(id % 5 as int)) as review_text")
    write_csv(df.repartition(6), str(tmp_path / "one"), single_file=True)
    assert len(glob.glob(str(tmp_path / "one" / "part-*.csv"))) == 1
