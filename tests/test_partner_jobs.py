"""Matching, known-before lookups, bursts, shared counts and the text model against plain versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sheenlab.operators.bursts import bursts, rows_in_bursts
from sheenlab.operators.history import known_before
from sheenlab.operators.matching import best_matches, coded, marks, most_common, named, pieces, similar
from sheenlab.operators.models import predict, train_forest
from sheenlab.operators.pairs import shared_counts
from sheenlab.operators.text_models import TextModelSettings, ranking_quality
from sheenlab.plans import recommendations
from sheenlab.plans.partners import padded_barcode
from sheenlab.session import job_folder

START = dt.datetime(2024, 1, 1)


def _at(minutes: float | None) -> dt.datetime | None:
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_known_before_equals_a_search(spark):
    """One group holds most rows; some rows are loaded before they ask, times repeat, and anything may be null."""
    pick = random.Random(6)
    rows = [
        (i, pick.choice(["hot"] * 8 + ["a", "b", None]), pick.choice([None, *range(40)]), pick.choice([None, *range(40)]), pick.choice([None, 1, 2, 5]))
        for i in range(600)
    ]
    table = spark.createDataFrame([(i, g, _at(a), _at(b), v) for i, g, a, b, v in rows], "k long, g string, l timestamp, s timestamp, v int")
    found = {r.k: (r.n_known, r.avg_known, r.last_known) for r in known_before(table.repartition(7), "k", "g", "l", "s", "v").collect()}
    for key, group, _, asked, _ in rows:
        known = [] if group is None or asked is None else [r for r in rows if r[1] == group and r[0] != key and r[2] is not None and r[2] < asked]
        values = [r[4] for r in known if r[4] is not None]
        last = max(((r[2], r[0]) for r in known), default=(None, None))[1]
        assert found[key] == (len(known), pytest.approx(sum(values) / len(values)) if values else None, last)


def _plain_bursts(times: list[int], least: int, span: int) -> list[tuple[int, int]]:
    times, out = sorted(times), []
    for t in times:
        inside = [u for u in times if t <= u <= t + span]
        if len(inside) >= least:
            if out and t <= out[-1][1]:
                out[-1] = out[-1][0], max(out[-1][1], inside[-1])
            else:
                out.append((t, inside[-1]))
    return out


def test_bursts_equal_a_search_also_at_bucket_edges(spark):
    pick = random.Random(9)
    rows = [(k, t) for k in range(4) for t in [pick.choice([0, 60, 119, 120, 121, 180, 240]) + pick.randint(0, 3) + 500 * pick.randint(0, 4) for _ in range(60)]]
    rows += [(9, 0), (9, 60), (9, 120), (9, 181), (None, 5), (3, None)]
    table = spark.createDataFrame([(k, _at(None if t is None else t / 60)) for k, t in rows], "k long, t timestamp")
    for least in (1, 3, 8):
        found = bursts(table, "k", "t", least, 60)
        got = sorted((r.k, r.started_at, r.ended_at) for r in found.collect())
        want = [(k, _at(a / 60), _at(b / 60)) for k in (0, 1, 2, 3, 9) for a, b in _plain_bursts([t for i, t in rows if i == k and t is not None], least, 60)]
        assert got == want
        inside = rows_in_bursts(table, found, "k", "t", 60)
        assert inside.count() == sum(any(k == i and a <= _at(t / 60) <= b for i, a, b in want) for k, t in rows if k is not None and t is not None)


def test_matches_equal_a_comparison_of_all_names(spark):
    pick = random.Random(2)
    words = ["rose", "Rosé", "hip", "serum", "gel", "night", "cream", "50ml", "x"]
    products = [(f"P{i}", " ".join(pick.choices(words, k=pick.randint(1, 5))), pick.choice(["Glow", "GLOW!", "Dew & Co", None])) for i in range(150)]
    items = [(i, pick.choice(["", "glow - "]) + " ".join(pick.choices(words, k=pick.randint(1, 5))), pick.choice(["glow", "dew co", "other", ""])) for i in range(150)]
    left = named(spark.createDataFrame(items, "i long, n string, b string"), "i", "n", "b")
    right = named(spark.createDataFrame(products, "i string, n string, b string"), "i", "n", "b")

    def rows(table):
        return [(r.key, r.brand, r.name, set(r.p)) for r in table.withColumn("p", pieces(F.col("name"))).collect()]

    for least in (0.3, 0.5, 1.0):
        found = {(r.brand, r.name): (r.product, r.similarity) for r in best_matches(left, right, least).collect()}
        want = {}
        for _, brand, name, own in rows(left):
            close = [(-len(own & p) / len(own | p), key) for key, b, _, p in rows(right) if b == brand and len(own & p) / len(own | p) >= least]
            if close:
                want[brand, name] = min(close)[1], pytest.approx(-min(close)[0])
        assert found == want and want


def test_only_products_as_similar_as_asked_are_found(spark):
    """Two products share four of six pieces with the name, one three of seven; the equal one is of another brand."""
    rows = [("a", None, [1, 2, 3, 4, 5]), ("b", "P2", [2, 3, 4, 5, 6]), ("c", "P1", [2, 3, 4, 5, 6]), ("d", "P3", [3, 4, 5, 6, 7])]
    rows = [("glow", *r) for r in rows] + [("dew", "e", "P0", [1, 2, 3, 4, 5])]
    names = spark.createDataFrame(rows, "brand string, name string, product string, pieces array<long>")
    items, products = names.where("product is null"), names.where("product is not null")
    assert similar(items, products, 0.7).collect() == []
    assert [tuple(r) for r in similar(items, products, 0.6).collect()] == [("glow", "a", "P1", pytest.approx(4 / 6))]


def test_marks_rule_out_most_unlike_names_and_no_like_ones(spark):
    pick = random.Random(4)
    rows = [(pick.sample(range(10**6), 20), pick.sample(range(10**6), 20), pick.randint(0, 20)) for _ in range(300)]
    rows = [(a, a[:n] + b[n:], len(set(a) & set(a[:n] + b[n:]))) for a, b, n in rows]
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, common int")
    marked = pairs.withColumns(dict(zip("pqrs", marks("a") + marks("b"), strict=True)))
    found = marked.select("common", most_common(F.size("a"), ["p", "q"], ["r", "s"]).alias("most")).collect()
    assert all(r.most >= r.common for r in found)
    unlike = [r for r in found if r.common < 7]  # names half alike share 14 of 20 pieces
    assert sum(r.most < 14 for r in unlike) > 0.9 * len(unlike)


def test_pieces_have_numbers_of_their_own(spark):
    texts = ["abc", "acb", "cab", " ab", "ab ", "é😀a", "😀éa", "a😀é"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(coded(F.col("t"))).collect()
    assert len({r[0] for r in found}) == len(texts)


def test_brand_in_front_of_a_name_is_dropped(spark):
    rows = spark.createDataFrame([(1, "Glow: Rose  Serum", "GLOW"), (2, "Glowing Rose", "Glow"), (3, "Glow", "glow"), (4, None, "g"), (5, "!!", "g")], "i long, n string, b string")
    assert {(r.key, r.name) for r in named(rows, "i", "n", "b").collect()} == {(1, "rose serum"), (2, "glowing rose"), (3, "glow")}


def test_barcodes(spark):
    codes = ["2000000000039", "02000000000039", " 200-0000 000039", "2000000000038", "", None, "96385074", "036000291452", "9638507٤"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i long, c string").orderBy("i")
    found = [r[0] for r in rows.select(padded_barcode(F.col("c"))).collect()]
    assert found == ["02000000000039"] * 3 + [None] * 3 + ["00000096385074", "00036000291452", None]


def test_shared_counts_of_an_owner_in_blocks(spark):
    pick = random.Random(3)
    rows = sorted({(pick.choice([0, 0, 0, 1, 2, 3]), pick.randint(0, 30)) for _ in range(200)})
    found = {(r.t, r.other): r.n for r in shared_counts(spark.createDataFrame(rows, "o long, t long"), "o", "t", block=4).collect()}
    owners = {t: {o for o, u in rows if u == t} for _, t in rows}
    assert found == {(a, b): len(owners[a] & owners[b]) for a in owners for b in owners if a != b and owners[a] & owners[b]}


def test_ranking_quality_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.1)]
    found = ranking_quality(spark.createDataFrame(rows, "label int, score double")).first()
    assert (found.n_ones, found.n_zeros, found.chance) == (3, 2, pytest.approx((2 + 1.5 + 0.5) / 6))


def test_the_model_ranks_held_out_reviews(spark, sf001):
    held_out = recommendations.recommendation_model_run(spark, sf001)
    folder = job_folder(spark, sf001, "recommendation_model_run")
    assert ranking_quality(held_out).first().chance >= 0.7
    assert held_out.where("score < 0 or score > 1 or label not in (0, 1)").count() == 0
    missing = spark.read.parquet(f"{sf001}/product_reviews.parquet").where("review_id is not null and review_text is not null and (is_recommended is null or isnan(is_recommended))")
    predicted = spark.read.parquet(f"{folder}/predicted")
    assert predicted.select("review_id").distinct().count() == missing.select("review_id").distinct().count() > 0
    runs = spark.read.parquet(f"{folder}/runs").count()
    recommendations.recommendation_model_run(spark, sf001)
    assert spark.read.parquet(f"{folder}/runs").count() == runs + 1


@pytest.mark.parametrize("labels, score", [([1.0], 1.0), ([0.0], 0.0), ([None, float("nan")], 0.5)])
def test_a_model_without_both_labels_says_what_it_knows(spark, tmp_path, sf001, labels, score):
    schema = spark.read.parquet(f"{sf001}/product_reviews.parquet").schema
    rows = spark.range(40).select(*[(F.col("id") if f.name == "review_id" else F.lit("text") if f.name == "review_text" else F.element_at(F.array(*map(F.lit, labels)), (F.col("id") % len(labels) + 1).cast("int")) if f.name == "is_recommended" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    rows.write.parquet(f"{tmp_path}/product_reviews.parquet")
    held_out = recommendations.recommendation_model_run(spark, str(tmp_path)).collect()
    assert {r.score for r in held_out} <= {score} and bool(held_out) == (labels[0] is not None)


def test_the_model_scores_after_an_observed_query(spark, tmp_path, sf001):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    schema = spark.read.parquet(f"{sf001}/product_reviews.parquet").schema
    made = {"review_id": F.col("id"), "review_text": F.when(F.col("id") % 2 == 0, "good cream").otherwise("bad cream"), "is_recommended": (F.col("id") + 1) % 2}
    rows = spark.range(40).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    rows.coalesce(1).write.parquet(f"{tmp_path}/product_reviews.parquet")
    held_out = recommendations.recommendation_model_run(spark, str(tmp_path), TextModelSettings(buckets=16, iterations=2)).collect()
    assert held_out and all((r.score > 0.5) == (r.label == 1) for r in held_out)


def test_a_forest_of_two_labels_predicts_after_an_observed_query(spark):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    rows = spark.createDataFrame([(i, i % 2, [float(i % 2)] * 4) for i in range(20)], "sample_id long, label int, features array<double>")
    assert all(r.label == r.prediction for r in predict(train_forest(rows, 3, 2), rows).collect())
