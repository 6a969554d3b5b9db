"""Card extraction, word counts and the classifier, against hand-made inputs and brute-force versions."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
from pyspark.sql import functions as F

from sheenlab.functions.text import STOP_WORDS
from sheenlab.operators import models
from sheenlab.operators.cards import page_cards, typed_cards
from sheenlab.operators.terms import cloud_terms, merge_plurals, merged_token_counts, token_counts
from sheenlab.plans.reviews import skincare_mart

# A made-up listing page with cards, look-alikes, markup in script and comment, and a cut-off tag.
CARD_PAGE = """
<li class="tile product-card">
  <a href="p/1"><img data-src="//cdn.example/1.png"></a>
  <a class="ProductCard__link" href="/ignored">more</a>
  <p class="brand">A &amp; B</p>
  <p class="product-name">Night <b>Cream</b></p>
  <p class="prices"><span>RM</span><span>59.00</span></p>
  <p class="labels"><i>New</i><i>Vegan</i></p>
  <span class="stars" style="width: 90%"></span><span class="reviews-count">(12)</span>
</li>
<div class="ProductCard"></div>
<span class="product-card">not a card</span>
<div class="product-cards">not a card</div>
<script>var t = '<div class="product-card">x</div>';</script>
<!-- <div class="product-card">comment</div> -->
<div class="product-card"><div class="ProductCard"><p class="brand">inner</p></div></div>
<div class="product-card
"""


def test_card_example(spark):
    pages = spark.createDataFrame(
        [(1, "https://shop.example/list/all", CARD_PAGE), (2, "https://shop.example/x", "<p>no cards</p>")],
        "page_id long, url string, html string",
    )
    parsed = page_cards(pages)
    counts = {r["page_id"]: r["n_cards"] for r in parsed.collect()}
    assert counts == {1: 4, 2: 0}
    cards = {r["card_index"]: r for r in typed_cards(parsed).collect()}
    first = cards[0]
    assert first["name"] == "NightCream" and first["brand"] == "A & B"
    assert (first["currency"], first["price"]) == ("RM", 59.0)
    assert first["product_url"] == "https://shop.example/p/1"
    assert first["image_url"] == "https://cdn.example/1.png"
    assert first["label"] == "New Vegan" and first["rating"] == 4.5 and first["reviews"] == 12
    assert all(cards[1][f] is None for f in ("name", "brand", "currency", "price", "product_url", "image_url", "label", "rating", "reviews"))
    assert cards[2]["brand"] == "inner" and cards[3]["brand"] == "inner"


TOKEN = re.compile(r"[^\W][\w']*")


def _python_counts(texts):
    counts = collections.Counter()
    for t in texts:
        if t is None:
            continue
        for tok in TOKEN.findall(t):
            tok = tok.lower()
            if tok.endswith("'s"):
                tok = tok[:-2]
            if tok.isdigit() or tok in STOP_WORDS:
                continue
            counts[tok] += 1
    merged = collections.Counter()
    for tok, n in counts.items():
        if tok.endswith("s") and not tok.endswith("ss") and tok[:-1] in counts:
            merged[tok[:-1]] += n
        else:
            merged[tok] += n
    return dict(merged)


def test_word_counts_example(spark):
    df = spark.createDataFrame([("the creams cream's 2024 glass",), ("crème cream",), (None,)], "review_text string")
    got = {r["term"]: r["n"] for r in merge_plurals(token_counts(df)).collect()}
    assert got == {"cream": 3, "glass": 1, "crème": 1}
    assert {r["term"]: r["n"] for r in merged_token_counts(df).collect()} == got


def test_word_counts_match_python(spark, sf001):
    mart = skincare_mart(spark, sf001)
    texts = [r["review_text"] for r in mart.collect()]
    got = {r["term"]: r["n"] for r in merge_plurals(token_counts(mart)).collect()}
    assert got == _python_counts(texts)
    assert {r["term"]: r["n"] for r in merged_token_counts(mart).collect()} == got


def _python_cloud(texts, threshold=30.0, k=200):
    import math

    token_lists = []
    for t in texts:
        if t is None:
            continue
        toks = []
        for tok in TOKEN.findall(t):
            tok = tok.lower()
            if tok.endswith("'s"):
                tok = tok[:-2]
            if not tok.isdigit():
                toks.append(tok)
        token_lists.append(toks)
    raw = collections.Counter(w for toks in token_lists for w in toks if w not in STOP_WORDS)
    std = {w: (w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in raw else w) for w in raw}
    counts = collections.Counter()
    for w, n in raw.items():
        counts[std[w]] += n
    total = sum(counts.values())
    pairs = collections.Counter()
    for toks in token_lists:
        for a, b in zip(toks, toks[1:]):
            if a in STOP_WORDS or b in STOP_WORDS:
                continue
            pairs[(std[a], std[b])] += 1

    def ll(kk, n, x):
        return kk * math.log(max(x, 1e-10)) + (n - kk) * math.log(max(1 - x, 1e-10))

    running = dict(counts)
    out = {}
    for (a, b), kk in pairs.items():
        ca, cb = counts[a], counts[b]
        if total <= ca or total <= cb:
            continue
        p, p1, p2 = cb / total, kk / ca, (cb - kk) / (total - ca)
        score = -2 * (ll(kk, ca, p) + ll(cb - kk, total - ca, p) - ll(kk, ca, p1) - ll(cb - kk, total - ca, p2))
        if score > threshold:
            out[f"{a} {b}"] = kk
            running[a] -= kk
            running[b] -= kk
    out.update({w: n for w, n in running.items() if n > 0})
    top = sorted(out.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(t, n, n / top[0][1]) for t, n in top]


def test_cloud_terms_collocations_subtract_from_both_words(spark):
    # Made-up review texts: "night cream" and "cream works" are strong collocations.
    texts = ["night cream works"] * 40 + ["dry skin today", "cream only", "night sky"] * 5 + ["misc words here"] * 20
    df = spark.createDataFrame([(t,) for t in texts], "review_text string")
    terms = {r["term"]: r["n"] for r in cloud_terms(df).collect()}
    assert terms["night cream"] == 40 and terms["cream works"] == 40
    assert "cream" not in terms
    expected = {t: n for t, n, _ in _python_cloud(texts)}
    assert terms == expected


def test_cloud_terms_match_python(spark, sf001):
    mart = skincare_mart(spark, sf001)
    texts = [r["review_text"] for r in mart.collect()]
    got = [(r["term"], r["n"], r["weight"]) for r in cloud_terms(mart).orderBy(F.col("n").desc(), "term").collect()]
    want = _python_cloud(texts)
    assert [(t, n) for t, n, _ in got] == [(t, n) for t, n, _ in want]
    assert np.allclose([w for _, _, w in got], [w for _, _, w in want])


def test_forest_learns_separable_classes(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(150):
        label = i % 3
        feats = (rng.normal(0, 0.3, 4) + label * 3).tolist()
        rows.append((i, feats, label))
    rows += [(1000, None, 1), (1001, [1.0, 2.0, 3.0], 1), (1002, [1.0, 2.0, 3.0, 4.0], None)]
    df = spark.createDataFrame(rows, "sample_id long, features array<double>, label int")
    usable = models.with_split(models.usable_samples(df))
    assert usable.count() == 150
    again = models.with_split(models.usable_samples(df.repartition(5)))
    assert sorted(tuple(r) for r in usable.select("sample_id", "split").collect()) == sorted(
        tuple(r) for r in again.select("sample_id", "split").collect()
    )
    train = usable.where(F.col("split") == "train")
    test = usable.where(F.col("split") == "test")
    assert train.count() > 0 and test.count() > 0
    model = models.train_forest(train)
    preds = models.predict(model, test)
    assert models.accuracy(preds).first()["accuracy"] >= 0.9
    path = os.path.join(str(tmp_path), "forest")
    models.save_model(model, path)
    models.save_model(model, path)
    loaded = models.predict(models.load_model(path), test, "after")
    joined = preds.join(loaded.select("sample_id", "after"), "sample_id")
    assert joined.where(F.col("prediction") != F.col("after")).count() == 0


def test_top_terms_per_category_match_python(spark, sf001):
    import pandas as pd

    from sheenlab.plans.terms import top_terms_per_category

    rev = pd.read_parquet(os.path.join(sf001, "product_reviews.parquet")).dropna(how="all").drop_duplicates()
    info = pd.read_parquet(os.path.join(sf001, "product_info.parquet"))[["product_id", "primary_category"]].dropna().drop_duplicates()
    joined = rev.merge(info, on="product_id")
    want = {}
    for cat, grp in joined.groupby("primary_category"):
        counts = _python_counts([t.lower() if t is not None else None for t in grp["review_text"]])
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want.update({(cat, i + 1): (t, n) for i, (t, n) in enumerate(ranked)})
    got = {(r["primary_category"], r["rank"]): (r["term"], r["n"]) for r in top_terms_per_category(spark, sf001).collect()}
    assert got == want
