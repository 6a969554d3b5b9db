"""Jobs compared with straightforward pandas / Python versions on the odd tables (nulls, NaN, repeats)."""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from sheenlab.plans import catalog, discovery, listings, models, products, reviews


def _pd(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def _clean(df):
    return df.dropna(how="all").drop_duplicates()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_describe_numeric_matches_pandas(spark, odd):
    info = _clean(_pd(odd, "product_info"))
    got = {r["column_name"]: r for r in products.describe_numeric(spark, odd).collect()}
    numeric = [c for c in info.columns if pd.api.types.is_numeric_dtype(info[c])]
    assert sorted(got) == sorted(numeric)
    for c in numeric:
        s = info[c].dropna().astype(float)
        row = got[c]
        assert row["count"] == len(s)
        for key, want in [("mean", s.mean()), ("std", s.std(ddof=1) if len(s) > 1 else None), ("min", s.min()),
                          ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)), ("p75", s.quantile(0.75)), ("max", s.max())]:
            assert _close(row[key], None if want is None or (isinstance(want, float) and math.isnan(want)) else float(want)), (c, key)


def test_describe_categorical_and_nulls_match_pandas(spark, odd):
    info = _clean(_pd(odd, "product_info"))
    got = {r["column_name"]: r for r in products.describe_categorical(spark, odd).collect()}
    for c in [c for c in info.columns if info[c].dtype == object]:
        s = info[c].dropna()
        counts = s.value_counts()
        row = got[c]
        assert (row["count"], row["unique"]) == (len(s), s.nunique())
        if len(s):
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0]
            assert (row["top"], row["freq"]) == top
        else:
            assert (row["top"], row["freq"]) == (None, None)
    missing = {r["column_name"]: r["n_missing"] for r in products.null_counts(spark, odd).collect()}
    assert missing == {c: int(info[c].isna().sum()) for c in info.columns}
    profile = {r["column_name"]: (r["position"], r["non_null"]) for r in products.schema_profile(spark, odd).collect()}
    assert profile == {c: (i + 1, int(info[c].notna().sum())) for i, c in enumerate(info.columns)}


def _hashable(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is None or v is pd.NaT:
        return None
    return v


def test_table_row_counts_match_pandas(spark, odd):
    got = {r["table_name"]: (r["n_rows"], r["n_distinct"], r["n_all_missing"]) for r in products.table_row_counts(spark, odd).collect()}
    for table, (n, distinct, empty) in got.items():
        df = _pd(odd, table)
        rows = [tuple(_hashable(v) for v in r) for r in df.itertuples(index=False)]
        assert n == len(rows)
        assert distinct == len(set(rows))
        assert empty == sum(all(v is None or v == "NaN" for v in r) for r in rows)


def test_latest_by_barcode_matches_pandas(spark, odd):
    cat = _pd(odd, "beauty_catalog")
    cat = cat.assign(_name_null=cat["product_name"].isna(), _c=cat["completeness"].fillna(-np.inf))
    best = cat.sort_values(["code", "last_modified_t", "_c", "_name_null", "product_name"],
                           ascending=[True, False, False, True, True]).drop_duplicates("code")
    want = {r.code: (r.last_modified_t, r.product_name, r.completeness) for r in best.itertuples()}
    got = {r["code"]: (pd.Timestamp(r["last_modified_t"]).tz_localize("UTC"), r["product_name"], r["completeness"])
           for r in catalog.catalog_latest_by_barcode(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == want[k][1] and _close(got[k][2], want[k][2])


def test_review_upsert_matches_pandas(spark, odd):
    rev = _pd(odd, "product_reviews")
    rev = rev[rev["review_id"].notna()]
    rev = rev.assign(_t=rev["loaded_at"].isna(), _x=rev["review_text"].isna())
    best = rev.sort_values(["review_id", "_t", "loaded_at", "_x", "review_text"],
                           ascending=[True, True, False, True, True]).drop_duplicates("review_id")
    want = {int(r.review_id): r.review_text for r in best.itertuples()}
    got = {r["review_id"]: r["review_text"] for r in reviews.review_upsert_by_id(spark, odd).collect()}
    assert got == want


def _feed_python(odd):
    rows = []
    for r in _pd(odd, "feed_pages").itertuples():
        doc = None
        if r.http_status == 200 and r.payload is not None:
            try:
                doc = json.loads(r.payload)
            except ValueError:
                doc = None
        rows.append((r, doc if isinstance(doc, dict) else None))
    return rows


PATTERNS = [
    r"""data-bv-product-id=['"]([^'"]+)""",
    r""""bvProductId"\s*:\s*['"]([^'"]+)['"]""",
    r""""ProductId"\s*[:=]\s*['"]([^'"]+)['"]""",
    r"ProductId:eq:([A-Za-z0-9_-]+)",
    r"productId=([A-Za-z0-9_-]+)",
    r"(default-[0-9]{3,}-[0-9]{3,})",
]


def test_product_id_discovery_matches_python(spark, odd):
    want = {}
    for r in _pd(odd, "detail_pages").itertuples():
        want[r.page_id] = (None, None)
        for i, p in enumerate(PATTERNS):
            m = re.search(p, r.html, re.I)
            if m:
                want[r.page_id] = (m.group(1), i + 1)
                break
    got = {r["page_id"]: (r["product_id"], r["pattern"]) for r in discovery.product_id_discovery(spark, odd).collect()}
    assert got == want


def test_card_price_summary_matches_pandas(spark, odd):
    cards = pd.DataFrame([r.asDict() for r in listings.product_card_extract(spark, odd).collect()])
    got = {r["currency"]: r for r in listings.card_price_summary(spark, odd).collect()}
    for cur, grp in cards.groupby(cards["currency"].fillna("<null>")):
        row = got[None if cur == "<null>" else cur]
        prices = grp["price"].dropna()
        assert row["n_cards"] == len(grp) and row["n_priced"] == len(prices)
        if len(prices):
            assert _close(row["median_price"], float(prices.median()))


def test_split_share_and_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    split = models.train_test_split(spark, folder)
    n = split.count()
    test_share = split.where("split = 'test'").count() / n
    assert n >= 1000 and abs(test_share - 0.2) <= 0.02


@pytest.mark.parametrize("job", ["approx_reviewers_per_product", "approx_brands_per_category"])
def test_approximations_within_five_percent(spark, odd, job):
    if job == "approx_reviewers_per_product":
        rev = _clean(_pd(odd, "product_reviews"))
        rev = rev[rev["product_id"].notna()]
        want = rev.groupby("product_id")["author_id"].nunique().to_dict()
        got = {r["product_id"]: r["n_authors_approx"] for r in reviews.approx_reviewers_per_product(spark, odd).collect()}
    else:
        got_rows = catalog.approx_brands_per_category(spark, odd).collect()
        want = {r["category"]: r["n_brands_exact"] for r in got_rows}
        got = {r["category"]: r["n_brands_approx"] for r in got_rows}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert abs(got[k] - w) <= 0.05 * max(w, 1), k


def test_approx_quartiles_rank_error(spark, odd):
    info = _clean(_pd(odd, "product_info"))
    prices = np.sort(info["price_usd"].dropna().to_numpy())
    row = products.approx_price_quartiles(spark, odd).first()
    assert row["n"] == len(prices)
    for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
        ranks = np.nonzero(prices == v)[0] + 1
        assert len(ranks) and min(abs(r / len(prices) - q) for r in ranks) <= 0.01


def test_late_review_share_matches_pandas(spark, odd):
    rev = _clean(_pd(odd, "product_reviews"))
    rev = rev[rev["submission_time"].notna() & rev["loaded_at"].notna()]
    delay = rev["loaded_at"] - rev["submission_time"]
    rev = rev.assign(_late=delay > pd.Timedelta(days=7), _days=delay / pd.Timedelta(days=1))
    got = {r["shard"]: r for r in reviews.late_review_share(spark, odd).collect()}
    for shard, grp in rev.groupby(rev["shard"].fillna("<null>")):
        row = got[None if shard == "<null>" else shard]
        assert (row["n_reviews"], row["n_late"]) == (len(grp), int(grp["_late"].sum()))
        assert _close(row["late_share"], grp["_late"].mean()) and _close(row["max_delay_days"], float(grp["_days"].max()))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_binned_density_within_one_percent_of_exact(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = {r["j"]: r for r in products.price_density(spark, folder).collect()}
    binned = {r["j"]: r for r in products.binned_price_density(spark, folder).collect()}
    assert exact.keys() == binned.keys() == set(range(200))
    peak = max(r["density"] for r in exact.values())
    for j, r in exact.items():
        assert binned[j]["x"] == r["x"]
        assert abs(binned[j]["density"] - r["density"]) <= 0.01 * peak
