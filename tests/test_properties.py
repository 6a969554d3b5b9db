"""Properties on generated tables: partitioning never changes results, joins never add rows, counts add up."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheenlab.operators import profiling
from sheenlab.operators.catalog import category_brand_pairs, pair_counts, top_n_per_group
from sheenlab.operators.cleaning import clean_table
from sheenlab.operators.marts import review_mart
from sheenlab.operators.models import with_split

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.one_of(st.none(), st.sampled_from(["", " ", "Love", "LOVE", "a,b", "x y", "é"]))
ids = st.one_of(st.none(), st.sampled_from(["P1", "P2", "P3"]))


def _ms(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(ids, texts, st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))), max_size=30),
       parts=st.integers(1, 5))
def test_cleaning_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "product_id string, review_text string, score double")
    assert _ms(clean_table(df)) == _ms(clean_table(df.repartition(parts)))


@SETTINGS
@given(reviews=st.lists(st.tuples(ids, texts), max_size=30), products=st.lists(st.tuples(ids, st.sampled_from(["Skincare", "skincare", "Hair"])), max_size=10))
def test_mart_is_sub_multiset_of_trusted_reviews(spark, reviews, products):
    rv = spark.createDataFrame([(p, t, "s") for p, t in reviews], "product_id string, review_text string, shard string")
    pr = spark.createDataFrame(products, "product_id string, primary_category string")
    mart = review_mart(rv, pr, "Skincare", "s")
    trusted = clean_table(rv).select("product_id", "review_text")
    got, pool = _ms(mart), _ms(trusted)
    for row in got:
        assert row in pool
        pool.remove(row)
    assert all(r[0] is not None for r in got)


@SETTINGS
@given(cats=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a,b", " a , b ,", ",", "", "c"])),
                               st.one_of(st.none(), st.sampled_from(["", " x ", "y", "x,y"]))), max_size=30),
       parts=st.integers(1, 4))
def test_top_brands_independent_of_partitioning(spark, cats, parts):
    df = spark.createDataFrame(cats, "categories string, brands string")
    one = _ms(top_n_per_group(pair_counts(category_brand_pairs(df)), "category", "brand", 2))
    many = _ms(top_n_per_group(pair_counts(category_brand_pairs(df.repartition(parts))), "category", "brand", 2))
    assert one == many


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e6, max_value=1e6)), max_size=40),
       bins=st.integers(1, 30))
def test_histogram_counts_sum_to_present_values(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "price double")
    present = profiling.present_values(df, "price")
    hist = profiling.equal_width_histogram(present, bins).collect()
    n = sum(1 for v in values if v is not None and not math.isnan(v))
    assert sum(r["n"] for r in hist) == n
    assert len(hist) == (bins if n else 0)
    for r in hist:
        assert r["lo"] <= r["hi"]


@SETTINGS
@given(n=st.integers(1, 200), parts=st.integers(1, 6))
def test_split_disjoint_complete_and_stable(spark, n, parts):
    df = spark.range(n).select(F.col("id").alias("sample_id"))
    a = dict(tuple(r) for r in with_split(df).collect())
    b = dict(tuple(r) for r in with_split(df.repartition(parts)).collect())
    assert a == b and set(a) == set(range(n)) and set(a.values()) <= {"train", "test"}
