"""Column functions on hand-made single values, including odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheenlab.functions.extract import (
    PRODUCT_ID_PATTERNS,
    first_integer,
    first_matching,
    price_amount,
    price_currency,
    star_rating,
)
from sheenlab.functions.text import normalize_text, positive_flag, word_tokens


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("I LOVE it!", True),
        ("I dislike it", True),
        ("not great", True),
        ("l.o.v.e", True),
        ("lo’ve", False),
        ("loving it", False),
        (None, False),
        ("", False),
    ],
)
def test_positive_flag(spark, text, expected):
    assert _one(spark, text, positive_flag) is expected


def test_normalize_text_deletes_ascii_punctuation_only(spark):
    assert _one(spark, "A.b,C!’d_e", normalize_text) == "abc’de"
    assert _one(spark, None, normalize_text) is None


def test_word_tokens(spark):
    assert _one(spark, "the creams cream's 2024 glass", word_tokens) == ["creams", "cream", "glass"]
    assert _one(spark, "Crème CREAM", word_tokens) == ["crème", "cream"]
    assert _one(spark, "lo’ve", word_tokens) == ["lo", "ve"]
    assert _one(spark, None, word_tokens) == []
    assert _one(spark, "I is A an", lambda c: word_tokens(c, None)) == ["i", "is", "a", "an"]


@pytest.mark.parametrize(
    "style, expected",
    [("width: 80%;", 4.0), ("width: 86.5%", 4.3), ("top:2px;width:80%", 0.1), ("width:120%", 6.0), ("none", None), (None, None)],
)
def test_star_rating(spark, style, expected):
    assert _one(spark, style, star_rating) == expected


@pytest.mark.parametrize(
    "text, currency, price",
    [
        ("RM 1,250.50", "RM", 1250.5),
        ("$10 - $20", "$", 10.0),
        ("USD   7", "USD", 7.0),
        ("US$ 15", "S$", 15.0),
        ("FROM 20", "ROM", 20.0),
        ("12,50 €", None, 1250.0),
        ("RM 1.2.3", "RM", None),
        ("Sale, RM 50", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_price_parsing(spark, text, currency, price):
    assert _one(spark, text, price_currency) == currency
    assert _one(spark, text, price_amount) == price


@pytest.mark.parametrize("text, expected", [("(87 reviews)", 87), ("1,234", 1), ("none yet", None)])
def test_first_integer(spark, text, expected):
    assert _one(spark, text, first_integer) == expected


@pytest.mark.parametrize(
    "html, expected, number",
    [
        ("productId=B <i data-bv-product-id='A'>", "A", 1),
        ("productId=B ProductId:eq:C", "C", 4),
        ("x default-123-4567", "default-123-4567", 6),
        ("default-12-34", None, None),
        ('<script>{"BVPRODUCTID" : "Q1"}</script>', "Q1", 2),
        (None, None, None),
    ],
)
def test_product_id_patterns(spark, html, expected, number):
    df = spark.createDataFrame([(html,)], "html string")
    found = df.select(first_matching("html", PRODUCT_ID_PATTERNS).alias("f")).first()["f"]
    assert found == (None if expected is None else (expected, number))
