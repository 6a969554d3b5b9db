"""The second retailer's items and reviews: matched to the first one's products, looked up by barcode, compared, searched for rushes."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.functions.text import POSITIVE_WORDS, positive_flag
from sheenlab.operators.bursts import bursts, rows_in_bursts
from sheenlab.operators.matching import best_matches, named
from sheenlab.operators.pairs import shared_counts
from sheenlab.plans.catalog import CATALOG_LATEST_BY_BARCODE_SQL, catalog_latest_by_barcode
from sheenlab.plans.reviews import CLEAN_REVIEW_TABLE_SQL, trusted_reviews
from sheenlab.session import job_folder
from sheenlab.sources.tables import overwrite_table, read_input, read_table


def partner_product_match(spark: SparkSession, tables_dir: str, least: float = 0.5) -> DataFrame:
    """Each partner item with the product of the same brand and most similar name, null if none is similar enough.

    Written to the trusted zone (replacing it) and returned as written.
    """
    partner = read_input(spark, tables_dir, "partner_products")
    items = named(partner, "item_id", "item_name", "brand")
    products = named(read_input(spark, tables_dir, "product_info"), "product_id", "product_name", "brand_name")
    matches = items.join(best_matches(items, products, least), ["brand", "name"]).select(F.col("key").alias("item_id"), F.col("product").alias("product_id"), "similarity")
    path = job_folder(spark, tables_dir, "partner_product_match") + "/trusted/retail/partner_product_match"
    overwrite_table(partner.select("item_id").join(matches, "item_id", "left"), path)
    return read_table(spark, path)


def padded_barcode(code: Column) -> Column:
    """A barcode's 14 digits, however it is written; null if it has another length or its check digit is wrong."""
    digits = F.regexp_replace(code, r"(?U)[\s-]+", "")
    padded = F.when(digits.rlike(r"^([0-9]{8}|[0-9]{12,14})$"), F.lpad(digits, 14, "0"))
    weighted = reduce(add, [F.substring(padded, i + 1, 1).cast("int") * (1 if i % 2 else 3) for i in range(14)])
    return F.when(weighted % 10 == 0, padded)


def barcode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partner item with the catalogue row of the same barcode: found, unknown, or invalid where the barcode can't be read."""
    catalog = catalog_latest_by_barcode(spark, tables_dir).select(padded_barcode(F.col("code")).alias("barcode"), "code", "product_name", "brands", "categories", "last_modified_t")
    newest = F.min_by(F.struct("code", "product_name", "brands", "categories"), F.struct(-F.unix_micros("last_modified_t"), F.col("code")))
    catalog = catalog.where("barcode is not null").groupBy("barcode").agg(newest.alias("row"))
    items = read_input(spark, tables_dir, "partner_products").select("item_id", padded_barcode(F.col("barcode")).alias("barcode"))
    status = F.when(F.col("barcode").isNull(), "invalid").when(F.col("row").isNull(), "unknown").otherwise("found")
    return items.join(catalog, "barcode", "left").select("item_id", status.alias("status"), "row.code", "row.product_name", "row.brands", "row.categories")


def retailer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, review counts and ratings of every product that both retailers sell; written to the exploitation zone and returned.

    Each side is totalled per product before the sides are joined, so no review is counted twice.
    """
    matched = partner_product_match(spark, tables_dir).where("product_id is not null").select("item_id", "product_id")

    def lowest(price: str) -> Column:
        return F.min(F.when(~F.isnan(price), F.col(price)))

    items = read_input(spark, tables_dir, "partner_products").select("item_id", "price_usd").join(matched, "item_id")
    items = items.groupBy("product_id").agg(F.count("*").alias("n_items"), lowest("price_usd").alias("partner_price"))
    prices = read_input(spark, tables_dir, "product_info").groupBy("product_id").agg(lowest("price_usd").alias("price"))
    reviews = trusted_reviews(spark, tables_dir).groupBy("product_id").agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    per_item = read_input(spark, tables_dir, "partner_reviews").distinct().groupBy("item_id").agg(F.count("*").alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
    partner = per_item.join(matched, "item_id").groupBy("product_id").agg(F.sum("n").alias("n_partner_reviews"), F.expr("sum(stars) / nullif(sum(rated), 0)").alias("avg_stars"))
    compared = items.join(prices, "product_id", "left").join(reviews, "product_id", "left").join(partner, "product_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_reviews", "n_partner_reviews")}
    columns = ["product_id", "n_items", "price", "partner_price", "n_reviews", "avg_rating", "n_partner_reviews", "avg_stars"]
    path = job_folder(spark, tables_dir, "retailer_comparison") + "/exploitation/retail/retailer_comparison"
    overwrite_table(compared.select(*[counts.get(c, c) for c in columns]), path)
    return read_table(spark, path)


def review_bursts(spark: SparkSession, tables_dir: str, least: int = 10, span_seconds: int = 86_400) -> DataFrame:
    """Rushes of reviews on one item: at least ``least`` within a span, spans that share a review being one burst."""
    reviews = read_input(spark, tables_dir, "partner_reviews").where("item_id is not null and submitted_at is not null").distinct()
    found = bursts(reviews, "item_id", "submitted_at", least, span_seconds)
    inside = rows_in_bursts(reviews, found, "item_id", "submitted_at", span_seconds)
    return inside.groupBy("item_id", "started_at", "ended_at").agg(
        F.count("*").alias("n_reviews"), F.countDistinct("author_id").alias("n_authors"), F.avg("stars").alias("avg_stars")
    )


def also_liked_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each item, the ``n`` other items that most of its likers also like; a liker wrote a positive text about it."""
    reviews = read_input(spark, tables_dir, "partner_reviews").where("author_id is not null and item_id is not null")
    likes = reviews.where(positive_flag("review_text")).select("author_id", "item_id").distinct()
    pairs = shared_counts(likes, "author_id", "item_id").withColumnsRenamed({"other": "other_item_id", "n": "n_authors"})
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n_authors"), "other_item_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n).select("item_id", "rank", "other_item_id", "n_authors")


# DuckDB SQL over the raw tables stating the same results.
_NAMES_SQL = r"""
SELECT key, brand, CASE WHEN starts_with(name, brand || ' ') THEN substring(name, length(brand) + 2) ELSE name END AS name FROM (
    SELECT {key} AS key, trim(regexp_replace(lower({brand}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'), ' ') AS brand,
           trim(regexp_replace(lower({name}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'), ' ') AS name
    FROM {table}
) WHERE key IS NOT NULL AND brand <> '' AND name <> ''
"""
_PIECES_SQL = "SELECT *, list_distinct([substring(' ' || name || ' ', i, 3) for i in range(1, length(name) + 1)]) AS pieces FROM names"
PARTNER_PRODUCT_MATCH_SQL = f"""
WITH items AS ({_PIECES_SQL.replace("names", "(" + _NAMES_SQL.format(key="item_id", brand="brand", name="item_name", table="partner_products") + ")")}),
products AS ({_PIECES_SQL.replace("names", "(" + _NAMES_SQL.format(key="product_id", brand="brand_name", name="product_name", table="product_info") + ")")}),
compared AS (
    SELECT i.key AS item_id, p.key AS product_id,
           len(list_intersect(i.pieces, p.pieces)) / len(list_distinct(list_concat(i.pieces, p.pieces))) AS similarity
    FROM items i JOIN products p USING (brand)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, product_id) AS k FROM compared WHERE similarity >= 0.5
)
SELECT item_id, product_id, similarity FROM partner_products LEFT JOIN (FROM ranked WHERE k = 1) USING (item_id)
"""

_BARCODE_SQL = r"""
(SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{8}|[0-9]{12,14}')
                 AND list_sum([CAST(lpad(digits, 14, '0')[i] AS INTEGER) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) for i in range(1, 15)]) % 10 = 0
                THEN lpad(digits, 14, '0') END AS padded
 FROM (SELECT *, regexp_replace(COLUMN, '[\s\p{Z}-]+', '', 'g') AS digits FROM TABLE_))
"""
BARCODE_LOOKUP_SQL = f"""
WITH current AS ({CATALOG_LATEST_BY_BARCODE_SQL}),
known AS (
    SELECT *, row_number() OVER (PARTITION BY padded ORDER BY last_modified_t DESC, code) AS k
    FROM {_BARCODE_SQL.replace("COLUMN", "code").replace("TABLE_", "current")} WHERE padded IS NOT NULL
)
SELECT i.item_id, CASE WHEN i.padded IS NULL THEN 'invalid' WHEN k.code IS NULL THEN 'unknown' ELSE 'found' END AS status,
       k.code, k.product_name, k.brands, k.categories
FROM {_BARCODE_SQL.replace("COLUMN", "barcode").replace("TABLE_", "partner_products")} i LEFT JOIN (FROM known WHERE k = 1) k ON k.padded = i.padded
"""

RETAILER_COMPARISON_SQL = f"""
WITH matched AS (SELECT item_id, product_id FROM ({PARTNER_PRODUCT_MATCH_SQL}) WHERE product_id IS NOT NULL),
trusted_rows AS ({CLEAN_REVIEW_TABLE_SQL})
SELECT m.product_id, count(*) AS n_items,
       (SELECT min(price_usd) FROM product_info p WHERE p.product_id = m.product_id AND NOT isnan(price_usd)) AS price,
       min(i.price_usd) FILTER (NOT isnan(i.price_usd)) AS partner_price,
       (SELECT count(*) FROM trusted_rows r WHERE r.product_id = m.product_id) AS n_reviews,
       (SELECT avg(rating) FROM trusted_rows r WHERE r.product_id = m.product_id) AS avg_rating,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM partner_reviews) r JOIN matched o USING (item_id) WHERE o.product_id = m.product_id) AS n_partner_reviews,
       (SELECT avg(stars) FROM (SELECT DISTINCT * FROM partner_reviews) r JOIN matched o USING (item_id) WHERE o.product_id = m.product_id) AS avg_stars
FROM matched m JOIN partner_products i USING (item_id) GROUP BY m.product_id
"""

REVIEW_BURSTS_SQL = """
WITH reviews AS (SELECT DISTINCT * FROM partner_reviews WHERE item_id IS NOT NULL AND submitted_at IS NOT NULL),
spans AS (
    SELECT item_id, submitted_at AS s, count(*) OVER w AS n, max(submitted_at) OVER w AS e FROM reviews
    WINDOW w AS (PARTITION BY item_id ORDER BY submitted_at RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOURS FOLLOWING)
), marked AS (
    SELECT DISTINCT item_id, s, e FROM spans WHERE n >= 10
), islands AS (
    SELECT *, coalesce(s > max(e) OVER (PARTITION BY item_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new FROM marked
), numbered AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY item_id ORDER BY s) AS burst FROM islands
), found AS (SELECT item_id, min(s) AS started_at, max(e) AS ended_at FROM numbered GROUP BY item_id, burst)
SELECT f.item_id, started_at, ended_at, count(*) AS n_reviews, count(DISTINCT author_id) AS n_authors, avg(stars) AS avg_stars
FROM found f JOIN reviews r ON r.item_id = f.item_id AND r.submitted_at BETWEEN started_at AND ended_at
GROUP BY f.item_id, started_at, ended_at
"""

_LIKED_SQL = " OR ".join(f"contains(text, '{word}')" for word in POSITIVE_WORDS)
ALSO_LIKED_PRODUCTS_SQL = rf"""
WITH likes AS (
    SELECT DISTINCT author_id, item_id
    FROM (SELECT author_id, item_id, lower(regexp_replace(review_text, '[[:punct:]]', '', 'g')) AS text FROM partner_reviews)
    WHERE author_id IS NOT NULL AND item_id IS NOT NULL AND ({_LIKED_SQL})
), counts AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_authors
    FROM likes a JOIN likes b ON a.author_id = b.author_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, k::INTEGER AS rank, other_item_id, n_authors
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n_authors DESC, other_item_id) AS k FROM counts) WHERE k <= 10
"""
