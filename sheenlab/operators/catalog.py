"""Open-catalogue operators: category tokens, category-brand pairs, counts and top brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.functions.text import strip_spaces


def category_rows(catalog: DataFrame, column: str = "categories", sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """One row per comma-separated piece of ``column``: ``position`` (0-based) and trimmed ``category``.

    Spaces (U+0020) around each piece are removed and case is kept; a null
    list gives no rows, while an empty list or a doubled or trailing comma gives
    the empty category ''.
    """
    keep = keep or []
    return catalog.select(
        *keep, F.posexplode(F.split(F.col(column), sep, -1)).alias("position", "_piece")
    ).select(*keep, F.col("position").cast("int").alias("position"), strip_spaces("_piece").alias("category"))


def category_brand_pairs(catalog: DataFrame, categories: str = "categories", brands: str = "brands") -> DataFrame:
    """(category, brand) occurrences; brand is the trimmed, unsplit brands text, never null or ''."""
    rows = category_rows(catalog.select(categories, strip_spaces(brands).alias("brand")), categories, keep=["brand"])
    return rows.where(F.col("brand").isNotNull() & (F.col("brand") != "")).select("category", "brand")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Occurrences per distinct (category, brand)."""
    return pairs.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("n"))


def largest_share(counts: DataFrame, group: str = "category", item: str = "brand") -> DataFrame:
    """Per group: all rows, the most frequent item (ties: the smallest), its rows and their share of all."""
    top = F.min_by(item, F.struct(-F.col("n"), item))
    shares = counts.groupBy(group).agg(F.sum("n").alias("n_rows"), top.alias(f"top_{item}"), F.max("n").alias("n_top"))
    return shares.withColumn("top_share", F.col("n_top") / F.col("n_rows"))


def top_n_per_group(counts: DataFrame, group: str, item: str, n: int = 10, count_column: str = "n") -> DataFrame:
    """Rank items within each group by count descending, then item ascending; keep ranks 1..n.

    The rank filter lets Spark insert a partial per-partition limit before the
    shuffle on the group key, so a group with millions of items sends at most
    ``n`` rows per partition.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_column).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def brand_lists(ranked: DataFrame, group: str = "category", item: str = "brand", sep: str = ", ") -> DataFrame:
    """Per group: the number of kept items and the items in rank order joined by ``sep``."""
    return ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_brands"),
        F.concat_ws(sep, F.transform(F.sort_array(F.collect_list(F.struct("rank", item))), lambda s: s[item])).alias(
            "top_brands"
        ),
    )


def latest_versions(
    catalog: DataFrame,
    key: str = "code",
    time_column: str = "last_modified_t",
    score_column: str = "completeness",
    name_column: str = "product_name",
) -> DataFrame:
    """One row per key: the version with the latest time, then the greatest score, then the smallest name.

    Built as a ``min_by`` aggregate over an ordering struct, so partial
    aggregation collapses each key's versions map-side and a barcode with a
    huge number of versions never lands whole in one task.  Remaining columns
    break any last tie, which makes the result independent of input order.
    """
    cols = catalog.columns
    rest = [c for c in cols if c not in (key, time_column, score_column, name_column)]
    order = F.struct(
        F.col(time_column).isNull(),
        (-F.unix_micros(F.col(time_column))).alias("t"),
        F.col(score_column).isNull(),
        (-F.col(score_column)).alias("s"),
        F.col(name_column).isNull(),
        F.col(name_column),
        *[F.col(c) for c in rest],
    )
    row = F.struct(*[F.col(c) for c in cols])
    return catalog.groupBy(key).agg(F.min_by(row, order).alias("_row")).select("_row.*")
