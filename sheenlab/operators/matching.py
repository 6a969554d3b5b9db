"""Match names that two tables spell differently, by brand and shared three-character pieces.

Comparing every name with every other one of its brand would cost the square of the
largest brand.  Instead each name is looked up by its rarest pieces only: two names as
similar as wanted always share one of those, so no match is lost.  The more similar they must
be, the fewer pieces that takes, so close matches are looked for first.  Most names that share
a rare piece differ in many others, which a few bits for each name tell before pieces are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheenlab.session import checkpointed

#: Similarities from which on a product is looked for first.
FIRST_SHARES = (0.85, 0.7)


def plain_name(name: Column) -> Column:
    """Lower-cased, with one space for each run of characters other than letters and digits, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def without_brand(name: Column, brand: Column) -> Column:
    """A plain name without its plain brand in front."""
    return F.when(F.startswith(name, F.concat(brand, F.lit(" "))), F.substring(name, F.length(brand) + 2, F.length(name))).otherwise(name)


def pieces(name: Column) -> Column:
    """The distinct runs of three characters in a name with a space at either end."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.substring(padded, i, F.lit(3))))


def named(rows: DataFrame, key: str, name: str, brand: str) -> DataFrame:
    """Columns ``key``, ``brand`` and ``name`` in plain form, for the rows that have all three."""
    plain = rows.select(F.col(key).alias("key"), plain_name(F.col(brand)).alias("brand"), plain_name(F.col(name)).alias("name"))
    return plain.where("key is not null and brand != '' and name != ''").withColumn("name", without_brand(F.col("name"), F.col("brand")))


def coded(piece: Column) -> Column:
    """Three characters as one number, which compares faster than text; different pieces have different numbers."""
    first, second, third = (F.ascii(F.substring(piece, i, 1)).cast("bigint") for i in (1, 2, 3))
    return (first * 2**21 + second) * 2**21 + third


def marks(names: str) -> list[Column]:
    """Two numbers for a list of pieces, in whose 128 bits each piece sets one."""
    bit = "if((xxhash64(p) & 64) = {half}, shiftleft(1L, cast(xxhash64(p) & 63 as int)), 0L)"
    return [F.expr(f"aggregate({names}, 0L, (bits, p) -> bits | {bit.format(half=half)})") for half in (0, 64)]


def most_common(size: Column, marked: list[str], others: list[str]) -> Column:
    """No fewer than the pieces that two names share: a bit that only the first has set stands for a piece that the second lacks."""
    return size - sum(F.bit_count(F.col(m).bitwiseAND(F.bitwise_not(o))) for m, o in zip(marked, others, strict=True))


def similar(items: DataFrame, products: DataFrame, least: float) -> DataFrame:
    """For each name of ``items``, the most similar product of its brand, if their similarity is ``least`` or more.

    Both tables have ``pieces``, in one order for all names of a brand.
    """

    bits, other_bits = ["low", "high"], ["other_low", "other_high"]

    def by_rare_piece(names: DataFrame) -> DataFrame:
        names = names.withColumns(dict(zip(bits, marks("pieces"))))
        size = F.size("pieces")
        needed = F.ceil(size * F.lit(least) - F.lit(1e-9))  # of them are in any name that is similar enough
        return names.select("*", F.posexplode(F.slice("pieces", 1, (size - needed + 1).cast("int"))).alias("place", "piece"))

    theirs = by_rare_piece(products).withColumnsRenamed({"name": "other", "pieces": "other_pieces", "place": "other_place"} | dict(zip(bits, other_bits)))
    mine, other = F.size("pieces"), F.size("other_pieces")
    enough = (mine + other) * F.lit(least / (1 + least)) - F.lit(1e-9)  # common pieces
    left = F.least(mine - F.col("place"), other - F.col("other_place"))  # before their first common piece there is none
    common = F.size(F.array_intersect("pieces", "other_pieces"))
    pairs = by_rare_piece(items.drop("product")).join(theirs, ["brand", "piece"]).where((left >= enough) & (most_common(mine, bits, other_bits) >= enough) & (common >= enough))
    compared = pairs.select("brand", "name", "product", (common / (mine + other - common)).alias("similarity"))
    best = F.min_by(F.struct("product", "similarity"), F.struct(-F.col("similarity"), F.col("product")))
    return compared.where(F.col("similarity") >= least).groupBy("brand", "name").agg(best.alias("best")).select("brand", "name", "best.*")


def best_matches(items: DataFrame, products: DataFrame, least: float = 0.5) -> DataFrame:
    """For each distinct brand and name of ``items``, the most similar product of that brand.

    Both tables come from ``named``.  Similarity is the share of common pieces among all
    pieces of both names; ties go to the smallest product key.  Returns ``brand``, ``name``,
    ``product`` and ``similarity``, without names that match nothing.

    Very similar products are looked for first: they share rarer pieces, so few pairs are
    compared.  Only names without one are looked up again for less similar products.
    """
    products = products.groupBy("brand", "name").agg(F.min("key").alias("product"))
    wanted = items.select("brand", "name").distinct().join(products.select("brand").distinct(), "brand", "left_semi")
    offered = products.join(wanted.select("brand").distinct(), "brand", "left_semi")
    both = wanted.withColumn("product", F.lit(None).cast(dict(products.dtypes)["product"])).unionByName(offered)
    split = both.select("*", F.explode(F.transform(pieces(F.col("name")), coded)).alias("piece"))
    ranked = split.join(split.groupBy("brand", "piece").agg(F.count("*").alias("uses")), ["brand", "piece"])
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "piece")))["piece"]
    names = checkpointed(ranked.groupBy("brand", "name", "product").agg(rarest_first.alias("pieces")))
    open_names, offered, found = names.where("product is null"), names.where("product is not null"), []
    for share in (*(s for s in FIRST_SHARES if s > least), least):
        found.append(checkpointed(similar(open_names, offered, share)))
        open_names = open_names.join(found[-1], ["brand", "name"], "left_anti")
    return reduce(DataFrame.unionByName, found)
