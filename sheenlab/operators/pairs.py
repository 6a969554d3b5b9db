"""How many owners two things have in common, without one task per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_counts(rows: DataFrame, owner: str, thing: str, block: int = 1000) -> DataFrame:
    """For every ordered pair of things with a common owner: ``thing``, ``other`` and ``n``, their number of common owners.

    ``rows`` has distinct pairs of owner and thing.  An owner with many things is dealt to
    several tasks in blocks of about ``block`` things, each of which meets all of them.
    Each pair is counted once, smaller thing first, and turned round at the end.
    """
    sizes = rows.groupBy(owner).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1")
    dealt = rows.join(sizes.drop("size"), owner)
    left = dealt.withColumn("block", F.pmod(F.xxhash64(thing), F.col("blocks")).cast("int")).drop("blocks")
    right = dealt.select(owner, F.col(thing).alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    counts = left.join(right, [owner, "block"]).where(F.col(thing) < F.col("other")).groupBy(thing, "other").agg(F.count("*").alias("n"))
    both = F.explode(F.array(F.struct(F.col(thing).alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col(thing).alias("b"))))
    return counts.select(both.alias("p"), "n").select(F.col("p.a").alias(thing), F.col("p.b").alias("other"), "n")
