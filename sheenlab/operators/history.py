"""What was known of a group at a moment: running totals over loads, looked up at other times.

A window over each group would put a group that holds a tenth of all rows into one task.
Loads and questions are therefore sorted together into ranges by group and time.  Totals
are run inside a range, and what earlier ranges hold of the same group is added to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.session import checkpointed


def known_before(rows: DataFrame, key: str, group: str, loaded: str, asked: str, value: str) -> DataFrame:
    """For each row: the other rows of its group that were loaded before it asked.

    ``key`` names a row.  Returns ``key``, ``n_known``, ``avg_known`` (mean of their non-null
    values, null if none) and ``last_known`` (the key loaded last, of several the greatest;
    null if none).  Rows with a null group or time to ask at know nothing, and rows never
    loaded are never known.  Equal times are not before.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), F.unix_micros(loaded).alias("loaded"), F.unix_micros(asked).alias("asked"), F.col(value).alias("value"))
    some = rows.where("group is not null")
    asks = some.where("asked is not null").select("group", F.col("asked").alias("at"), F.lit(0).alias("load"), "key", "value", F.coalesce(F.col("loaded") < F.col("asked"), F.lit(False)).alias("knows_itself"))
    loads = some.where("loaded is not null").select("group", F.col("loaded").alias("at"), F.lit(1).alias("load"), "key", "value", F.lit(False).alias("knows_itself"))
    placed = checkpointed(asks.unionByName(loads).orderBy("group", "at", "load", "key")).withColumn("place", F.monotonically_increasing_id())
    placed = placed.withColumn("range", F.shiftright("place", 33))

    def totals(over: Callable[[Column], Column]) -> list[Column]:
        load = F.col("load") == 1
        one = F.when(load, F.struct("at", "key"))
        return [
            F.coalesce(over(F.sum("load")), F.lit(0)).alias("n"),
            F.coalesce(over(F.count(F.when(load, F.col("value")))), F.lit(0)).alias("valued"),
            F.coalesce(over(F.sum(F.when(load, F.col("value")))), F.lit(0)).alias("total"),
            over(F.max(one)).alias("last"),
        ]

    sums = placed.groupBy("group", "range").agg(*totals(lambda c: c))  # a row for each group and range that meet
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "group", "range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "valued", "total")],
        F.max("last").over(earlier).alias("last_before"),
    )
    inside = Window.partitionBy("group", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ran = placed.select("group", "range", "key", "load", "value", "knows_itself", *totals(lambda c: c.over(inside)))
    summed = ran.join(before, ["group", "range"]).select(
        "key", "load", "value", "knows_itself",
        *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("n", "valued", "total")],
        F.coalesce("last", "last_before")["key"].alias("last"),
    )
    # A row that was loaded before it asked is among those it finds: leave it out, and if it is the last, take the one before it.
    itself, own = F.col("knows_itself").cast("int"), F.col("load") == 0
    valued = F.col("valued") - F.when(F.col("value").isNotNull(), itself).otherwise(0)
    total = F.col("total") - itself * F.coalesce("value", F.lit(0))
    found = summed.groupBy("key").agg(
        F.max(F.when(own, F.col("n") - itself)).alias("n_known"),
        F.max(F.when(own & (valued > 0), total / valued)).alias("avg_known"),
        F.max(F.when(own, F.col("last"))).alias("last"),
        F.max(F.when(~own, F.col("last"))).alias("last_at_load"),
    )
    last = F.when(F.col("last") == F.col("key"), F.col("last_at_load")).otherwise(F.col("last"))
    return rows.select("key").join(found, "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known"), "avg_known", last.alias("last_known")
    )
