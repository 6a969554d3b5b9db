"""Running totals over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.session import checkpointed


def running_total(rows: DataFrame, order: str, value: str, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier by ``order``, whose values must be distinct.

    Rows are sorted into ranges; each range starts from the totals of those before it.
    """
    placed = checkpointed(rows.orderBy(order)).withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.sum(value).alias("_sum"))  # one row a range
    start = ranges.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return placed.join(F.broadcast(start), "_range").withColumn(name, total).drop("_place", "_range", "_start")
