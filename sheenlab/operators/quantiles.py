"""Exact quantiles without gathering a group's values in one task.

Spark's ``percentile`` merges a value-to-count map per group in one final
task.  Here the (group, value) counts are range-partitioned by (group, value)
and materialised once with a reliable checkpoint (range bounds come from a
sample, so they must not be recomputed differently by different branches).
Each range partition's per-group count gives every partition its starting
rank; cumulative counts are then taken inside each range partition, so no
task holds more than one range of one group, and the rows holding the needed
ranks are picked.  Quantile ``q`` of ``n`` values is the value at 0-based
position ``(n - 1) q``, interpolating linearly between its two neighbours.
A null group is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.session import checkpointed


def exact_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    probabilities: list[float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group and probability ``q``: the exact linear-interpolated quantile, as ``(group, q, quantile)``.

    Null values are ignored; groups with no value get no rows.
    """
    spark = values.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    counts = checkpointed(
        values.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .repartitionByRange(parts, group, value)
        .withColumn("_part", F.spark_partition_id())
    )
    g = F.col(group)
    per_part = counts.groupBy(group, "_part").agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col(group).alias("_og"),
        F.col("_part").alias("_op"),
        F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_offset"),
        F.sum("_pc").over(Window.partitionBy(group)).alias("_n"),
    )
    within = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        counts.join(offsets, g.eqNullSafe(F.col("_og")) & (F.col("_part") == F.col("_op")))
        .withColumn("_end", F.col("_offset") + F.sum("_c").over(within))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        .select(group, value, "_start", "_end")
    )
    positions = (
        offsets.select("_og", "_n")
        .distinct()
        .select("_og", F.explode(F.array(*[F.lit(float(q)) for q in probabilities])).alias("q"), "_n")
        .withColumn("_pos", (F.col("_n") - 1) * F.col("q"))
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_hi", F.ceil("_pos").cast("long"))
    )

    def value_at(rank: str, name: str) -> DataFrame:
        hit = ranked.join(
            positions,
            g.eqNullSafe(F.col("_og")) & (F.col("_start") <= F.col(rank)) & (F.col(rank) < F.col("_end")),
        )
        return hit.select(F.col("_og"), "q", "_pos", "_lo", F.col(value).cast("double").alias(name))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi").select(F.col("_og").alias("_hg"), F.col("q").alias("_hq"), "_vhi")
    joined = lo.join(hi, F.col("_og").eqNullSafe(F.col("_hg")) & (F.col("q") == F.col("_hq")))
    return joined.select(
        F.col("_og").alias(group),
        "q",
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"),
    )
