"""Bursts: stretches of time in which one key gets many rows, built from spans of fixed length.

Time is cut into buckets as long as a span, so a span reaches into the next bucket at
most, and all spans that start in one bucket overlap.  Work is dealt by key and bucket;
a key with very many rows is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bursts(rows: DataFrame, key: str, time: str, least: int = 10, span_seconds: int = 86_400) -> DataFrame:
    """Stretches covered by spans (both ends included) that hold at least ``least`` rows of one key; spans that share a row join.

    Returns ``key``, ``started_at`` and ``ended_at``, the times of a burst's first and last row.
    Rows with a null key or time count for nothing.
    """
    span = span_seconds * 1_000_000
    at = F.unix_micros(time)
    own = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, at.alias("at"), F.floor(at / span).alias("bucket"))
    ahead = F.explode(F.array(F.struct("bucket", F.lit(True).alias("starts")), F.struct((F.col("bucket") - 1).alias("bucket"), F.lit(False).alias("starts"))))
    seen = own.select(key, "at", ahead.alias("b")).select(key, "at", "b.*")
    reach = Window.partitionBy(key, "bucket").orderBy("at").rangeBetween(0, span)
    spans = seen.select(key, "bucket", "at", "starts", F.count("*").over(reach).alias("n"), F.max("at").over(reach).alias("end"))
    spans = spans.where(F.col("starts") & (F.col("n") >= least)).groupBy(key, "bucket").agg(F.min("at").alias("start"), F.max("end").alias("end"))
    by_time = Window.partitionBy(key).orderBy("start")  # one row a bucket
    new = F.col("start") > F.max("end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("burst", F.count_if(F.coalesce(new, F.lit(True))).over(by_time))
    found = joined.groupBy(key, "burst").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return found.select(key, F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"))


def rows_in_bursts(rows: DataFrame, found: DataFrame, key: str, time: str, span_seconds: int = 86_400) -> DataFrame:
    """The rows that belong to a burst, with its ``started_at`` and ``ended_at``; each burst is looked up in its own buckets."""

    def bucket(c: str) -> Column:
        return F.floor(F.unix_micros(c) / (span_seconds * 1_000_000))

    dealt = found.select("*", F.explode(F.sequence(bucket("started_at"), bucket("ended_at"))).alias("bucket"))
    return rows.withColumn("bucket", bucket(time)).join(dealt, [key, "bucket"]).where(F.col(time).between(F.col("started_at"), F.col("ended_at"))).drop("bucket")
