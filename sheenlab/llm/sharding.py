"""Contiguous shards of near equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import saved, table


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(8)


def balanced_shards(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows keep the order in which they are stored.  Each input partition adds up
    its own sizes; the prefix sums of those totals and a running sum inside each
    partition give every row its global offset, and a row goes to the shard in
    whose equal share of the bytes its middle lies.  A shard is thus off its
    share by one row at most.  A partition is as large as one file split, so no
    value of any column, however frequent, makes a task large.

    Rows that are equal are still separate rows and may part at a shard's edge.
    Null sizes count 0.  An empty table gives an empty result, and one row larger
    than a share leaves shards empty.  Columns of the input named ``size``,
    ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in rows.columns if c.lower() not in ("size", "shard", "slot")]
    placed = saved(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("place"),
        ).withColumn("part", F.shiftright("place", 33))
    )
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(by_part), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(by_part), F.lit(0)).alias("rows_before"),
    )
    total = totals.agg(F.sum("bytes").alias("total"))
    within = Window.partitionBy("part").orderBy("place")
    offset = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    sharded = (
        placed.join(before, "part")
        .crossJoin(F.broadcast(total))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(offset / F.greatest("total", F.lit(1)) * shards)).cast("int"))
        .withColumn("number", F.col("rows_before") + F.row_number().over(within) - 1)
    )
    first = sharded.groupBy("shard").agg(F.min("number").alias("first"))  # one row a shard
    return sharded.join(F.broadcast(first), "shard").select(
        "row.*", "size", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near equal size, with the checksum of each text (null counts as empty)."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", byte_size(F.col("text")).alias("bytes"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return balanced_shards(docs, F.col("bytes"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
