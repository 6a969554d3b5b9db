"""Shared streaming helpers: run to completion, idempotent per-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheenlab.sources.tables import overwrite_table, path_exists

BATCH_COLUMN = "batch_id"
DIGEST_COLUMN = "row_digest"
DAY_COLUMN = "load_day"


def run_available(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint; with ``available_now`` process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a table: a replayed batch overwrites, never duplicates."""
    overwrite_table(df.withColumn(BATCH_COLUMN, F.lit(batch_id)), path, partition_by=[BATCH_COLUMN], dynamic_partitions=True)


def write_unseen(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch that are new by ``row_digest``, to the batch's own partitions.

    Equal rows have the same ``load_day``, so only the folders of the batch's days are
    opened, however many there are.  Rows are brought together by day before they are written,
    so a batch adds few files to each.  A row is kept however late it comes, and a replayed batch
    replaces what it wrote before.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    rows = batch.dropDuplicates([DIGEST_COLUMN])
    days = [f"{path}/{DAY_COLUMN}={r[0]}" for r in batch.select(DAY_COLUMN).distinct().collect()]  # calendar days
    if known := [day for day in days if path_exists(spark, day)]:
        written = spark.read.option("basePath", path).schema(f"{DIGEST_COLUMN} string, {BATCH_COLUMN} bigint").parquet(*known)
        rows = rows.join(written.where(F.col(BATCH_COLUMN) < batch_id), DIGEST_COLUMN, "left_anti")
    tagged = rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).hint("rebalance", DAY_COLUMN)
    overwrite_table(tagged, path, partition_by=[DAY_COLUMN, BATCH_COLUMN], dynamic_partitions=True)
    batch.unpersist()
