"""What the corpus operators share: reading tables, cutting lineage, batches of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.session import ensure_checkpoint_dir

#: Tasks work on texts of about so many bytes at a time, or on fewer where they make much of each byte.
PART_BYTES, SMALL_PART_BYTES = 4 << 20, 1 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows from a checkpoint in the shared folder, so that losing an executor costs no earlier stage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def numbered(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """Add each row's place in the given order, counted from 0 over the whole table.

    Rows are sorted into ranges, and the ranges' row counts, one for each partition,
    give every range its first place, so no task sees more than one range.
    """
    placed = saved(rows.orderBy(*order)).withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(name, 33)
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = placed.groupBy(part.alias("part")).count().select("part", before.alias("before"))  # one row a partition
    return placed.join(F.broadcast(first), part == F.col("part")).withColumn(name, F.col("before") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("part", "before")


def parts(batches: Iterator[pa.RecordBatch], column: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the texts (or lists of hashes) of one part hold about ``part_bytes``; a longer one is a part of its own."""
    for batch in batches:
        values = batch.column(column)
        length = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        size = pc.fill_null(length, 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, n in enumerate(size):
            if held and held + n > part_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        if start < len(size):
            yield batch.slice(start)
