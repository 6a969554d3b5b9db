"""What the searches over vectors share: usable rows, copies held once, Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import saved


def usable(vector: Column) -> Column:
    """Whether a vector is there, has finite components only and is not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def held_once(rows: DataFrame, ids: int, *by: str) -> DataFrame:
    """One row for all rows equal in the columns ``by``: those columns and ``ids``, their smallest ``vec_id`` values in order.

    All of them score alike and ties go to smaller ids, so a search that returns
    ``ids`` rows never needs more.  Each task sends on no more than that either,
    so a vector that a third of all rows share makes no task large.
    """
    smallest = rows.select("vec_id", *by).withColumn("nth", F.dense_rank().over(Window.partitionBy(*by).orderBy("vec_id"))).where(F.col("nth") <= ids)
    return saved(smallest.groupBy(*by).agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows in double precision; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(flat) == len(column) * width:
        return flat.astype(np.float64).reshape(-1, width)
    size = np.diff(ends, prepend=0)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), size), np.arange(len(flat)) - np.repeat(ends - size, size)] = flat
    return out
