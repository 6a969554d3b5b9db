"""Seeded exact-size samples and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int = 5, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed and input.

    Each row is ranked by a hash of the seed and its content, so the choice does
    not depend on partitioning or input order; the top ``n`` are taken with a
    per-partition top-k and a final merge of ``n`` rows per partition.
    """
    cols = columns or df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.withColumn("_rank_key", key).orderBy("_rank_key", *cols).limit(n).drop("_rank_key")


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order, nulls last in every key."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
