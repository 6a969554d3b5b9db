"""Keyed upserts into Parquet tables without a transaction log.

Every batch is reduced to its best row per key and written to a partition of its
own; reading takes the best row per key of all partitions.  Batches may come in
any order or split.  A batch that is written again replaces only its own
partition, so a stop during a write costs nothing that its rerun doesn't bring
back, and no batch rewrites older files.  ``compact`` writes the current rows to a
new folder when the batches have become many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheenlab.operators.catalog import latest_versions
from sheenlab.sources.tables import overwrite_table, path_exists

UPSERT_BATCH = "upsert_batch"
#: The batch that holds what ``compact`` merged; streams number theirs, so none can replace it.
COMPACTED = "compacted"


def write_keyed(batch: DataFrame, path: str, batch_id: int | str, best_per_key: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch's best row per key; the same ``batch_id`` again replaces the rows it brought before."""
    best = best_per_key(batch).select(*batch.columns)
    overwrite_table(best.withColumn(UPSERT_BATCH, F.lit(batch_id)), path, partition_by=[UPSERT_BATCH], dynamic_partitions=True)


def read_keyed(spark: SparkSession, path: str, schema: StructType | str, best_per_key: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current rows of a keyed table, none before its first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return best_per_key(rows.select(*[c for c in rows.columns if c != UPSERT_BATCH]))


def upsert(
    spark: SparkSession, batch: DataFrame, path: str, batch_id: int | str, best_per_key: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``path`` and return the whole table."""
    write_keyed(batch, path, batch_id, best_per_key)
    return read_keyed(spark, path, batch.schema, best_per_key)


def input_version(spark: SparkSession, path: str) -> str:
    """A name for what a file or folder holds now, from its files' names, sizes and times, which are listed but not read."""
    files = spark.read.format("binaryFile").load(path).select(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")).alias("file"))
    found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("sum")).first()
    return f"{found['n']}-{int(found['sum'] or 0) % (1 << 64):016x}"


def compact(spark: SparkSession, path: str, new_path: str, best_per_key: Callable[[DataFrame], DataFrame]) -> None:
    """Write the current rows of a keyed table to a new folder, to which later batches may be added."""
    write_keyed(spark.read.parquet(path).drop(UPSERT_BATCH), new_path, COMPACTED, best_per_key)


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, batch_id: int | str, key: str = "code") -> DataFrame:
    """Upsert catalogue versions: latest ``last_modified_t``, then greatest completeness, then smallest name."""
    return upsert(spark, batch, path, batch_id, lambda df: latest_versions(df, key=key))


def latest_loaded(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review id: greatest ``loaded_at`` (null loses), then smallest ``review_text`` (null last)."""
    cols = reviews.columns
    rest = [c for c in cols if c not in (key, "loaded_at", "review_text")]
    order = F.struct(
        F.col("loaded_at").isNull(),
        (-F.unix_micros("loaded_at")).alias("t"),
        F.col("review_text").isNull(),
        F.col("review_text"),
        *[F.col(c) for c in rest],
    )
    return (
        reviews.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select("_row.*")
    )


def upsert_reviews(spark: SparkSession, batch: DataFrame, path: str, batch_id: int | str) -> DataFrame:
    """Upsert review rows keyed by review_id, the latest loaded version winning."""
    return upsert(spark, batch, path, batch_id, latest_loaded)
