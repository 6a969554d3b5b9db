"""Land new files from the landing folders as they appear, each file once, keeping the manifest current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheenlab.operators.upserts import write_keyed
from sheenlab.plans.zones import MANIFEST_SCHEMA, land_files
from sheenlab.sources.landing import LandingFile, _relative
from sheenlab.sources.tables import path_exists
from sheenlab.streaming.common import run_available


def _prefer_clash(df: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy("path").agg(F.min_by(row, (F.col("status") != "name_clash")).alias("r")).select("r.*")


def new_file_stream(spark: SparkSession, root: str, files_per_batch: int = 100) -> DataFrame:
    """Paths and sizes of CSV files directly in ``<root>/landing/<dataset>/``, each file once."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(f"{root.rstrip('/')}/landing/*/*.csv")
        .select("path", "length")
    )


def start_land_new_files(
    spark: SparkSession, root: str, manifest_path: str, checkpoint: str, files_per_batch: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Land each new file once and upsert its manifest row keyed by path.

    A table name already held by another file of the dataset (in this batch or
    an earlier one) marks both files ``name_clash``; the new file is not
    written, and the earlier file's manifest row is updated too.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        found = []
        for row in batch.where(F.col("length") > 0).collect():  # file metadata only, at most files_per_batch rows
            parts = row["path"].rstrip("/").split("/")
            name, dataset = parts[-1], parts[-2]
            if name.endswith(".csv") and not name.startswith(("_", ".")):
                found.append(LandingFile(dataset, name, row["path"], _relative(row["path"], root)))
        if not found:
            return
        # Only manifest rows sharing a (dataset, table name) with this batch can clash: at most a
        # few rows per new file, so the batch's names (bounded by files_per_batch) are broadcast.
        names_df = spark.createDataFrame(sorted({(f.dataset, f.table_name) for f in found}), "dataset string, table_name string")
        known = (
            manifest(spark, manifest_path)
            .join(F.broadcast(names_df), ["dataset", "table_name"], "left_semi")
            .collect()
            if path_exists(spark, manifest_path)
            else []
        )
        names: dict[tuple[str, str], set[str]] = {}
        for r in known:
            names.setdefault((r["dataset"], r["table_name"]), set()).add(r["path"])
        for f in found:
            names.setdefault((f.dataset, f.table_name), set()).add(f.relative_path)
        clashing = {k for k, paths in names.items() if len(paths) > 1}
        rows = land_files(spark, root, found, clashing)
        new_paths = {f.relative_path for f in found}
        for r in known:
            if (r["dataset"], r["table_name"]) in clashing and r["path"] not in new_paths:
                rows.append((r["dataset"], r["table_name"], r["path"], "name_clash", r["n_columns"], r["n_rows"]))
        write_keyed(spark.createDataFrame(rows, MANIFEST_SCHEMA), manifest_path, batch_id, _prefer_clash)

    return run_available(new_file_stream(spark, root, files_per_batch).writeStream.foreachBatch(body), checkpoint, available_now)


MANIFEST_SCHEMA_COLUMNS = ("dataset", "table_name", "path", "status", "n_columns", "n_rows")


def manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return _prefer_clash(spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select(*MANIFEST_SCHEMA_COLUMNS))
