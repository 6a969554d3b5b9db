"""Zone tables: read the raw inputs, replace zone tables, export CSV and text.

Zones follow the layout ``<root>/<zone>/<dataset>/<table>``.  Every write is an
overwrite of the whole table folder (or of the touched partitions), so a rerun
replaces rather than appends.  The format defaults to Parquet; any format name
Spark knows (for example ``delta`` when its package is on the classpath) is
passed straight through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheenlab.session import checkpointed

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_read_options() -> dict[str, str]:
    """Options under which null (an empty unquoted field) and '' (``""``) stay distinct.

    Spark wants a text that stands for null.  It is a new random one each time, so no field can hold it.
    """
    return {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": uuid.uuid4().hex,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "PERMISSIVE",
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the Hadoop file system Spark uses for the path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a zone table, in the format it was written in."""
    return spark.read.format(fmt).load(path)


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
) -> None:
    """Replace a zone table.  With ``dynamic_partitions`` only the partitions present in ``df`` are replaced."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a zone table (run logs and other append-only tables)."""
    df.write.format(fmt).mode("append").save(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header so that it reads back without loss through :func:`read_csv`.

    Leading and trailing spaces are kept, quotes are doubled, quoted fields may
    hold line breaks, null is an empty unquoted field and '' is ``""``.
    ``single_file`` funnels the rows through one task; use it only for outputs
    that a person or a single-file consumer reads.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any RFC 4180 CSV with a header) with a fixed schema."""
    return spark.read.options(**csv_read_options()).schema(schema).csv(path)


def read_large_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The same rows as :func:`read_csv`, but many tasks share a file although quoted fields may hold line breaks.

    A line goes on with the record before it if the number of quotes in the file up to there is odd.
    Tasks count quotes and records in their blocks of the file; the blocks' totals then say where each begins.
    """
    block = ["file", "start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = checkpointed(lines.withColumn("quotes", quotes))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("quotes").alias("n")).select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_block = Window.partitionBy(*block).orderBy("line")
    so_far = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.join(F.broadcast(blocks), block).withColumn("first", (F.col("earlier") + so_far) % 2 == 0)
    marked = marked.withColumn("record", F.count_if("first").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    # What comes before a block's first record belongs to the last record of an earlier block.
    marked = checkpointed(marked)
    totals = marked.groupBy(*block).agg(F.count_if("first").alias("n")).select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("records"))
    numbered = marked.join(F.broadcast(totals), block).select("file", (F.col("records") + F.col("record")).alias("record"), "start", "line", "value")
    parts = F.sort_array(F.collect_list(F.struct("start", "line", "value")))["value"]
    records = numbered.where("record > 1").groupBy("file", "record").agg(F.array_join(parts, "\n").alias("text"))  # the first is the header
    fields = schema if isinstance(schema, str) else schema.toDDL()
    options = csv_read_options() | {"lineSep": "\n", "header": "false"}
    return records.where("text != ''").select(F.from_csv("text", fields, options).alias("row")).select("row.*")


def write_lines(df: DataFrame, column: str, order_by: list[str], path: str, single_file: bool = False) -> None:
    """Write one value per line, in the given order, as a text folder (one part file with ``single_file``).

    The sort is a range-partitioned global sort, so part files hold consecutive
    runs and reading them in name order gives the lines in order.  For a single
    file the sorted parts are saved first; one task then only joins them.
    """
    ordered = df.orderBy(*order_by).select(column)
    if single_file:
        ordered = checkpointed(ordered).coalesce(1)
    ordered.write.mode("overwrite").text(path)
