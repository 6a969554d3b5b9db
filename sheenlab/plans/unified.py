"""One product table from the retailer's export and all landed product files."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheenlab.session import checkpointed
from sheenlab.sources.landing import CORRUPT_COLUMN, csv_reader, line_separator, list_landing_files, raw_is_empty
from sheenlab.sources.tables import overwrite_table, read_table

TEXT_FIELDS = ("product_name", "brand_name", "primary_category")
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
PRODUCT_SCHEMA = "product_id string, product_name string, brand_name string, primary_category string, price_usd double"


def _part_of_path(place: int) -> Column:
    """A part of the path a row was read from, counted from the end; Spark gives the path encoded as in a URL."""
    part = F.element_at(F.split("_metadata.file_path", "/"), -place)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def landed_products(spark: SparkSession, root: str, table_name: str = "product_info") -> tuple[DataFrame, DataFrame]:
    """Product rows of every landed file of one table name, with their dataset, and the records set aside.

    Fields belong to the column that their header names exactly.  Empty fields, missing columns and
    prices that are not decimal numbers are null.  A record with more or fewer
    fields than its header is set aside as ``path, raw``.  Files of a dataset that
    share the table name are left out, as when landing them.  Files with equal headers are read in one scan.
    """
    named = [f for f in list_landing_files(spark, root) if f.table_name == table_name]
    datasets = Counter(f.dataset for f in named)
    alike = defaultdict(list)
    for f in named:
        if datasets[f.dataset] == 1:
            separator = line_separator(spark, f.path)
            header = csv_reader(spark, separator).option("header", False).csv(f.path).first()  # as written: a read header has its repeated names changed
            alike[separator, tuple(name or "" for name in header or ())].append(f)
    good = [spark.createDataFrame([], f"dataset string, {PRODUCT_SCHEMA}")]
    aside = [spark.createDataFrame([], "path string, raw string")]
    for (separator, header), files in sorted(alike.items()):
        places = [f"c{i}" for i in range(len(header))]  # headers may differ in letter case only
        schema = StructType([StructField(c, StringType()) for c in [*places, CORRUPT_COLUMN]])
        reader = csv_reader(spark, separator).option("columnNameOfCorruptRecord", CORRUPT_COLUMN).schema(schema)
        rows = checkpointed(reader.csv([f.path for f in files]).select("*", _part_of_path(2).alias("dataset"), _part_of_path(1).alias("file")))

        def field(name: str) -> Column:
            return F.nullif(F.col(places[header.index(name)]), F.lit("")) if name in header else F.lit(None).cast("string")

        price = F.when(field("price_usd").rlike(DECIMAL_NUMBER), field("price_usd").try_cast("double"))
        whole = rows.where(F.col(CORRUPT_COLUMN).isNull())
        good.append(whole.select("dataset", *[field(c).alias(c) for c in ("product_id", *TEXT_FIELDS)], price.alias("price_usd")))
        odd = rows.where(F.col(CORRUPT_COLUMN).isNotNull() & ~raw_is_empty(F.col(CORRUPT_COLUMN)))
        aside.append(odd.select(F.concat_ws("/", F.lit("landing"), "dataset", "file").alias("path"), F.col(CORRUPT_COLUMN).alias("raw")))
    return reduce(DataFrame.unionByName, good), reduce(DataFrame.unionByName, aside)


def unify_products(export: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per product of any source, with each text from the first source that has it and the range of prices.

    The export comes first, then the datasets by name; within a source the smallest text counts.
    Repeated rows change nothing.
    """
    columns = ["product_id", *TEXT_FIELDS, "price_usd"]
    rows = export.select(F.struct(F.lit(0).alias("order"), F.lit("export").alias("name")).alias("source"), *columns)
    rows = rows.unionByName(landed.select(F.struct(F.lit(1).alias("order"), F.col("dataset").alias("name")).alias("source"), *columns))
    price = F.when(~F.isnan("price_usd"), F.col("price_usd"))
    per_source = rows.where("product_id is not null").groupBy("product_id", "source").agg(
        *[F.min(c).alias(c) for c in TEXT_FIELDS], F.min(price).alias("min_price"), F.max(price).alias("max_price")
    )
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("source", F.col(c).alias("text"))))["text"].alias(c) for c in TEXT_FIELDS]
    return per_source.groupBy("product_id").agg(
        *first, F.count("*").alias("n_sources"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")
    )


def unified_products(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Write the unified products to the trusted zone, replacing the table, and return it as written.

    Records set aside are kept beside it, with path and raw text.
    """
    landed, aside = landed_products(spark, root)
    base = f"{root.rstrip('/')}/trusted/products"
    overwrite_table(aside, f"{base}/set_aside")
    overwrite_table(unify_products(export, landed), f"{base}/unified_products")
    return read_table(spark, f"{base}/unified_products")
