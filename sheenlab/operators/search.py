"""Free-text search: an inverted index in Parquet tables, scored with BM25.

``postings`` holds a row for each term and text, sorted by term over all files, so a
query opens only the row groups that hold its terms, and a term in very many texts is spread
over several files.  ``terms`` holds each term's number of texts, ``corpus`` the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.session import checkpointed
from sheenlab.sources.tables import overwrite_table, read_table

K1, B = 1.2, 0.75


def search_terms(text: Column) -> Column:
    """Lower-cased runs of letters, digits, underscores and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}_']+"), 0)


def write_index(texts: DataFrame, key: str, text: str, path: str) -> None:
    """Index the texts that are not null; replaces an index at ``path``."""
    held = checkpointed(texts.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), search_terms(F.col(text)).alias("terms")))
    corpus = held.agg(F.count("*").alias("texts"), F.avg(F.size("terms")).alias("mean_length"))
    overwrite_table(corpus, f"{path}/corpus")
    counted = held.select("key", F.size("terms").alias("length"), F.explode("terms").alias("term")).groupBy("term", "key", "length").agg(F.count("*").alias("uses"))
    overwrite_table(counted.repartitionByRange("term", "key").sortWithinPartitions("term", "key"), f"{path}/postings")
    terms = read_table(counted.sparkSession, f"{path}/postings").groupBy("term").agg(F.count("*").alias("texts_with"))
    overwrite_table(terms.repartitionByRange("term").sortWithinPartitions("term"), f"{path}/terms")


def search(spark: SparkSession, path: str, queries: list[str], n: int = 10) -> DataFrame:
    """The ``n`` best texts of the index for each query: ``query``, ``rank`` (from 1), ``key``, ``score`` (above 0, 6 decimals).

    Words count once in a query; ties go to the smaller key.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(search_terms(F.col("query")))).alias("term"))
    words = [r["term"] for r in asked.select("term").distinct().collect()]  # those of the queries
    held = read_table(spark, f"{path}/postings").where(F.col("term").isin(words))
    rare = read_table(spark, f"{path}/terms").where(F.col("term").isin(words))
    totals = read_table(spark, f"{path}/corpus").first()
    texts, mean = F.lit(totals["texts"]), F.lit(totals["mean_length"])
    weight = F.log(1 + (texts - F.col("texts_with") + 0.5) / (F.col("texts_with") + 0.5))
    gain = (K1 + 1) * F.col("uses") / (F.col("uses") + K1 * (1 - B + B * F.col("length") / mean))
    found = held.join(rare, "term").join(asked, "term").groupBy("query", "key").agg(F.round(F.sum(weight * gain), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= n).select("query", "rank", "key", "score")
