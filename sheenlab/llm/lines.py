"""Repeated lines: copies and lines within one word's edit of an earlier line.

The edit is found by deletion neighbourhoods: two lines are one word apart if
they are equal after one word is deleted from either or from both.  Every line
emits a hash of itself without each of its words, and equal hashes meet.  Since an
edit leaves one half of a line as it is, only lines that share a half with
another line need a neighbourhood; a filter of fixed size holds those halves.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import saved, table

#: Shorter lines count as repeated only if they are equal to an earlier one.
LEAST_WORDS = 8

#: Size of the filter that holds the halves which several lines share.
FILTER_BITS = 1 << 25


def _half_keys(line: Column, words: Column) -> Column:
    """Hashes of as many first and last words as make half the line; null for short lines.

    An even number of words also gives the halves of a line one word shorter, which
    an odd number has in common with its own.
    """

    def halves(count: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), F.call_function("substring_index", line, F.lit(" "), n)) for side, n in ((1, count), (2, -count))]

    half = F.shiftright(words, 1)
    keys = F.when(words % 2 == 1, F.array(*halves(half))).otherwise(F.array(*halves(half), *halves(half - 1)))
    return F.when(words >= LEAST_WORDS - 1, keys)  # a line one word shorter may be what a longer one repeats


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has words, lower-cased and trimmed, with its place and two hashes that together name it."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))  # before the split: once a text, not once a line
    texts = keyed.select("doc_id", "text_key", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "raw"))
    lines = texts.select("doc_id", "text_key", "line", F.trim("raw", F.lit(" \t\r")).alias("raw")).where("raw != ''")
    return lines.withColumns({"key1": F.xxhash64("raw"), "key2": F.xxhash64(F.lit(7), "raw")})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Where each repeated line stands: ``doc_id``, ``text_key`` (checksum of the text) and ``line`` (from 0).

    Letter case and white space around a line don't matter, and words lie between
    single spaces.  A line is repeated if an earlier one, by ``doc_id`` and then place,
    equals it, or if it has at least LEAST_WORDS words and one word replaced,
    inserted or dropped makes it an earlier line.  The earlier line may be repeated itself.
    Lines without words are never repeated.  Rows with the same id and text are one
    document.  Documents with a null id come first.
    """
    places = _lines(docs).select("key1", "key2", F.struct("doc_id", "text_key", "line").alias("place"))
    copied = places.groupBy("key1", "key2").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").drop("last")
    near = _within_one_word(_lines(docs))
    marked = copied.unionByName(near.withColumn("first", F.lit(None).cast(copied.schema["first"].dataType)))
    marked = marked.groupBy("key1", "key2").agg(F.min("first").alias("first"), F.max(F.col("first").isNull()).alias("near"))
    gone = places.join(saved(marked), ["key1", "key2"]).where("near or place > first")
    return gone.select("place.*").distinct()


def _bits(values: DataFrame) -> DataFrame:
    """One row with a set of hashes (column ``half``) as FILTER_BITS bits, 64 to a number; other hashes may seem to be in it."""
    bit = F.pmod("half", F.lit(FILTER_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    found = values.groupBy(F.shiftright(bit, 6).alias("number")).agg(F.bit_or(one).alias("bits"))
    every = values.sparkSession.range(FILTER_BITS // 64).withColumnRenamed("id", "number").join(found, "number", "left")
    row = F.struct("number", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.array_sort(F.collect_list(row))["bits"].alias("bits"))


def _may_hold(half: Column) -> Column:
    bit = F.pmod(half, F.lit(FILTER_BITS))
    return F.getbit(F.get("bits", F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1


def _within_one_word(lines: DataFrame) -> DataFrame:
    """Keys of the lines that one word's edit turns into an earlier line."""
    words = F.octet_length("raw") - F.octet_length(F.replace("raw", F.lit(" "), F.lit(""))) + 1
    halved = lines.withColumn("words", words).withColumn("halves", _half_keys(F.col("raw"), F.col("words")))
    halves = halved.select("key1", F.explode_outer("halves").alias("half")).where("half IS NOT NULL")
    shared = halves.groupBy("half").agg(F.min("key1").alias("a"), F.max("key1").alias("b")).where("a < b")
    bits = F.broadcast(saved(_bits(shared)))  # FILTER_BITS, whatever the lines
    held = reduce(or_, [_may_hold(F.get("halves", F.lit(i))) for i in range(4)])
    some = halved.crossJoin(bits).where(F.coalesce(held, F.lit(False)))
    place = F.struct("doc_id", "text_key", "line")
    firsts = some.groupBy("key1", "key2").agg(F.min(F.struct(place.alias("place"), "raw")).alias("first"))
    firsts = saved(firsts.select("key1", "key2", "first.*").orderBy("place")).withColumn("number", F.monotonically_increasing_id())  # rises with the place

    def part(salt: int, at: Column) -> Column:  # 39 bits, so that sums of millions of words don't overflow
        return F.shiftrightunsigned(F.xxhash64(F.lit(salt), at, "word"), 25)

    hashes = F.transform(F.split("raw", " "), lambda w: F.xxhash64(w))
    words = firsts.select("number", (F.size(hashes) < LEAST_WORDS).alias("short"), F.posexplode(hashes).alias("at", "word"))
    line = Window.partitionBy("number")
    until = line.orderBy("at")
    # The hash of a line is a sum over words and their places; without word i, all later words are one place nearer.
    rests = [
        F.sum(part(s, F.col("at"))).over(until) - part(s, F.col("at")) + F.sum(part(s, F.col("at") - 1)).over(line) - F.sum(part(s, F.col("at") - 1)).over(until)
        for s in (1, 2)
    ]
    wholes = [F.sum(part(s, F.col("at"))).over(line) for s in (1, 2)]
    summed = words.select("number", "short", "at", *[c.alias(f"rest{i + 1}") for i, c in enumerate(rests)], *[c.alias(f"whole{i + 1}") for i, c in enumerate(wholes)])
    variant = F.struct("at", "rest1", "rest2")
    whole = F.struct(F.lit(-1).alias("at"), F.col("whole1").alias("rest1"), F.col("whole2").alias("rest2"))
    made = F.when(F.col("short"), F.when(F.col("at") == 0, F.array(whole))).when(F.col("at") == 0, F.array(variant, whole)).otherwise(F.array(variant))
    variants = summed.select("number", "short", F.explode(made).alias("v")).select("number", "short", "v.*")
    # Equal variants: the same word is missing from both lines, or from one of them.
    rest = Window.partitionBy("rest1", "rest2")
    same_place = F.min("number").over(Window.partitionBy("rest1", "rest2", "at"))
    least_whole, least_cut = F.min(F.when(F.col("at") < 0, F.col("number"))).over(rest), F.min(F.when(F.col("at") >= 0, F.col("number"))).over(rest)
    other = F.when(F.col("at") < 0, least_cut).otherwise(least_whole)
    later = variants.select("number", F.least(same_place, other).alias("first")).where("first < number and not short").select("number").distinct()
    return firsts.join(later, "number", "left_semi").select("key1", "key2")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with its repeated lines taken out of ``text``; adds ``n_lines`` and ``n_removed``.

    Null texts stay null with no lines; a text whose lines all go becomes empty.
    Input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    gone = repeated_lines(docs).groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("gone"))
    gone = gone.withColumnsRenamed({"doc_id": "gone_id", "text_key": "gone_key"})
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.xxhash64("text").alias("key"))
    same = rows["row.doc_id"].eqNullSafe(gone["gone_id"]) & (rows["key"] == gone["gone_key"])
    joined = rows.join(gone, same, "left").withColumn("lines", F.split("row.text", "\n"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.transform(F.array_except(places, "gone"), lambda i: F.get("lines", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(stay, "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in kept],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines."""
    return without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
