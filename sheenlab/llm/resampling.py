"""Draw documents that resemble a target: importance weights from hashed word features.

A document's features are its words and pairs of neighbouring words, each put
into one of a fixed number of buckets by the CRC-32 of its bytes.  A bucket that
the target uses more than the documents do gains weight, and documents are drawn
without replacement with chances that grow with their mean gain.

Checksums are taken for many features at once: distinct features of equal length
form a matrix of bytes, and all their checksums advance together, column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.llm.common import SMALL_PART_BYTES, numbered, parts, saved, table
from sheenlab.llm.words import ALPHANUMERIC, hashed_words, text_bytes, windows
from sheenlab.shipping import ship_package

BUCKETS = 10_000
#: Longer features are too few to a length to gain from a matrix and are summed singly.
MATRIX_LENGTH = 256


def _crc_table() -> np.ndarray:
    table_ = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table_ = np.where(table_ & 1, np.uint32(0xEDB88320) ^ (table_ >> 1), table_ >> 1).astype(np.uint32)
    return table_


_CRC = _crc_table()


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row of a matrix of bytes."""
    state = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
    for column in np.ascontiguousarray(rows.T):
        state = _CRC[(state ^ column) & 0xFF] ^ (state >> 8)
    return ~state


def crc32_slices(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``, worked out by groups of equal length."""
    out = np.empty(len(begin), dtype=np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, group in zip(sizes.tolist(), np.split(order, first[1:]), strict=True) if len(order) else ():
        if size > MATRIX_LENGTH:
            out[group] = [zlib.crc32(data[a : a + size]) for a in begin[group]]
        else:
            out[group] = crc32_rows(data[begin[group][:, None] + np.arange(size)])
    return out


def word_features(data: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words, and the number of the text that holds it."""
    words, first = hashed_words(data, bounds, ALPHANUMERIC)
    if not len(words):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    inside = ALPHANUMERIC[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True  # neighbouring texts share no word
    begin = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    length = end - begin
    line = np.full(int(length.sum()) + len(length), 32, dtype=np.uint8)  # all words, each followed by one space
    letters = data[inside]
    line[np.arange(len(letters)) + np.repeat(np.arange(len(length)), length)] = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
    begin = np.cumsum(length + 1) - length - 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pair = np.flatnonzero(text[1:] == text[:-1])
    keys = np.concatenate([words, windows(words, 2)[pair]])
    begin, length = np.concatenate([begin, begin[pair]]), np.concatenate([length, length[pair] + 1 + length[pair + 1]])
    _, chosen, of = np.unique(keys, return_index=True, return_inverse=True)
    return (crc32_slices(line, begin[chosen], length[chosen]) % np.uint32(buckets)).astype(np.int64)[of], np.concatenate([text, text[pair]])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own first."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in parts(batches, "text", SMALL_PART_BYTES):
            total += np.bincount(word_features(*text_bytes(batch.column("text")), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to use each bucket, rounded down; counts are smoothed by one."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratio = (float((t + 1) * all_source) / float((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def scored(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Weigh every document and draw ``percent`` in a hundred of those with at least ``min_words`` words.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; further columns are not
    read.  The result has a row for each row of ``docs``: ``doc_id``, ``text_key`` (a checksum
    of the text, which with the id names the row), ``n_features``, ``weight`` (the mean gain
    of its features, 0 without any), ``score`` (the weight plus random noise that the seed
    and the id alone decide) and ``rank`` (1 for the highest score, null if not drawn).
    Equal scores are ordered by id.  Null and empty texts have no features, an empty
    target favours rare features, and an empty table gives an empty result.  Texts
    are worked on whole, so a task needs memory for its longest one.  Rows that repeat
    an id and text are rows of their own.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", SMALL_PART_BYTES):
            bucket, text = word_features(*text_bytes(batch.column("text")), buckets)
            count = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(total, text, gains[bucket])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(count), pa.array(total // np.maximum(count, 1))],
                names=["doc_id", "text_key", "n_features", "weight"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    weighed = saved(rows.mapInArrow(weigh, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, n_features long, weight long"))  # sorting reads it twice
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296)))
    able = F.col("n_features") >= 2 * min_words - 1  # n words have n - 1 neighbours
    placed = numbered(weighed.withColumn("score", F.col("weight") + noise), able.desc(), F.desc("score"), F.asc("doc_id"), F.asc("text_key"))
    drawn = placed.where(able).count() * percent // 100
    return placed.select("doc_id", "text_key", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """The drawn documents with all their columns; rows equal in id and text stay or go together."""
    drawn = scored(docs, target, percent).where("rank is not null").select(F.col("doc_id").alias("drawn_id"), F.col("text_key").alias("drawn_key"))
    same = docs["doc_id"].eqNullSafe(drawn["drawn_id"]) & (F.xxhash64(docs["text"]) == drawn["drawn_key"])
    return docs.join(drawn, same, "left_semi")


def document_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights, scores and ranks of all documents with the benchmark texts as target."""
    return scored(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_key")
