"""Benchmark passages in training documents, found by searching suffix arrays.

Each part of the training corpus gets a suffix array over its words, and every
suffix of every benchmark item is looked up in it by binary search.  Suffixes
are compared on as many words as a window has; windows that follow each other
in both texts join into longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheenlab.llm.common import parts, table
from sheenlab.llm.words import ALPHANUMERIC, hashed_words, text_bytes
from sheenlab.shipping import ship_package

WINDOW = 13
#: Benchmark items are searched in blocks of about so many bytes of text, one pass over the documents for each.
BLOCK_BYTES = 64 << 20

MATCHES = T.ArrayType(
    T.StructType(
        [T.StructField("item_id", T.StringType()), T.StructField("start_word", T.LongType()), T.StructField("end_word", T.LongType())]
    )
)


class TestSuffixes:
    """The suffixes of a block of benchmark items, cut to one window, as keys that sort like the words' numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        data, bounds = text_bytes(pa.array([text for _, text in items], pa.string()))
        words, first = hashed_words(data, bounds, ALPHANUMERIC)
        self.window = window
        self.words = np.unique(words)  # a word's number is its place here, from 1
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.words & np.uint64((1 << 20) - 1)] = True
        numbers = self.number(words)
        at, lengths, owners = [], [], []
        for i in range(len(items)):
            n = int(first[i + 1] - first[i])
            if n:
                own = np.arange(first[i], first[i] + max(1, n - window + 1))
                at.append(own)
                lengths.append(np.full(len(own), min(n, window)))
                owners.append(np.full(len(own), i))
        self.ids = [item for item, _ in items]
        self.lengths = np.concatenate(lengths) if lengths else np.empty(0, dtype=np.int64)
        self.owners = np.concatenate(owners) if owners else np.empty(0, dtype=np.int64)
        self.places = np.concatenate([own - own[0] for own in at]) if at else np.empty(0, dtype=np.int64)  # in their items
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0
        if at:
            grid = self._grid(numbers, np.concatenate(at))
            past = np.arange(window)[None, :] >= self.lengths[:, None]
            self.low, self.high = self._keys(np.where(past, 0, grid)), self._keys(np.where(past, 0x7FFFFFFF, grid))

    def number(self, words: np.ndarray) -> np.ndarray:
        """Each word's number among the benchmark's words, 0 for others."""
        out = np.zeros(len(words), dtype=np.int64)
        some = np.flatnonzero(self.maybe[words & np.uint64((1 << 20) - 1)])
        place = np.searchsorted(self.words, words[some])
        known = self.words[np.minimum(place, len(self.words) - 1)] == words[some]
        out[some[known]] = place[known] + 1
        return out

    def _grid(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate([numbers, np.zeros(self.window, dtype=np.int64)])[at[:, None] + np.arange(self.window)]

    def _keys(self, grid: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(grid.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All (start, end, item, place in the item) of windows that occur in the texts; ``first`` has each text's first word."""
        none = np.empty(0, dtype=np.int64)
        if not len(self.lengths) or not len(words):
            return none, none, none, none
        spaced = np.zeros(len(words) + len(first), dtype=np.int64)  # a 0 after each text, so that no suffix goes on into the next
        place = np.arange(len(words)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
        spaced[place] = self.number(words)
        known = np.concatenate([[0], np.cumsum(spaced > 0)])
        starts = np.flatnonzero(known[self.shortest :] - known[: -self.shortest] == self.shortest)  # others match nothing
        if not len(starts):
            return none, none, none, none
        back = np.full(len(spaced), -1)
        back[place] = np.arange(len(words))
        keys = self._keys(self._grid(spaced, starts))
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]
        low, high = np.searchsorted(keys, self.low, side="left"), np.searchsorted(keys, self.high, side="right")
        found = high - low
        which = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
        start = back[starts[suffixes[low[which] + within]]]
        return start, start + self.lengths[which], self.owners[which], self.places[which]


def _longest(start: np.ndarray, end: np.ndarray, item: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest runs of one document that stand in an item as they are: (item, start, end), none inside another of its item.

    Windows join if they follow each other in the item as they do in the document.
    """
    runs: list[list[int]] = []
    apart = start - place
    for i in np.lexsort((start, apart, item)).tolist():
        if runs and runs[-1][0] == item[i] and runs[-1][3] == apart[i] and start[i] <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], int(end[i]))
        else:
            runs.append([int(item[i]), int(start[i]), int(end[i]), int(apart[i])])
    out: list[tuple[int, int, int]] = []
    for own, a, b, _ in sorted(runs, key=lambda r: (r[0], r[1], -r[2])):
        if not out or out[-1][0] != own or b > out[-1][2]:
            out.append((own, a, b))
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The distinct benchmark rows in blocks of bounded size, one at a time on the driver."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Find all benchmark passages in every document; one row out for each row in.

    ``items`` has ``item_id`` and ``text``.  Words are runs of letters and digits,
    A-Z lower-cased.  A document word is hit if it lies in an occurrence of
    ``window`` consecutive words of an item, or of a shorter item's whole text.
    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), ``matches`` (longest runs
    that an item has word for word) and ``contaminated``: whether at least a twentieth of
    the words are hit.  Input columns of those names are replaced.

    Null and empty texts have no words and are clean.  Items without an id or
    without words match nothing; repeated item rows count once.  The benchmark is
    searched in blocks of bounded size, so it may be of any size.
    """
    ship_package(docs.sparkSession)
    added = ["n_words", "word_hits", "item_ids", "matches"]
    names = {*added, "n_hit", "contaminated"}
    found = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    kept = found.columns
    spans = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))
    more = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("word_hits", spans),
            T.StructField("item_ids", T.ArrayType(T.StringType())),
            T.StructField("matches", MATCHES),
        ]
    )
    found = found.select(
        *[f"`{c}`" for c in kept],
        F.lit(None).cast("long").alias("n_words"),
        *[F.array().cast(more[c].dataType).alias(c) for c in added[1:]],
    )
    schema = T.StructType([*found.schema.fields[: len(kept)], *more.fields])
    wanted = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").distinct()
    for block in [*_iterate_or_empty(wanted)]:
        found = found.mapInArrow(_searcher(docs.sparkSession, block, text, window, kept, schema), schema)
    hits = F.aggregate("word_hits", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select(*[f"`{c}`" for c in kept], "n_words", hits.alias("n_hit"), "item_ids", "matches").withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )


def _iterate_or_empty(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The blocks, or one empty block, so that words are counted without a benchmark too."""
    some = False
    for block in _blocks(items):
        some = True
        yield block
    if not some:
        yield []


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _searcher(spark: SparkSession, block: list[tuple[str, str]], text: str, window: int, kept: list[str], schema: T.StructType):
    sent = spark.sparkContext.broadcast(TestSuffixes(block, window))  # at most BLOCK_BYTES of text and one item

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = sent.value
        for batch in parts(batches, text):
            words, first = hashed_words(*text_bytes(batch.column(text)), ALPHANUMERIC)
            start, end, item, place = tests.search(words, first)
            doc = np.searchsorted(first, start, side="right") - 1
            order = np.argsort(doc, kind="stable")
            start, end, item, place, doc = start[order], end[order], item[order], place[order], doc[order]
            hits, ids, matches = (batch.column(len(kept) + i).to_pylist() for i in (1, 2, 3))
            for i in np.unique(doc).tolist():
                a, b = np.searchsorted(doc, [i, i + 1])
                own = _longest(start[a:b] - first[i], end[a:b] - first[i], item[a:b], place[a:b])
                hits[i] = _union([(s["a"], s["b"]) for s in hits[i]] + [(x[1], x[2]) for x in own])
                hits[i] = [{"a": x, "b": y} for x, y in hits[i]]
                ids[i] = sorted({*ids[i], *(tests.ids[x[0]] for x in own)})
                matches[i] = matches[i] + [{"item_id": tests.ids[x[0]], "start_word": x[1], "end_word": x[2]} for x in own]
            where = batch.schema
            columns = [*batch.columns[: len(kept)], pa.array(np.diff(first), pa.int64())]
            columns += [pa.array(v, where.field(len(kept) + i).type) for i, v in ((1, hits), (2, ids), (3, matches))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return work


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words, items and verdict of every document against the whole benchmark."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold less than a twentieth of benchmark text."""
    return contamination(docs, items).where("not contaminated").select(*[f"`{c}`" for c in docs.columns])
