"""Approximate nearest neighbours by inner product through an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by a codebook of its
own.  A pair of centroids is a cell.  A search visits cells by the summed distance
of their two centroids, a heap giving the next one, until it has seen enough
vectors, and ranks those by their original components.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import numbered, saved, table
from sheenlab.llm.vectors import held_once, matrix, usable
from sheenlab.shipping import ship_package

#: Codebooks are learned, and the share of vectors to visit is measured, on at most so many vectors.
SAMPLE_VECTORS = 10_000
SAMPLE_QUERIES = 500
#: The most centroids of one half, so that a table of all cells stays below a megabyte.
MOST_CENTROIDS = 256
#: So many queries are searched for together; those of near cells share a block and so most of what they visit.
QUERIES = 4096
#: Each block's vectors are dealt to so many tasks, and pass by in chunks of so many.
SLICES, CHUNK = 16, 1024


@dataclass
class Index:
    """Two codebooks, the share of all vectors to visit, and how many vectors each cell has."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float
    sizes: np.ndarray | None = None

    def split(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.halves[0].shape[1]
        return grid[:, :middle], grid[:, middle:]

    def cells(self, grid: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid in either half."""
        first, second = (_closest(part, book) for part, book in zip(self.split(grid), self.halves, strict=True))
        return first * len(self.halves[1]) + second

    def visits(self, query: np.ndarray, wanted: float) -> Iterator[int]:
        """Cells with vectors, nearest first, until they hold ``wanted`` vectors.  Near is a large inner product."""
        far = [-(part @ book.T)[0] for part, book in zip(self.split(query[None]), self.halves, strict=True)]
        first, second = (np.argsort(f, kind="stable") for f in far)
        a, b = far[0][first].tolist(), far[1][second].tolist()
        width, seen, heap = len(b), 0, [(a[0] + b[0], 0, 0)]
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            if i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
            if i == 0 and j + 1 < width:  # each pair has one way to be reached
                heapq.heappush(heap, (a[0] + b[j + 1], 0, j + 1))
            cell = int(first[i]) * width + int(second[j])
            if self.sizes[cell]:
                seen += int(self.sizes[cell])
                yield cell


def _closest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(axis=1) - 2 * rows @ book.T, axis=1)


def _codebook(rows: np.ndarray, centroids: int, random: np.random.Generator, turns: int = 15) -> np.ndarray:
    book = rows[random.choice(len(rows), centroids, replace=False)]
    for _ in range(turns):
        of = _closest(rows, book)
        size, total = np.bincount(of, minlength=centroids), np.zeros_like(book)
        np.add.at(total, of, rows)
        book = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], book)
    return book


def learn_index(sample: np.ndarray, vectors: int, neighbours: int, recall: float, seed: int = 5) -> Index:
    """Codebooks for so many vectors, and the share to visit for ``recall`` of the neighbours.

    The share is measured: some vectors of the sample search the others, and the
    share is what the given part of their true neighbours needed.  Vectors without any structure
    need a large one.  Neighbours lie closer in a larger table, so the sample errs towards visiting more.
    """
    random = np.random.default_rng(seed)
    centroids = int(min(MOST_CENTROIDS, len(sample), max(8, round(vectors ** (1 / 3)))))
    middle = (sample.shape[1] + 1) // 2
    index = Index((_codebook(sample[:, :middle], centroids, random), _codebook(sample[:, middle:], centroids, random)), 1.0)
    cells = index.cells(sample)
    index.sizes = np.bincount(cells, minlength=centroids**2)
    asked = random.permutation(len(sample))[:SAMPLE_QUERIES]
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    need = []
    for query, own in zip(asked, near, strict=True):
        visited = np.fromiter(index.visits(sample[query], np.inf), dtype=np.int64)
        seen = np.zeros(centroids**2)
        seen[visited] = np.cumsum(index.sizes[visited])
        need.extend(seen[cells[own]] / len(sample))
    index.share = float(np.quantile(need, recall)) if need else 1.0
    return index


class _Search:
    """A block of queries that vectors pass by; keeps the ``keep`` best nodes of each query."""

    def __init__(self, keep: int, width: int):
        self.keep, self.width, self.asked, self.queries = keep, width, [], None
        self.of, self.node, self.score = (np.empty(0, dtype=t) for t in (np.int64, np.int64, np.float64))

    def meet(self, rows: pa.RecordBatch) -> None:
        """Queries come before vectors."""
        asks = rows.column("query").is_valid()
        if (asked := rows.filter(asks)).num_rows:
            self.asked.append(asked)
        rows = rows.slice(asked.num_rows)
        for begin in range(0, rows.num_rows, CHUNK):
            self._score(rows.slice(begin, CHUNK))

    def _score(self, rows: pa.RecordBatch) -> None:
        if self.queries is None:
            asked = pa.Table.from_batches(self.asked)
            self.queries, self.grid = asked["query"].to_numpy(), matrix(asked["embedding"], self.width)
            self.visits = np.stack([np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in asked["visits"]])
            self.top = np.full((len(self.queries), self.keep), -np.inf)
        cell, node = rows.column("cell").to_numpy(), rows.column("node").to_numpy()
        visited = (self.visits[:, cell >> 3] << (cell & 7).astype(np.uint8)) & 128
        scores = np.where(visited > 0, self.grid @ matrix(rows.column("embedding"), self.width).T, -np.inf)
        self.top = np.partition(np.concatenate([self.top, scores], axis=1), -self.keep, axis=1)[:, -self.keep :]
        bar = self.top[:, 0]
        of, at = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
        still = self.score >= bar[self.of]
        self.of = np.concatenate([self.of[still], of])
        self.node = np.concatenate([self.node[still], node[at]])
        self.score = np.concatenate([self.score[still], scores[of, at]])
        if len(self.of) > 4 * self.top.size:  # very many ties
            self._trim()

    def _trim(self) -> None:
        order = np.lexsort((self.node, -self.score, self.of))
        of = self.of[order]
        order = order[np.arange(len(of)) - np.searchsorted(of, of) < self.keep]
        self.of, self.node, self.score = self.of[order], self.node[order], self.score[order]

    def best(self) -> pa.RecordBatch:
        self._trim()
        query = self.queries[self.of] if self.queries is not None else self.of
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.node), pa.array(self.score)], names=["query_id", "node", "score"])


def nearest(vectors: DataFrame, asks: Column, neighbours: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` rows with the largest inner products for each row of ``vectors`` that ``asks``.

    ``vectors`` has ``vec_id`` (a whole number that names the row) and ``embedding``.  The
    result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to
    smaller ids; a row is never its own neighbour, and there are fewer rows where there
    are fewer candidates.  Every row is indexed.  ``recall`` is the share of true neighbours
    to aim for.  Vectors that are null, zero or hold null or non-finite components take
    no part, nor do rows without an id.  Vectors of unequal length are compared as if filled up with zeros.
    Equal vectors are held once with their smallest ids.  An empty table gives an
    empty result, and columns other than those named are not read unless ``asks`` does.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = dict(vectors.dtypes)["embedding"]
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.transform("embedding", lambda x: x + F.lit(0).cast("float")).cast(kind).alias("embedding"), asks.alias("asks"))
    nodes = held_once(rows, neighbours + 1, "embedding")
    count, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(nodes.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toArrow()["embedding"], width)
    index = learn_index(sample, count, neighbours, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(matrix(batch.column("embedding"), width)))], names=["embedding", "node", "cell"])

    placed = saved(nodes.select("embedding", F.col("ids")[0].alias("node")).mapInArrow(place, f"embedding {kind}, node long, cell long"))
    sizes = placed.groupBy("cell").count().toArrow()  # one row a cell, MOST_CENTROIDS squared at most
    index.sizes = np.zeros(len(index.halves[0]) * len(index.halves[1]), dtype=np.int64)
    index.sizes[sizes["cell"].to_numpy()] = sizes["count"].to_numpy()
    wanted = max(index.share * count, neighbours + 1)
    sent = spark.sparkContext.broadcast(index)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = []
            for query in matrix(batch.column("embedding"), width) if batch.num_rows else ():
                cells = np.zeros(len(sent.value.sizes), dtype=bool)
                cells[np.fromiter(sent.value.visits(query, wanted), dtype=np.int64)] = True
                visits.append(np.packbits(cells).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.binary())], names=["embedding", "query", "block", "visits"])

    def visited(queries: pa.Table) -> pa.Table:
        both = np.bitwise_or.reduce([np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in queries["visits"]])
        cells = np.flatnonzero(np.unpackbits(both)).astype(np.int64)
        return pa.table({"block": np.full(len(cells), queries["block"][0].as_py()), "cell": cells})

    asked = rows.where("asks").select("embedding", F.col("vec_id").alias("node")).distinct().mapInArrow(place, f"embedding {kind}, node long, cell long")
    blocks = numbered(asked, F.col("cell"), F.col("node")).select("embedding", F.col("node").alias("query"), F.floor(F.col("place") / QUERIES).alias("block"))
    queries = saved(blocks.mapInArrow(ask, f"embedding {kind}, query long, block long, visits binary"))
    cells = queries.select("block", "visits").groupBy("block").applyInArrow(visited, "block long, cell long")
    vectors_met = placed.join(cells, "cell").withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(SLICES)))
    queries_met = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)).cast("array<bigint>")))
    met = vectors_met.unionByName(queries_met, allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block and slice."""
        now, key = None, None
        for batch in batches:
            keys = batch.column("block").to_numpy() * SLICES + batch.column("slice").to_numpy()
            edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for begin, end in zip(edges, edges[1:], strict=False):
                if keys[begin] != key:
                    if now:
                        yield now.best()
                    now, key = _Search(neighbours + 1, width), keys[begin]
                now.meet(batch.slice(begin, end - begin))
        if now:
            yield now.best()

    dealt = met.repartition("block", "slice").sortWithinPartitions("block", "slice", F.col("query").isNull())
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    found = dealt.mapInArrow(search, "query_id long, node long, score double").withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= neighbours + 1)
    copies = found.join(nodes.select(F.col("ids")[0].alias("node"), "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = copies.where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth id."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
