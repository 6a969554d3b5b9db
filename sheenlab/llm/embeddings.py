"""Near-duplicate embeddings through binary codes and multi-index Hamming tables.

Iterative quantisation learns rotations that turn vectors into balanced binary
codes.  A code is cut into chunks, one table for each; vectors that share a chunk
meet in that table, and their cosine is computed from the original vectors.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.llm.common import saved, table
from sheenlab.llm.components import connected, labels
from sheenlab.shipping import ship_package

#: The rotations are learned from at most so many vectors.
SAMPLE_VECTORS = 10_000
#: Vectors of one bucket are compared in blocks of about this size.
BLOCK = 1024
#: Chance to find a pair that is just similar enough.
RECALL = 0.99
#: A bucket's number holds the vectors' length above so many bits, so that lengths don't mix.
LENGTH_SHIFT = 40


@dataclass
class Codes:
    """Rotations of moved vectors whose signs are the bits, ``chunk`` bits to a table."""

    middle: np.ndarray
    rotations: list[np.ndarray]
    chunk: int
    tables: int

    def chunks(self, unit: np.ndarray) -> np.ndarray:
        """The number of each vector's bucket in each table."""
        bits = np.concatenate([(unit - self.middle) @ r > 0 for r in self.rotations], axis=1)[:, : self.chunk * self.tables]
        return bits.reshape(len(unit), self.tables, self.chunk) @ (1 << np.arange(self.chunk, dtype=np.int64))


def chunk_bits(vectors: int) -> int:
    """Bits in a chunk, so that a bucket of balanced codes holds a few hundred of so many vectors."""
    return max(8, math.ceil(math.log2(max(vectors, 1) / 256)))


def tables_needed(squared: np.ndarray, chunk: int, cosine: float) -> float:
    """Tables that find RECALL of the pairs at this cosine, infinite if no number does.

    ``squared`` has squared distances of sampled unit vectors from the middle, as seen from which the
    bits are taken.  The nearer a pair is to the middle, the wider its angle there, and the fewer bits it shares.
    """
    angle = np.arccos(np.clip(1 - (1 - cosine) / np.maximum(squared, 1e-9), -1, 1))
    missed = 1 - (1 - angle / np.pi) ** chunk  # by one table
    high = next((1 << i for i in range(40) if (missed ** (1 << i)).mean() <= 1 - RECALL), None)
    return high and bisect_left(range(high), RECALL - 1, key=lambda n: -(missed**n).mean()) or math.inf


def _rotation(moved: np.ndarray, axes: np.ndarray, random: np.random.Generator, turns: int) -> np.ndarray:
    """Turn the principal components towards their own signs, from a random start."""
    rotation, _ = np.linalg.qr(random.normal(size=axes.shape))
    principal = moved @ axes
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(principal @ rotation > 0, 1.0, -1.0).T @ principal)
        rotation = (left @ right).T
    return axes @ rotation


def learn_codes(sample: np.ndarray, vectors: int, cosine: float, turns: int = 30, seed: int = 3) -> Codes:
    """Iterative quantisation, with a new start for each rotation.

    Seen from their mean, vectors spread best over the buckets, but where all of them lie close
    together, too few pairs would agree in a table.  So the mean or the origin is
    taken, whichever makes fewer comparisons for the same recall.
    """
    chunk, random, plans = chunk_bits(vectors), np.random.default_rng(seed), []
    for middle in (sample.mean(axis=0), np.zeros(sample.shape[1])):
        moved = sample - middle
        tables = tables_needed((moved**2).sum(axis=1), chunk, cosine)
        if tables < math.inf:
            _, axes = np.linalg.eigh(moved.T @ moved)
            codes = Codes(middle, [_rotation(moved, axes, random, turns)], min(chunk, len(middle)), 1)
            _, sizes = np.unique(codes.chunks(sample), return_counts=True)
            plans.append((tables * float((sizes / len(sample)) @ (sizes / len(sample))), tables, moved, axes, middle))
    _, tables, moved, axes, middle = min(plans, key=lambda plan: plan[0])
    rotations = [_rotation(moved, axes, random, turns) for _ in range(math.ceil(chunk * tables / len(middle)))]
    return Codes(middle, rotations, chunk, int(tables))


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    grid = flat.reshape(len(column), -1)
    grid = grid / np.abs(grid).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return grid / np.linalg.norm(grid, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all vectors with at least this cosine; one row out for each row in.

    ``vectors`` has ``vec_id`` and ``embedding``.  The result has ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept`` (the row's id is
    its component's).  Equal vectors are one node with a count, so copies cost
    nothing.  Null and zero vectors and those with null or non-finite components
    link with nothing.  Only vectors of equal length are compared, each length by codes of its own.  Rows that
    repeat an id are rows of their own.  Large buckets are compared in blocks that
    return counts and spanning edges, not pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(fine, F.transform("embedding", lambda x: x + F.lit(0).cast("float"))).alias("embedding"))
    grouped = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    nodes = saved(grouped).withColumn("node", F.monotonically_increasing_id())
    sizes = nodes.groupBy(F.size("embedding").alias("length")).count().where("count > 1").collect()  # one row a length
    codes = {}
    for length, count in sizes:
        sample = nodes.where(F.size("embedding") == length).select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toArrow()
        codes[length] = learn_codes(unit_vectors(sample["embedding"]), count, cosine)
    links = saved(_links(nodes, codes, cosine))
    roots = connected(links.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    of = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = of.groupBy("root").agg(F.min("least").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    judged = of.join(smallest, "root").join(counts, "node", "left").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(judged, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _links(nodes: DataFrame, codes: dict[int, Codes], cosine: float) -> DataFrame:
    """For each node and unit of work: how many rows it links with, and another node of its part of the graph."""
    sent = nodes.sparkSession.sparkContext.broadcast(codes)  # a few square matrices for each length

    def coded(batches):
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.intersect1d(lengths, list(sent.value)):
                rows = batch.filter(pa.array(lengths == length))
                chunks = sent.value[int(length)].chunks(unit_vectors(rows.column("embedding")))
                chunks += int(length) << LENGTH_SHIFT
                made = pa.FixedSizeListArray.from_arrays(pa.array(chunks.ravel(), pa.int64()), chunks.shape[1])
                yield pa.RecordBatch.from_arrays([*rows.columns, made.cast(pa.list_(pa.int64()))], names=[*rows.schema.names, "chunks"])

    narrow = nodes.select("node", "copies", "embedding")
    coded_nodes = saved(narrow.mapInArrow(coded, f"node long, copies long, embedding {dict(nodes.dtypes)['embedding']}, chunks array<bigint>"))
    buckets = coded_nodes.select("node", F.posexplode("chunks").alias("table", "bucket"))
    full = buckets.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = coded_nodes.select("*", F.posexplode("chunks").alias("table", "bucket")).join(full.select("table", "bucket", blocks.alias("blocks")), ["table", "bucket"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.select("*", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).drop("other", "blocks")

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        number, i, j = key[0].as_py(), key[2].as_py(), key[3].as_py()
        node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
        chunks = rows["chunks"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        unit = unit_vectors(rows["embedding"])
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if i == j else (a, b)
        first = np.ones(len(a), dtype=bool)
        for earlier in range(number):  # pairs that met in an earlier table are counted there
            first &= chunks[a, earlier] != chunks[b, earlier]
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "other": node[labels(len(node), a, b)[some]], "links": links[some].astype(np.int64)})

    return units.groupBy("table", "bucket", "i", "j").applyInArrow(compare, "node long, other long, links long")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return near_duplicates(table(spark, tables_dir, "embeddings"))
