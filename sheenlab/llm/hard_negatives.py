"""Hard negatives for training embeddings: rows of another label that score just below an anchor's positives.

A score is the inner product with the anchor, on components made whole numbers, so
that it is exact and ties are true ones.  Anchors hang together in a spanning tree of
short edges.  What a row scores at one anchor bounds its score at the next: the two
differ by at most the length of the edge times the row's own length.  Only rows whose
bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.llm.common import numbered, saved
from sheenlab.llm.vectors import held_once, matrix, usable
from sheenlab.shipping import ship_package

#: So many anchors make a tree, and each tree meets the rows in blocks of about so many.
TREE, BLOCK = 1024, 8192
#: Bounds are kept for so many rows at a time.
SLICE = 2048


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points in an order in which each follows its parent, every one's parent (its own number for the first), and the edge's length."""
    square = (points**2).sum(axis=1)
    order, parent, edge = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
    best, open_ = np.full(len(points), np.inf), np.ones(len(points), dtype=bool)
    for turn in range(len(points)):
        nxt = int(np.argmin(np.where(open_, best, np.inf))) if turn else 0
        order[turn], open_[nxt] = nxt, False
        edge[nxt] = np.sqrt(((points[nxt] - points[parent[nxt]]) ** 2).sum())
        far = square + square[nxt] - 2 * points @ points[nxt]
        nearer = open_ & (far < best)
        best[nearer], parent[nearer] = far[nearer], nxt
    return order, parent, edge


def scores_in_window(anchors: np.ndarray, rows: np.ndarray, window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that ``window`` wants by their lowest and highest possible scores, with their exact scores."""
    order, parent, edge = spanning_tree(anchors)
    length = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9) + 1e-9  # bounds stay bounds after rounding
    low, high = np.empty((len(anchors), len(rows))), np.empty((len(anchors), len(rows)))
    for a in order.tolist():
        if a == order[0]:
            low[a] = high[a] = rows @ anchors[a]
        else:
            low[a], high[a] = low[parent[a]] - edge[a] * length, high[parent[a]] + edge[a] * length
        some = np.flatnonzero(window(a, low[a], high[a]))
        exact = (rows if len(some) == len(rows) else rows[some]) @ anchors[a]
        low[a, some] = high[a, some] = exact
        yield a, some, exact


def _best(scores: np.ndarray, least: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, ties by smallest id."""
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((least[at], -scores[at]))][:n]


def _met(anchors: DataFrame, nodes: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every tree of anchors together with every block of rows."""
    trees, rows = (d.agg(F.max(c)).first()[0] for d, c in ((anchors, "tree"), (nodes, "block")))
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(rows))))
    right = nodes.toDF(*nodes.columns).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees))))
    return left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInArrow(search, schema)


def mined(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The hardest fitting negatives for each anchor and positive.

    ``vectors`` has ``vec_id`` (a whole number that names the row), ``label`` and ``embedding``.
    Each component ``x`` counts as ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best-scoring other rows of the same label.  A negative has another label
    and scores between ``window[0]`` and ``window[1]`` hundredths of the positive's score;
    the first ``negatives`` of them are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.  Higher scores come first, ties by
    smaller id.  Rows with a null id, label, vector or component, or a component that is not
    finite, take no part; vectors of unequal length compare as if filled up with
    zeros.  An anchor without positives, or a positive without negatives, has no rows, and
    an empty table gives an empty result.  Scores are exact up to 2**53.

    The work grows with anchors times rows, as each anchor's best rows are exact.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select("vec_id", F.xxhash64("label").alias("label"), whole.alias("grid"), anchors.alias("asks"))
    nodes = held_once(rows, max(positives + 1, negatives), "label", "grid")
    count, width = nodes.agg(F.count("*"), F.max(F.size("grid"))).first()
    found = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    if not count:
        return vectors.sparkSession.createDataFrame([], found).select("anchor_id", "positive_id", F.lit(1).alias("rank"), "negative_id", "positive_score", "negative_score")
    nodes = nodes.withColumn("block", F.pmod(F.xxhash64("grid", "label"), F.lit(-(-count // BLOCK))).cast("int"))
    asked = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "grid").distinct()
    trees = numbered(asked, F.col("grid"), F.col("anchor_id")).withColumn("tree", F.floor(F.col("place") / TREE).cast("int")).drop("place")

    def slices(nodes: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]]:
        for begin in range(0, nodes.num_rows, SLICE):
            part = nodes.slice(begin, SLICE)
            ids = part["ids"].to_pylist()
            yield matrix(part["grid"], width), part["label"].to_numpy(), np.array([i[0] for i in ids]), ids

    def same_label(anchors: pa.Table, nodes: pa.Table) -> pa.Table:
        ids, label, grid = anchors["anchor_id"].to_pylist(), anchors["label"].to_numpy(), matrix(anchors["grid"], width)
        out = []
        for rows, own, least, held in slices(nodes) if ids else ():

            def window(a: int, low: np.ndarray, high: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                same = own == label[a]
                sure = low[same]
                bar = np.partition(sure, len(sure) - positives - 1)[len(sure) - positives - 1] if len(sure) > positives else -np.inf
                return same & (high >= bar)

            for a, some, exact in scores_in_window(grid, rows, window):
                for k in _best(exact, least[some], positives + 1).tolist():
                    out.extend((ids[a], i, int(exact[k])) for i in held[some[k]] if i != ids[a])
        anchor, vec, score = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "positive_id": pa.array(vec, pa.int64()), "positive_score": pa.array(score, pa.int64())})

    near = _met(trees, nodes, same_label, "anchor_id long, positive_id long, positive_score long")
    nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("nth", nth).where(F.col("nth") <= positives).groupBy("anchor_id")
    wanted = saved(trees.join(near.agg(F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores")), "anchor_id"))

    def other_label(anchors: pa.Table, nodes: pa.Table) -> pa.Table:
        ids, label, grid = anchors["anchor_id"].to_pylist(), anchors["label"].to_numpy(), matrix(anchors["grid"], width)
        positive, scores = anchors["positives"].to_pylist(), anchors["scores"].to_pylist()
        out = []
        for rows, own, least, held in slices(nodes) if ids else ():

            def window_(a: int, low: np.ndarray, high: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                return (own != label[a]) & (100 * high >= window[0] * min(scores[a])) & (100 * low <= window[1] * max(scores[a]))

            for a, some, exact in scores_in_window(grid, rows, window_):
                for i, score in zip(positive[a], scores[a], strict=True):
                    fits = np.flatnonzero((window[0] * score <= 100 * exact) & (100 * exact <= window[1] * score))
                    for k in fits[_best(exact[fits], least[some[fits]], negatives)].tolist():
                        out.extend((ids[a], i, score, j, int(exact[k])) for j in held[some[k]][:negatives])
        columns = zip(*out, strict=True) if out else ((),) * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in found.split(", ")])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = _met(wanted, nodes, other_label, found).withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
