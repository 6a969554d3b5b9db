"""Nearest neighbours and hard negatives against brute force, odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheenlab.llm import embeddings, hard_negatives, nearest

ROWS = "vec_id long, label int, embedding array<float>, rank string, unit string, ids int"  # clashing column names
ODD = [None, [0.0] * 12, [float("nan"), *[1.0] * 11], [None, *[1.0] * 11], [float("inf"), *[1.0] * 11], []]


def _rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    rows = [(i, int(n), v.tolist(), "x", None, 1) for i, (v, n) in enumerate(zip(vectors, labels, strict=True))]
    return rows + [(10_000 + i, 1, v, "x", None, 1) for i, v in enumerate(ODD)]


@pytest.fixture(scope="module")
def clustered() -> tuple[np.ndarray, np.ndarray]:
    """Vectors around 60 centres, a tenth of them equal to one another."""
    pick = np.random.default_rng(3)
    label = pick.integers(0, 60, 4000)
    grid = pick.normal(size=(60, 12))[label] + pick.normal(scale=0.25, size=(4000, 12))
    grid[100:500] = grid[100]
    return grid.astype(np.float32).astype(np.float64), label % 7


def test_nearest_reaches_its_recall(spark, clustered):
    grid, labels = clustered
    found = nearest.nearest(spark.createDataFrame(_rows(grid, labels), ROWS), F.col("vec_id") % 20 == 0, 10).collect()
    by = {}
    for row in found:
        by.setdefault(row.query_id, []).append(row)
    assert set(by) == set(range(0, 4000, 20))
    hits = 0
    for query, rows in by.items():
        rows.sort(key=lambda r: r.rank)
        scores = grid @ grid[query]
        assert [r.rank for r in rows] == list(range(1, 11)) and query not in {r.vec_id for r in rows}
        assert np.allclose([r.score for r in rows], scores[[r.vec_id for r in rows]], rtol=1e-12)
        order = np.lexsort((np.arange(4000), -scores.round(9)))
        hits += len({r.vec_id for r in rows} & set(order[order != query][:10].tolist()))
    assert hits >= 0.9 * 10 * len(by)
    assert [r.vec_id for r in by[120]] == [i for i in range(100, 111) if i != 120][:10]  # equal vectors: smaller ids first


def test_a_clustered_table_is_searched_in_part(clustered):
    grid, _ = clustered
    assert nearest.learn_index(grid, len(grid), 10, 0.95).share < 0.3


def test_small_tables_return_all_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0]), (4, [0.5, 5.0, 1.0]), (None, [1.0, 1.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 3).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == {(1, 1, 2, 2.0), (1, 2, 3, 1.0), (1, 3, 4, 0.5), (2, 1, 4, 6.0), (2, 2, 1, 2.0), (2, 3, 3, 2.0)}
    assert nearest.nearest(spark.createDataFrame(rows[:1], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
    assert nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_cells_come_by_summed_distance():
    pick = np.random.default_rng(8)
    index = nearest.Index((pick.normal(size=(9, 3)), pick.normal(size=(9, 3))), 1.0, np.ones(81, dtype=int))
    query = pick.normal(size=6)
    summed = (index.halves[0] @ query[:3])[:, None] + index.halves[1] @ query[3:]
    assert list(index.visits(query, np.inf)) == np.argsort(-summed.ravel(), kind="stable").tolist()


def _plain_negatives(rows: list[tuple]) -> set[tuple]:
    rows = [(i, n, np.floor(256 * np.array(v, dtype=float))) for i, n, v, *_ in rows if n is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, label, point in rows:
        if anchor % 50:
            continue
        scores = sorted((-int(point[: len(v)] @ v[: len(point)]), i, n) for i, n, v in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, i) for n, i, own in scores if own != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits, 1)}
    return out


def test_negatives_equal_brute_force(spark, clustered):
    rows = _rows(clustered[0][:900], clustered[1][:900])
    rows += [(20_000, None, rows[0][2], "x", None, 1), (20_050, 3, [0.5, 1.0], "x", None, 1), (20_100, 99, rows[3][2], "x", None, 1)]
    found = hard_negatives.mined(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == _plain_negatives(rows)


def test_rows_outside_the_window_are_not_scored_again(clustered):
    """Bounds from a near anchor rule most rows out, and no row that fits is lost."""
    grid = clustered[0]
    anchors, seen = grid[:300], 0
    for a, some, exact in hard_negatives.scores_in_window(anchors, grid, lambda a, low, high: high >= 12):
        scores = grid @ anchors[a]
        assert set(np.flatnonzero(scores >= 12 + 1e-9)) <= set(some.tolist()) and np.allclose(exact, scores[some])
        seen += len(some)
    assert seen < 0.7 * anchors.shape[0] * len(grid)


def test_negatives_of_empty_tables(spark):
    empty = hard_negatives.mined(spark.createDataFrame([], ROWS), F.lit(True))
    assert empty.count() == 0 and len(empty.columns) == 6
    assert hard_negatives.mined(spark.createDataFrame(_rows(np.ones((3, 2)), np.ones(3)), ROWS), F.lit(False)).count() == 0


def test_near_duplicates_are_found_around_a_common_mean_and_at_every_length(spark):
    """The mean makes up 0.7 of the squared length; 400 pairs have a cosine of little more than 0.9."""
    pick = np.random.default_rng(5)

    def spread(n: int) -> np.ndarray:
        grid = pick.normal(size=(n, 32))
        return grid / np.linalg.norm(grid, axis=1, keepdims=True)

    own = spread(2000)
    own[:400] = 0.73 * own[400:800] + np.sqrt(1 - 0.73**2) * own[:400]
    mean = spread(1)
    grid = np.sqrt(0.7) * mean + np.sqrt(0.3) * own
    rows = [(i, v.tolist()) for i, v in enumerate(grid)]
    rows += [(5000 + i, [3.0, 1.0 + i / 10, 2.0]) for i in range(3)] + [(6000, [1.0, 0.0]), (6001, [1.0])]
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = grid / np.linalg.norm(grid, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i] for i in range(2000)])
    assert links.sum() > 300 and (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert [found[i] for i in (5000, 5001, 5002, 6000, 6001)] == [2, 2, 2, 0, 0]
