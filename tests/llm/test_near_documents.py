"""Groups of near copies over several blocks: right, and compared in proportion to their number."""

from __future__ import annotations

import random

import pytest

from sheenlab.llm import near_documents


def _copies(n: int, seed: int = 1) -> list[tuple[int, str]]:
    """Copies of one text, each with a few words of its own."""
    pick = random.Random(seed)
    base = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(n):
        words = list(base)
        words[pick.randrange(200)] = f"own{i}"
        rows.append((i, " ".join(words)))
    return rows


def _plain_groups(rows: list[tuple[int, str | None]], percent: int) -> dict[int, int]:
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_documents, "BLOCK_DOCUMENTS", 10)


def test_groups_over_blocks_equal_brute_force(spark, small_blocks):
    pick = random.Random(5)
    rows = _copies(60)
    for i in range(60, 110):  # chains: each changes a little more of the one before
        words = rows[i - 1 if i % 10 else pick.randrange(60)][1].split()
        for _ in range(4):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "one two"), (203, "One two"), (204, rows[3][1])]
    for percent in (80, 85):
        found = {r.doc_id: r.component_id for r in near_documents.grouped(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()}
        assert found == _plain_groups(rows, percent)


def test_work_grows_with_the_copies(spark, small_blocks, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    plain = near_documents.similar_pairs

    def counted(sets, percent):
        seen.add(len(sets))
        return plain(sets, percent)

    monkeypatch.setattr(near_documents, "similar_pairs", counted)
    compared = []
    for n in (100, 200, 400):
        before = seen.value
        groups = near_documents.grouped(spark.createDataFrame(_copies(n), "doc_id long, text string"), 85).select("component_id").distinct().count()
        compared.append(seen.value - before)
        assert groups == 1
    assert 0 < compared[2] < 6 * compared[0], compared
