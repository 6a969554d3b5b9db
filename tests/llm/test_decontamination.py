"""Verbatim matches of benchmark items, on words made up here."""

from __future__ import annotations

import random

from sheenlab.llm import decontamination


def _runs(doc: list[str], item: list[str], least: int) -> set[tuple[int, int]]:
    """All longest common runs of at least ``least`` words, none inside another."""
    found = set()
    for i in range(len(doc)):
        for j in range(len(item)):
            if doc[i] == item[j] and (not i or not j or doc[i - 1] != item[j - 1]):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                    n += 1
                if n >= least:
                    found.add((i, i + n))
    return {(a, b) for a, b in found if not any((c, d) != (a, b) and c <= a and b <= d for c, d in found)}


def test_matches_are_the_longest_common_runs(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    item = words[:40] + words[10:25] + ["x", "x", "x"] * 6
    # The second text has windows of the item that overlap here but not there.
    docs = [words[5:30], words[10:25] + words[25:28] + words[:13], ["x"] * 30, words[20:33] + words[21:34]]
    for _ in range(20):
        cuts = [(pick.randrange(50), pick.randrange(5, 25)) for _ in range(6)]
        docs.append([w for a, n in cuts for w in item[a : a + n]])
    rows = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = decontamination.contamination(rows, spark.createDataFrame([("q", " ".join(item))], "item_id string, text string"))
    for row in found.collect():
        want = _runs(docs[row.doc_id], item, 13)
        assert {(m.start_word, m.end_word) for m in row.matches} == want
        assert row.n_hit == len({i for a, b in want for i in range(a, b)})
