"""Importance resampling against a plain version of it."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from sheenlab.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def plain(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    """(doc_id, n_features, weight, score, rank) of every document."""
    source, wanted = np.zeros(10_000, dtype=int), np.zeros(10_000, dtype=int)
    for texts, total in ((t for _, t in docs), source), (target, wanted):
        for text in texts:
            np.add.at(total, features(text), 1)
    share = float(source.sum() + 10_000), float(wanted.sum() + 10_000)
    gain = [math.floor(1000 * math.log((t + 1) * share[0] / ((s + 1) * share[1]))) for s, t in zip(source.tolist(), wanted.tolist(), strict=True)]
    rows = []
    for doc, text in docs:
        own = features(text)
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[: len(able) // 4], 1)}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    pick = random.Random(4)
    words = ["Alpha", "beta", "γάμμα", "delta7", "É", "x" * 300, "eps"] + ["".join(pick.choices("abcdef", k=pick.randint(1, 9))) for _ in range(80)]
    rows = [(i, pick.choice([" ", ", ", "\n", "--"]).join(pick.choices(words, k=pick.choice([0, 1, 19, 20, 21, 60])))) for i in range(120)]
    return [*rows, (200, None), (201, ""), (202, "..."), (203, rows[5][1]), (204, "one two three"), (205, "y" * 70_000)]


def test_weights_scores_and_ranks_equal_the_plain_version(spark, docs):
    target = [docs[7][1], None, "alpha BETA", ""]
    rows = spark.createDataFrame([(i, t, "x", 0.5) for i, t in docs], "doc_id long, text string, rank string, weight double").repartition(3)
    found = resampling.scored(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in found.drop("text_key").collect()} == plain(docs, target)
    drawn = resampling.resampled(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert drawn.columns == rows.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in plain(docs, target) if r[4]}


def test_documents_like_the_target_are_drawn(spark):
    pick = random.Random(1)
    near, far = ([("".join(pick.choices(letters, k=4))) for _ in range(50)] for letters in ("abcd", "wxyz"))
    rows = [(i, " ".join(pick.choices(near if i < 100 else far, k=60))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(pick.choices(near, k=500)),)], "text string")
    found = resampling.resampled(spark.createDataFrame(rows, "doc_id long, text string"), target)
    assert sum(r.doc_id < 100 for r in found.collect()) >= 50  # 25 by chance


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.scored(none, none).count() == 0
    found = resampling.scored(spark.createDataFrame(docs, "doc_id long, text string"), none)
    assert {tuple(r) for r in found.drop("text_key").collect()} == plain(docs, [])


def test_checksums_of_slices():
    data = np.frombuffer(bytes(range(256)) * 4, dtype=np.uint8)
    begin, length = np.array([0, 5, 9, 100, 3]), np.array([4, 4, 0, 700, 256])
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(begin, length, strict=True)]
    assert resampling.crc32_slices(data, begin, length).tolist() == expected
