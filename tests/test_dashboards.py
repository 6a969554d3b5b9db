"""Ratings with subtotals and review search."""

from __future__ import annotations

import os

import pytest

from sheenlab.operators.search import search, write_index


def test_search_ranks_and_reads_the_index_only(spark, tmp_path):
    rows = [(1, "Rose rose CREAM"), (2, "cream"), (3, None), (4, ""), (5, "a rose's thorn"), (6, "Crème"), (7, "cream")]
    path = str(tmp_path / "index")
    write_index(spark.createDataFrame(rows, "id long, t string"), "id", "t", path)
    found = [(r["query"], r["rank"], r["key"]) for r in search(spark, path, ["CREAM rose", "rose cream cream", "crème", "nothing"], 3).orderBy("query", "rank").collect()]
    assert found == [("CREAM rose", 1, 1), ("CREAM rose", 2, 2), ("CREAM rose", 3, 7), ("crème", 1, 6), ("rose cream cream", 1, 1), ("rose cream cream", 2, 2), ("rose cream cream", 3, 7)]
