"""The corpus pipeline's stages on small documents made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string, matches int, word_hits int, n_lines int, stay_key int, others string"
ITEM = "the first of the questions asks which of these seven rivers flows north for more than half of its course"


def _text(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    near = _text(1, 300).split()
    near[30] = near[90] = "changed"  # more than one word, so that the line is not taken for the same
    texts = [_text(1, 300), " ".join(near), _text(2), None, "", "1234 --", f"{_text(3, 20)} {ITEM}", f"{_text(4)}\n{_text(5)}", f"{_text(6)}\n{_text(5)}", _text(5)]
    rows = [(i, t, None if i == 2 else "en", "web", len(t or ""), 0.25, "x", 1, 2, 3, 4, "o") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        left.append({r.doc_id: r for r in docs.collect()})
        assert docs.columns == list(before[0].asDict())
        assert all(r[5:] == before[i][5:] for i, r in left[-1].items())
    assert [set(d) for d in left] == [{0, 1, 2, 6, 7, 8, 9}, {0, 1, 2, 6, 7, 8}, {0, 2, 6, 7, 8}, {0, 2, 7, 8}]
    assert left[-1][2].lang == "en" and left[-1][8].text == _text(6) and left[-1][8].n_chars == len(_text(6))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {0, 2, 7, 8} and all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())


def test_an_empty_table_passes(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
