"""The corpus operators against plain versions of themselves, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheenlab.llm import byte_bpe, decontamination, embeddings, lines, near_documents, private_data, sharding, urls
from sheenlab.llm.components import connected

DOCS = "doc_id long, text string, n_words string"  # a clashing column name


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = _words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, " ".join(base), "x"), (2, " ".join(near), "x"), (3, " ".join(base), None), (3, " ".join(base), None), (4, None, "x"), (5, "", "x")]
    rows += [(6, "one two", "x"), (7, "ONE two", "x"), (None, " ".join(_words(2, 40)), "x"), (8, " ".join([*_words(3, 30), *base[:70]]), "x")]
    return spark.createDataFrame(rows, DOCS)


def test_components_of_a_chain_and_a_lone_node(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(20, 20), (None, 1), (31, 30)], "a long, b long")
    found = {r.node: r.root for r in connected(edges).collect()}
    assert found == {i: 1 for i in range(1, 13)} | {20: 20, 30: 30, 31: 30}


def test_near_documents_equal_brute_force(docs):
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_documents.grouped(docs, 85).collect()}
    assert found[1, 116] == (1, True) and found[2, 116] == (1, False) and found[3, 116] == (1, False)
    assert found[4, 0] == (4, True) and found[5, 0] == (5, True)
    assert found[6, 1] == (6, True) and found[7, 1] == (6, False)
    assert sorted(r.doc_id or 0 for r in near_documents.one_of_each_group(docs).collect()) == [0, 1, 4, 5, 6, 8]


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(5)
    values = pick.integers(1, 1 << 62, 1500).astype(np.uint64)
    both = np.concatenate([np.sort(values[:1200]), np.sort(values[300:])])
    a, b = near_documents.super_minhash(both, np.array([0, 1200, 2400]))
    assert abs((a == b).mean() - 0.6) < 0.15


def test_lines_keep_the_earliest(spark):
    rows = [(1, "a b c d e f g h\nshort line\n\nx"), (2, "a b c d e f g h i\nShort line \n\nshort lines"), (3, "a b X d e f g h\nnew"), (4, None), (5, ""), (6, "a b d c e f g h")]
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\nshort lines", 3: "new", 4: None, 5: "", 6: "a b d c e f g h"}


def _one_word_apart(a: list[str], b: list[str]) -> bool:
    def cut(words: list[str]) -> list[list[str]]:
        return [words[:i] + words[i + 1 :] for i in range(len(words))]

    return a in cut(b) or b in cut(a) or (len(a) == len(b) and any(x == y for x, y in zip(cut(a), cut(b), strict=True)))


def test_repeated_lines_equal_brute_force(spark):
    """Lines of six to ten words from few words, so that many are one edit apart; with repeats, nulls and odd spaces."""
    pick = random.Random(4)
    base = [[pick.choice("abcd") for _ in range(pick.randint(6, 10))] for _ in range(40)]
    texts = []
    for _ in range(60):
        chosen = [list(pick.choice(base)) for _ in range(4)]
        for words in chosen:
            at = pick.randrange(len(words))
            words[at : at + pick.randint(0, 1)] = pick.choice([[], ["x"], [words[at]]])
        texts.append("\n".join(pick.choice(["", " ", "\t"]) + " ".join(w) for w in chosen))
    rows = [(i, t) for i, t in enumerate([*texts, None, "", texts[0], "a b c d e f g", "a b c d e f g h", "a b c d e f"])]
    seen, expected = [], set()
    for i, text in rows:
        for at, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words and any(words == other or (len(words) >= 8 and _one_word_apart(words, other)) for other in seen):
                expected.add((i, at))
            seen.append(words)
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {(r.doc_id, r.line) for r in found} == expected and (64, 0) in expected and len(expected) < 240


def test_contamination_equals_window_search(spark, docs):
    base = _words(1, 120)
    items = [("a", " ".join(base[10:40])), ("b", "one, two!"), ("c", None), ("d", "..."), ("e", " ".join(base[100:112]))]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, ids = set(), set()
        for item, text in items:
            own = re.findall(r"[a-z0-9]+", text or "")
            size = min(13, len(own))
            for i in range(max(1, len(own) - 12) if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[i : i + size]:
                        hit.update(range(at, at + size))
                        ids.add(item)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_embedding_links_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    centre = pick.normal(size=(6, 16))
    grid = np.repeat(centre, 10, axis=0) + pick.normal(scale=0.15, size=(60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(grid)] + [(60, grid[0].tolist()), (61, [0.0] * 16), (62, None), (63, [float("nan")] * 16), (64, [None] * 16)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack([grid, grid[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(61)])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(61, 65))


def _covered(found, doc: int, start: int, end: int) -> float:
    """The share of a stretch of words that the rows of a document, on either side, hold."""
    own = [(r.start_word, r.end_word) for r in found if r.doc_id == doc] + [(r.other_start, r.other_end) for r in found if r.other_id == doc]
    return len({i for a, b in own for i in range(max(a, start), min(b, end))}) / (end - start)


def test_byte_bpe_round_trip(docs):
    bpe = byte_bpe.ByteBpe(*(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{end}") for end in ("json", "tiktoken")))
    texts = ["", "it's  déjà vu 12½\n\n x_y <|endoftext|>", " 　日本 👩‍🚀"]
    assert [bpe.decode(ids) for ids in bpe.encode(texts)] == texts
    assert bpe.decode(bpe.encode(["👩"])[0][:1]) == "�"
    for row in byte_bpe.encoded(docs).collect():
        assert row.n_tokens == len(row.token_ids) and row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_private_data_spans():
    text = "write to a.b@c.example.org or +44 (0) 20 7946 0000, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111"  # made up for the test
    assert [(k, text[a:b]) for k, a, b in private_data.base_spans(text)] == [
        ("email", "a.b@c.example.org"), ("phone", "+44 (0) 20 7946 0000"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")
    ]


def test_a_term_only_near_an_entity_discloses_it(spark):
    rows = [(i, f"{' '.join(_words(i, 20))} nightowl me@x.example.com {' '.join(_words(50 + i, 20))}") for i in range(5)] + [(9, None)]  # made up
    found = {r.doc_id: r for r in private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(any(s.startswith("remove:") for s in found[i].spans) and len(found[i].base) == 1 for i in range(5)) and found[9].spans == []


def test_copies_do_not_hide_a_disclosing_term(spark):
    rows = [(i, f"{' '.join(_words(i, 20))} nightowl me@x.example.com {' '.join(_words(50 + i, 20))}") for i in range(5)]  # made up
    rows += [(10 + i, rows[0][1]) for i in range(40)]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 45 and all(any(s.startswith("remove:") for s in r.spans) for r in found)


def test_disclosing_terms_are_found_and_masked_everywhere(spark):
    rows = [(i, f"{' '.join(_words(i, 20))} nightowl me@x.example.com {' '.join(_words(50 + i, 20))} Nightowl") for i in range(5)]  # made up
    rows += [(9, "here nightowl wrote")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in private_data.private_spans(docs).collect()}
    assert "remove:5:13" in found[9] and all(f"remove:{len(t) - 8}:{len(t)}" in found[i] for i, t in rows[:5])
    masked = {r.doc_id: r.text for r in private_data.masked_texts(docs).collect()}
    assert masked[9] == "here  wrote" and all("owl" not in t.lower() and "[email]" in t for t in masked.values() if t != masked[9])


def test_parts_of_addresses_in_long_lists_are_no_terms(spark):
    rows = [(i, f"{_words(i, 1)[0]} " + " ".join(f"name{k}@host{k}.example.com" for k in range(100))) for i in range(4)]  # made up
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.base) == 100 and r.spans == r.base for r in found)


def test_urls_follow_redirects_unless_allowed(spark):
    pages = [(1, "http://a.example.net/x", None), (2, "https://b.example.com/en/1?utm_source=q", None), (3, "http://c.example.org/fr/2", None), (4, "http://d.example.com/q", '<link rel="canonical" href="http://c.example.org/fr/2">'), (5, None, None), (6, "no url", None)]
    redirects = spark.createDataFrame([("http://b.example.com/en/1", "http://a.example.net/x/")], "source string, target string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), redirects, urls.PAGE_RULES).collect()}
    assert found == {1: ("net/", "block"), 2: (None, "block"), 3: ("org/fr/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).repartition(7).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("shard"))
    found = sharding.balanced_shards(rows, F.col("shard"), 8).groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot")).collect()
    assert len(found) == 8 and all(abs(r[1] - 25500 / 8) <= 50 and r[2] == r[3] + 1 for r in found)
    assert sharding.balanced_shards(rows.limit(0), F.lit(1), 8).count() == 0
