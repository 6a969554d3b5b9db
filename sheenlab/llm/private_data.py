"""Personal data in texts, and terms that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Each value found is a protected entity.  A term that stands near an
entity in several texts, and in few texts without it, discloses the entity even
when the value itself is masked.  How strongly follows from the whole corpus: the
share of the term's texts in which it stands near the entity is the probability
that the term reveals it.  From one threshold on such a term is
generalised, from a higher one on removed, wherever it stands in the corpus.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.llm.common import parts, saved, table
from sheenlab.llm.words import ALPHANUMERIC, hashed_words, text_bytes
from sheenlab.shipping import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of an entity that count as near.
NEAR_WORDS = 5
#: Texts in which a term must stand near an entity before its share means anything.
LEAST_TEXTS = 3
GENERALISE, REMOVE = 0.5, 0.8
#: Size of the filter that holds wanted terms.
FILTER_BITS = 1 << 20

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_MASK = (1 << 63) - 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start from each @, so that a long run of letters is read once."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value, by start and then kind; matches of one kind don't overlap."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _near_words(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The words next to a value; a word longer than the stretch looked at is left out."""
    low, high = max(0, start - 32 * NEAR_WORDS), min(len(text), end + 32 * NEAR_WORDS)
    before = [m.span() for m in _WORD.finditer(text, low, start) if m.start() > low or low == 0]
    after = [m.span() for m in _WORD.finditer(text, end, high) if m.end() < high or high == len(text)]
    return before[-NEAR_WORDS:] + after[:NEAR_WORDS]


def _term_hashes(terms: list[str]) -> np.ndarray:
    words, _ = hashed_words(*text_bytes(pa.array(terms, pa.string())), ALPHANUMERIC)
    return words.view(np.int64)


def _entity(kind: str, value: str) -> int:
    value = value.lower() if kind == "email" else value if kind == "ip" else _digits(value)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little") & _MASK


def _outside(spans: list[tuple[str, int, int]], words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The words that no value overlaps; values are sorted by start."""
    starts, reach = [a for _, a, _ in spans], [0]
    for _, _, b in spans:
        reach.append(max(reach[-1], b))
    return [(c, d) for c, d in words if reach[bisect_left(starts, d)] <= c]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every entity of a text with the terms near it."""
    for batch in parts(batches, "text"):
        keys, entities, terms = [], [], []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = base_spans(text or "")
            for kind, a, b in own:
                words = [text[c:d] for c, d in _outside(own, _near_words(text, a, b)) if not text[c:d].isdigit()]
                terms += words
                keys += [key] * len(words)
                entities += [_entity(kind, text[a:b])] * len(words)
        columns = [pa.array(keys, pa.int64()), pa.array(entities, pa.int64()), pa.array(_term_hashes(terms))]
        yield pa.RecordBatch.from_arrays(columns, names=["text_key", "entity", "term"])


def _text_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct terms of every text that may be wanted; a filter of fixed size keeps most others back."""
    places = wanted.select((F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1))).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[places] = True
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            words, first = hashed_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            at = np.flatnonzero(sent.value[(words & np.uint64(FILTER_BITS - 1)).astype(np.int64)])
            words, first = words[at], np.searchsorted(at, first)
            own = [np.unique(words[a:b]) for a, b in zip(first, first[1:], strict=False)]
            keys = np.repeat(batch.column("text_key").to_numpy(zero_copy_only=False), [len(w) for w in own])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(own).view(np.int64))], names=["text_key", "term"])

    return docs.select("text_key", "text").mapInArrow(work, "text_key long, term long")


def _all_spans(text: str, general: list[int], remove: list[int]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The values of a text, and the values with all places of its disclosing terms."""
    base = base_spans(text)
    if not general and not remove:
        return base, base
    kinds = dict.fromkeys(general, "general") | dict.fromkeys(remove, "remove")
    words = [(a, b) for a, b in _outside(base, [m.span() for m in _WORD.finditer(text)]) if not text[a:b].isdigit()]
    hashes = _term_hashes([text[a:b] for a, b in words]).tolist()
    added = [(kinds[h], a, b) for h, (a, b) in zip(hashes, words, strict=True) if h in kinds]
    return base, sorted(base + added, key=lambda s: s[1])


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, end = [], 0
    for kind, a, b in spans:
        if a >= end:
            out += [text[end:a], {"remove": "", "general": "[term]"}.get(kind, f"[{kind}]")]
        end = max(end, b)
    return "".join([*out, text[end:]])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text"):
        found = [_all_spans(t or "", g or [], r or []) for t, g, r in zip(*(batch.column(c).to_pylist() for c in ("text", "general", "remove")), strict=True)]
        named = [pa.array([[f"{k}:{a}:{b}" for k, a, b in f[i]] for f in found], pa.list_(pa.string())) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *named], names=["doc_id", "base", "spans"])


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text"):
        rows = zip(*(batch.column(c).to_pylist() for c in ("text", "general", "remove")), strict=True)
        texts = [None if t is None else _masked(t, _all_spans(t, g or [], r or [])[1]) for t, g, r in rows]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def _with_terms(docs: DataFrame) -> DataFrame:
    """Every document with the disclosing terms in its text: those to generalise and those to remove."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    near = docs.select("text_key", "text").mapInArrow(_near, "text_key long, entity long, term long").distinct()
    candidates = near.groupBy("entity", "term").agg(F.count("*").alias("near_texts")).where(F.col("near_texts") >= LEAST_TEXTS)
    strongest = saved(candidates.groupBy("term").agg(F.max("near_texts").alias("near_texts")))
    corpus = _text_terms(docs, strongest).distinct().groupBy("term").agg(F.count("*").alias("texts"))
    share = F.col("near_texts") / F.col("texts")
    disclosing = saved(strongest.join(corpus, "term").where(share >= GENERALISE).select("term", (share >= REMOVE).alias("gone")))
    held = _text_terms(docs, disclosing).join(disclosing, "term")
    lists = [F.collect_set(F.when(F.col("gone") == gone, F.col("term"))).alias(name) for name, gone in (("general", False), ("remove", True))]
    return docs.join(saved(held.groupBy("text_key").agg(*lists)), "text_key", "left").select("doc_id", "text", "general", "remove")


def private_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text; one row out for each row in.

    ``docs`` has ``doc_id`` and ``text``.  The result has ``doc_id``, ``base`` (spans of the four kinds
    as ``kind:start:end``, in characters) and ``spans``, which adds ``general`` and ``remove``
    for every place of a disclosing term, also in texts without the entity.  Copies of a text count as
    one text, so that mere copying changes no term's share.  Null
    and empty texts have no spans.  Rows may repeat, ids too.
    """
    return _with_terms(docs).mapInArrow(_spans, f"doc_id {dict(docs.dtypes)['doc_id']}, base array<string>, spans array<string>")


def masked_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with values replaced by their kind and disclosing terms by ``[term]`` or nothing."""
    return _with_terms(docs).mapInArrow(_masks, f"doc_id {dict(docs.dtypes)['doc_id']}, text string")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = private_spans(table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: F.split_part(s, F.lit(":"), F.lit(1)))
    count = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *count, F.sha2(F.concat_ws(",", "base"), 256).alias("base_sha256"), F.concat_ws(",", "spans").alias("spans"))
