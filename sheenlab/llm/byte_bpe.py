"""Byte-level BPE over whole texts, and back.

A text is split into matches of the vocabulary's pattern (a word with the space
before it, a number, signs, white space), and merges stay inside a match.  Each
task gives the tokenizers library every distinct match of an Arrow batch once
and keeps the ids of the matches it has seen.  The vocabulary writes each byte
as a printable character; the byte table turns tokens back into bytes, whose
ranks are the ids.  A token may end inside a character, so decoding joins the
bytes of all tokens before it reads characters.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sheenlab.llm.common import parts, table
from sheenlab.shipping import ship_package

#: A task forgets the matches it has seen when it holds so many.
REMEMBERED = 400_000


def _ranges(characters: list[int]) -> str:
    """A list of code points as the inside of a character class."""
    breaks = [0, *[i for i in range(1, len(characters)) if characters[i] != characters[i - 1] + 1], len(characters)]
    return "".join(f"\\U{characters[a]:08x}-\\U{characters[b - 1]:08x}" for a, b in zip(breaks, breaks[1:], strict=False))


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern[str]:
    """The vocabulary's split pattern in the syntax of ``re``, whose \\w also has numbers and the underscore."""
    number = _ranges([c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "N"])
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[^\W_{number}]+| ?[{number}]+| ?(?:[^\w{space}]+|_+)+|[{space}]+(?![^{space}])|[{space}]+"
    )


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary: the tokenizers file for the merges, the rank file for the ids."""

    def __init__(self, tokenizer_json: str, ranks_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, f))}
        self.tokenizer = Tokenizer.from_file(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        table = byte_characters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.rank = np.full(max(vocabulary.values()) + 1, 0xFFFFFFFF, dtype="<u4")
        for token, number in vocabulary.items():
            if all(c in table for c in token) and (raw := bytes(table[c] for c in token)) in ranks:
                self.rank[number] = ranks[raw]
        self.bytes_of = {rank: raw for raw, rank in ranks.items()}
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        matches = [split_pattern().findall(t) for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = list(set().union(*matches).difference(self.seen))
        for match, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.seen[match] = self.rank[found.ids].tobytes()
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, own)), dtype="<u4") for own in matches]

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Where each token's characters begin and end; tokens that share a character all cover it."""
        found = []
        for match in split_pattern().finditer(text):
            own = self.tokenizer.encode(match[0], add_special_tokens=False).offsets
            found += [(match.start() + a, match.start() + b) for a, b in own]
        return found

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes of a character that the ids hold only in part become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def _bpe(tokenizer_json: str, ranks_file: str) -> ByteBpe:
    return ByteBpe(SparkFiles.get(tokenizer_json), SparkFiles.get(ranks_file))


def _files(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Send the vocabulary's two files to the executors, once in an application."""
    names = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
    for name in names:
        path = os.path.join(folder, name)
        if not any(f.endswith(f"/{name}") for f in spark.sparkContext.listFiles):
            spark.sparkContext.addFile(path)
    return names


def encoded(docs: DataFrame, text: str = "text", with_ids: bool = True, folder: str | None = None) -> DataFrame:
    """Encode and decode every whole text; one row out for each row in.

    Adds ``token_ids`` (if ``with_ids``), ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the bytes
    that the ids decode to); input columns of those names are replaced.  Null and
    empty texts have no tokens.  ``folder`` holds the vocabulary files and
    defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = _files(spark, folder or os.environ["TOKENIZER_DIR"])
    added = [("token_ids", T.ArrayType(T.LongType()))] * with_ids + [
        ("n_tokens", T.LongType()),
        ("ids_sha256", T.StringType()),
        ("decoded_sha256", T.StringType()),
    ]
    names = {"token_ids", "n_tokens", "ids_sha256", "decoded_sha256"}
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, t) for n, t in added]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(*files)
        for batch in parts(batches, text):
            ids = []
            hashes: list[str] = []
            back: list[str] = []
            for own in bpe.encode([t or "" for t in batch.column(text).to_pylist()]):
                hashes.append(hashlib.sha256(own.tobytes()).hexdigest())
                back.append(hashlib.sha256(bpe.decode_bytes(own)).hexdigest())
                ids.append(own if with_ids else len(own))
            lengths = [len(x) for x in ids] if with_ids else ids
            made = [pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64()))] if with_ids else []
            made += [pa.array(lengths, pa.int64()), pa.array(hashes, pa.string()), pa.array(back, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    return kept.mapInArrow(work, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded(docs, with_ids=False).drop("text")
