"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept, as rows of the
``documents`` table: ``doc_id``, ``text`` and any others, which every stage but the last
returns as they came.  An empty table passes through all stages.  ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.llm.byte_bpe import encoded
from sheenlab.llm.common import table
from sheenlab.llm.decontamination import without_contaminated
from sheenlab.llm.language_id import UNDETERMINED, identified, learned_from_documents
from sheenlab.llm.lines import without_repeated_lines
from sheenlab.llm.near_documents import one_of_each_group
from sheenlab.session import shared_root


def _aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one that no operator touches, so that theirs may have any names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("doc_id"), *others).alias("others"))


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return found.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be told: null ones and those without a letter.

    A missing ``lang`` becomes the predicted language.  Where no labelled text teaches any
    language, every document stays as it is.
    """
    network = learned_from_documents(table(spark, sf_dir, "documents"))
    if not network.languages:
        return docs
    found = identified(_aside(docs), network).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("others.lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; a document that loses its whole text goes.

    ``n_chars`` is counted anew.  Texts that had no words before stay.
    """
    found = _back(without_repeated_lines(_aside(docs)).where(~((F.col("n_removed") > 0) & (F.trim("text") == ""))), docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return found


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows equal in id and text become one."""
    return _back(one_of_each_group(_aside(docs)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; an empty benchmark drops none."""
    return _back(without_contaminated(_aside(docs), table(spark, sf_dir, "benchmark")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, with checksums of the ids and of the bytes they decode to."""
    return encoded(docs)


STAGES = [
    ("language_id", keep_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the tokenized documents."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
