"""A linear classifier on review words: hashed words weighted by rarity, logistic regression in Spark ML."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheenlab.functions.text import word_tokens
from sheenlab.operators.running import running_total


@dataclass(frozen=True)
class TextModelSettings:
    """Hash buckets for words, the penalty on weights, and passes of the optimiser."""

    buckets: int = 1 << 16
    penalty: float = 0.2
    iterations: int = 40


def with_terms(rows: DataFrame, text: str) -> DataFrame:
    """Add ``terms``, the distinct words of a text, stop words such as negations included."""
    return rows.withColumn("terms", F.array_distinct(word_tokens(text, None)))


def train_text_model(rows: DataFrame, label: str, settings: TextModelSettings = TextModelSettings()) -> PipelineModel:
    """Fit the chance of label 1 (not 0) to ``terms``.  Both labels must occur."""
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=settings.buckets, binary=True),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        LogisticRegression(featuresCol="weighted", labelCol="target", regParam=settings.penalty, maxIter=settings.iterations),
    ]
    return Pipeline(stages=stages).fit(rows.select("terms", F.col(label).cast("double").alias("target")))


def with_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``, the predicted chance of label 1; rows with equal ``terms`` score alike."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("score"))


def ranking_quality(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: how many rows have each label, and the chance that a row labelled 1 outscores one labelled 0, ties counting half.

    Rows are counted by score first, so only distinct scores are put in order.
    """
    counts = scored.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    ranked = running_total(counts, score, "zeros")
    won = F.sum(F.col("ones") * (F.col("before") + F.col("zeros") / 2))
    return ranked.agg(F.sum("ones").alias("n_ones"), F.sum("zeros").alias("n_zeros"), won.alias("won")).select(
        "n_ones", "n_zeros", F.expr("won / nullif(n_ones * n_zeros, 0)").alias("chance")
    )
