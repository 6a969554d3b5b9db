"""Classifier operators on Spark ML: seeded split, random forest, predictions, accuracy, run records."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = "run_id string, n_estimators int, max_depth int, accuracy double"


def usable_samples(samples: DataFrame, n_features: int = 4) -> DataFrame:
    """Rows with a label and exactly ``n_features`` non-null feature values."""
    feats = F.col("features")
    ok = (
        F.col("label").isNotNull()
        & feats.isNotNull()
        & (F.size(feats) == n_features)
        & F.forall(feats, lambda x: x.isNotNull())
    )
    return samples.where(ok)


def split_column(key: str = "sample_id", seed: int = 42, test_share: float = 0.2, resolution: int = 1_000_000):
    """'test' or 'train' from a hash of the seed and the key alone (independent of partitioning and order)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(resolution))
    return F.when(bucket < F.lit(int(test_share * resolution)), F.lit("test")).otherwise(F.lit("train"))


def with_split(samples: DataFrame, key: str = "sample_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return samples.withColumn("split", split_column(key, seed, test_share))


def as_training_rows(df: DataFrame) -> DataFrame:
    """Add the ``vec`` feature vector and the double ``target`` label Spark ML expects."""
    return df.withColumn("vec", array_to_vector("features")).withColumn("target", F.col("label").cast("double"))


def train_forest(train: DataFrame, n_estimators: int = 80, max_depth: int = 4, seed: int = 42) -> RandomForestClassificationModel:
    """Fit a random forest (features ``vec``, label ``target``); trees are grown in parallel on the executors.

    A copy is returned since it lacks the training summary, which for two labels holds the session
    and can't be sent to tasks once a query was observed.
    """
    forest = RandomForestClassifier(
        featuresCol="vec",
        labelCol="target",
        numTrees=n_estimators,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return forest.fit(as_training_rows(train)).copy()


def predict(model: RandomForestClassificationModel, rows: DataFrame, name: str = "prediction") -> DataFrame:
    """``sample_id, label`` and the predicted class as an int column ``name``."""
    out = model.transform(as_training_rows(rows))
    return out.select("sample_id", "label", F.col("prediction").cast("int").alias(name))


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: test rows and the share predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy")
    )


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    """Save the model, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def run_record(spark: SparkSession, n_estimators: int, max_depth: int, acc: float) -> DataFrame:
    """One new run row with a fresh unique run id."""
    return spark.createDataFrame([(uuid.uuid4().hex, n_estimators, max_depth, float(acc))], RUN_SCHEMA)
