"""Classifier jobs over the labelled samples: split, train and evaluate, predict, save and reload, run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators import models
from sheenlab.session import checkpointed, job_folder
from sheenlab.sources.tables import append_table, read_input, read_table

N_ESTIMATORS = 80
MAX_DEPTH = 4


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.with_split(models.usable_samples(read_input(spark, tables_dir, "model_samples")))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable sample's side: about a fifth 'test', chosen by a hash of seed 42 and its id."""
    return _split(spark, tables_dir).select("sample_id", "split")


def _train(spark: SparkSession, tables_dir: str):
    split = checkpointed(_split(spark, tables_dir))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return models.train_forest(train, N_ESTIMATORS, MAX_DEPTH), train, test


def forest_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the train side, score the test side, save the model and append the run to the run table."""
    folder = job_folder(spark, tables_dir, "forest")
    model, train, test = _train(spark, tables_dir)
    models.save_model(model, f"{folder}/model")
    scored = models.accuracy(models.predict(model, test)).first()
    acc = scored["accuracy"]
    append_table(models.run_record(spark, N_ESTIMATORS, MAX_DEPTH, acc), f"{folder}/runs")
    return train.agg(F.count(F.lit(1)).alias("n_train")).select(
        "n_train",
        F.lit(scored["n_test"]).cast("bigint").alias("n_test"),
        F.lit(N_ESTIMATORS).alias("n_estimators"),
        F.lit(MAX_DEPTH).alias("max_depth"),
        F.lit(acc).cast("double").alias("accuracy"),
    )


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's class for every test sample."""
    model, _, test = _train(spark, tables_dir)
    return models.predict(model, test)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the forest, load it back, and score the test side with both."""
    path = job_folder(spark, tables_dir, "forest_roundtrip") + "/model"
    model, _, test = _train(spark, tables_dir)
    models.save_model(model, path)
    loaded = models.load_model(path)
    before = models.predict(model, test, "prediction_before").select("sample_id", "prediction_before")
    after = models.predict(loaded, test, "prediction_after").select("sample_id", "prediction_after")
    return before.join(after, "sample_id")


def run_metrics_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one training and return the append-only run table after it."""
    forest_train_eval(spark, tables_dir).collect()
    return read_table(spark, job_folder(spark, tables_dir, "forest") + "/runs")
