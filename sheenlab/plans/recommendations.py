"""Models of whether a review's author recommends the product, and the inputs to train them on."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.history import known_before
from sheenlab.operators.models import save_model, split_column
from sheenlab.operators.text_models import TextModelSettings, ranking_quality, train_text_model, with_score, with_terms
from sheenlab.plans.reviews import REVIEW_UPSERT_BY_ID_SQL, review_upsert_by_id, trusted_reviews
from sheenlab.session import checkpointed, job_folder
from sheenlab.sources.tables import append_table, overwrite_table, read_table

RUN_SCHEMA = "run_id string, buckets int, penalty double, iterations int, n_train bigint, n_held_out bigint, accuracy double, ranking double"


def recommended(column: str = "is_recommended") -> Column:
    """1 or 0 where the author said so, otherwise null (also for NaN)."""
    return F.when(F.col(column) == 1.0, 1).when(F.col(column) == 0.0, 0).cast("int")


def recommendation_model_run(spark: SparkSession, tables_dir: str, settings: TextModelSettings = TextModelSettings()) -> DataFrame:
    """Learn from review texts whether the author recommends the product; return the held-out rows with label and score.

    About a fifth of the labelled review ids is held out, by a hash of the id alone.  Reviews
    that lack a recommendation are scored and written (``predicted``), the model is saved
    (``model``) and the run's settings and held-out quality are appended to ``runs``.  If the
    training rows don't have both labels, there is nothing to tell apart: every score is then
    their common label, or a half without any, and no model is saved.
    """
    folder = job_folder(spark, tables_dir, "recommendation_model_run")
    reviews = trusted_reviews(spark, tables_dir).where("review_id is not null and review_text is not null")
    rows = reviews.select("review_id", recommended().alias("label"), split_column("review_id").alias("split"), "review_text")
    rows = checkpointed(with_terms(rows, "review_text").drop("review_text"))
    train = rows.where("split = 'train' and label is not null")
    n_train, mean = train.agg(F.count("*"), F.avg("label")).first()
    if mean in (None, 0.0, 1.0):
        scored = rows.withColumn("score", F.lit(0.5 if mean is None else mean))
    else:
        save_model(train_text_model(train, "label", settings), f"{folder}/model")
        # A model fresh from training holds its session, which can't be sent to tasks once a query was observed.
        scored = with_score(PipelineModel.load(f"{folder}/model"), rows)
    scored = scored.drop("terms")
    overwrite_table(scored.where("label is null").select("review_id", "score", (F.col("score") >= 0.5).alias("recommended")), f"{folder}/predicted")
    overwrite_table(scored.where("label is not null and split = 'test'").select("review_id", "label", "score"), f"{folder}/held_out")
    held_out = read_table(spark, f"{folder}/held_out")
    n, right = held_out.agg(F.count("*"), F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()
    run = (uuid.uuid4().hex, settings.buckets, settings.penalty, settings.iterations, n_train, n, right, ranking_quality(held_out).first()["chance"])
    append_table(spark.createDataFrame([run], RUN_SCHEMA), f"{folder}/runs")
    return held_out


def review_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each review, its label and what was known of the product when it was written; written to the model inputs and returned.

    Only reviews loaded before a review's submission count for it, so nothing that came later leaks into its row.
    """
    reviews = review_upsert_by_id(spark, tables_dir)
    known = known_before(reviews, "review_id", "product_id", "loaded_at", "submission_time", "rating")
    labels = reviews.select("review_id", recommended().alias("label"))
    inputs = labels.join(known, "review_id").select(
        "review_id", "label", "n_known", F.col("avg_known").alias("avg_known_rating"), F.col("last_known").alias("last_known_id")
    )
    path = job_folder(spark, tables_dir, "review_model_inputs") + "/exploitation/model_inputs/reviews"
    overwrite_table(inputs, path)
    return read_table(spark, path)


REVIEW_MODEL_INPUTS_SQL = f"""
WITH reviews AS ({REVIEW_UPSERT_BY_ID_SQL})
SELECT r.review_id, CASE r.is_recommended WHEN 1 THEN 1 WHEN 0 THEN 0 END::INTEGER AS label, count(k.review_id) AS n_known,
       avg(k.rating) AS avg_known_rating, arg_max(k.review_id, (k.loaded_at, k.review_id)) AS last_known_id
FROM reviews r LEFT JOIN reviews k
  ON k.product_id = r.product_id AND k.loaded_at < r.submission_time AND k.review_id <> r.review_id
GROUP BY r.review_id, r.is_recommended
"""
