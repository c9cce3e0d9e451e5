"""Rating prediction over a data folder's rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.operators import rating_model
from learnrec.operators.split import split_ordered, test_rows, training_rows
from learnrec.sources import tables
from learnrec.sources.store import checkpointed


def predict_test_ratings(ratings: DataFrame) -> DataFrame:
    """Each learner's later third of ratings with the stars predicted from all earlier ones."""
    split = checkpointed(split_ordered(ratings))
    model = rating_model.fit(training_rows(split))
    pairs = test_rows(split).groupBy("user_id", "course_id").agg(F.avg("rating").alias("rating"))
    return rating_model.predict(pairs, model).select("user_id", "course_id", "rating", "predicted")


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_test_ratings(tables.ratings(spark, data_dir))
