"""Rating prediction: its error, what it may not see, and structure that only factors can explain."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from learnrec.operators import rating_model
from learnrec.plans import prediction
from learnrec.sources import tables


def error(rows, column="predicted"):
    return rows.agg(F.sqrt(F.avg((F.col("rating") - F.col(column)) ** 2))).first()[0]


def test_error_is_well_below_that_of_the_mean(spark, sf01):
    found = prediction.rating_prediction(spark, sf01).cache()
    ratings = tables.ratings(spark, sf01)
    assert found.where("predicted is null or predicted < 1 or predicted > 5").count() == 0
    assert found.select("user_id", "course_id").distinct().count() == found.count()
    mean = ratings.agg(F.avg("rating")).first()[0]  # of all rows, close to that of the training rows
    assert error(found) <= 0.94 * error(found.withColumn("mean", F.lit(mean)), "mean")


def test_later_ratings_have_no_influence(spark, odd):
    """The stars of all later ratings are turned around, which must change no prediction."""
    from learnrec.operators.split import split_ordered

    split = split_ordered(tables.ratings(spark, odd)).cache()
    turned = split.withColumn("rating", F.when(F.col("split") == "test", 6 - F.col("rating")).otherwise(F.col("rating")))
    pairs = split.where("split = 'test'").select("user_id", "course_id").distinct()
    each = [rating_model.predict(pairs, rating_model.fit(s.where("split = 'train'"))) for s in (split, turned)]
    first, second = ({(r[0], r[1]): r[2] for r in x.collect()} for x in each)
    assert first == pytest.approx(second, abs=1e-4) and len(first) > 100


def test_factors_explain_tastes(spark):
    """Made-up ratings: half of the learners like one half of the courses, the others the other half."""
    rng = random.Random(1)
    rows = [(u, c, 5.0 if (u + c) % 2 else 1.0, rng.random() < 0.7) for u in range(80) for c in range(40) if rng.random() < 0.5]
    rows = spark.createDataFrame(rows, "user_id long, course_id long, rating double, known boolean").cache()
    model = rating_model.fit(rows.where("known"))
    later = rows.where("not known")
    assert error(rating_model.predict(later, model)) < 1.0  # offsets alone miss by 2 stars


def test_unknown_learners_and_courses_and_no_ratings(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, None, 5.0), (3, 1, None)], "user_id long, course_id long, rating double")
    pairs = spark.createDataFrame([(1, 1, "x"), (9, 9, "y"), (None, 1, "z")], "user_id long, course_id long, offset string")
    found = rating_model.predict(pairs, rating_model.fit(rows)).collect()
    assert {r["offset"] for r in found} == {"x", "y", "z"} and all(1 <= r["predicted"] <= 5 for r in found)
    assert {r["predicted"] for r in rating_model.predict(pairs, rating_model.fit(rows.where("false"))).collect()} == {3.0}
