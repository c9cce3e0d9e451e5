"""Predict how many stars a learner will give a course.

The prediction is the mean of all training ratings, plus how far the learner and
the course usually lie from it, plus the product of two short factor vectors, one
of the learner and one of the course:

1. Offsets are learned in turns: what the course's raters leave unexplained, then
   what the learner's courses do.  Each is drawn towards 0 as if ``PRIOR`` further
   ratings had none, so that a few ratings do not make a strong opinion.
2. Factors explain the rest by alternating least squares.  Their penalty grows with
   the number of ratings, so rarely rated courses keep factors near 0.

Learners and courses without training ratings have offset and factors 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec import DEFAULT_SEED
from learnrec.operators.prepare import dense_codes
from learnrec.sources.store import checkpointed

STARS = (1.0, 5.0)
#: Ratings without an opinion that count towards the offset of each learner and each course.
PRIOR = {"user_id": 5.0, "course_id": 10.0}
TURNS = 3
#: Length of a factor vector, its penalty, and the rounds of least squares.
RANK, PENALTY, ROUNDS = 4, 0.3, 8


@dataclass
class RatingModel:
    mean: float
    offsets: dict[str, DataFrame]  # by key column: (key, offset)
    factors: dict[str, DataFrame]  # by key column: (key, factors)


def _with_offset(rows: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    return rows.join(offsets, key, "left").withColumn("offset", F.coalesce("offset", F.lit(0.0)))


def fit_offsets(rows: DataFrame, mean: float) -> dict[str, DataFrame]:
    """How far the ratings of each learner and each course lie from ``mean``, apart from each other's part in it."""
    offsets = {"user_id": rows.select("user_id").distinct().withColumn("offset", F.lit(0.0))}
    for _ in range(TURNS):
        for key, other in (("course_id", "user_id"), ("user_id", "course_id")):
            left = F.col("rating") - F.lit(mean) - F.col("offset")
            learned = _with_offset(rows, offsets[other], other).groupBy(key).agg((F.sum(left) / (F.count("*") + PRIOR[key])).alias("offset"))
            offsets[key] = checkpointed(learned)
    return offsets


def fit_factors(rows: DataFrame, mean: float, offsets: dict[str, DataFrame], seed: int) -> dict[str, DataFrame]:
    """Factor vectors for what the offsets leave unexplained."""
    codes = {key: dense_codes(rows, key, f"{key}_code") for key in offsets}
    rest = F.col("rating") - F.lit(mean)
    for key in offsets:
        rows = _with_offset(rows, offsets[key], key).withColumn(f"{key}_offset", F.col("offset")).drop("offset").join(codes[key], key)
        rest -= F.col(f"{key}_offset")
    coded = checkpointed(rows.select(*(F.col(f"{key}_code").cast("int") for key in offsets), rest.cast("float").alias("rest")))
    solver = ALS(
        rank=RANK, maxIter=ROUNDS, regParam=PENALTY, seed=seed, userCol="user_id_code", itemCol="course_id_code", ratingCol="rest"
    )
    model = solver.fit(coded)
    found = {"user_id": model.userFactors, "course_id": model.itemFactors}
    return {
        key: checkpointed(found[key].join(codes[key], F.col("id") == F.col(f"{key}_code")).select(key, F.col("features").alias("factors")))
        for key in offsets
    }


def fit(rows: DataFrame, seed: int = DEFAULT_SEED) -> RatingModel:
    """Learn from training ratings (``user_id``, ``course_id``, ``rating``); repeats count each time.

    Rows with a null in any of the three are left out.  Without rows the model
    predicts the middle of the scale for everyone.
    """
    rows = checkpointed(rows.select("user_id", "course_id", F.col("rating").cast("double").alias("rating")).dropna())
    mean = rows.agg(F.avg("rating")).first()[0]
    if mean is None:
        nothing = {key: rows.select(key) for key in PRIOR}
        return RatingModel(
            sum(STARS) / 2,
            {key: rows_.withColumn("offset", F.lit(0.0)) for key, rows_ in nothing.items()},
            {key: rows_.withColumn("factors", F.array().cast("array<float>")) for key, rows_ in nothing.items()},
        )
    offsets = fit_offsets(rows, mean)
    return RatingModel(mean, offsets, fit_factors(rows, mean, offsets, seed))


def predict(pairs: DataFrame, model: RatingModel) -> DataFrame:
    """Add ``predicted``, from 1 to 5 and never null, to rows with ``user_id`` and ``course_id``."""
    columns, total = pairs.columns, F.lit(model.mean)
    for key in PRIOR:
        known = model.offsets[key].join(model.factors[key], key, "left")
        pairs = pairs.join(known.withColumnsRenamed({"offset": f"_{key}_offset", "factors": f"_{key}_factors"}), key, "left")
        total += F.coalesce(f"_{key}_offset", F.lit(0.0))
    products = F.zip_with("_user_id_factors", "_course_id_factors", lambda x, y: (x * y).cast("double"))
    total += F.coalesce(F.aggregate(products, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    return pairs.select(*(c for c in columns if c != "predicted"), F.greatest(F.lit(STARS[0]), F.least(F.lit(STARS[1]), total)).alias("predicted"))
