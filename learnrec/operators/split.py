"""Per-learner train/test splits of a rating log.

Each learner with ``n`` rows gets exactly ``round_half_even(n * fraction)``
training rows.  The ordered split takes the earliest rows in time; the random
split draws rows without replacement using a seeded hash of the row, so the
same seed and input always give the same split and equal-sized learners do not
share positions.  Repeated rows stay repeated, and a repeated (learner, course)
pair can fall into both halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnrec import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION
from learnrec.operators.positions import group_row_number

TIME_ORDER = ("rated_at", "course_id", "rating", "logged_at")


def time_order(user_col: str = "user_id") -> list[Column]:
    """Event time first (undated rows last), then the remaining columns."""
    return [
        F.col("rated_at").asc_nulls_last(),
        F.col("course_id").asc(),
        F.col("rating").asc(),
        F.col("logged_at").asc(),
    ]


def _label(positioned: DataFrame, fraction: float) -> DataFrame:
    quota = F.bround(F.col("group_n").cast("double") * F.lit(float(fraction)), 0)
    return positioned.withColumn(
        "split", F.when(F.col("pos") <= quota, F.lit("train")).otherwise(F.lit("test"))
    ).drop("pos", "group_n")


def split_ordered(
    ratings: DataFrame,
    fraction: float = DEFAULT_TRAIN_FRACTION,
    user_col: str = "user_id",
    order: list[Column] | None = None,
) -> DataFrame:
    """Label every row 'train' or 'test': the first rows in time train."""
    return _label(group_row_number(ratings, [user_col], order or time_order(user_col)), fraction)


def split_random(
    ratings: DataFrame,
    fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    user_col: str = "user_id",
) -> DataFrame:
    """Label rows with the same exact quota, drawn by a seeded row hash."""
    # Identical rows are numbered, so that each of them is drawn on its own.
    copy = F.row_number().over(Window.partitionBy(*ratings.columns).orderBy(F.lit(0)))
    numbered = ratings.withColumn("_copy", copy)
    draw = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in numbered.columns])
    order = [draw.asc(), *time_order(user_col), F.col("_copy")]
    positioned = group_row_number(numbered, [user_col], order)
    return _label(positioned, fraction).drop("_copy")


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").drop("split")
