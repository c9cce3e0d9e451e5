"""Shared first steps of every model: split the rating log and build cells.

Models need only two things from the split: the training cells (mean training
rating per learner and course) and the distinct test pairs.  Both come from one
aggregate per (learner, course) over the labelled rows, and only that table,
one row per rated pair, is checkpointed to the shared folder; it feeds several
branches (norms, pair joins, scoring, evaluation), and the checkpoint cuts their
lineage so a lost executor does not replay the scan and the split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION
from learnrec.operators.matrix import rating_cells
from learnrec.operators.split import split_ordered, split_random
from learnrec.sources import tables
from learnrec.sources.store import checkpointed, shared_dir


@dataclass
class TrainingData:
    cells: DataFrame  # (user_id, course_id, rating): mean training rating
    test: DataFrame  # (user_id, course_id): distinct test pairs

    @property
    def train(self) -> DataFrame:
        """The trained (learner, course) pairs."""
        return self.cells


def from_ratings(
    ratings: DataFrame,
    random: bool = False,
    fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    order: list[Column] | None = None,
) -> TrainingData:
    shared_dir(ratings.sparkSession)
    if random:
        split = split_random(ratings, fraction, seed)
    else:
        split = split_ordered(ratings, fraction, order=order)
    in_train = F.col("split") == "train"
    pairs = (
        split.groupBy("user_id", "course_id")
        .agg(
            F.avg(F.when(in_train, F.col("rating"))).alias("rating"),
            F.max((~in_train).cast("int")).alias("_in_test"),
        )
        .checkpoint(eager=True)
    )
    cells = pairs.where(F.col("rating").isNotNull()).select("user_id", "course_id", "rating")
    test = pairs.where(F.col("_in_test") == 1).select("user_id", "course_id")
    return TrainingData(cells, test)


def whole_log(ratings: DataFrame) -> TrainingData:
    """All ratings for training, none for tests."""
    cells = checkpointed(rating_cells(ratings))
    return TrainingData(cells, cells.select("user_id", "course_id").where(F.lit(False)))


def load(spark: SparkSession, data_dir: str, random: bool = False) -> TrainingData:
    return from_ratings(tables.ratings(spark, data_dir), random=random)
