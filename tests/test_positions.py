"""Skew-safe positions, splits and pair joins agree with the plain definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnrec.operators.positions import global_row_index, group_row_number
from learnrec.operators.similarity import cosine_all_pairs
from learnrec.operators.split import split_ordered, split_random, time_order
from learnrec.sources import tables


def test_global_index_is_gap_free_and_ordered(spark, sf001):
    df = tables.ratings(spark, sf001)
    indexed = global_row_index(df, [F.col("user_id"), F.col("logged_at")], "i").collect()
    assert sorted(r.i for r in indexed) == list(range(len(indexed)))
    keys = [(r.user_id, r.logged_at) for r in sorted(indexed, key=lambda r: r.i)]
    assert keys == sorted(keys)


@pytest.mark.parametrize("learners", [1, 1_000_000])
def test_groups_number_like_a_window(spark, odd, learners):
    """Also where one learner has all rows."""
    df = tables.ratings(spark, odd).withColumn("user_id", F.col("user_id") % learners)
    order = time_order()
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    split = group_row_number(df, ["user_id"], order)
    key = ["user_id", "course_id", "rating", "rated_at", "logged_at", "pos"]
    assert plain.select(*key).exceptAll(split.select(*key)).count() == 0
    assert split.count() == df.count()


def test_split_quotas_are_exact(spark, odd):
    df = tables.ratings(spark, odd)
    for split in (split_ordered(df), split_random(df)):
        per_user = split.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("t")
        ).collect()
        for r in per_user:
            assert r.t == round(r.n * 2 / 3)
        assert split.drop("split").exceptAll(df).count() == 0 and split.count() == df.count()


def test_random_split_is_seeded(spark, sf001):
    df = tables.ratings(spark, sf001)
    a = split_random(df, seed=7).where("split = 'train'")
    b = split_random(df, seed=7).where("split = 'train'")
    c = split_random(df, seed=8).where("split = 'train'")
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0


def test_blocked_pair_join_matches_unblocked(spark, sf001):
    cells = tables.ratings(spark, sf001).groupBy("user_id", "course_id").agg(F.avg("rating").alias("rating"))
    whole = cosine_all_pairs(cells, "user_id", "course_id", "other_id", block_size=10_000_000)
    blocked = cosine_all_pairs(cells, "user_id", "course_id", "other_id", block_size=7)
    joined = whole.join(blocked.withColumnRenamed("similarity", "s2"), ["user_id", "other_id"], "full")
    assert joined.where(F.col("similarity").isNull() | F.col("s2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("similarity") - F.col("s2")) > 1e-12).count() == 0
