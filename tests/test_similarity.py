"""Neighbours found with bounds against all pairs, on ratings made up for the tests."""

from __future__ import annotations

import random

import pytest

from learnrec.operators.recommend import item_cf_recs
from learnrec.operators.similarity import cosine_all_pairs, nearest_profiles, top_k_neighbours


def ratings(rng, learners: int, courses: int):
    """One course that most learners rated, many learners with the same ratings, and a few with long lists."""
    rows = {}
    for u in range(learners):
        size = rng.choice([1, 1, 2, 3, 5, courses // 2 if u % 40 == 0 else 4])
        for c in {0 if rng.random() < 0.6 else rng.randrange(courses) for _ in range(size)}:
            rows[u * 1_000_003 % 7919, c] = float(rng.randint(1, 5))
    return [(u, c, r) for (u, c), r in rows.items()]


@pytest.mark.parametrize("k, block_rows, seed", [(20, 4096, 1), (3, 50, 2), (1, 7, 3)])
def test_bounds_lose_no_neighbour(spark, k, block_rows, seed):
    cells = spark.createDataFrame(ratings(random.Random(seed), 400, 30), "user_id long, course_id long, rating double")
    listed = lambda df: df.orderBy("user_id", "rank").collect()
    found = listed(nearest_profiles(cells, "user_id", "course_id", k, "other_id", block_rows=block_rows))
    wanted = listed(top_k_neighbours(cells, "user_id", "course_id", k, "other_id"))
    assert [(r["user_id"], r["rank"], r["other_id"]) for r in found] == [(r["user_id"], r["rank"], r["other_id"]) for r in wanted]
    assert [r["similarity"] for r in found] == pytest.approx([r["similarity"] for r in wanted], abs=1e-12)


def test_no_cells_and_a_single_learner(spark):
    cells = spark.createDataFrame([(1, 2, 3.0), (1, 3, 0.0)], "user_id long, course_id long, rating double")
    assert nearest_profiles(cells, "user_id", "course_id", 5).collect() == []
    assert nearest_profiles(cells.where("false"), "user_id", "course_id", 5).collect() == []


def shuffled_rows(spark, df) -> int:
    """Rows that all exchanges of ``df`` write."""

    def written(node) -> int:
        below = node.children()
        own = node.metrics().get("shuffleRecordsWritten")
        return (own.get().value() if own.isDefined() else 0) + sum(written(below.apply(i)) for i in range(below.size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


def test_pairs_and_votes_are_not_shuffled_one_by_one(spark):
    rng = random.Random(5)
    rows = [(u, c, float(rng.randint(1, 5))) for u in range(200) for c in rng.sample(range(2_000), 40)]
    cells = spark.createDataFrame(rows, "user_id long, course_id long, rating double").localCheckpoint()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs, votes = 200 * 40 * 39 // 2, 200 * 40 * 20
        assert 0 < shuffled_rows(spark, top_k_neighbours(cells, "course_id", "user_id", 2)) < pairs // 2
        neighbours = top_k_neighbours(cells, "course_id", "user_id", 20).localCheckpoint()
        assert 0 < shuffled_rows(spark, item_cf_recs(cells, neighbours, n=2)) < votes // 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("block_rows", [100_000, 30])
def test_popular_courses_have_the_neighbours_of_all_pairs(spark, block_rows):
    cells = spark.createDataFrame(ratings(random.Random(4), 400, 30), "user_id long, course_id long, rating double")
    found = {}
    for r in top_k_neighbours(cells, "course_id", "user_id", 5, block_rows=block_rows).orderBy("rank").collect():
        found.setdefault(r["course_id"], []).append((r["neighbour_id"], round(r["similarity"], 9)))
    wanted = {}
    for r in cosine_all_pairs(cells, "course_id", "user_id", "other").collect():
        wanted.setdefault(r["course_id"], []).append((r["other"], round(r["similarity"], 9)))
    assert found == {c: sorted(x, key=lambda p: (-p[1], p[0]))[:5] for c, x in wanted.items()}


@pytest.mark.parametrize("popular_share, block_rows", [(1.0, 40), (0.3, 40), (0.0, 5)])
def test_popular_and_ordinary_courses_find_the_same_neighbours(spark, popular_share, block_rows):
    cells = spark.createDataFrame(ratings(random.Random(6), 300, 25), "user_id long, course_id long, rating double")
    listed = lambda df: [(r["user_id"], r["rank"], r["other_id"]) for r in df.orderBy("user_id", "rank").collect()]
    found = nearest_profiles(cells, "user_id", "course_id", 4, "other_id", block_rows=block_rows, popular_share=popular_share)
    assert listed(found) == listed(top_k_neighbours(cells, "user_id", "course_id", 4, "other_id"))


def test_learners_of_a_popular_course_are_not_sent_to_all_others(spark):
    rng, learners = random.Random(7), 600
    rows = [(u, c, float(rng.randint(1, 5))) for u in range(learners) for c in {0, *rng.sample(range(1, 400), 4)}]
    cells = spark.createDataFrame(rows, "user_id long, course_id long, rating double").localCheckpoint()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert 0 < shuffled_rows(spark, nearest_profiles(cells, "user_id", "course_id", 2, block_rows=10)) < learners**2 // 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_candidates_meet_once_and_only_the_best_go_on(spark):
    rng, learners = random.Random(8), 400
    rows = [(u, c, float(rng.randint(1, 5))) for u in range(learners) for c in rng.sample(range(40), 8)]
    cells = spark.createDataFrame(rows, "user_id long, course_id long, rating double").localCheckpoint()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Each of a learner's 8 courses offers up to 3 partners, and these must not be sent one by one in every step.
        assert 0 < shuffled_rows(spark, nearest_profiles(cells, "user_id", "course_id", 2)) < learners * 40
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
