"""Recommendation jobs against their expected-result SQL, and a hand-computed fixture."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from learnrec.operators.similarity import cosine_all_pairs, top_k_neighbours
from learnrec.plans import evaluation, recommendations, recommendations_sql, training
from oracle import assert_same, duck

CASES = [
    ("split_ordered_rows", "SPLIT_ORDERED"),
    ("rating_matrix", "RATING_MATRIX"),
    ("matrix_transpose", "MATRIX_TRANSPOSE"),
    ("user_profile", "USER_PROFILE"),
    ("item_stats", "ITEM_RATING_STATS"),
    ("course_cosine_pairs", "COSINE_ALL_PAIRS"),
    ("learner_cosine_pairs", "USER_COSINE_ALL_PAIRS"),
    ("cold_profile_similarity", "COSINE_QUERY"),
    ("course_neighbours", "TOP_K_NEIGHBOURS"),
    ("item_cf_recs", "ITEM_CF_RECS"),
    ("user_cf_recs", "USER_CF_RECS"),
    ("padded_item_recs", "TOP_N_RECS"),
    ("unseen_item_recs", "RECS_EXCLUDE_SEEN"),
    ("cold_start_recs", "COLD_START_RECS"),
    ("similar_courses", "SIMILAR_COURSES"),
    ("similar_learners", "SIMILAR_LEARNERS"),
    ("similarity_cache_build", "TOP_K_NEIGHBOURS"),
    ("item_cf_recs_from_cache", "ITEM_CF_RECS"),
]

EVAL_CASES = [
    ("eval_user_hits", "EVAL_USER_HITS"),
    ("eval_precision_recall_f1", "EVAL_PRECISION_RECALL_F1"),
    ("eval_coverage", "EVAL_COVERAGE"),
    ("offline_evaluation", "OFFLINE_EVALUATION"),
    ("user_cf_evaluation", "USER_CF_EVALUATION"),
    ("exclude_seen_evaluation", "EXCLUDE_SEEN_EVALUATION"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_recommendation_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(recommendations, job)(spark, sf001), duck(sf001, getattr(recommendations_sql, sql)))


@pytest.mark.parametrize("job,sql", [("item_cf_recs", "ITEM_CF_RECS"), ("user_cf_recs", "USER_CF_RECS"),
                                     ("padded_item_recs", "TOP_N_RECS"), ("split_ordered_rows", "SPLIT_ORDERED")])
def test_recommendation_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(recommendations, job)(spark, odd), duck(odd, getattr(recommendations_sql, sql)))


@pytest.mark.parametrize("job,sql", EVAL_CASES)
def test_evaluation_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(evaluation, job)(spark, sf001), duck(sf001, getattr(recommendations_sql, sql)))


def test_evaluation_laws(spark, sf001):
    for job in ("random_split_evaluation", "neighbour_count_sweep"):
        for row in getattr(evaluation, job)(spark, sf001).collect():
            p, r, f1 = row["precision"], row["recall"], row["f1"]
            assert 0 <= p <= 1 and 0 <= r <= 1 and 0 <= row["coverage"] <= 1
            assert f1 == pytest.approx(2 * p * r / (p + r) if p + r else 0.0)


# Made-up ratings for the test, listed per user in time order.
SMALL = {
    0: [(0, 5), (0, 3), (1, 3), (2, 5)],
    1: [(0, 4), (1, 3), (2, 5), (3, 2)],
    2: [(2, 5), (3, 4), (0, 1)],
    3: [(3, 3)],
    4: [(4, 5), (4, 5), (4, 5)],
}


@pytest.fixture(scope="module")
def small(spark):
    start = datetime.datetime(2020, 1, 1)
    rows = [
        (u, c, float(r), start + datetime.timedelta(days=i), start + datetime.timedelta(days=i))
        for u, events in SMALL.items()
        for i, (c, r) in enumerate(events)
    ]
    ratings = spark.createDataFrame(
        rows, "user_id bigint, course_id bigint, rating double, rated_at timestamp_ntz, logged_at timestamp_ntz"
    )
    return training.from_ratings(ratings)


def lists_of(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["course_id"], round(r["score"], 6)))
    return out


def test_small_fixture_cells_and_similarity(small):
    cells = {(r.user_id, r.course_id): r.rating for r in small.cells.collect()}
    assert cells == {(0, 0): 4.0, (0, 1): 3.0, (1, 0): 4.0, (1, 1): 3.0, (1, 2): 5.0,
                     (2, 2): 5.0, (2, 3): 4.0, (3, 3): 3.0, (4, 4): 5.0}
    sims = {(r.course_id, r.other_id): r.similarity
            for r in cosine_all_pairs(small.cells, "course_id", "user_id", "other_id").collect()}
    assert sims[(0, 1)] == pytest.approx(1.0)
    assert sims[(0, 2)] == pytest.approx(0.5) and sims[(1, 2)] == pytest.approx(0.5)
    assert sims[(2, 3)] == pytest.approx(0.565685, abs=1e-6)
    assert all(sims[(a, b)] == pytest.approx(sims[(b, a)]) for a, b in sims)
    nb = top_k_neighbours(small.cells, "course_id", "user_id", 2).where("course_id = 2").orderBy("rank")
    assert [r.neighbour_id for r in nb.collect()] == [3, 0]


def test_repeated_rows_are_drawn_independently(spark):
    from learnrec.operators.split import split_random

    rows = spark.range(40).selectExpr("1L user_id", "2L course_id", "3D rating", "timestamp_ntz'2020-01-01' rated_at", "timestamp_ntz'2020-01-02' logged_at")
    other = rows.withColumn("course_id", F.lit(5).cast("long"))
    drawn = split_random(rows.unionByName(other), 0.5).groupBy("course_id", "split").count().collect()
    assert len(drawn) == 4 and sum(r["count"] for r in drawn if r["split"] == "train") == 40


def test_course_split_and_unseen_user_lists(spark, sf001):
    split = recommendations.split_course_rows(spark, sf001)
    sizes = split.groupBy("course_id").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("train"))
    assert all(r["train"] == round(r["n"] * 2 / 3) for r in sizes.collect())
    cells = training.load(spark, sf001).cells
    lists = recommendations.unseen_user_recs(spark, sf001)
    assert lists.count() > 0
    assert lists.join(cells, ["user_id", "course_id"]).count() == 0


def test_publishing_neighbours_splits_the_log_once(spark, sf001, monkeypatch):
    loads, load = [], training.load
    monkeypatch.setattr(training, "load", lambda *args, **options: loads.append(args) or load(*args, **options))
    # No neighbours are published for this spelling of the path.
    recommendations.item_cf_recs_from_cache(spark, f"{sf001}/.")
    assert len(loads) == 1
