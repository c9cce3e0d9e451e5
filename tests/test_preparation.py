"""Preparation jobs against their expected-result SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from learnrec.functions.text import clean_reviewer, parse_review_date
from learnrec.plans import preparation, preparation_sql
from learnrec.sources.tables import COURSE_LISTING, COURSE_REVIEWS
from oracle import assert_same, duck

CASES = [
    ("review_length_filter", "REVIEW_LENGTH_FILTER"),
    ("reviewer_name_clean", "REVIEWER_NAME_CLEAN"),
    ("review_date_parse", "REVIEW_DATE_PARSE"),
    ("user_activity_ratio", "USER_ACTIVITY_RATIO"),
    ("active_user_filter", "ACTIVE_USER_FILTER"),
    ("dense_id_encode", "DENSE_ID_ENCODE"),
    ("id_dictionaries", "ID_DICTIONARIES"),
    ("catalog_align", "CATALOG_ALIGN"),
    ("ratings_project", "RATINGS_PROJECT"),
    ("prepare_dataset", "PREPARE_DATASET"),
    ("chronological_sort", "CHRONOLOGICAL_SORT"),
    ("dataset_counts", "DATASET_COUNTS"),
    ("review_length_histogram", "REVIEW_LENGTH_HISTOGRAM"),
    ("user_activity_histogram", "USER_ACTIVITY_HISTOGRAM"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_preparation_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(preparation, job)(spark, sf001), duck(sf001, getattr(preparation_sql, sql)))


@pytest.mark.parametrize("job,sql", CASES)
def test_preparation_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(preparation, job)(spark, odd), duck(odd, getattr(preparation_sql, sql)))


VALID = "x" * 18


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, COURSE_REVIEWS)


def test_small_preparation_fixture(spark):
    # Made-up reviews: valid text has exactly 18 characters.
    rows = (
        [(VALID, "By Ann", "Feb 3, 2019", 5.0, "alpha")] * 3
        + [(VALID, "By Byron", "2019-02-04", 4.0, "beta")] * 3
        + [(VALID, "By Cy", "Feb 5, 2019", 3.0, "alpha")] * 2
        + [("x" * 17, "By Cy", "Feb 5, 2019", 3.0, "alpha")]
        + [(VALID, "By Di", "Feb 6, 2019", 2.0, "alpha")] * 3
        + [(VALID, "By Di", "Feb 6, 2019", 2.0, "gamma")] * 2
        + [(None, "By Ed", "Feb 7, 2019", 1.0, "gamma")] * 3
    )
    listing = spark.createDataFrame(
        [("Alpha", "U", "u/a", "alpha"), ("Beta", "U", "u/b", "beta"), ("Gamma", "U", "u/g", "gamma")],
        COURSE_LISTING,
    )
    outputs = preparation.prepare_outputs(reviews_df(spark, rows), listing)
    ratings = outputs["ratings"].collect()
    assert len(ratings) == 6
    users = {r.user_id: r.reviewer for r in outputs["users"].collect()}
    assert users == {0: "Ann", 1: "ron"}
    assert {r.course_idname: r.course_id for r in outputs["catalog"].collect()} == {"alpha": 0, "beta": 1}


def test_name_cleaning_rules(spark):
    names = ["By Ann K", "By Byron", "KoBy", "by x", "BY y", "By ", "  By  Zoé　", None, "Ann  Lee"]
    df = spark.createDataFrame([(n,) for n in names], "reviewers string")
    got = [r[0] for r in df.select(clean_reviewer("reviewers")).collect()]
    assert got == ["Ann K", "ron", "Ko", "by x", "BY y", "", "Zoé", None, "Ann  Lee"]
    prefix = [r[0] for r in df.select(clean_reviewer("reviewers", prefix_only=True)).collect()]
    assert prefix[1] == "Byron"


def test_date_parsing_rules(spark):
    texts = ["Feb 3, 2019", "Feb 03, 2019", "2019-02-03", "feb 3, 2019", "31/02/2019", "Feb 30, 2019",
             "N/A", "", None, " Feb 3, 2019", "2019-02-30", "Sept 3, 2019", "Feb 3, 2019\n", "2019-02-03\n"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_review_date("d")).collect()]
    import datetime

    day = datetime.datetime(2019, 2, 3)
    assert got == [day] * 3 + [None] * 11


def test_approximate_statistics_are_within_bounds(spark, sf001):
    exact = duck(sf001, "SELECT course_id, count(DISTINCT user_id) AS n FROM learner_ratings GROUP BY 1")
    est = {r.course_id: r.n_raters_est for r in preparation.approx_course_raters(spark, sf001).collect()}
    assert len(est) == len(exact)
    for course_id, n in zip(exact.course_id, exact.n):
        assert abs(est[int(course_id)] - n) <= 0.05 * n
    lengths = sorted(duck(sf001, "SELECT length(coalesce(reviews, '')) AS l FROM course_reviews").l)
    total = len(lengths)
    for row in preparation.approx_review_length_quantiles(spark, sf001).collect():
        below = sum(1 for v in lengths if v < row.length)
        upto = sum(1 for v in lengths if v <= row.length)
        target = row.q * total
        assert below - 0.01 * total <= target <= upto + 0.01 * total


def test_histogram_density_integrates_to_one(spark, sf001):
    rows = preparation.review_length_histogram(spark, sf001).collect()
    assert len(rows) == 150
    assert sum(r.density * (r.hi - r.lo) for r in rows) == pytest.approx(1.0)
