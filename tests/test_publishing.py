"""Published lists: the chosen method on the whole log, and the whole way from raw reviews."""

from __future__ import annotations

import duckdb

from learnrec.operators import cluster as cl
from learnrec.plans import preparation, publishing
from learnrec.plans import recommendations_sql as sql
from learnrec.sources.store import keyed_location, read_committed
from oracle import assert_same, duck

WHOLE_LOG_CELLS = """
train AS (SELECT * FROM learner_ratings),
cells AS (SELECT user_id, course_id, avg(rating) AS r FROM learner_ratings GROUP BY 1, 2)
"""


def test_best_method_breaks_ties_by_order(spark):
    measured = lambda *f1: spark.createDataFrame(list(zip(("cluster", "user", "item"), f1)), "method string, f1 double")
    assert publishing.best_method(measured(0.2, 0.2, 0.2 - 1e-12)) == "item"
    assert publishing.best_method(measured(0.3, 0.2, 0.1)) == "cluster"


def test_best_model_lists_new_courses_of_the_whole_log(spark, sf001, monkeypatch):
    measures = spark.createDataFrame([("item", 0.3), ("user", 0.2), ("cluster", 0.1)], "method string, f1 double")
    monkeypatch.setattr(publishing, "model_comparison", lambda *_: measures)
    found = publishing.best_model_publish(spark, sf001)
    assert {r.method for r in found.select("method").distinct().collect()} == {"item"}
    assert_same(found.drop("method"), duck(sf001, sql.RECS_EXCLUDE_SEEN.replace(sql.TRAINING_CELLS, WHOLE_LOG_CELLS)))
    assert read_committed(spark, keyed_location(spark, "best_model", sf001), part="measures").count() == 3


def test_members_get_the_best_unseen_items_of_their_cluster(spark):
    cells = [(u, i, float(1 + (u * i) % 5)) for u in range(12) for i in range(9) if (u + i) % 3 or u == 0]
    labels = {u: u % 2 for u in range(12)}
    expected = set()
    for u, own in labels.items():
        members = [v for v in labels if labels[v] == own]
        seen = {i for v, i, _ in cells if v == u}
        means = {i: sum(r for v, j, r in cells if j == i and v in members) / len(members) for i in range(9)}
        best = sorted((i for i in means if means[i] > 0 and i not in seen), key=lambda i: (-round(means[i], 9), i))[:2]
        expected |= {(u, i, place) for place, i in enumerate(best, 1)}
    rows = spark.createDataFrame(cells, "user_id long, course_id long, rating double")
    members = spark.createDataFrame(list(labels.items()), "e long, cluster_id int")
    found = cl.unseen_member_lists(rows, members, "user_id", "course_id", 2)
    assert {(r.user_id, r.course_id, r["rank"]) for r in found.collect()} == expected


def test_raw_reviews_to_lists(spark, sf001):
    found = publishing.recs_from_raw_reviews(spark, sf001)
    location = keyed_location(spark, "recs_from_raw_reviews", sf001)
    ratings = read_committed(spark, location, part="ratings")
    assert ratings.exceptAll(preparation.prepare_dataset(spark, sf001)).isEmpty()
    con = duckdb.connect()
    con.register("prepared", ratings.toPandas())
    con.execute("CREATE VIEW learner_ratings AS SELECT * EXCLUDE (reviewed_at), reviewed_at AS rated_at, NULL AS logged_at FROM prepared")
    assert_same(found.select("user_id", "course_id", "score", "rank"), con.execute(sql.ITEM_CF_RECS).df())

    users = {r.user_id: r.reviewer for r in read_committed(spark, location, part="users").collect()}
    slugs = {r.course_id: r.course_idname for r in read_committed(spark, location, part="reviews").collect()}
    titles = {(r.course_id, r.name) for r in read_committed(spark, location, part="catalog").collect()}
    listed = {course for course, _ in titles}
    for r in found.collect():
        assert r.reviewer == users[r.user_id] and r.course_idname == slugs[r.course_id]
        assert (r.course_id, r.name) in titles if r.course_id in listed else r.name is None
    assert read_committed(spark, location, part="measures").count() == 1
