"""Streaming jobs: final results equal the batch definitions, reruns add nothing."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from learnrec.streaming import ratings, reviews, streaming_sql
from oracle import assert_same, duck

CASES = [
    (ratings, "ratings_stream_append", "RATINGS_STREAM_APPEND"),
    (ratings, "rating_matrix_stream_upsert", "RATING_MATRIX_STREAM_UPSERT"),
    (ratings, "item_stats_stream", "ITEM_STATS_STREAM"),
    (ratings, "daily_course_ratings_late", "DAILY_COURSE_RATINGS_LATE"),
    (ratings, "recs_incremental_refresh", "RECS_INCREMENTAL_REFRESH"),
    (reviews, "review_clean_stream", "REVIEW_CLEAN_STREAM"),
    (reviews, "quarantined_reviews", "REVIEW_QUARANTINE"),
]


@pytest.mark.parametrize("module,job,sql", CASES)
def test_stream_results_match_sql(spark, sf001, module, job, sql):
    expected = duck(sf001, getattr(streaming_sql, sql))
    assert_same(getattr(module, job)(spark, sf001), expected)
    # A rerun resumes from the checkpoint: nothing is lost or counted twice.
    assert_same(getattr(module, job)(spark, sf001), expected)


def test_quarantine_holds_every_other_row(spark, odd):
    kept = reviews.review_clean_stream(spark, odd).count()
    held = reviews.quarantined_reviews(spark, odd)
    total = duck(odd, "SELECT count(*) AS n FROM course_reviews").n[0]
    assert kept + held.count() == total
    assert {r.reason for r in held.select("reason").distinct().collect()} <= {"null key", "short text"}


def test_streams_resume_across_arrivals(spark, odd, tmp_path):
    import pyarrow.parquet as pq

    from learnrec.plans import recommendations_sql

    log = pq.read_table(f"{odd}/learner_ratings.parquet").to_pandas().sort_values("logged_at", kind="stable")
    half = len(log) // 2
    folder = tmp_path / "arrivals"
    folder.mkdir()
    log.iloc[:half].to_parquet(folder / "learner_ratings_0.parquet", index=False)
    jobs = (ratings.rating_matrix_stream_upsert, ratings.item_stats_stream, ratings.recs_incremental_refresh)
    for job in jobs:
        job(spark, str(folder))
    log.iloc[half:].to_parquet(folder / "learner_ratings_1.parquet", index=False)
    both = f"read_parquet('{folder}/learner_ratings_*.parquet')"
    expected = {
        ratings.rating_matrix_stream_upsert: streaming_sql.RATING_MATRIX_STREAM_UPSERT,
        ratings.item_stats_stream: streaming_sql.ITEM_STATS_STREAM,
        ratings.recs_incremental_refresh: recommendations_sql.ITEM_CF_RECS,
    }
    for job in jobs:
        sql = expected[job].replace("FROM learner_ratings", f"FROM {both}")
        assert_same(job(spark, str(folder)), duck(odd, sql))
    # A stop just before the stream notes its last batch as done makes it run that batch again.
    for job, name in zip(jobs, ("cells", "course_stats", "item_lists")):
        location = Path(ratings.stream_location(spark, name, str(folder)).removeprefix("file:"))
        last = max((location / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
        sql = expected[job].replace("FROM learner_ratings", f"FROM {both}")
        assert_same(job(spark, str(folder)), duck(odd, sql))


def test_an_event_dated_in_the_future_closes_no_day(spark, tmp_path, monkeypatch):
    """Made-up ratings in one file for each batch; the second one is dated ten years ahead."""
    import datetime as dt

    from learnrec.sources.tables import LEARNER_RATINGS
    from learnrec.streaming import batch_log

    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 3)
    day = lambda n, hour=12: dt.datetime(2024, 1, n, hour)
    files = [
        [(1, 7, 4.0, day(1), day(1))],
        [(2, 7, 5.0, dt.datetime(2034, 1, 1), day(2))],
        [(3, 7, 2.0, day(1), day(3)), (4, 7, 1.0, day(1), day(9)), (5, 7, 1.0, None, day(9))],
        [(6, 7, 3.0, day(9), day(9)), (1, 7, 1.0, day(9), day(10))],
    ]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, LEARNER_RATINGS).coalesce(1).write.parquet(str(tmp_path / f"learner_ratings_{n}.parquet"))
        found = {(r.day.isoformat(), r.n_rows, r.mean_rating) for r in ratings.daily_course_ratings_late(spark, str(tmp_path)).collect()}
        cells = {(r.user_id, r.rating, r.n_rows) for r in ratings.rating_matrix_stream_upsert(spark, str(tmp_path)).collect()}
    assert found == {("2024-01-01", 2, 3.0), ("2034-01-01", 1, 5.0), ("2024-01-09", 2, 2.0)}
    assert cells == {(1, 2.5, 2), (2, 5.0, 1), (3, 2.0, 1), (4, 1.0, 1), (5, 1.0, 1), (6, 3.0, 1)}


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    for table in ("learner_ratings", "course_reviews"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for module, job, sql in CASES[:1] + CASES[3:4] + CASES[5:6]:
        assert_same(getattr(module, job)(spark, str(tmp_path)), duck(odd, getattr(streaming_sql, sql)))


def test_published_tables_outlive_the_session(spark, tmp_path):
    script = """
import sys
from pyspark.sql import SparkSession
from learnrec.sources import store
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
place = store.table_location(spark, "numbers")
print("FOUND", store.latest_committed(spark, place) and store.read_committed(spark, place).count())
store.write_committed(spark.range(3), place)
"""
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = lambda: subprocess.run([sys.executable, "-c", script, str(tmp_path)], env=env, capture_output=True, text=True).stdout
    assert [run().split("FOUND ")[1].strip() for _ in range(2)] == ["None", "3"]


def test_first_lists_hold_no_empty_rows(spark, tmp_path):
    # Made up: learner 3 rates a course that nobody else has, and gets no list.
    rows = [(1, 1, 5.0), (1, 2, 4.0), (2, 1, 3.0), (2, 2, 5.0), (2, 3, 4.0), (3, 9, 5.0)]
    log = spark.createDataFrame(rows, "user_id long, course_id long, rating double")
    day = "timestamp_ntz'2020-01-01 00:00:00'"
    log.selectExpr("*", f"{day} as rated_at", f"{day} as logged_at").write.parquet(f"{tmp_path}/learner_ratings.parquet")
    found = ratings.recs_incremental_refresh(spark, str(tmp_path))
    assert {r.user_id for r in found.collect()} == {1, 2}
    location = ratings.stream_location(spark, "item_lists", str(tmp_path))
    assert ratings.read_part(spark, location, "lists", ratings.LISTS).where("course_id is null").isEmpty()
