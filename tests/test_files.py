"""CSV and keyed-JSON sources and sinks: malformed lines and round trips."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest

from learnrec.plans import files
from learnrec.sources import files as io
from oracle import assert_same, duck


def test_lenient_csv_edge_cases(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    # Made-up review lines: a surplus field, a short line, a quoted line break,
    # a doubled quote, a null field and an empty quoted field.
    (folder / "reviews.csv").write_text(
        "reviews,reviewers,date_reviews,rating,course_id\n"
        "fine,By A,\"Feb 3, 2019\",5.0,c1\n"
        "extra,By B,d,1.0,c2,x\n"
        "empty,By B,d,1.0,c2,\n"
        "more,By B,d,1.0,c2,,x\n"
        "short,By C,Mar 1 2019\n"
        "\"two\nlines\",By D,,2.0,c3\n"
        "\"say \"\"hi\"\"\",\"\",d,3.0,c4\n",
        encoding="utf-8",
    )
    rows = sorted(io.read_lenient_csv(spark, str(folder)).collect(), key=lambda r: r.reviews)
    assert [tuple(r) for r in rows] == [
        ("fine", "By A", "Feb 3, 2019", 5.0, "c1"),
        ('say "hi"', "", "d", 3.0, "c4"),
        ("short", "By C", "Mar 1 2019", None, None),
        ("two\nlines", "By D", None, 2.0, "c3"),
    ]


def test_csv_sink_round_trip(spark, sf001):
    assert_same(files.csv_sink(spark, sf001), duck(sf001, "SELECT * FROM learner_ratings"))


def test_csv_sink_rerun_replaces_the_result(spark, sf001):
    first = files.csv_sink(spark, sf001).count()
    assert files.csv_sink(spark, sf001).count() == first


def test_keyed_json_round_trip(spark, odd):
    assert_same(files.json_keyed_sink(spark, odd), duck(odd, "SELECT * FROM course_meta"))


def test_keyed_json_is_one_object(spark, sf001):
    names = files.tables.learner_names(spark, sf001)
    data = io.write_keyed_names(names, tempfile.mkdtemp(prefix="json-"))
    parts = sorted(Path(data.replace("file:", "")).glob("part-*"))
    whole = json.loads("".join(p.read_text(encoding="utf-8") for p in parts))
    assert whole == {str(r.user_id): r.reviewer for r in names.collect()}


def test_typed_csv_fails_on_a_bad_value_whatever_is_read(spark, tmp_path):
    # A made-up log with a broken rating.
    text = "user_id,course_id,rating,rated_at,logged_at\n1,2,abc,,2020-01-01 00:00:00.000000\n"
    (tmp_path / "log.csv").write_text(text, encoding="utf-8")
    rows = io.read_typed_csv(spark, str(tmp_path))
    for use in (rows.count, rows.select("user_id").collect):
        with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
            use()


def test_uncommitted_version_is_invisible(spark, tmp_path):
    from learnrec.sources.store import latest_committed, read_committed, write_committed

    table = str(tmp_path / "table")
    first = spark.createDataFrame([(1,)], "x int")
    committed = write_committed(first, table)
    # A stopped run: data written, no commit marker.
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{table}/v=99999999999999999999-stopped")
    assert latest_committed(spark, table) == committed
    assert [r.x for r in read_committed(spark, table).collect()] == [1]
