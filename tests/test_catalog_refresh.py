"""The refreshed catalog: same texts as the SQL, fresh ids for added courses, and nothing to do the second time."""

from __future__ import annotations

import pytest

from learnrec.plans import catalog_refresh as cr
from learnrec.sources import tables
from learnrec.sources.store import keyed_location, read_committed
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_matches_sql_and_is_stable(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = cr.catalog_refresh(spark, data_dir).cache()
    columns = ["course_id", *cr.TEXTS, cr.SLUG, "change"]
    wanted = duck(data_dir, cr.CATALOG_REFRESH_SQL)
    assert_same(found.selectExpr("IF(change = 'added', NULL, course_id) AS course_id", *columns[1:]), wanted)

    used = tables.ratings(spark, data_dir).select("course_id").union(tables.course_meta(spark, data_dir).select("course_id"))
    added = found.where("change = 'added'")
    assert added.count() and added.join(used, "course_id").count() == 0
    assert found.select("course_id").distinct().count() == found.count()

    clean, aside = cr.sort_out(tables.course_listing(spark, data_dir))
    again = cr.refresh(found.drop("change"), clean, used)
    assert again.where("change in ('added', 'changed')").count() == 0
    assert again.drop("change").exceptAll(found.drop("change")).count() == 0
    held = read_committed(spark, keyed_location(spark, "catalog", data_dir), part="set_aside")
    assert held.count() == aside.count() and {r.reason for r in held.collect()} <= {"null slug", "differing rows"}


def test_ids_go_below_the_least_one_where_none_are_left_above(spark):
    schema = "course_id long, name string, institution string, course_url string, course_idname string"
    catalog = spark.createDataFrame([(cr.LARGEST_ID, "a", None, "u", "a"), (5, "b", "i", "u", "b")], schema)
    clean = spark.createDataFrame([("c", "i", "u", "c"), ("d", None, "u", "d"), ("a", None, "u", "a")], schema.split(", ", 1)[1])
    found = {r.course_idname: (r.course_id, r.change) for r in cr.refresh(catalog, clean, catalog).collect()}
    assert found == {"a": (cr.LARGEST_ID, "same"), "b": (5, "kept"), "c": (4, "added"), "d": (3, "added")}
