"""Fold a new course scrape into the served catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.operators.prepare import dense_codes
from learnrec.sources import tables
from learnrec.sources.store import keyed_location, read_committed, write_committed_set

SLUG = "course_idname"
TEXTS = ["name", "institution", "course_url"]
LARGEST_ID = (1 << 63) - 1

#: What a refresh returns, but for the ids of added courses, which are free to choose.
CATALOG_REFRESH_SQL = """
WITH clean AS (
    SELECT course_idname, any_value(name) AS name, any_value(institution) AS institution, any_value(course_url) AS course_url
    FROM (SELECT DISTINCT name, institution, course_url, course_idname FROM course_listing)
    WHERE course_idname IS NOT NULL GROUP BY course_idname HAVING count(*) = 1
)
SELECT m.course_id,
    CASE WHEN c.course_idname IS NULL THEN m.name ELSE c.name END AS name,
    CASE WHEN c.course_idname IS NULL THEN m.institution ELSE c.institution END AS institution,
    CASE WHEN c.course_idname IS NULL THEN m.course_url ELSE c.course_url END AS course_url,
    coalesce(m.course_idname, c.course_idname) AS course_idname,
    CASE WHEN m.course_idname IS NULL THEN 'added' WHEN c.course_idname IS NULL THEN 'kept'
        WHEN c.name IS DISTINCT FROM m.name OR c.institution IS DISTINCT FROM m.institution OR c.course_url IS DISTINCT FROM m.course_url
        THEN 'changed' ELSE 'same' END AS change
FROM course_meta m FULL JOIN clean c ON m.course_idname = c.course_idname
"""


def sort_out(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The one row of each slug whose rows are all equal, and all other rows with a ``reason``."""
    distinct = listing.select(*TEXTS, SLUG).distinct()
    versions = distinct.where(F.col(SLUG).isNotNull()).groupBy(SLUG).agg(F.count("*").alias("versions"))
    clean = distinct.join(versions.where("versions = 1"), SLUG, "left_semi")
    differing = listing.join(versions.where("versions > 1"), SLUG, "left_semi").select(*TEXTS, SLUG, F.lit("differing rows").alias("reason"))
    return clean, differing.unionByName(listing.where(F.col(SLUG).isNull()).select(*TEXTS, SLUG, F.lit("null slug").alias("reason")))


def refresh(catalog: DataFrame, clean: DataFrame, used_ids: DataFrame) -> DataFrame:
    """The new catalog, with what changed for each course.

    Courses keep their ``course_id``; added ones, in order of their slugs, get the ids
    after the greatest of ``used_ids``, or before the least if none are left there.
    """
    least, greatest = used_ids.agg(F.coalesce(F.min("course_id"), F.lit(0)), F.coalesce(F.max("course_id"), F.lit(0))).first()
    added = dense_codes(clean.join(catalog, SLUG, "left_anti"), SLUG, "place")
    after = greatest + added.count() <= LARGEST_ID
    new_ids = added.select(SLUG, (F.lit(greatest) + 1 + F.col("place") if after else F.lit(least) - 1 - F.col("place")).alias("new_id"))

    listed = clean.select(SLUG, F.struct(*TEXTS).alias("new"))
    both = catalog.select("course_id", SLUG, F.struct(*TEXTS).alias("old")).join(listed, SLUG, "full").join(new_ids, SLUG, "left")
    change = (
        F.when(F.col("course_id").isNull(), "added").when(F.col("new").isNull(), "kept").when(F.col("new").eqNullSafe(F.col("old")), "same")
    ).otherwise("changed")
    texts = F.coalesce("new", "old")
    return both.select(F.coalesce("course_id", "new_id").alias("course_id"), *(texts[c].alias(c) for c in TEXTS), SLUG, change.alias("change"))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the refreshed catalog, and the listing rows set aside, as one committed version."""
    catalog = tables.course_meta(spark, data_dir)
    clean, aside = sort_out(tables.course_listing(spark, data_dir))
    used = catalog.select("course_id").unionByName(tables.ratings(spark, data_dir).select("course_id"))
    new = refresh(catalog, clean, used)
    location = keyed_location(spark, "catalog", data_dir)
    write_committed_set({"catalog": new.repartition("course_id").sortWithinPartitions("course_id"), "set_aside": aside}, location)
    return read_committed(spark, location, part="catalog", schema=new.schema)
