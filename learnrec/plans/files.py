"""File jobs: read and write the project's CSV and keyed-JSON layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnrec.sources import files, tables
from learnrec.sources.store import keyed_location


def scan_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw reviews from headered CSV, read leniently."""
    return files.read_lenient_csv(spark, path)


def scan_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rating log from headered CSV with declared types (fails on bad values)."""
    return files.read_typed_csv(spark, path)


def scan_keyed_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A catalog stored as one JSON object keyed by course id."""
    return files.read_keyed_catalog(spark, path, whole_file=True)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating log as a headered CSV folder and read it back."""
    location = keyed_location(spark, "ratings_csv", data_dir)
    written = files.write_csv(tables.ratings(spark, data_dir), location)
    return files.read_typed_csv(spark, written)


def json_keyed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and learner dictionary as keyed JSON; read the catalog back."""
    catalog_dir = keyed_location(spark, "catalog_json", data_dir)
    names_dir = keyed_location(spark, "learners_json", data_dir)
    written = files.write_keyed_catalog(tables.course_meta(spark, data_dir), catalog_dir)
    files.write_keyed_names(tables.learner_names(spark, data_dir), names_dir)
    return files.read_keyed_catalog(spark, written)
