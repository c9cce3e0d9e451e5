"""Declared schemas and readers for the course-rating tables.

Every table is read with an explicit schema, so a file whose columns drift
fails at read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COURSE_REVIEWS = T.StructType(
    [
        T.StructField("reviews", T.StringType()),
        T.StructField("reviewers", T.StringType()),
        T.StructField("date_reviews", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("course_id", T.StringType()),
    ]
)

COURSE_LISTING = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("course_url", T.StringType()),
        T.StructField("course_idname", T.StringType()),
    ]
)

LEARNER_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

LEARNER_NAMES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reviewer", T.StringType()),
    ]
)

COURSE_META = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("course_url", T.StringType()),
        T.StructField("course_idname", T.StringType()),
    ]
)

LEARNER_REQUESTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "course_reviews": COURSE_REVIEWS,
    "course_listing": COURSE_LISTING,
    "learner_ratings": LEARNER_RATINGS,
    "learner_names": LEARNER_NAMES,
    "course_meta": COURSE_META,
    "learner_requests": LEARNER_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "learner_ratings")


def learner_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "learner_names")


def course_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "course_meta")


def course_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "course_reviews")


def course_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "course_listing")


def learner_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "learner_requests")
