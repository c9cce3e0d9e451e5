"""Preparation and profiling jobs over the raw review scrape.

``prepare_dataset`` is the whole preparation: it reads both raw tables with
declared schemas, publishes four outputs (cleaned reviews with codes in date
order, the aligned catalog, the user dictionary and the ratings) as one
committed version, and returns the id-encoded ratings.  The other jobs expose
its steps one at a time, plus the profiling that chose its thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec import DEFAULT_SEED
from learnrec.functions.text import MIN_REVIEW_CHARS, clean_reviewer, parse_review_date, text_length
from learnrec.operators import prepare as prep
from learnrec.operators import profiling as prof
from learnrec.operators.split import split_ordered
from learnrec.sources import tables
from learnrec.sources.store import checkpointed, keyed_location, write_committed_set

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def review_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.valid(tables.course_reviews(spark, data_dir))


def reviewer_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.course_reviews(spark, data_dir)
    return reviews.select("reviewers", clean_reviewer("reviewers").alias("reviewer"))


def review_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.course_reviews(spark, data_dir)
    return reviews.select("date_reviews", parse_review_date("date_reviews").alias("reviewed_at"))


def user_activity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.activity(prep.clean_valid_reviews(tables.course_reviews(spark, data_dir)))


def active_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.active(tables.course_reviews(spark, data_dir))


def dense_id_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, _, _ = prep.encode(prep.active(tables.course_reviews(spark, data_dir)))
    return encoded.select("reviewer", "course_key", "user_id", "course_id")


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    _, users, courses = prep.encode(prep.active(tables.course_reviews(spark, data_dir)))
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("code"), F.col("reviewer").alias("key")).unionByName(
        courses.select(F.lit("course").alias("kind"), F.col("course_id").alias("code"), F.col("course_key").alias("key"))
    )


def catalog_align(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, courses = prep.encode(prep.active(tables.course_reviews(spark, data_dir)))
    return prep.align_catalog(tables.course_listing(spark, data_dir), courses)


def ratings_project(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, _, _ = prep.encode(prep.active(tables.course_reviews(spark, data_dir)))
    return prep.ratings_of(encoded)


def prepare_outputs(reviews: DataFrame, listing: DataFrame) -> dict[str, DataFrame]:
    """The four prepared tables, as DataFrames."""
    # Stored, because both dictionaries and two sorted outputs read the active reviews.
    encoded, users, courses = prep.encode(checkpointed(prep.active(reviews)))
    dated = encoded.withColumn("reviewed_at", parse_review_date("date_reviews"))
    by_date = [F.col("reviewed_at").asc_nulls_last(), F.col("user_id"), F.col("course_id"), F.col("rating")]
    return {
        "reviews": dated.select(
            "reviews", "reviewer", "date_reviews", "rating", F.col("course_key").alias("course_idname"),
            "reviewed_at", "user_id", "course_id",
        ).orderBy(*by_date),
        "catalog": prep.align_catalog(listing, courses).orderBy("course_id"),
        "users": users.select("user_id", "reviewer").orderBy("user_id"),
        "ratings": dated.select("user_id", "course_id", "rating", "reviewed_at").orderBy(*by_date),
    }


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation, publish its four outputs together, return the ratings."""
    outputs = prepare_outputs(tables.course_reviews(spark, data_dir), tables.course_listing(spark, data_dir))
    location = keyed_location(spark, "prepared", data_dir)
    written = write_committed_set(outputs, location)
    return spark.read.schema(outputs["ratings"].schema).parquet(f"{written}/ratings")


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.chronological(tables.course_reviews(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: raw, valid and active reviews; ratings, train, test."""
    reviews = tables.course_reviews(spark, data_dir)
    review_counts = reviews.agg(
        F.count(F.lit(1)).alias("raw_reviews"),
        F.count(
            F.when(F.col("reviewers").isNotNull() & F.col("course_id").isNotNull() & (text_length("reviews") >= MIN_REVIEW_CHARS), 1)
        ).alias("valid_reviews"),
    )
    active_count = prep.active(reviews).agg(F.count(F.lit(1)).alias("active_reviews"))
    split = split_ordered(tables.ratings(spark, data_dir))
    rating_counts = split.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    )

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', {n}" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, n_rows)")

    return (
        unpivot(review_counts, ["raw_reviews", "valid_reviews"])
        .unionByName(unpivot(active_count, ["active_reviews"]))
        .unionByName(unpivot(rating_counts, ["ratings", "train", "test"]))
        .select("stage", F.col("n_rows").cast("long"))
    )


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.course_reviews(spark, data_dir)
    values = reviews.select(F.log10(text_length("reviews") + F.lit(0.0001)).alias("v"))
    return prof.density_histogram(values, "v", 150)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    ratios = user_activity_ratio(spark, data_dir)
    return prof.density_histogram(ratios.select(F.log2("activity_ratio").alias("v")), "v", 50)


def review_downsample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    return prof.sample_with_replacement(prep.active(tables.course_reviews(spark, data_dir)), fraction, seed)


def approx_course_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    est = prof.approx_distinct_per_group(tables.ratings(spark, data_dir), "course_id", "user_id")
    return est.select("course_id", F.col("estimate").alias("n_raters_est"))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.course_reviews(spark, data_dir)
    return prof.approx_quantiles(reviews.select(text_length("reviews").alias("len")), "len", list(QUANTILES))
