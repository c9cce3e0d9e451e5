"""Streaming clean-up of scraped reviews.

Valid rows (a reviewer, a course key and at least 18 characters of text) are
appended to the cleaned review table with the cleaned name and parsed date;
every other row goes unchanged to a quarantine table with its reason.  Both
tables are written per micro-batch and committed together, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrec.functions.text import clean_reviewer, is_valid_review, parse_review_date
from learnrec.sources.tables import COURSE_REVIEWS
from learnrec.streaming.batch_log import commit_batch, read_part
from learnrec.streaming.ratings import run_available, stream_location

CLEAN = T.StructType(
    [
        T.StructField("reviews", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)
QUARANTINE = T.StructType([*COURSE_REVIEWS.fields, T.StructField("reason", T.StringType())])


def review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.readStream.schema(COURSE_REVIEWS).parquet(f"{data_dir}/course_reviews*.parquet")


def split_reviews(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned valid rows, quarantined rows with a reason)."""
    has_keys = F.col("reviewers").isNotNull() & F.col("course_id").isNotNull()
    reason = F.when(~has_keys, F.lit("null key")).when(~is_valid_review("reviews"), F.lit("short text"))
    tagged = batch.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).select(
        "reviews",
        clean_reviewer("reviewers").alias("reviewer"),
        "course_id",
        "rating",
        parse_review_date("date_reviews").alias("reviewed_at"),
    )
    return kept, tagged.where(F.col("reason").isNotNull())


def review_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = stream_location(spark, "clean_reviews", data_dir)

    def clean(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept, quarantined = split_reviews(batch)
        commit_batch({"clean": kept, "quarantine": quarantined}, loc, batch_id)
        batch.unpersist()

    run_available(review_stream(spark, data_dir).writeStream.foreachBatch(clean), f"{loc}/_checkpoint")
    return read_part(spark, loc, "clean", CLEAN).drop("batch")


def quarantined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the clean-up stream set aside, with their reasons.

    Runs the clean-up stream over whatever has arrived first (a no-op when it
    is up to date), then reads the quarantine table.
    """
    review_clean_stream(spark, data_dir)
    loc = stream_location(spark, "clean_reviews", data_dir)
    return read_part(spark, loc, "quarantine", QUARANTINE).drop("batch")
