"""Streaming jobs over the rating log.

The rating log arrives as files in arrival order.  Every job reads it with the
declared schema through Structured Streaming, keeps its progress in a
checkpoint under the shared folder and commits its output exactly once, so a
rerun after a stop resumes from the last committed input.  ``run_available``
drives a query over everything that has arrived and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from learnrec.operators.recommend import item_cf_recs
from learnrec.plans import training
from learnrec.plans.recommendations import item_neighbours
from learnrec.sources.tables import LEARNER_RATINGS
from learnrec.sources.store import checkpointed, keyed_location
from learnrec.streaming.batch_log import added, commit_batch, commit_sums, latest_per_key, read_part, read_totals

ON_TIME = "48 hours"


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """Output and checkpoint folder of one job reading one source."""
    return keyed_location(spark, name, source)


def rating_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The rating log of ``data_dir`` as a stream of new files, alone or in folders of part files."""
    reader = spark.readStream.schema(LEARNER_RATINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir}/learner_ratings*.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ratings_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every delivered rating event to the ratings table."""
    loc = stream_location(spark, "ratings_log", data_dir)
    writer = rating_stream(spark, data_dir).writeStream.format("parquet").option("path", f"{loc}/data")
    run_available(writer, f"{loc}/_checkpoint")
    return spark.read.schema(LEARNER_RATINGS).parquet(f"{loc}/data")


CELL_STATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

COURSE_STATS = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_raters", T.LongType()),
        T.StructField("average_rating", T.DoubleType()),
    ]
)


CELL = ["user_id", "course_id"]


def _cell_sums(batch: DataFrame) -> DataFrame:
    """What a batch adds to the sum and the number of ratings of each cell."""
    return batch.groupBy(*CELL).agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_rows"))


def _cells(sums: DataFrame) -> DataFrame:
    cells = added(sums, CELL, ["rating_sum", "n_rows"])
    return cells.select(*CELL, (F.col("rating_sum") / F.col("n_rows")).alias("rating"), "n_rows")


def rating_matrix_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one cell per (user, course) current: mean rating and row count.

    A batch reads and writes only its own cells; no state is kept between batches.
    """
    loc = stream_location(spark, "cells", data_dir)
    upsert = lambda batch, batch_id: commit_sums(_cell_sums(batch), loc, batch_id, CELL)
    run_available(rating_stream(spark, data_dir).writeStream.foreachBatch(upsert), f"{loc}/_checkpoint")
    return _cells(read_totals(spark, loc, CELL_STATE))


def item_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-course statistics, refreshed for the courses each batch touches."""
    loc = stream_location(spark, "course_stats", data_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        sums = _cell_sums(batch).persist()
        courses = sums.select("course_id").distinct()
        earlier = read_totals(spark, loc, CELL_STATE, batch_id).join(courses, "course_id", "left_semi")
        stats = _cells(earlier.unionByName(sums)).groupBy("course_id").agg(
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_raters"),
            F.avg("rating").alias("average_rating"),
        )
        commit_sums(sums, loc, batch_id, CELL, {"stats": stats})
        sums.unpersist()

    run_available(rating_stream(spark, data_dir).writeStream.foreachBatch(refresh), f"{loc}/_checkpoint")
    return latest_per_key(read_part(spark, loc, "stats", COURSE_STATS), ["course_id"])


DAILY = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("mean_rating", T.DoubleType()),
    ]
)


DAY = ["course_id", "day"]
DAY_SUMS = T.StructType([*DAILY.fields[:2], T.StructField("rating_sum", T.DoubleType()), T.StructField("n_rows", T.LongType())])
CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def _on_time() -> F.Column:
    return F.coalesce(F.col("logged_at") <= F.col("rated_at") + F.expr(f"INTERVAL {ON_TIME}"), F.lit(False))


def _days(sums: DataFrame) -> DataFrame:
    days = added(sums, DAY, ["rating_sum", "n_rows"])
    return days.select(*DAY, "n_rows", (F.col("rating_sum") / F.col("n_rows")).alias("mean_rating"))


def _first_open_day(clock: DataFrame):
    """The first day that on-time rows may still come for, by the latest arrival; None before the first one."""
    return clock.agg(F.to_date(F.max("latest") - F.expr(f"INTERVAL {ON_TIME}"))).first()[0]


def daily_course_ratings_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts and means per course by event time, on-time events only.

    Arrival times decide when a day is over: once a row has arrived 48 hours after
    its end, the day's rows are written to the table of finished days.  An event time
    in the future thus closes nothing.  Should a row on time still come for a finished
    day, because files were delivered out of order, the day is written again.  Late
    rows and rows without an event time go to a late-row table.  The result holds the
    finished days and, as the input has ended, the days still open.
    """
    loc = stream_location(spark, "daily_ratings", data_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sums = batch.where(_on_time()).groupBy("course_id", F.to_date("rated_at").alias("day")).agg(
            F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_rows")
        )
        before, clock = read_part(spark, loc, "clock", CLOCK, batch_id).drop("batch"), batch.agg(F.max("logged_at").alias("latest"))
        was_open, is_open = _first_open_day(before), _first_open_day(before.unionByName(clock))
        finished = read_totals(spark, loc, DAY_SUMS, batch_id).unionByName(sums).where(F.col("day") < F.lit(is_open))
        if was_open is not None:  # days finished by now, and older ones that this batch adds to
            new, old = (finished.where(c) for c in (F.col("day") >= F.lit(was_open), F.col("day") < F.lit(was_open)))
            finished = new.unionByName(old.join(sums.select(*DAY), DAY, "left_semi"))
        commit_sums(sums, loc, batch_id, DAY, {"daily": _days(finished), "late": batch.where(~_on_time()), "clock": clock})
        batch.unpersist()

    run_available(rating_stream(spark, data_dir).writeStream.foreachBatch(refresh), f"{loc}/_checkpoint")
    finished = latest_per_key(read_part(spark, loc, "daily", DAILY), DAY)
    is_open = _first_open_day(read_part(spark, loc, "clock", CLOCK))
    return finished.unionByName(_days(read_totals(spark, loc, DAY_SUMS).where(F.col("day") >= F.lit(is_open))))


LISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
NEIGHBOURS = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("neighbour_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def recs_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep item-based top-10 lists current as ratings arrive.

    Each batch appends its events to the log, refits the split, cells and
    course neighbours on the whole log, and rewrites only the lists of learners
    whose inputs changed: learners with new events, and learners who rated a
    course whose neighbour list changed.  A learner whose list became empty
    gets an empty marker row.
    """
    loc = stream_location(spark, "item_lists", data_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log = read_part(spark, loc, "log", LEARNER_RATINGS, batch_id).drop("batch").unionByName(batch)
        data = training.from_ratings(log)
        neighbours = item_neighbours(data)
        before = read_part(spark, loc, "neighbours", NEIGHBOURS, batch_id)
        if before.isEmpty():
            # Everyone gets a first list, and no earlier one has to be emptied.
            lists = item_cf_recs(data.cells, neighbours)
        else:
            last = before.agg(F.max("batch")).first()[0]
            old = before.where(F.col("batch") == last).drop("batch")
            changed = old.exceptAll(neighbours).unionByName(neighbours.exceptAll(old)).select("course_id").distinct()
            affected = (
                batch.select("user_id")
                .unionByName(data.cells.join(changed, "course_id", "left_semi").select("user_id"))
                .distinct()
            )
            fresh = checkpointed(item_cf_recs(data.cells.join(affected, "user_id", "left_semi"), neighbours))
            markers = affected.join(fresh.select("user_id"), "user_id", "left_anti").select(
                "user_id",
                F.lit(None).cast("long").alias("course_id"),
                F.lit(None).cast("double").alias("score"),
                F.lit(None).cast("int").alias("rank"),
            )
            lists = fresh.unionByName(markers)
        commit_batch({"log": batch, "neighbours": neighbours, "lists": lists}, loc, batch_id)
        batch.unpersist()

    writer = rating_stream(spark, data_dir).writeStream.foreachBatch(refresh)
    run_available(writer, f"{loc}/_checkpoint")
    rows = read_part(spark, loc, "lists", LISTS)
    newest = rows.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return (
        rows.join(newest, ["user_id", "batch"])
        .where(F.col("course_id").isNotNull())
        .select("user_id", "course_id", "score", "rank")
    )

