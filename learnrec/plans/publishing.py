"""Jobs that publish finished recommendation lists together with what they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.operators.evaluate import metrics
from learnrec.plans import training
from learnrec.plans.evaluation import SCORES, model_comparison
from learnrec.plans.preparation import prepare_outputs
from learnrec.plans.recommendations import item_lists, recommend
from learnrec.sources import tables
from learnrec.sources.store import checkpointed, keyed_location, read_committed, write_committed_set

METHODS = ("item", "user", "cluster")


def _by_learner(lists: DataFrame) -> DataFrame:
    return lists.repartition("user_id").sortWithinPartitions("user_id", "rank")


def best_method(measures: DataFrame) -> str:
    """The method with the highest F1 to 9 decimals; ties go to the earlier one of ``METHODS``."""
    f1 = {r["method"]: round(r["f1"], 9) for r in measures.collect()}
    return max(METHODS, key=f1.__getitem__)


def best_model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the most accurate recommender on the whole rating log and publish new courses for every learner.

    The measures of all methods and the lists are committed together, so a stop
    leaves the lists of the last complete run.
    """
    measures = checkpointed(model_comparison(spark, data_dir))
    data = training.whole_log(tables.ratings(spark, data_dir))
    lists = recommend(data, best_method(measures), keep_seen=False)
    location = keyed_location(spark, "best_model", data_dir)
    write_committed_set({"measures": measures, "lists": _by_learner(lists)}, location)
    return read_committed(spark, location, part="lists", schema=lists.schema)


def recs_from_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """From scraped reviews to item-based lists, with names and titles.

    The four prepared tables, the lists and their accuracy on each reviewer's later
    third of ratings are committed together.
    """
    prepared = prepare_outputs(tables.course_reviews(spark, data_dir), tables.course_listing(spark, data_dir))
    prepared["ratings"] = checkpointed(prepared["ratings"])
    order = [F.col(c).asc_nulls_last() for c in ("reviewed_at", "course_id", "rating")]
    data = training.from_ratings(prepared["ratings"], order=order)
    found = checkpointed(item_lists(data))

    slugs = prepared["reviews"].select("course_id", "course_idname").distinct()
    titles = prepared["catalog"].groupBy("course_id").agg(F.min("name").alias("name"))
    named = found.join(prepared["users"], "user_id").join(slugs, "course_id").join(titles, "course_id", "left")
    lists = named.select("user_id", "reviewer", "rank", "course_id", "course_idname", "score", "name")
    measures = metrics(found, data.train, data.test).select(*SCORES)
    location = keyed_location(spark, "recs_from_raw_reviews", data_dir)
    write_committed_set({**prepared, "measures": measures, "lists": _by_learner(lists)}, location)
    return read_committed(spark, location, part="lists", schema=lists.schema)
