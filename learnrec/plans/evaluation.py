"""Offline evaluation jobs: score recommendation lists against the test half.

Every job splits the rating log by time per learner (two thirds train), fits
its model on the training half only, recommends for every learner in one batch
and compares the lists with each test learner's distinct test courses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec import DEFAULT_NEIGHBOURS, DEFAULT_TOP_N
from learnrec.operators import recommend as rec
from learnrec.operators.evaluate import metrics, ratio, user_hits
from learnrec.operators.similarity import top_k_neighbours
from learnrec.plans import training
from learnrec.plans.clustering import SWEEP_RADII, course_audience_lists
from learnrec.plans.recommendations import item_lists, item_neighbours, recommend, user_lists
from learnrec.sources import tables
from learnrec.sources.store import checkpointed

SCORES = ("precision", "recall", "f1", "coverage")


def _scores(lists: DataFrame, data: training.TrainingData) -> DataFrame:
    return metrics(lists, data.train, data.test).select(*SCORES)


def eval_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return user_hits(item_lists(data), data.test)


def eval_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return metrics(item_lists(data), data.train, data.test).select("precision", "recall", "f1")


def eval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return metrics(item_lists(data), data.train, data.test).select(
        "n_recommended_courses", "n_training_courses", "coverage"
    )


def offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based lists of 5 with 20 neighbours, the project's own benchmark."""
    data = training.load(spark, data_dir)
    return _scores(item_lists(data, n=5), data)


def user_cf_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return _scores(user_lists(data), data)


def exclude_seen_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return _scores(item_lists(data, keep_seen=False), data)


def cluster_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return _scores(recommend(data, "cluster").drop("method"), data)


def cluster_radius_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the cluster lists for several Canopy radii."""
    data = training.load(spark, data_dir)
    rows = [_scores(recommend(data, "cluster", radius=r).drop("method"), data).select(F.lit(r).alias("radius"), *SCORES) for r in SWEEP_RADII]
    return reduce(DataFrame.unionByName, rows)


def cluster_audience_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the learners listed for each course, against those who rate it in the test half."""
    data = training.load(spark, data_dir)
    return metrics(course_audience_lists(data), data.train, data.test, "course_id", "user_id").select(*SCORES)


def random_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir, random=True)
    return _scores(item_lists(data), data)


def neighbour_count_sweep(
    spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (5, 10, 20, 40)
) -> DataFrame:
    """Item-based accuracy for several neighbour counts.

    The neighbour lists are ranked once for the largest count; a smaller count
    keeps a prefix of the same ranking, so one similarity pass serves all.
    """
    data = training.load(spark, data_dir)
    widest = item_neighbours(data, max(counts))
    out = None
    for k in counts:
        lists = rec.item_cf_recs(data.cells, widest.where(F.col("rank") <= k), k, DEFAULT_TOP_N)
        row = _scores(lists, data).select(F.lit(k).cast("int").alias("k"), *SCORES)
        out = row if out is None else out.unionByName(row)
    return out


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    out = None
    for method in ("item", "user", "cluster"):
        lists = recommend(data, method, n=DEFAULT_TOP_N, k=DEFAULT_NEIGHBOURS).drop("method")
        row = _scores(lists, data).select(F.lit(method).alias("method"), *SCORES)
        out = row if out is None else out.unionByName(row)
    return out


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward test of item-based lists: train on all years before, test on each year's ratings.

    The log is read once.  Ratings are summed for each (learner, course, year), and
    each sum counts towards all later test years.  Each test year has a model of its own,
    and all of them are fitted and scored together.  Undated ratings are left out.
    """
    dated = tables.ratings(spark, data_dir).where(F.col("rated_at").isNotNull()).withColumn("year", F.year("rated_at"))
    sums = checkpointed(dated.groupBy("user_id", "course_id", "year").agg(F.sum("rating").alias("total"), F.count("*").alias("n")))
    years = sorted(row["year"] for row in sums.select("year").distinct().collect())[1:]
    later = F.explode(F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y > F.col("year")))
    cells = sums.select("user_id", "course_id", "total", "n", later.alias("test_year")).groupBy("test_year", "user_id", "course_id")
    cells = checkpointed(cells.agg((F.sum("total") / F.sum("n")).alias("rating")))
    test = sums.where(F.col("year").isin(years)).select(F.col("year").alias("test_year"), "user_id", "course_id")

    neighbours = checkpointed(top_k_neighbours(cells, "course_id", "user_id", DEFAULT_NEIGHBOURS, apart="test_year"))
    served = checkpointed(cells.join(test.select("test_year", "user_id").distinct(), ["test_year", "user_id"], "left_semi"))
    recs = checkpointed(rec.item_cf_recs(served, neighbours, apart="test_year"))
    hits = user_hits(recs, test, apart="test_year").groupBy(F.col("test_year").alias("year")).agg(
        F.count("*").alias("n_users"), *(F.sum(c).alias(c) for c in ("n_hits", "n_recommended", "n_test"))
    )
    courses = lambda rows, name: rows.groupBy(F.col("test_year").alias("year")).agg(F.count_distinct("course_id").alias(name))
    every = hits.join(courses(recs, "listed"), "year", "left").join(courses(cells, "trained"), "year", "left")
    measured = every.select("*", ratio("n_hits", "n_recommended").alias("precision"), ratio("n_hits", "n_test").alias("recall"))
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return measured.select("year", "n_users", "precision", "recall", f1.alias("f1"), ratio("listed", "trained").alias("coverage"))
