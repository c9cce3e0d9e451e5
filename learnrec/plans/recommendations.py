"""Recommendation jobs over a data folder's rating log.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  All models
fit on the ordered training half (the earliest two thirds of every learner's
rows) and use 20 neighbours and lists of 10 unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec import DEFAULT_NEIGHBOURS, DEFAULT_TOP_N
from learnrec.operators import recommend as rec
from learnrec.operators.matrix import item_rating_stats, rating_cells, transpose
from learnrec.operators.similarity import cosine_all_pairs, cosine_to_constant, nearest_profiles, top_k_neighbours
from learnrec.operators.split import split_ordered, split_random
from learnrec.plans import training
from learnrec.plans.clustering import COVER_RADIUS, learner_cluster_lists
from learnrec.sources import tables
from learnrec.sources.store import keyed_location, latest_committed, read_committed, write_committed

K = DEFAULT_NEIGHBOURS
N = DEFAULT_TOP_N


def item_neighbours(data: training.TrainingData, k: int = K) -> DataFrame:
    """Top-``k`` course neighbours, checkpointed because every list reuses them."""
    return top_k_neighbours(data.cells, "course_id", "user_id", k).checkpoint(eager=True)


def user_neighbours(data: training.TrainingData, k: int = K) -> DataFrame:
    """Top-``k`` learner neighbours, checkpointed for reuse."""
    return nearest_profiles(data.cells, "user_id", "course_id", k, neighbour_col="other_id").checkpoint(eager=True)


def item_lists(data: training.TrainingData, k: int = K, n: int = N, **options) -> DataFrame:
    return rec.item_cf_recs(data.cells, item_neighbours(data, k), k, n, **options)


def user_lists(data: training.TrainingData, k: int = K, n: int = N, **options) -> DataFrame:
    return rec.user_cf_recs(data.cells, user_neighbours(data, k), k, n, **options)


# -- splits and matrices ---------------------------------------------------


def split_ordered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ordered(tables.ratings(spark, data_dir))


def split_course_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the earliest two thirds of each course's ratings as training rows."""
    order = [F.col("rated_at").asc_nulls_last(), F.col("user_id"), F.col("rating"), F.col("logged_at")]
    return split_ordered(tables.ratings(spark, data_dir), user_col="course_id", order=order)


def split_random_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_random(tables.ratings(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_cells(tables.ratings(spark, data_dir))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return transpose(rating_cells(tables.ratings(spark, data_dir)), "user_id", "course_id")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    names = tables.learner_names(spark, data_dir)
    return data.cells.join(names, "user_id", "left_semi").select("user_id", "course_id", "rating")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_rating_stats(training.load(spark, data_dir).cells)


# -- similarity -------------------------------------------------------------


def course_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return cosine_all_pairs(data.cells, "course_id", "user_id", "other_id")


def learner_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    return cosine_all_pairs(data.cells, "user_id", "course_id", "other_id")


def cold_profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cosine_to_constant(training.load(spark, data_dir).cells, "user_id", "course_id")


def course_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_neighbours(training.load(spark, data_dir)).select(
        "course_id", "neighbour_id", "similarity", "rank"
    )


def similar_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog course's neighbours that are in the catalog, with titles."""
    data = training.load(spark, data_dir)
    meta = tables.course_meta(spark, data_dir)
    nb = item_neighbours(data).join(meta.select("course_id"), "course_id", "left_semi")
    titles = meta.select(
        F.col("course_id").alias("neighbour_id"), "name", "institution"
    )
    return nb.join(titles, "neighbour_id").select(
        "course_id", "rank", "neighbour_id", "similarity", "name", "institution"
    )


def similar_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named learner's neighbours with the neighbours' names."""
    data = training.load(spark, data_dir)
    names = tables.learner_names(spark, data_dir)
    nb = user_neighbours(data).join(names.select("user_id"), "user_id", "left_semi")
    peer_names = names.select(F.col("user_id").alias("other_id"), "reviewer")
    return nb.join(peer_names, "other_id", "left").select(
        "user_id", "rank", "other_id", "similarity", "reviewer"
    )


# -- lists ------------------------------------------------------------------


def item_cf_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_lists(training.load(spark, data_dir))


def user_cf_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_lists(training.load(spark, data_dir))


def padded_item_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_lists(training.load(spark, data_dir), pad=True)


def unseen_item_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_lists(training.load(spark, data_dir), keep_seen=False)


def unseen_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based lists without the courses that the learner rated in training."""
    return user_lists(training.load(spark, data_dir), keep_seen=False)


def cold_start_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    names = tables.learner_names(spark, data_dir)
    cold = names.select("user_id").join(data.train.select("user_id"), "user_id", "left_anti")
    return rec.cold_start_recs(data.cells, item_neighbours(data), cold)


def recommend(
    data: training.TrainingData,
    method: str,
    n: int = N,
    k: int = K,
    users: DataFrame | None = None,
    radius: float = COVER_RADIUS,
    keep_seen: bool = True,
) -> DataFrame:
    """One entry point: ``method`` is 'item', 'user' or 'cluster'.

    ``k`` is the number of neighbours of the first two, ``radius`` the Canopy radius of the
    third.  Without ``keep_seen``, courses that a learner has a cell for are left out.

    With ``users`` (``user_id``, repeats and nulls allowed) only these learners are
    scored, each once; the model is still fitted on everyone's ratings.
    """
    asked = None if users is None else users.select("user_id").distinct()
    of_users = lambda rows: rows if asked is None else rows.join(asked, "user_id", "left_semi")
    if method == "item":
        lists = rec.item_cf_recs(of_users(data.cells), item_neighbours(data, k), k, n, keep_seen)
    elif method == "user":
        lists = rec.user_cf_recs(data.cells, of_users(user_neighbours(data, k)), k, n, keep_seen)
    elif method == "cluster":
        lists = of_users(learner_cluster_lists(data, n, radius, keep_seen))
    else:
        raise ValueError(f"unknown method {method!r}; use 'item', 'user' or 'cluster'")
    return lists.select(F.lit(method).alias("method"), "user_id", "course_id", "score", "rank")


def recs_for_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based lists for the learners in the request table, however often they ask.

    Requested learners without training ratings get no list; their ids are published
    as the table that ``unserved_requests`` returns.
    """
    data = training.load(spark, data_dir)
    asked = tables.learner_requests(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    unserved = asked.join(data.cells.select("user_id"), "user_id", "left_anti")
    write_committed(unserved, keyed_location(spark, "unserved_requests", data_dir))
    return recommend(data, "item", users=asked).drop("method")


def unserved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested learners whom the newest run could not serve, and whether the dictionary knows them."""
    location = keyed_location(spark, "unserved_requests", data_dir)
    if latest_committed(spark, location) is None:
        recs_for_learners(spark, data_dir)
    names = tables.learner_names(spark, data_dir).select("user_id", F.lit(True).alias("known"))
    unserved = read_committed(spark, location).join(names, "user_id", "left")
    return unserved.select("user_id", F.coalesce("known", F.lit(False)).alias("is_known"))


def recommend_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    out = None
    for method in ("item", "user", "cluster"):
        lists = recommend(data, method)
        out = lists if out is None else out.unionByName(lists)
    return out


# -- stored neighbour table ---------------------------------------------------


def neighbour_cache_location(spark: SparkSession, data_dir: str) -> str:
    return keyed_location(spark, "course_neighbours", data_dir)


def _publish_neighbours(data: training.TrainingData, location: str) -> str:
    table = item_neighbours(data).select("course_id", "neighbour_id", "similarity", "rank")
    return write_committed(table.repartition("course_id").sortWithinPartitions("course_id", "rank"), location)


def similarity_cache_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course neighbour table and publish it as one committed version."""
    location = neighbour_cache_location(spark, data_dir)
    return spark.read.parquet(_publish_neighbours(training.load(spark, data_dir), location))


def item_cf_recs_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based lists that reuse the published neighbour table, or publish it first if there is none."""
    location = neighbour_cache_location(spark, data_dir)
    data = training.load(spark, data_dir)
    if latest_committed(spark, location) is None:
        _publish_neighbours(data, location)
    return rec.item_cf_recs(data.cells, read_committed(spark, location))
