"""Clustering jobs: Canopy centres, k-means labels and cluster-popularity lists.

Learners are clustered by their training cells (vectors over courses, absent
cells 0) with Canopy radius 6 and at most 100 centres, then k-means from those
centres.  The transposed job clusters courses by their raters the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec import DEFAULT_TOP_N
from learnrec.operators import cluster as cl
from learnrec.plans import training

COVER_RADIUS = 6.0
LOOSE_RADIUS = 6.5
MAX_CENTRES = 100
SWEEP_RADII = (3.0, 6.0, 9.0, 12.0)


def fit(cells: DataFrame, entity: str, feature: str, radius: float = COVER_RADIUS):
    """Canopy then k-means over ``cells`` viewed as ``entity`` x ``feature``.

    The centre matrix is broadcast when ``k x features`` passes the size check
    (one pass over the points per round); otherwise the rounds run as joins.
    """
    points = cl.long_form(cells, entity, feature)
    norms = cl.point_norms(points)
    rows, dims = _rows(points, norms)
    if rows is None:
        seeds = cl.canopy(points, norms, radius, MAX_CENTRES)
        return points, norms, seeds, cl.kmeans(points, norms, seeds.vectors, len(seeds.centres))
    centres, initial, capped = cl.canopy_broadcast(rows, dims, radius, MAX_CENTRES)
    seeds = cl.CanopyResult(centres, cl.cells_of(points, [(cid, e) for cid, e, _, _ in centres]).drop("e"), capped)
    threshold = 1e-4 * cl.mean_feature_variance(points, norms.count())
    labels, _, rounds = cl.kmeans_broadcast(rows, initial, threshold)
    return points, norms, seeds, cl.KMeansResult(labels, None, len(centres), rounds)


def _rows(points: DataFrame, norms: DataFrame) -> tuple[DataFrame | None, int]:
    """One row per point and the number of features; no rows if centres are too large to broadcast."""
    slots = cl.feature_slots(points)
    dims = slots.count()
    return (cl.sparse_rows(points, norms, slots) if cl.fits_dense(MAX_CENTRES, dims) else None), dims


def _canopy(points: DataFrame, norms: DataFrame, radii: tuple[float, ...]) -> list[tuple[list[tuple], bool]]:
    """For each radius the Canopy centres, and whether the limit stopped the search."""
    rows, dims = _rows(points, norms)
    if rows is not None:
        return [(found, capped) for found, _, capped in (cl.canopy_broadcast(rows, dims, r, MAX_CENTRES) for r in radii)]
    return [(x.centres, x.capped) for x in (cl.canopy(points, norms, r, MAX_CENTRES) for r in radii)]


def learner_cluster_lists(
    data: training.TrainingData, n: int = DEFAULT_TOP_N, radius: float = COVER_RADIUS, keep_seen: bool = True
) -> DataFrame:
    """Every learner's list: the most popular courses of their k-means cluster."""
    _, _, _, model = fit(data.cells, "user_id", "course_id", radius)
    if not keep_seen:
        return cl.unseen_member_lists(data.cells, model.labels, "user_id", "course_id", n)
    popular = cl.cluster_popularity(data.cells, model.labels, "user_id", "course_id", n)
    return cl.member_lists(model.labels, popular, "user_id", "course_id")


def canopy_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    points = cl.long_form(data.cells, "user_id", "course_id")
    [(centres, _)] = _canopy(points, cl.point_norms(points), (COVER_RADIUS,))
    rows = [(cid, e, n) for cid, e, _, n in centres]
    return spark.createDataFrame(rows, "cluster_id int, centre_id bigint, n_covered bigint")


def radius_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """All learners within the loose radius of every Canopy centre."""
    data = training.load(spark, data_dir)
    points = cl.long_form(data.cells, "user_id", "course_id")
    norms = cl.point_norms(points)
    seeds = cl.canopy(points, norms, COVER_RADIUS, MAX_CENTRES)
    listed = [(cid, e, n2) for cid, e, n2, _ in seeds.centres]
    dist = cl.distances_to_centres(points, norms, seeds.vectors, listed, LOOSE_RADIUS)
    return dist.where(F.col("distance") <= LOOSE_RADIUS).select(
        "cluster_id", F.col("centre").alias("centre_id"), F.col("e").alias("user_id"), "distance"
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training.load(spark, data_dir)
    _, _, _, model = fit(data.cells, "user_id", "course_id")
    return model.labels.select(F.col("e").alias("user_id"), "cluster_id")


def cluster_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return learner_cluster_lists(training.load(spark, data_dir))


def cluster_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_audience_lists(training.load(spark, data_dir))


def course_audience_lists(data: training.TrainingData) -> DataFrame:
    """Cluster courses by their raters; list each course's 10 likeliest learners."""
    _, _, _, model = fit(data.cells, "course_id", "user_id")
    popular = cl.cluster_popularity(data.cells, model.labels, "course_id", "user_id", DEFAULT_TOP_N)
    return cl.member_lists(model.labels, popular, "course_id", "user_id")


def cluster_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and within-cluster squared distance of every cluster, empty ones too."""
    data = training.load(spark, data_dir)
    _, _, _, model = fit(data.cells, "user_id", "course_id")
    per_cluster = model.labels.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum(F.greatest("d2", F.lit(0.0))).alias("sse")
    )
    every = spark.range(model.k).select(F.col("id").cast("int").alias("cluster_id"))
    return every.join(per_cluster, "cluster_id", "left").select(
        F.col("cluster_id").cast("int"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )


def canopy_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of Canopy centres for several radii, and whether the cap stopped it."""
    data = training.load(spark, data_dir)
    points = cl.long_form(data.cells, "user_id", "course_id")
    norms = cl.point_norms(points)
    found = _canopy(points, norms, SWEEP_RADII)
    rows = [(float(radius), len(centres), bool(capped)) for radius, (centres, capped) in zip(SWEEP_RADII, found)]
    return spark.createDataFrame(rows, "radius double, n_centres int, capped boolean")
