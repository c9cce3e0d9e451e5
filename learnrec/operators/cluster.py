"""Canopy-seeded k-means over sparse rating vectors, in long form.

Points are the rows of a long-form matrix ``(entity, feature, value)`` with
absent cells 0: learners over courses, or courses over learners for the
transposed view.  Centres are long-form tables ``(cluster_id, feature,
value)``.  Squared distances use ``|p|^2 + |c|^2 - 2 p.c``, where the dot
products are a join on the feature, so no dense vector is ever built.
Distances are compared after rounding to 9 decimals; ties go to the lower
cluster id.

Canopy picks the lowest uncovered id as a centre and covers every uncovered
point within the radius (itself included).  A point's fate depends only on
lower-id centres, so the loop works in batches: the lowest ``batch_size``
uncovered points are compared with each other, centres are chosen greedily among
them, and one distributed pass removes everything they cover.  Only ids, norms
and the dot products within a batch reach the Spark driver, however many
features a point has.

k-means starts from the Canopy centres and runs Lloyd rounds: assign each
point to its nearest centre, move each centre to its members' mean (an empty
cluster keeps its centre), stop when the summed squared shift is at most
``1e-4`` times the mean per-feature variance of the points, or after 300
rounds; final labels are the nearest final centres.  Each round only moves
``k`` centre norms and cluster sizes through the Spark driver, and the centres
and labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrec.operators.positions import top_n_per_group

DIST_DECIMALS = 9


def long_form(cells: DataFrame, entity: str, feature: str, value: str = "rating") -> DataFrame:
    """``(e, f, v)`` with generic names, checkpointed for the loops below."""
    return cells.select(
        F.col(entity).cast("long").alias("e"),
        F.col(feature).cast("long").alias("f"),
        F.col(value).cast("double").alias("v"),
    ).checkpoint(eager=True)


def point_norms(points: DataFrame) -> DataFrame:
    return points.groupBy("e").agg(F.sum(F.col("v") * F.col("v")).alias("n2")).checkpoint(eager=True)


def _distance(d2):
    return F.round(F.sqrt(F.greatest(d2, F.lit(0.0))), DIST_DECIMALS)


def _near_pairs(points: DataFrame, batch: list, radius: float) -> set:
    """Pairs ``(lower id, higher id)`` of the points in ``batch`` within ``radius``; only dot products are collected."""
    cells = cells_of(points, [(0, r["e"]) for r in batch])
    other = cells.select("f", F.col("e").alias("e2"), F.col("cv").alias("cv2"))
    dots = cells.join(other, "f").where(F.col("e") < F.col("e2")).groupBy("e", "e2").agg(F.sum(F.col("cv") * F.col("cv2")).alias("dot"))
    dot = {(r["e"], r["e2"]): r["dot"] for r in dots.collect()}
    pairs = ((a, b) for i, a in enumerate(batch) for b in batch[i + 1 :])
    squares = {(a["e"], b["e"]): a["n2"] + b["n2"] - 2 * dot.get((a["e"], b["e"]), 0.0) for a, b in pairs}
    return {pair for pair, d2 in squares.items() if round(math.sqrt(max(d2, 0.0)), DIST_DECIMALS) <= radius}


def cells_of(points: DataFrame, chosen: list[tuple]) -> DataFrame:
    """``(e, cluster_id, f, cv)``: the cells of the ``(cluster_id, e)`` in ``chosen``, a bounded list."""
    listed = points.sparkSession.createDataFrame(chosen, "cluster_id int, e long")
    return points.join(F.broadcast(listed), "e").select("e", "cluster_id", "f", F.col("v").alias("cv"))


def _centre_list(centres):
    """A literal array of ``(cluster_id, centre entity, centre norm)`` structs."""
    return F.array(
        *[
            F.struct(
                F.lit(cid).cast("int").alias("cluster_id"),
                F.lit(e).cast("long").alias("centre"),
                F.lit(float(n2)).alias("cn2"),
            )
            for cid, e, n2 in centres
        ]
    )


def distances_to_centres(
    points: DataFrame, norms: DataFrame, centre_cells: DataFrame, centres: list[tuple], radius: float
) -> DataFrame:
    """``(e, cluster_id, centre, distance)`` for every point-centre pair that can lie within ``radius``.

    ``centres`` is a bounded list of ``(cluster_id, centre entity, |c|^2)``.
    A pair sharing a feature comes from the join on the feature.  A pair
    sharing nothing is at distance ``sqrt(|p|^2 + |c|^2)``, so only points
    with ``|p|^2 <= radius^2 - min |c|^2`` are paired with every centre; the
    other points never meet the centres they share nothing with.  Callers
    filter on ``distance <= radius``.
    """
    dots = (
        points.join(centre_cells, "f")
        .groupBy("e", "cluster_id")
        .agg(F.sum(F.col("v") * F.col("cv")).alias("dot"))
    )
    info = _centre_list(centres)
    smallest = min(n2 for _, _, n2 in centres)
    reach = radius * radius - smallest + 1e-6
    sharing = dots.join(norms, "e").select("e", "n2", "cluster_id", "dot")
    near_origin = norms.where(F.col("n2") <= reach).select(
        "e", "n2", F.explode(info).alias("c")
    ).select("e", "n2", F.col("c.cluster_id").alias("cluster_id"), F.lit(0.0).alias("dot"))
    pairs = (
        sharing.unionByName(near_origin)
        .groupBy("e", "n2", "cluster_id")
        .agg(F.max("dot").alias("dot"))
    )
    lookup = F.explode(info).alias("c")
    centre_info = norms.sparkSession.range(1).select(lookup).select("c.cluster_id", "c.centre", "c.cn2")
    d2 = F.col("n2") + F.col("cn2") - 2 * F.col("dot")
    return pairs.join(F.broadcast(centre_info), "cluster_id").select(
        "e",
        "cluster_id",
        "centre",
        F.when(F.col("e") == F.col("centre"), F.lit(0.0)).otherwise(_distance(d2)).alias("distance"),
    )


@dataclass
class CanopyResult:
    centres: list[tuple]  # (cluster_id, centre entity, |c|^2, n_covered)
    vectors: DataFrame  # (cluster_id, f, cv)
    capped: bool


def canopy(
    points: DataFrame,
    norms: DataFrame,
    radius: float,
    max_centres: int = 100,
    batch_size: int = 128,
) -> CanopyResult:
    """Canopy centres over long-form ``points`` with norms ``(e, n2)``."""
    remaining = norms
    centres: list[tuple] = []
    covered_counts: dict = {}
    while len(centres) < max_centres:
        batch_rows = remaining.orderBy("e").limit(batch_size).collect()
        if not batch_rows:
            break
        near = _near_pairs(points, batch_rows, radius)
        fresh = []
        for r in batch_rows:
            if len(centres) + len(fresh) >= max_centres:
                break
            if any((e, r["e"]) in near for _, e, _ in fresh):
                continue
            fresh.append((len(centres) + len(fresh), r["e"], r["n2"]))
        centre_cells = cells_of(points, [(cid, e) for cid, e, _ in fresh]).drop("e")
        dist = distances_to_centres(
            points.join(remaining.select("e"), "e", "left_semi"), remaining, centre_cells, fresh, radius
        )
        first = dist.where(F.col("distance") <= radius).groupBy("e").agg(F.min("cluster_id").alias("cluster_id"))
        first = first.checkpoint(eager=True)
        for r in first.groupBy("cluster_id").count().collect():
            covered_counts[r["cluster_id"]] = r["count"]
        centres += fresh
        remaining = remaining.join(first, "e", "left_anti").checkpoint(eager=True)
    capped = len(centres) >= max_centres and not remaining.isEmpty()
    vectors = cells_of(points, [(cid, e) for cid, e, _ in centres]).drop("e")
    return CanopyResult(
        [(cid, e, n2, covered_counts.get(cid, 0)) for cid, e, n2 in centres], vectors, capped
    )


def _norm_map(centres: DataFrame) -> dict:
    return {
        r["cluster_id"]: r["cn2"]
        for r in centres.groupBy("cluster_id").agg(F.sum(F.col("cv") * F.col("cv")).alias("cn2")).collect()
    }


def assign(points: DataFrame, norms: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Nearest centre of every point: ``(e, cluster_id, d2)``.

    Candidates are the centres sharing a feature with the point plus the centre
    of smallest norm, which is the nearest of all centres sharing nothing.
    """
    cn2 = _norm_map(centres)
    all_norms = {cid: cn2.get(cid, 0.0) for cid in range(k)}
    smallest = min(all_norms, key=lambda cid: (all_norms[cid], cid))
    norm_of = F.create_map(*[x for cid, n in all_norms.items() for x in (F.lit(cid), F.lit(float(n)))])
    dots = (
        points.join(centres, "f")
        .groupBy("e", "cluster_id")
        .agg(F.sum(F.col("v") * F.col("cv")).alias("dot"))
    )
    fallback = norms.select("e", F.lit(smallest).cast("int").alias("cluster_id"), F.lit(0.0).alias("dot"))
    candidates = dots.unionByName(fallback).join(norms, "e")
    d2 = F.col("n2") + F.element_at(norm_of, F.col("cluster_id")) - 2 * F.col("dot")
    scored = candidates.select("e", "cluster_id", d2.alias("d2"))
    best = scored.groupBy("e").agg(
        F.min_by(
            F.struct("cluster_id", "d2"), F.struct(_distance(F.col("d2")).alias("d"), F.col("cluster_id"))
        ).alias("b")
    )
    return best.select("e", "b.cluster_id", "b.d2")


def _update(points: DataFrame, labels: DataFrame, centres: DataFrame, sizes: dict) -> DataFrame:
    size_of = F.create_map(*[x for cid, n in sizes.items() for x in (F.lit(cid), F.lit(float(n)))])
    moved = (
        points.join(labels.select("e", "cluster_id"), "e")
        .groupBy("cluster_id", "f")
        .agg(F.sum("v").alias("s"))
        .select("cluster_id", "f", (F.col("s") / F.element_at(size_of, F.col("cluster_id"))).alias("cv"))
    )
    kept = centres.where(~F.col("cluster_id").isin(list(sizes)))
    return moved.unionByName(kept)


def _shift(old: DataFrame, new: DataFrame) -> float:
    joined = old.withColumnRenamed("cv", "old").join(new, ["cluster_id", "f"], "full")
    diff = F.coalesce(F.col("cv"), F.lit(0.0)) - F.coalesce(F.col("old"), F.lit(0.0))
    return joined.agg(F.sum(diff * diff).alias("s")).first()["s"] or 0.0


def mean_feature_variance(points: DataFrame, n_points: int) -> float:
    """Mean over features of the population variance, absent cells counting 0."""
    row = (
        points.groupBy("f")
        .agg(F.sum("v").alias("s1"), F.sum(F.col("v") * F.col("v")).alias("s2"))
        .agg(
            F.sum(F.col("s2") / n_points - (F.col("s1") / n_points) ** 2).alias("total"),
            F.count(F.lit(1)).alias("d"),
        )
        .first()
    )
    return (row["total"] or 0.0) / row["d"] if row["d"] else 0.0


@dataclass
class KMeansResult:
    labels: DataFrame  # (e, cluster_id, d2)
    centres: DataFrame  # (cluster_id, f, cv)
    k: int
    rounds: int


def kmeans(
    points: DataFrame,
    norms: DataFrame,
    initial: DataFrame,
    k: int,
    max_rounds: int = 300,
    tol: float = 1e-4,
) -> KMeansResult:
    """Lloyd's k-means from the given centres (see the module docstring)."""
    n_points = norms.count()
    threshold = tol * mean_feature_variance(points, n_points)
    centres = initial.checkpoint(eager=True)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        labels = assign(points, norms, centres, k).checkpoint(eager=True)
        sizes = {r["cluster_id"]: r["count"] for r in labels.groupBy("cluster_id").count().collect()}
        moved = _update(points, labels, centres, sizes).checkpoint(eager=True)
        shift = _shift(centres, moved)
        centres = moved
        if shift <= threshold:
            break
    labels = assign(points, norms, centres, k).checkpoint(eager=True)
    return KMeansResult(labels, centres, k, rounds)


def cluster_popularity(
    cells: DataFrame, labels: DataFrame, entity: str, item: str, n: int, value: str = "rating"
) -> DataFrame:
    """Per cluster: the ``n`` items with the highest member mean (absent = 0).

    Output ``(cluster_id, item, score, rank)``; only positive scores.
    """
    return top_n_per_group(
        _popularity(cells, labels, entity, item, value),
        ["cluster_id"],
        [F.round("score", DIST_DECIMALS).desc(), F.col(item).asc()],
        n,
    )


def _popularity(cells: DataFrame, labels: DataFrame, entity: str, item: str, value: str) -> DataFrame:
    """``(cluster_id, item, score)``: positive member means."""
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_size"))
    member = labels.select(F.col("e").alias(entity), "cluster_id")
    sums = cells.join(member, entity).groupBy("cluster_id", item).agg(F.sum(value).alias("_sum"))
    scores = sums.join(sizes, "cluster_id").select(
        "cluster_id", item, (F.col("_sum") / F.col("_size")).alias("score")
    )
    return scores.where(F.col("score") > 0)


def unseen_member_lists(
    cells: DataFrame, labels: DataFrame, entity: str, item: str, n: int, value: str = "rating"
) -> DataFrame:
    """Each member's ``n`` most popular items of its cluster among those it has no cell for.

    A member with ``s`` cells finds them in the first ``n + s`` places of its cluster's
    ranking, so it meets only these places, and the work grows with the cells.
    """
    by_score = [F.round("score", DIST_DECIMALS).desc(), F.col(item).asc()]
    place = F.row_number().over(Window.partitionBy("cluster_id").orderBy(*by_score))
    ranking = _popularity(cells, labels, entity, item, value).withColumn("place", place)
    reach = cells.groupBy(entity).agg(F.explode(F.sequence(F.lit(1), (F.count("*") + n).cast("int"))).alias("place"))
    places = reach.join(labels.select(F.col("e").alias(entity), "cluster_id"), entity)
    unseen = places.join(ranking, ["cluster_id", "place"]).join(cells.select(entity, item), [entity, item], "left_anti")
    return top_n_per_group(unseen.select(entity, item, "score"), [entity], by_score, n)


def member_lists(labels: DataFrame, popular: DataFrame, entity: str, item: str) -> DataFrame:
    """Give every member its cluster's list.

    The lists hold at most ``n`` rows per cluster and the number of clusters is
    capped, so they are broadcast; a cluster holding most members adds no skew.
    """
    return (
        labels.select(F.col("e").alias(entity), "cluster_id")
        .join(F.broadcast(popular), "cluster_id")
        .select(entity, item, "score", "rank")
    )


# -- k-means with broadcast centres --------------------------------------------
#
# When the centre matrix (k x features) is small enough to broadcast, every
# Lloyd round is one pass over the points: each task computes its points'
# nearest centres with NumPy against the broadcast matrix and emits only its
# per-cluster partial sums, which Spark adds up.  Canopy works the same way.  Only the k x features matrix
# comes back to the Spark driver.  Larger matrices use ``kmeans`` above.

DENSE_CENTRE_LIMIT = 32_000_000
_CHUNK = 2_048


def fits_dense(k: int, n_features: int) -> bool:
    return k * n_features <= DENSE_CENTRE_LIMIT


def feature_slots(points: DataFrame) -> DataFrame:
    """``(f, slot)``: 0-based positions of the distinct features."""
    from learnrec.operators.positions import global_row_index

    return global_row_index(points.select("f").distinct(), [F.col("f").asc()], "slot")


def sparse_rows(points: DataFrame, norms: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per point: ``(e, ks, vs, n2)`` with feature slots and values."""
    return (
        points.join(slots, "f")
        .groupBy("e")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("slot").cast("int").alias("k"), F.col("v")))).alias("kv"))
        .join(norms, "e")
        .select("e", F.col("kv.k").alias("ks"), F.col("kv.v").alias("vs"), "n2")
        .checkpoint(eager=True)
    )


def _pieces(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK):
            yield batch.slice(start, _CHUNK)


def _by_feature(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.ascontiguousarray(centres.T), (centres * centres).sum(axis=1)


def squared_distances(rows: pa.RecordBatch, centres: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Squared distances of points to ``centres`` (features x k) with squared ``norms``, then the point, feature and value of each cell."""
    lengths = rows.column("ks").value_lengths().to_numpy().astype(np.int64)
    keys, vals = (rows.column(c).flatten().to_numpy() for c in ("ks", "vs"))
    starts, dots = np.cumsum(lengths) - lengths, np.zeros((len(lengths), centres.shape[1]))
    # Points with equally many cells form a matrix, and their products need no pass for each cell.
    for n in np.unique(lengths):
        points = np.flatnonzero(lengths == n)
        cells = starts[points][:, None] + np.arange(n)
        dots[points] = np.matmul(vals[cells][:, None, :], centres[keys[cells]])[:, 0]
    d2 = rows.column("n2").to_numpy()[:, None] + norms[None, :] - 2 * dots
    return d2, np.repeat(np.arange(len(lengths)), lengths), keys, vals


def nearest(rows: pa.RecordBatch, centres: np.ndarray, norms: np.ndarray):
    """Nearest centre (ties to the lower id) and squared distance per point, and its cells."""
    d2, owner, keys, vals = squared_distances(rows, centres, norms)
    label = np.argmin(np.round(np.sqrt(np.maximum(d2, 0.0)), DIST_DECIMALS), axis=1)
    return label, d2[np.arange(len(label)), label], owner, keys, vals


def canopy_broadcast(
    rows: DataFrame, dims: int, radius: float, max_centres: int = 100, batch_size: int = 128
) -> tuple[list[tuple], np.ndarray, bool]:
    """As ``canopy``, over ``sparse_rows``: the centres, their k x features matrix, and whether the limit stopped it.

    Whether a point is covered follows from the centres alone, so a batch is one pass over
    the points that stores nothing.
    """
    sc = rows.sparkSession.sparkContext

    def first_cover(centres: np.ndarray) -> DataFrame:
        """``rows`` with the first centre within the radius as ``cover``, -1 if there is none."""
        shared = sc.broadcast(centres)

        def look(batches):
            c, norms = _by_feature(shared.value)
            for chunk in _pieces(batches):
                cover = np.full(chunk.num_rows, -1)
                if len(norms):
                    near = np.round(np.sqrt(np.maximum(squared_distances(chunk, c, norms)[0], 0.0)), DIST_DECIMALS) <= radius
                    cover = np.where(near.any(axis=1), near.argmax(axis=1), -1)
                yield chunk.append_column("cover", pa.array(cover.astype(np.int32)))

        return rows.mapInArrow(look, "e long, ks array<int>, vs array<double>, n2 double, cover int")

    chosen, found = np.zeros((0, dims)), []
    while len(found) < max_centres:
        batch = first_cover(chosen).where("cover < 0").orderBy("e").limit(batch_size).collect()
        fresh = np.zeros((len(batch), dims))
        for vector, r in zip(fresh, batch):
            vector[r["ks"]] = r["vs"]
        dots, new = fresh @ fresh.T, []
        for i, r in enumerate(batch):
            d2 = np.array([r["n2"] + batch[j]["n2"] - 2 * dots[i, j] for j in new])
            if len(found) < max_centres and not (np.round(np.sqrt(np.maximum(d2, 0.0)), DIST_DECIMALS) <= radius).any():
                new.append(i)
                found.append((len(found), r["e"], r["n2"]))
        chosen = np.concatenate([chosen, fresh[new]])
        if len(batch) < batch_size:
            break
    covered = {r["cover"]: r["count"] for r in first_cover(chosen).groupBy("cover").count().collect()}
    return [(cid, e, n2, covered.get(cid, 0)) for cid, e, n2 in found], chosen, -1 in covered


def kmeans_broadcast(
    rows: DataFrame,
    initial: np.ndarray,
    threshold: float,
    max_rounds: int = 300,
) -> tuple[DataFrame, np.ndarray, int]:
    """Lloyd's k-means from ``initial`` (k x features); returns labels, centres, rounds."""
    spark = rows.sparkSession
    sc = spark.sparkContext
    # Every round rereads the points; keep them in memory (a lost block is
    # recomputed from the checkpoint, which gives the same rows).
    rows = rows.persist()
    centres = initial.copy()
    k, dims = centres.shape
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        shared = sc.broadcast(centres)

        def partial_sums(batches, shared=shared):
            c, norms = _by_feature(shared.value)
            sums, counts = np.zeros(k * dims), np.zeros(k, np.int64)
            for chunk in _pieces(batches):
                label, _, owner, keys, vals = nearest(chunk, c, norms)
                # Few cells are added at once, so a piece costs no pass over all centres.
                np.add.at(sums, label[owner] * dims + keys, vals)
                counts += np.bincount(label, minlength=k)
            at = np.flatnonzero(sums)
            members = np.flatnonzero(counts)
            yield pa.record_batch({"at": np.concatenate([at, -1 - members]), "s": np.concatenate([sums[at], counts[members].astype(float)])})

        totals = rows.mapInArrow(partial_sums, "at long, s double").groupBy("at").agg(F.sum("s").alias("s")).toArrow()
        shared.unpersist()
        at, total = totals["at"].to_numpy(), totals["s"].to_numpy()
        sums, counts = np.zeros(k * dims), np.zeros(k)
        sums[at[at >= 0]] = total[at >= 0]
        counts[-1 - at[at < 0]] = total[at < 0]
        moved, filled = centres.copy(), counts > 0
        moved[filled] = sums.reshape(k, dims)[filled] / counts[filled][:, None]
        shift = float(((moved - centres) ** 2).sum())
        centres = moved
        if shift <= threshold:
            break
    final = sc.broadcast(centres)

    def labels(batches, final=final):
        c, norms = _by_feature(final.value)
        for chunk in _pieces(batches):
            label, d2, _, _, _ = nearest(chunk, c, norms)
            yield pa.record_batch({"e": chunk.column("e"), "cluster_id": label.astype(np.int32), "d2": d2})

    assigned = rows.mapInArrow(labels, "e long, cluster_id int, d2 double").checkpoint(eager=True)
    rows.unpersist()
    return assigned, centres, rounds
