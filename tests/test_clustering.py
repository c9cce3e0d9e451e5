"""Canopy and k-means against a dense NumPy model, plus a hand-computed fixture."""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
import pytest

import dense_model as dense
from learnrec.operators import cluster as cl
from learnrec.plans import clustering, evaluation, recommendations_sql, training
from oracle import duck


@pytest.fixture(scope="module")
def cells_pdf(sf001):
    return duck(sf001, "WITH " + recommendations_sql.TRAINING_CELLS + " SELECT user_id, course_id, r AS rating FROM cells")


def test_canopy_matches_dense_model(spark, sf001, cells_pdf):
    ids, _, x = dense.dense_matrix(cells_pdf, "user_id", "course_id")
    centres, counts, capped = dense.canopy(ids, x, 6.0)
    got = clustering.canopy_centres(spark, sf001).orderBy("cluster_id").collect()
    assert [r.centre_id for r in got] == [int(ids[i]) for i in centres]
    assert [r.n_covered for r in got] == counts
    sweep = {r.radius: (r.n_centres, r.capped) for r in clustering.canopy_radius_sweep(spark, sf001).collect()}
    for radius in (3.0, 12.0):
        c, _, cap = dense.canopy(ids, x, radius)
        assert sweep[radius] == (len(c), cap)


def test_kmeans_matches_dense_model(spark, sf001, cells_pdf):
    ids, _, x = dense.dense_matrix(cells_pdf, "user_id", "course_id")
    centres, _, _ = dense.canopy(ids, x, 6.0)
    labels, final = dense.kmeans(x, x[centres])
    got = {r.user_id: r.cluster_id for r in clustering.kmeans_assign(spark, sf001).collect()}
    assert [got[int(e)] for e in ids] == list(labels)
    summary = {r.cluster_id: (r.n_users, r.sse) for r in clustering.cluster_cost_summary(spark, sf001).collect()}
    assert len(summary) == len(centres)
    assert sum(n for n, _ in summary.values()) == len(ids)
    sse = ((x - final[labels]) ** 2).sum()
    assert sum(s for _, s in summary.values()) == pytest.approx(sse, rel=1e-9)


def test_radius_neighbours_law(spark, sf001, cells_pdf):
    ids, _, x = dense.dense_matrix(cells_pdf, "user_id", "course_id")
    rows = clustering.radius_neighbours(spark, sf001).collect()
    index = {int(e): i for i, e in enumerate(ids)}
    for r in rows[:200]:
        d = np.sqrt(((x[index[r.centre_id]] - x[index[r.user_id]]) ** 2).sum())
        assert r.distance == pytest.approx(d, abs=1e-6) and r.distance <= 6.5


def test_cluster_lists_are_cluster_means(spark, sf001, cells_pdf):
    ids, feats, x = dense.dense_matrix(cells_pdf, "user_id", "course_id")
    labels = {r.user_id: r.cluster_id for r in clustering.kmeans_assign(spark, sf001).collect()}
    lab = np.array([labels[int(e)] for e in ids])
    lists = clustering.cluster_recs(spark, sf001).collect()
    for r in lists[:300]:
        members = x[lab == labels[r.user_id]]
        j = list(feats).index(r.course_id)
        assert r.score == pytest.approx(members[:, j].mean())


# Made-up ratings for the test, listed per user in time order.
SMALL = {0: [(0, 5), (0, 3), (1, 3), (2, 5)], 1: [(0, 4), (1, 3), (2, 5), (3, 2)],
         2: [(2, 5), (3, 4), (0, 1)], 3: [(3, 3)], 4: [(4, 5), (4, 5), (4, 5)]}


def test_small_clustering_fixture(spark):
    start = datetime.datetime(2020, 1, 1)
    rows = [(u, c, float(r), start + datetime.timedelta(days=i), start + datetime.timedelta(days=i))
            for u, ev in SMALL.items() for i, (c, r) in enumerate(ev)]
    ratings = spark.createDataFrame(
        rows, "user_id bigint, course_id bigint, rating double, rated_at timestamp_ntz, logged_at timestamp_ntz")
    data = training.from_ratings(ratings)
    points, norms, seeds, model = clustering.fit(data.cells, "user_id", "course_id")
    assert [c[1] for c in seeds.centres] == [0, 2, 4]
    labels = {r.e: r.cluster_id for r in model.labels.collect()}
    assert [labels[u] for u in range(5)] == [0, 0, 1, 1, 2]
    assert sum(r.d2 for r in model.labels.collect()) == pytest.approx(25.5)
    popular = cl.cluster_popularity(data.cells, model.labels, "user_id", "course_id", 2).collect()
    lists = {}
    for r in sorted(popular, key=lambda r: (r.cluster_id, r["rank"])):
        lists.setdefault(r.cluster_id, []).append((r.course_id, r.score))
    assert lists == {0: [(0, 4.0), (1, 3.0)], 1: [(3, 3.5), (2, 2.5)], 2: [(4, 5.0)]}


def test_canopy_covers_points_at_exactly_the_radius(spark):
    cells = spark.createDataFrame([(0, 0, 3.0), (1, 0, 9.0), (2, 0, 9.5)], "user_id bigint, course_id bigint, rating double")
    points = cl.long_form(cells, "user_id", "course_id")
    seeds = cl.canopy(points, cl.point_norms(points), 6.0)
    assert [(c[1], c[3]) for c in seeds.centres] == [(0, 2), (2, 1)]


def test_radius_neighbours_lists_every_point_in_reach(spark, sf001, cells_pdf):
    ids, _, x = dense.dense_matrix(cells_pdf, "user_id", "course_id")
    centres, _, _ = dense.canopy(ids, x, 6.0)
    d = dense.distances(x, x[centres])
    expected = {(int(ids[c]), int(ids[p])) for j, c in enumerate(centres) for p in np.flatnonzero(d[:, j] <= 6.5)}
    got = {(r.centre_id, r.user_id) for r in clustering.radius_neighbours(spark, sf001).collect()}
    assert got == expected


def test_canopy_collects_no_cells_of_long_points(spark, monkeypatch):
    cells = spark.range(60_000).selectExpr("id % 3 course_id", "id div 3 user_id", "cast(1 + id % 3 as double) rating")
    points = cl.long_form(cells, "course_id", "user_id")
    norms, rows, collect = cl.point_norms(points), [], type(cells).collect
    monkeypatch.setattr(type(cells), "collect", lambda df: rows.append(collect(df)) or rows[-1])
    seeds = cl.canopy(points, norms, 150.0)
    assert [(c[1], c[3]) for c in seeds.centres] == [(0, 2), (2, 1)]
    assert max(map(len, rows)) <= 128 * 128


def test_course_audience_and_its_scores_match_dense_model(spark, sf001, cells_pdf):
    ids, users, x = dense.dense_matrix(cells_pdf, "course_id", "user_id")
    centres, _, _ = dense.canopy(ids, x, 6.0)
    labels, _ = dense.kmeans(x, x[centres])
    expected = {}
    for course, own in zip(ids, labels):
        means = np.round(x[labels == own].mean(axis=0), 9)
        best = sorted(np.flatnonzero(means > 0), key=lambda j: (-means[j], users[j]))[:10]
        expected[int(course)] = [int(users[j]) for j in best]
    found = {}
    for r in clustering.cluster_audience(spark, sf001).orderBy("course_id", "rank").collect():
        found.setdefault(r.course_id, []).append(r.user_id)
    assert found == expected

    test = duck(sf001, "WITH " + recommendations_sql.TRAINING_CELLS + " SELECT DISTINCT course_id, user_id FROM test")
    relevant = test.groupby("course_id")["user_id"].agg(set).to_dict()
    lists = {c: set(expected.get(c, ())) for c in relevant}
    hits = sum(len(lists[c] & relevant[c]) for c in relevant)
    precision, recall = hits / sum(map(len, lists.values())), hits / len(test)
    wanted = (precision, recall, 2 * precision * recall / (precision + recall), len(set().union(*lists.values())) / len(users))
    assert tuple(evaluation.cluster_audience_evaluation(spark, sf001).first()) == pytest.approx(wanted)


@pytest.mark.parametrize("radius, most", [(6.0, 100), (3.0, 7), (9.0, 100)])
def test_one_pass_canopy_equals_the_joined_one(spark, sf001, radius, most):
    points = cl.long_form(training.load(spark, sf001).cells, "user_id", "course_id")
    norms, slots = cl.point_norms(points), cl.feature_slots(points)
    wanted = cl.canopy(points, norms, radius, most, batch_size=16)
    centres, matrix, capped = cl.canopy_broadcast(cl.sparse_rows(points, norms, slots), slots.count(), radius, most, batch_size=16)
    assert ([(c, e, n) for c, e, _, n in centres], capped) == ([(c, e, n) for c, e, _, n in wanted.centres], wanted.capped)
    assert (matrix**2).sum(axis=1) == pytest.approx([n2 for _, _, n2, _ in wanted.centres])


def test_distances_of_points_with_few_and_many_cells():
    rng = np.random.default_rng(3)
    x = rng.integers(1, 6, (60, 40)) * (rng.random((60, 40)) < rng.random((60, 1)))
    x[:, 0] = 1  # every point has a cell
    centres = rng.random((7, 40))
    rows = [{"ks": np.flatnonzero(p).astype(np.int32), "vs": p[p > 0].astype(float), "n2": float(p @ p)} for p in x]
    batch = pa.RecordBatch.from_pylist(rows, pa.schema([("ks", pa.list_(pa.int32())), ("vs", pa.list_(pa.float64())), ("n2", pa.float64())]))
    found, owner, keys, vals = cl.squared_distances(batch.slice(5), np.ascontiguousarray(centres.T), (centres * centres).sum(axis=1))
    assert found == pytest.approx(((x[5:, None] - centres[None]) ** 2).sum(axis=2))
    assert (x[5:][owner, keys] == vals).all()
