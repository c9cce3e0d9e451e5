"""A dense NumPy model of Canopy and k-means, written from the definitions.

It is slow and memory-hungry on purpose: every point is a full row of a dense
matrix.  Tests compare the distributed implementation with it on small data.
"""

from __future__ import annotations

import numpy as np


def dense_matrix(cells, entity: str, feature: str, value: str = "rating"):
    ids = np.sort(cells[entity].unique())
    feats = np.sort(cells[feature].unique())
    row = {e: i for i, e in enumerate(ids)}
    col = {f: j for j, f in enumerate(feats)}
    x = np.zeros((len(ids), len(feats)))
    for e, f, v in cells[[entity, feature, value]].itertuples(index=False):
        x[row[e], col[f]] = v
    return ids, feats, x


def distances(x, c):
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return np.round(np.sqrt(d2), 9)


def canopy(ids, x, radius, max_centres=100):
    """Returns (centre row indices, covered counts, capped)."""
    uncovered = np.ones(len(ids), dtype=bool)
    centres, counts = [], []
    while uncovered.any() and len(centres) < max_centres:
        first = int(np.flatnonzero(uncovered)[0])
        d = distances(x, x[first][None, :])[:, 0]
        near = uncovered & (d <= radius)
        centres.append(first)
        counts.append(int(near.sum()))
        uncovered &= ~near
    return centres, counts, bool(uncovered.any())


def kmeans(x, init, max_rounds=300, tol=1e-4):
    centres = init.copy()
    threshold = tol * np.mean(np.var(x, axis=0))
    for _ in range(max_rounds):
        labels = np.argmin(distances(x, centres), axis=1)
        moved = centres.copy()
        for c in range(len(centres)):
            members = labels == c
            if members.any():
                moved[c] = x[members].mean(axis=0)
        shift = ((moved - centres) ** 2).sum()
        centres = moved
        if shift <= threshold:
            break
    labels = np.argmin(distances(x, centres), axis=1)
    return labels, centres
