"""Vector codes against a plain search of all entries, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from learnrec.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """``rows``: id, vector, label.  All arithmetic in Python integers."""
    kept = [(i, v, l) for i, v, l in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(256 * x) for x in v], l) for i, v, l in kept]
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[k * width : (k + 1) * width]) for k in range(parts)]
    books = list(map(list, zip(*(cut(v) for _, v, _ in sorted(kept, key=lambda r: r[0])[:entries]))))
    nearest = lambda book, p: min((sum((a - b) ** 2 for a, b in zip(e, p)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for k, book in enumerate(books):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[nearest(book, cut(v)[k])[1]].append(cut(v)[k])
            books[k] = [tuple(sum(c) // len(groups[e]) for c in zip(*groups[e])) if e in groups else old for e, old in enumerate(book)]
    found = [(i, [nearest(b, p) for b, p in zip(books, cut(v))], l) for i, v, l in kept]
    sums = defaultdict(int)
    for _, near, l in found:
        sums[l] += sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(str((i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), sums[l], digest)) for i, near, l in found)


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i * 7, [rng.choice([-0.5, -0.01, 0.0, 0.003, 0.25, rng.gauss(0, 1)]) for _ in range(32)], rng.choice([1, 2, None])) for i in range(400)]
    rows += [(5000 + i, rows[0][1], 1) for i in range(200)]  # many equal vectors
    rows += [(1, None, 1), (2, [0.1] * 31 + [None], 1), (3, [float("nan")] + [0.1] * 31, None), (4, [float("-inf")] * 32, 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumnRenamed("other", "code")
    found = vector_codes.encode_vectors(docs.repartition(5)).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_codes(rows, 16, 64, 2)


def test_few_odd_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label string, code string, entry int"
    rows = [(3, [0.5] * 16, None, "x", 1), (3, [0.5] * 16, None, "x", 1), (4, [], "a", None, None), (None, [1e38] * 16, "a", None, 2), (9, [0.5] * 15, "a", "x", 1)]
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r["vec_id"]) for r in found) == ["3", "3", "None"]
    assert vector_codes.encode_vectors(spark.createDataFrame([], schema)).collect() == []


def test_tree_returns_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(2)
    for size, spread, width in [(64, 3, 4), (64, 500, 4), (1, 5, 2), (200, 40, 3), (64, 1, 1), (30, 1 << 27, 4)]:
        entries, queries = rng.integers(-spread, spread + 1, (size, width)), rng.integers(-spread, spread + 1, (500, width))
        index, distance = vector_codes.NearNeighbourTree(entries).nearest(queries)
        every = vector_codes.squared(queries, entries)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_tree_skips_most_entries_of_clustered_points(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-10_000, 10_000, (8, 4))
    entries = np.repeat(centres, 8, axis=0) + rng.integers(-5, 6, (64, 4))
    tree, compared = vector_codes.NearNeighbourTree(entries), []
    plain = vector_codes.squared
    monkeypatch.setattr(vector_codes, "squared", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    tree.nearest(np.repeat(centres, 50, axis=0))
    assert sum(compared) < 400 * 64 / 2
