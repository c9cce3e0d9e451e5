"""Compress vectors to short codes: one codebook entry for each of several equal parts.

The entries of a codebook are kept in a geometric near-neighbour access tree.  A
node's split points divide the other entries among them, each going to the
closest one, and the node stores between which distances of every split point the
entries of every child lie.  A part of a vector measures its distance to the split
points, and whole children drop out whose range cannot hold a closer entry.

All components are integers, so the same vectors give the same codes on any
machine.  Ranges are floating-point numbers rounded outwards; the comparison of
entries is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.sources.store import checkpointed

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Split points of a node, and entries of a leaf.
FAN_OUT, LEAF = 8, 8
#: Largest size of an integer component, for sums that fit 64 bits; larger ones count as this.
LARGEST = 1 << 27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``."""
    total = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y) ** 2
    return total


def below(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(distance.astype(float)) * (1 - 1e-12), -1)


def above(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(distance.astype(float)) * (1 + 1e-12), np.inf)


class NearNeighbourTree:
    """Exact nearest entry of many queries; of equally close entries, the first."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.entries, self.children = entries, []
        self.splits = members[self._spread(entries[members])] if len(members) > LEAF else members
        rest = np.setdiff1d(members, self.splits)
        if not len(rest):
            return
        distances = squared(entries[self.splits], entries[rest])
        closest = distances.argmin(axis=0)
        for split in np.unique(closest):
            own = closest == split
            ranges = below(distances[:, own].min(axis=1)), above(distances[:, own].max(axis=1))
            self.children.append((*ranges, NearNeighbourTree(entries, rest[own])))

    @staticmethod
    def _spread(points: np.ndarray) -> np.ndarray:
        """Points far from each other: each is the farthest from those before it."""
        chosen = [0]
        far = squared(points, points[:1])[:, 0]
        while len(chosen) < FAN_OUT:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, squared(points, points[chosen[-1:]])[:, 0])
        return np.unique(chosen)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and its squared distance, for each query."""
        best = np.full(len(queries), len(self.entries)), np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), *best)
        return best

    def _search(self, queries: np.ndarray, asked: np.ndarray, index: np.ndarray, distance: np.ndarray) -> None:
        found = squared(queries[asked], self.entries[self.splits])
        column = found.argmin(axis=1)  # split points are in order, so the first of equals
        closest, entry = found[np.arange(len(asked)), column], self.splits[column]
        better = (closest < distance[asked]) | ((closest == distance[asked]) & (entry < index[asked]))
        index[asked[better]], distance[asked[better]] = entry[better], closest[better]
        if not self.children:
            return
        near, far = below(found), above(found)
        for low, high, child in self.children:
            radius = above(distance[asked])[:, None]
            # Strictly outside a range: no entry of the child is as close as the best one.
            possible = ~((near - radius > high) | (far + radius < low)).any(axis=1)
            if possible.any():
                child._search(queries, asked[possible], index, distance)


def integers(vectors: pa.Array) -> np.ndarray:
    """All components times 256, rounded down."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)


def assigned(batch: pa.RecordBatch, trees: list[NearNeighbourTree]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part, its integers, nearest entries and squared distances."""
    for tree, part in zip(trees, np.split(integers(batch.column("vector")), len(trees), axis=1)):
        yield part, *tree.nearest(part)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts closest to it, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def summed(batches):
        trees = [NearNeighbourTree(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for k, (part, index, _) in enumerate(assigned(batch, trees)):
                counts[k] += np.bincount(index, minlength=entries)
                np.add.at(sums[k], index, part)
        used = np.flatnonzero(counts.ravel())
        columns = [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "n", "sums"])

    each = vectors.mapInArrow(summed, "entry long, n long, sums array<bigint>")
    totals = each.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[k]).alias(f"sum_{k}") for k in range(width)))
    books = books.copy()
    for entry, n, *sums in totals.collect():  # at most one row for each entry
        books[entry // entries, entry % entries] = [s // n for s in sums]
    return books


def encode_vectors(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The code of each vector of ``rows`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distance to what the code stands for), ``label_error`` (its sum over rows with
    the same label; rows without one count together) and ``codebooks_sha256``.
    Codebooks start from the vectors of the smallest ids and are refined over all
    rows.  Rows are left out whose vector is null or holds a null, an infinity or no
    number, or whose length differs from that of the first vector or cannot be cut
    into ``parts``.  Other columns of ``rows`` are not used.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    vectors = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    width = len(first[0]["vector"]) if first else parts
    first = [r["vector"] for r in first if len(r["vector"]) == width]
    vectors = vectors.where(F.size("vector") == width)
    start = integers(pa.array(first, pa.list_(pa.float64()))) if first else np.zeros((1, width), np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        books = refined(vectors.select("vec_id", "vector"), books)

    def coded(batches):
        trees = [NearNeighbourTree(book) for book in books]
        for batch in batches:
            found = [(index, distance) for _, index, distance in assigned(batch, trees)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(sum(distance for _, distance in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    codes = checkpointed(vectors.mapInArrow(coded, f"vec_id long, label {label}, code string, error long"))
    # Sums by label are taken first, so rows of a frequent label need not meet in one task.
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
