"""Pack documents into training sequences of a fixed number of tokens.

Documents of the same length are interchangeable, so the packing is planned on
the number of pieces of each length: a table with at most ``capacity`` rows,
whatever the size of the corpus.  The plan follows the linear grouping scheme
for bin packing:

1. Large lengths are put into groups of equal cardinality and rounded up to the
   largest length of their group, which leaves few sizes.
2. For those sizes, the best mix of ways to fill a sequence is found by linear
   programming with column generation.
3. The actual pieces take the places of their group's rounded ones.
4. Small pieces and the few left-over large ones go where they fit best.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import slices, utf8
from learnrec.llm.tokens import TOKEN_SLICE_BYTES, encode_texts, tokenizer_ids
from learnrec.sources.store import checkpointed

#: Pieces under this share of a sequence are small.
SMALL_SHARE = 1 / 8
GROUPS = 48

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text and cut longer ones into pieces of ``capacity`` ids.

    The first piece takes the remainder.  ``place`` numbers the pieces of one
    length within ``task``.
    """

    def cut(batches):
        ids_of, task, seen = tokenizer_ids(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows in slices(batches, "text", TOKEN_SLICE_BYTES):
            ids, offsets = encode_texts(ids_of, *utf8(rows.column("text")), end_id)
            lengths = np.diff(offsets)
            n = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            ends = lengths[doc] - (n[doc] - 1 - piece) * capacity
            starts = np.where(piece == 0, 0, ends - capacity)
            size = ends - starts
            raw = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[doc] + starts, offsets[doc] + ends)]
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=capacity + 1)
            place = np.empty(len(size), np.int64)
            place[order] = np.arange(len(size)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(starts),
                    pa.array(size),
                    pa.array(crc, pa.int64()),
                    pa.array(np.full(len(doc), task, np.int32)),
                    pa.array(place),
                ],
                [c.split()[0] for c in PIECES.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Places for ``counts[length]`` pieces of each length, in sequences of ``capacity`` tokens."""

    counts: np.ndarray
    #: (length, from, to, sequence, offset): piece ``from + i`` of that length starts sequence ``sequence + i`` at ``offset``.
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    #: For each free length, runs (first sequence, number of sequences).
    free: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def __post_init__(self):
        self.capacity, self.taken = len(self.counts) - 1, np.zeros(len(self.counts), np.int64)

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, count: int, sequence: int, used: int) -> None:
        first = int(self.taken[length])
        self.rows.append((length, first, first + count, sequence, used))
        self.taken[length] += count

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.free.setdefault(room, []).append((sequence, count))

    def spread(self, pieces: list[tuple[int, int]], bins: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Put one of ``pieces`` (length, count) into each of ``bins`` (first sequence, number, tokens used)."""
        after = []
        for sequence, n, used in bins:
            while n and pieces:
                length, left = pieces.pop()
                m = min(n, left)
                self.put(length, m, sequence, used)
                after.append((sequence, m, used + length))
                sequence, n = sequence + m, n - m
                if left > m:
                    pieces.append((length, left - m))
            if n:
                after.append((sequence, n, used))
        return after


def best_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which filling of a sequence, rounded down to whole numbers.

    Linear programme: as few sequences as possible hold ``demand[i]`` pieces of
    ``sizes[i]``.  Fillings are added as long as one has a better value at the
    current prices; the best one comes from a knapsack over all free lengths.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    amounts = demand / np.diag(basis)
    for _ in range(50 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, value[np.maximum(room - sizes, 0)] + prices, -1.0)
            best = int(np.argmax(gain))
            better = gain[best] > value[room - 1]
            value[room], last[room] = (gain[best], best) if better else (value[room - 1], -1)
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if last[room] >= 0:
                column[last[room]] += 1
            room -= int(sizes[last[room]]) if last[room] >= 0 else 1
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        amounts = np.maximum(amounts - ratio[out] * step, 0)
        amounts[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, j].astype(int), int(amounts[j] + 1e-6)) for j in range(k) if amounts[j] >= 1 - 1e-6]


def equal_groups(lengths: list[int], counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Groups of equal cardinality of the pieces of ``lengths`` (longest first), by the length they round up to."""
    size = -(-int(counts[lengths].sum()) // GROUPS)
    groups: dict[int, list[tuple[int, int]]] = {}
    room, top = 0, 0
    for length in lengths:
        left = int(counts[length])
        while left:
            if not room:
                room, top = size, length
            n = min(left, room)
            groups.setdefault(top, []).append((length, n))
            left, room = left - n, room - n
    return groups


def plan_packing(counts: np.ndarray) -> Plan:
    """Plan ``counts[length]`` pieces of each length; ``len(counts) - 1`` is the length of a sequence."""
    plan = Plan(counts)
    capacity = plan.capacity
    full = int(counts[capacity])
    if full:
        plan.put(capacity, full, plan.open(full), 0)
    large = [length for length in range(capacity - 1, int(capacity * SMALL_SHARE), -1) if counts[length]]
    if large:
        groups = equal_groups(large, counts)
        waiting = [pieces[::-1] for pieces in groups.values()]
        demand = np.array([sum(n for _, n in pieces) for pieces in waiting], float)
        for pattern, times in best_patterns(np.array(list(groups)), demand, capacity):
            bins = [(plan.open(times), times, 0)]
            for group in np.repeat(np.arange(len(pattern)), pattern):
                bins = plan.spread(waiting[group], bins)
            for sequence, n, used in bins:
                plan.leave(capacity - used, sequence, n)
    for length in range(capacity, 0, -1):
        while left := int(counts[length] - plan.taken[length]):
            room = min((r for r in plan.free if r >= length), default=0)
            if not room:
                fresh = -(-left // (capacity // length))
                plan.leave(capacity, plan.open(fresh), fresh)
                continue
            sequence, bins = plan.free[room].pop()
            if not plan.free[room]:
                del plan.free[room]
            n = min(left, bins)
            plan.put(length, n, sequence, capacity - room)
            plan.leave(room - length, sequence, n)
            plan.leave(room, sequence + n, bins - n)
    return plan


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` ids; one row for each piece.

    ``vocabulary`` is a file that every executor can read.  A null text counts
    as empty and gives the end id alone.  Rows with the same id are packed each
    on its own.  ``sequence_id`` names the sequence and ``offset`` the place in
    it; the pieces of a sequence follow each other without gaps.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, vocabulary, end_id, capacity))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row for each length.
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(per_task.select("length", "task", before.alias("earlier")), ["length", "task"]).withColumn(
        "number", F.col("earlier") + F.col("place")
    )
    # The plan has a few rows for each length, so its size depends on the capacity and not on the corpus.
    names = "for_length long, first long, end long, first_sequence long, offset long"
    places = spark.createDataFrame(plan_packing(counts).rows or [(0, 0, 0, 0, 0)], names)
    fits = (F.col("length") == F.col("for_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    return numbered.join(F.broadcast(places), fits).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        "offset",
    )
