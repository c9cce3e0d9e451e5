"""Remove passages that an earlier document has already.

Each stretch of 50 bytes is known by its least 24-byte part, so equal stretches
have equal parts wherever they stand.  Neighbouring stretches mostly share that
part and make one piece of text.  The corpus is cut into slices, which exchange

1. short hashes of the parts, to learn which ones another slice has too,
2. the pieces with such a part, each once for a slice however many of its
   documents have it; the answer names the first document with each stretch.

So most text is never sent, and a passage that many documents share is compared
once for each slice.  Where such a passage meets the differing text around it, each
document has a piece of its own with the same part.  Parts with many pieces are
therefore not compared in one place: their stretches are sent as hashes, each once
for a slice, and spread by these hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import gather, mixed, owner, utf8

LENGTH, PART = 50, 24
SLICE = 4 << 20
#: A part with more pieces than this is compared by single stretches; at most 255, as counts are sent as bytes.
MANY = 250
LAST = np.iinfo(np.int64).max
FACTORS = mixed(np.arange(1, 8, dtype=np.uint64)) | np.uint64(1)

#: A piece of text: its key, length, and the first and last document of the slice that has it.
PIECE = np.dtype([("key", "<u8"), ("length", "<i8"), ("first", "<i8"), ("last", "<i8")])
#: An answer: stretches ``start`` to ``end`` - 1 of the piece were first seen in document ``first``.
ANSWER = np.dtype([("key", "<u8"), ("start", "<i8"), ("end", "<i8"), ("first", "<i8")])
#: A stretch sent on its own: its hash, and the first and last document of the slice that has it.
STRETCH = np.dtype([("key", "<u8"), ("first", "<i8"), ("last", "<i8")])


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, np.uint64, padded, 0, (1,)).copy()


def stretch_hashes(eight: np.ndarray, count: int) -> np.ndarray:
    """Hash of the 50 bytes from each of the first ``count`` places on.

    Eight bytes are mixed before they are added up: without that, texts that differ
    in the last bytes of several eights would often have equal sums.
    """
    total, eight = np.zeros(count, np.uint64), mixed(eight)
    for factor, at in zip(FACTORS, (0, 8, 16, 24, 32, 40, LENGTH - 8)):
        total += eight[at : at + count] * factor
    return spread(total)


def spread(x: np.ndarray) -> np.ndarray:
    """Let the high bits of sums of products move all bits, in place."""
    x ^= x >> np.uint64(32)
    x *= FACTORS[6]
    x ^= x >> np.uint64(32)
    return x


def least_parts(eight: np.ndarray, count: int) -> np.ndarray:
    """The least hash of the 24-byte parts of the 50 bytes from each place on."""
    span = LENGTH - PART + 1
    ends = count + span - 1
    least = spread(eight[:ends] * FACTORS[0] + eight[8 : 8 + ends] * FACTORS[1] + eight[16 : 16 + ends] * FACTORS[2])
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[:count]


class Slice:
    """The documents of one slice, cut into pieces whose stretches share their least part."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id").combine_chunks()
        self.ids = table.column("doc_id")
        self.order = self.ids.fill_null(LAST).to_numpy()
        self.data, self.offsets = utf8(table.column("text").combine_chunks())
        n = max(len(self.data) - LENGTH + 1, 0)
        counts = np.maximum(np.diff(self.offsets) - LENGTH + 1, 0)
        places, doc = gather(self.offsets[:-1], counts), owner(counts)
        self.eight = eights(self.data)
        least = least_parts(self.eight, n)[places]
        first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])) if len(doc) else doc
        self.starts, self.doc, self.part = places[first], doc[first], least[first]
        self.lengths = np.diff(np.append(first, len(doc))) + LENGTH - 1

    def hashes(self) -> np.ndarray:
        """A hash of the stretch from each place on."""
        return stretch_hashes(self.eight, max(len(self.data) - LENGTH + 1, 0))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """A hash of each piece."""
        sums = np.cumsum(hashes)
        before = np.concatenate([np.zeros(1, np.uint64), sums])
        return before[self.starts + self.lengths - LENGTH + 1] - before[self.starts]

    def select(self, pieces: np.ndarray) -> None:
        self.starts, self.doc, self.part, self.lengths = (x[pieces] for x in (self.starts, self.doc, self.part, self.lengths))


def by_group(group: np.ndarray) -> list[np.ndarray]:
    """Places of the equal values of ``group``, in order."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return np.split(order, cuts[1:]) if len(cuts) else []


def joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """All records in the binary values of ``column``."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in column.to_pylist())])


def once(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, the places of its first and its last document."""
    order = np.lexsort((doc, keys))
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else order
    return (order[first], order[np.append(first[1:], len(keys)) - 1]) if len(keys) else (order, order)


def offer(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct parts of a slice as short hashes, and how many pieces have them, in one row for each bucket."""
    number, (parts, uses) = table.column("slice")[0].as_py(), np.unique(Slice(table).part, return_counts=True)
    bucket = (parts % np.uint64(buckets)).astype(np.int64)
    groups = by_group(bucket)
    names, uses = (parts >> np.uint64(32)).astype("<u4"), np.minimum(uses, 255).astype(np.uint8)
    # The parts are in order; of two with one name, the first is sent.
    groups = [g[np.diff(names[g].astype(np.int64), prepend=-1) > 0] for g in groups]
    return pa.table(
        {
            "bucket": pa.array([int(bucket[g[0]]) for g in groups], pa.int64()),
            "slice": pa.array([number] * len(groups), pa.int64()),
            "parts": pa.array([names[g].tobytes() for g in groups], pa.binary()),
            "uses": pa.array([uses[g].tobytes() for g in groups], pa.binary()),
        }
    )


def shared_parts(table: pa.Table, most: int) -> pa.Table:
    """For one bucket, tell each slice which of its parts another slice has too, and which of these have over ``most`` pieces."""
    hashes = [np.frombuffer(x, "<u4") for x in table.column("parts").to_pylist()]
    ranked = np.sort(np.concatenate(hashes).astype(np.uint64) << np.uint64(8) | joined(table.column("uses"), np.uint8))
    names = (ranked >> np.uint64(8)).astype("<u4")
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    again = np.diff(np.append(starts, len(names))) > 1
    frequent = again & (np.add.reduceat(ranked & np.uint64(255), starts) > most)
    own = [[np.intersect1d(x, names[starts[which]], assume_unique=True).tobytes() for x in hashes] for which in (again, frequent)]
    return pa.table([table.column("bucket"), table.column("slice"), *(pa.array(x, pa.binary()) for x in own)], names=["bucket", "slice", "parts", "frequent"])


def send(documents: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The distinct pieces with a part that another document has too, in one row for each bucket.

    Pieces with a frequent part are sent as stretches, to the buckets of their hashes.
    """
    own = Slice(documents)
    bucket = (own.part % np.uint64(buckets)).astype(np.int64)
    name = bucket << 32 | (own.part >> np.uint64(32)).astype(np.int64)

    def named(column: str) -> np.ndarray:
        names = [np.frombuffer(p, "<u4").astype(np.int64) for p in shared.column(column).to_pylist()]
        known = np.sort(np.concatenate([np.zeros(0, np.int64), *(b << 32 | p for b, p in zip(shared.column("bucket").to_pylist(), names))]))
        return known[np.minimum(np.searchsorted(known, name), len(known) - 1)] == name if len(known) else np.zeros(len(name), bool)

    found, frequent = named("parts"), named("frequent")
    order = np.argsort(own.part, kind="stable")
    again = own.part[order][1:] == own.part[order][:-1]  # within the slice
    found[order[1:][again]] = found[order[:-1][again]] = True
    hashes = own.hashes()

    counts = own.lengths[frequent] - LENGTH + 1
    single, doc = hashes[gather(own.starts[frequent], counts)], np.repeat(own.doc[frequent], counts)
    chosen, last = once(single, doc)  # documents are in order of their ids
    stretches = np.zeros(len(chosen), STRETCH)
    stretches["key"], stretches["first"], stretches["last"] = single[chosen], own.order[doc[chosen]], own.order[doc[last]]
    to = (stretches["key"] % np.uint64(buckets)).astype(np.int64)
    number = documents.column("slice")[0].as_py() if documents.num_rows else 0
    rows = [(int(to[g[0]]), number, b"", 0, pa.compress(b"", "zstd", asbytes=True), stretches[g].tobytes()) for g in by_group(to)]

    found &= ~frequent
    own.select(found)
    keys = own.keys(hashes)
    chosen, last = once(keys, own.doc)
    pieces = np.zeros(len(chosen), PIECE)
    pieces["key"], pieces["length"] = keys[chosen], own.lengths[chosen]
    pieces["first"], pieces["last"] = own.order[own.doc[chosen]], own.order[own.doc[last]]
    bucket = bucket[found][chosen]
    for group in by_group(bucket):
        text = own.data[gather(own.starts[chosen[group]], pieces["length"][group])]
        rows.append((int(bucket[group[0]]), number, pieces[group].tobytes(), len(text), pa.compress(text.tobytes(), "zstd", asbytes=True), b""))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, SENT.types)], names=SENT.names)


SENT = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("pieces", pa.binary()), ("size", pa.int64()), ("text", pa.binary()), ("stretches", pa.binary())])


def answer(table: pa.Table) -> pa.Table:
    """For one bucket, the first document of every stretch that a later document of some slice has too."""
    kinds = [answer_pieces(table.filter(pc.field("size") > 0)), answer_stretches(table.filter(pc.field("size") == 0))]
    rows = [(number, *(found if k == kind else b"" for k in (0, 1))) for kind, own in enumerate(kinds) for number, found in own]
    types = [pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, types)], names=["slice", "answers", "stretches"])


def answer_stretches(table: pa.Table) -> list[tuple[int, bytes]]:
    """The answers to stretches sent on their own, for each slice."""
    stretches = joined(table.column("stretches"), STRETCH)
    if not len(stretches):
        return []
    source = np.repeat(table.column("slice").to_numpy(), pc.binary_length(table.column("stretches")).to_numpy() // STRETCH.itemsize)
    order = np.argsort(stretches["key"], kind="stable")
    stretches, source = stretches[order], source[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(stretches["key"]) != 0]))
    stretches["first"] = np.repeat(np.minimum.reduceat(stretches["first"], starts), np.diff(np.append(starts, len(order))))
    later = stretches["first"] < stretches["last"]
    stretches, source = stretches[later], source[later]
    return [(int(source[g[0]]), stretches[g].tobytes()) for g in by_group(source)]


def answer_pieces(table: pa.Table) -> list[tuple[int, bytes]]:
    """The answers to pieces, for each slice."""
    runs = table.to_pylist()
    if not runs:
        return []
    pieces = np.concatenate([np.frombuffer(r["pieces"], PIECE) for r in runs])
    source = np.repeat([r["slice"] for r in runs], [len(r["pieces"]) // PIECE.itemsize for r in runs])
    data = np.concatenate([np.frombuffer(pa.decompress(r["text"], r["size"], "zstd"), np.uint8) for r in runs])
    counts = pieces["length"] - LENGTH + 1
    hashes = stretch_hashes(eights(data), len(data) - LENGTH + 1)[gather(np.cumsum(pieces["length"]) - pieces["length"], counts)]
    piece = owner(counts)
    ranked = np.sort(hashes)
    many = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    place = np.minimum(np.searchsorted(many, hashes), max(len(many) - 1, 0))
    shared = many[place] == hashes if len(many) else np.zeros(len(hashes), bool)
    least = np.full(len(many), LAST)
    np.minimum.at(least, place[shared], pieces["first"][piece[shared]])
    # A stretch that only this piece has may still repeat among the documents of its slice.
    first = pieces["first"][piece]
    first[shared] = least[place[shared]]
    at = np.flatnonzero(first < pieces["last"][piece])
    within = at - (np.cumsum(counts) - counts)[piece[at]]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(piece[at]) > 0) | (np.diff(first[at]) != 0)])) if len(at) else at
    end = np.append(new[1:], len(at)) - 1
    out = np.zeros(len(new), ANSWER)
    out["key"], out["start"], out["end"], out["first"] = pieces["key"][piece[at[new]]], within[new], within[end] + 1, first[at[new]]
    to = source[piece[at[new]]]
    return [(int(to[g[0]]), out[g].tobytes()) for g in by_group(to)]


def remove(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Apply the answers to the documents of a slice."""
    part = Slice(documents)
    hashes = part.hashes()
    keys = part.keys(hashes)
    found = joined(answers.column("answers"), ANSWER)
    found = found[np.argsort(found["key"], kind="stable")]
    low, high = (np.searchsorted(found["key"], keys, side) for side in ("left", "right"))
    piece, row = owner(high - low), gather(low, high - low)
    earlier = found["first"][row] < part.order[part.doc[piece]]
    piece, row = piece[earlier], row[earlier]
    edges = np.bincount(part.starts[piece] + found["start"][row], minlength=len(part.data) + 1)
    edges = edges - np.bincount(part.starts[piece] + found["end"][row] + LENGTH - 1, minlength=len(part.data) + 1)
    single = joined(answers.column("stretches"), STRETCH)
    if len(single):
        single = single[np.argsort(single["key"], kind="stable")]
        some = np.zeros(1 << 20, bool)  # tells most other stretches apart at once
        some[single["key"] >> np.uint64(44)] = True
        at = np.flatnonzero(some[hashes >> np.uint64(44)])
        row = np.minimum(np.searchsorted(single["key"], hashes[at]), len(single) - 1)
        doc = np.searchsorted(part.offsets, at, side="right") - 1
        earlier = (single["key"][row] == hashes[at]) & (single["first"][row] < part.order[doc]) & (at + LENGTH <= part.offsets[doc + 1])
        edges[at[earlier]] += 1
        edges[at[earlier] + LENGTH] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    rows = []
    for start, end in zip(part.offsets[:-1], part.offsets[1:]):
        own = gone[start:end]
        kept = part.data[start:end][~own].tobytes()
        rows.append((end - start, int(own.sum()), int((np.diff(own.astype(np.int8), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest(), kept))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.table([part.ids, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=["doc_id", *names])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The text of each document without what documents of smaller ``doc_id`` have.

    A byte goes if it lies in 50 bytes that also stand in such a document; what
    that document itself loses does not matter.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed), ``kept_sha256`` and ``kept`` (the
    remaining bytes, which need not be whole characters).  A null text is empty; a
    null id comes after all others; rows of one id do not count as earlier than each
    other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // SLICE) + 1
    sliced = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).alias("slice")).groupBy("slice")
    parts = "bucket long, slice long, parts binary"
    offered = sliced.applyInArrow(lambda t: offer(t, slices), f"{parts}, uses binary")
    most = MANY
    shared = offered.groupBy("bucket").applyInArrow(lambda t: shared_parts(t, most), f"{parts}, frequent binary")
    pieces = "bucket long, slice long, pieces binary, size long, text binary, stretches binary"
    sent = sliced.cogroup(shared.groupBy("slice")).applyInArrow(lambda d, s: send(d, s, slices), pieces)
    answers = sent.groupBy("bucket").applyInArrow(answer, "slice long, answers binary, stretches binary")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return sliced.cogroup(answers.groupBy("slice")).applyInArrow(remove, result)
