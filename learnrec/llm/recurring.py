"""Remove passages that occur more than once anywhere in the corpus.

A window is 35 consecutive words of one document.  The corpus is cut into slices,
and each slice is the reference shard for the windows that no slice before it has:

1. Slices exchange hashes of their windows, to learn which ones occur again and
   which shard they belong to.  Text that is found once is not sent at all.
2. Neighbouring windows of one shard make a passage.  Each distinct passage goes
   to its shard once, however many documents have it.
3. A shard builds a suffix automaton of its own passages and streams all passages
   through it.  Matching statistics tell the windows apart word by word, so a
   window goes only if its words were really met twice.

All passages of a shard are parts of its own slice, which bounds them however
often the corpus repeats them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import SPACE, codes, distinct_hashes, gather, mixed, owner, strings, utf8_lines, words

WINDOW = 35
#: Bytes of text in a slice, about.
SLICE = 8 << 20


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on, put together from hashes of 1, 2, 4, ... words."""
    whole, at, size = None, 0, 1
    while True:
        if width & size:
            if whole is None:
                whole = hashes
            else:
                n = max(len(hashes) - at, 0)
                whole = mixed(whole[:n] * np.uint64(0x9E3779B97F4A7C15) + hashes[at:])
            at += size
        if at == width:
            return whole
        hashes = mixed(hashes[:-size] * np.uint64(0xD6E8FEB86659FD93) + hashes[size:])
        size *= 2


class Slice:
    """The words of the documents of one slice, and the hash of each window."""

    def __init__(self, table: pa.Table, hashed: bool = True):
        table = table.sort_by("row_key").combine_chunks()
        self.ids = table.column("doc_id")
        data, offsets = utf8_lines(table.column("text").combine_chunks())
        starts, ends, distinct, index = words(data)
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.firsts = np.cumsum(self.counts) - self.counts
        last = np.zeros(len(data), bool)
        last[ends] = True
        #: All words, each followed by one space, and where each one starts.
        self.data = np.where(last, np.uint8(0x20), data)[~SPACE[data] | last]
        self.starts = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        if hashed:
            has = np.maximum(self.counts - WINDOW + 1, 0)
            self.places, self.doc = gather(self.firsts, has), owner(has)
            all_words = distinct_hashes(distinct)[index]
            self.windows = window_hashes(all_words, WINDOW)[self.places] if len(self.places) else np.zeros(0, np.uint64)


def offer(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct windows of a slice in order of their hashes, in one row for each bucket.

    High bits of a hash choose the bucket; its lower 48 bits are sent.
    """
    hashes = np.unique(Slice(table).windows)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(hashes.view(np.uint8).reshape(-1, 8)[:, :6], cuts[1:]) if len(cuts) else []
    number = table.column("slice")[0].as_py()
    return pa.table(
        [pa.array(bucket[cuts]), pa.array([number] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["bucket", "slice", "windows"],
    )


def assign(table: pa.Table) -> pa.Table:
    """For one bucket, tell each slice the least slice with each of its windows; -1 if no other slice has it."""
    sent = [np.frombuffer(x, np.uint8).reshape(-1, 6) for x in table.column("windows").to_pylist()]
    sizes = [len(x) for x in sent]
    hashes = np.concatenate([np.concatenate(sent), np.zeros((sum(sizes), 2), np.uint8)], 1).view(np.uint64)[:, 0]
    source = np.repeat(table.column("slice").to_numpy(), sizes)
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    uses = np.diff(np.append(starts, len(order)))
    shards = np.empty(len(order), np.int32)
    shards[order] = np.repeat(np.where(uses > 1, np.minimum.reduceat(source[order], starts), -1), uses)
    parts = [x.tobytes() for x in np.split(shards, np.cumsum(sizes)[:-1])]
    return pa.table([table.column("bucket"), table.column("slice"), pa.array(parts, pa.binary())], names=["bucket", "slice", "shards"])


PASSAGES = pa.schema(
    [("slice", pa.int64()), ("shard", pa.int64()), ("passage", pa.string()), ("copies", pa.int64()), ("places", pa.binary())]
)


def passages(documents: pa.Table, shared: pa.Table) -> pa.Table:
    """The distinct passages of a slice made of windows that occur again, with their places (first words)."""
    if not documents.num_rows:
        return PASSAGES.empty_table()
    own, number = Slice(documents), documents.column("slice")[0].as_py()
    _, window, uses = np.unique(own.windows, return_inverse=True, return_counts=True)
    answers = shared.sort_by("bucket").column("shards").to_pylist()
    shards = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x, np.int32) for x in answers)])
    shards = np.where((shards < 0) & (uses > 1), number, shards)[window]
    at = np.flatnonzero(shards >= 0)
    if not len(at):
        return PASSAGES.empty_table()
    shard = shards[at]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(own.doc[at]) > 0) | (np.diff(shard) != 0)]))
    first, shard = own.places[at[new]], shard[new]
    end = first + np.diff(np.append(new, len(at))) + WINDOW - 1
    begin, length = own.starts[first], own.starts[end] - own.starts[first] - 1
    texts = strings(own.data[gather(begin, length)], np.concatenate([[0], np.cumsum(length)]))
    distinct, text = codes(texts)
    # Equal passages have equal windows, so they belong to one shard.
    order = np.argsort(text, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(text[order])) + 1)
    return pa.table(
        [
            pa.array([number] * len(groups), pa.int64()),
            pa.array([int(shard[g[0]]) for g in groups], pa.int64()),
            distinct.cast(pa.string()),
            pa.array([len(g) for g in groups], pa.int64()),
            pa.array([first[g].astype(np.int64).tobytes() for g in groups], pa.binary()),
        ],
        schema=PASSAGES,
    )


class SuffixAutomaton:
    """All stretches of a list of words as paths from state 0.

    State ``i`` up to the number of words stands for the first ``i`` words, so its
    step along the text needs no entry; all other steps are in ``steps``.
    """

    def __init__(self, text: list[int]):
        n = len(text)
        self.text, self.length, self.link = text, list(range(n + 1)), [-1] + [0] * n
        self.steps: dict[int, dict[int, int]] = {}
        length, link, steps = self.length, self.link, self.steps
        for i, word in enumerate(text):
            state, new = link[i], i + 1
            while state >= 0:
                to = state + 1 if state < new and text[state] == word else steps.get(state, {}).get(word)
                if to is not None:
                    break
                steps.setdefault(state, {})[word] = new
                state = link[state]
            else:
                continue
            if length[state] + 1 < length[to]:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[to])
                steps[copy] = dict(steps.get(to, {}))
                if to <= i:
                    steps[copy][text[to]] = to + 1
                link[to] = copy
                while state >= 0 and steps.get(state, {}).get(word) == to:
                    steps[state][word] = copy
                    state = link[state]
                to = copy
            link[new] = to

    def windows(self, words: list[int], width: int) -> list[int]:
        """For each word, the state of the ``width`` words that end there; -1 if the text has no such stretch."""
        text, length, link, steps, n = self.text, self.length, self.link, self.steps, len(self.text)
        state = matched = 0
        found = []
        for word in words:
            while True:
                to = state + 1 if state < n and text[state] == word else steps.get(state, {}).get(word)
                if to is not None:
                    state, matched = to, matched + 1
                    break
                if not state:
                    matched = 0
                    break
                state = link[state]
                matched = length[state]
            while matched >= width and length[link[state]] >= width:
                state = link[state]
                matched = length[state]
            found.append(state if matched >= width else -1)
        return found


def match(table: pa.Table) -> pa.Table:
    """For one shard, the words of each passage that lie in a window met twice or more, as starts and ends."""
    data, offsets = utf8_lines(table.column("passage").combine_chunks())
    starts, _, _, index = words(data)
    cuts = np.searchsorted(starts, offsets)
    each = [index[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    text: list[int] = []
    for k, (own, passage) in enumerate(zip(table.column("is_own").to_pylist(), each)):
        if own:
            text += [*passage, -1 - k]  # no document has the number between two passages
    automaton = SuffixAutomaton(text)
    met = np.zeros(len(automaton.length) + 1, np.int64)
    states = [np.array(automaton.windows(passage, WINDOW), np.int64) for passage in each]
    for found, copies in zip(states, table.column("copies").to_pylist()):
        np.add.at(met, found, copies)
    met[-1] = 0
    spans = []
    for found in states:
        ends = np.flatnonzero(met[found] > 1) + 1
        new = np.flatnonzero(np.diff(ends, prepend=-2 * WINDOW) > WINDOW)
        spans.append(np.stack([ends[new] - WINDOW, ends[np.append(new[1:], len(ends)) - 1]] if len(ends) else [ends, ends], 1).tobytes())
    return pa.table([table.column("passage_key"), table.column("shard"), pa.array(spans, pa.binary())], names=["passage_key", "shard", "spans"])


def remove(documents: pa.Table, found: pa.Table) -> pa.Table:
    """Take the found words out of the documents of a slice."""
    own = Slice(documents, hashed=False)
    edges = np.zeros(len(own.starts), np.int64)
    for places, spans in zip(found.column("places").to_pylist(), found.column("spans").to_pylist()):
        at = np.frombuffer(places, np.int64)[:, None, None] + np.frombuffer(spans, np.int64).reshape(-1, 2)
        np.add.at(edges, at[..., 0], 1)
        np.add.at(edges, at[..., 1], -1)
    gone = np.cumsum(edges)[:-1] > 0
    sizes = np.diff(own.starts)
    text = own.data[np.repeat(~gone, sizes)].tobytes()
    kept_bytes = np.concatenate([[0], np.cumsum(np.where(gone, 0, sizes))])
    removed = np.concatenate([[0], np.cumsum(gone)])
    ends = own.firsts + own.counts
    kept = [text[a : max(b - 1, a)] for a, b in zip(kept_bytes[own.firsts], kept_bytes[ends])]
    return pa.table(
        [
            own.ids,
            pa.array(own.counts.astype(np.int64)),
            pa.array(removed[ends] - removed[own.firsts]),
            pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
    )


def remove_recurring(docs: DataFrame) -> DataFrame:
    """The words of each document outside all windows that occur anywhere else, be it in the same document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` (the
    remaining words, joined by one space) for each row; other columns of ``docs``
    are not used.  What one document loses does not protect another: all copies of
    a passage go.  A null text has no words, and repeated rows are copies of each
    other, whatever their id.  Windows are grouped by 64-bit hashes; should two
    different ones share a hash, words can stay that occur again, but none goes wrongly.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // SLICE) + 1
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sliced = keyed.withColumn("slice", F.pmod("row_key", F.lit(slices))).groupBy("slice")

    offered = sliced.applyInArrow(lambda t: offer(t, slices), "bucket long, slice long, windows binary")
    shared = offered.groupBy("bucket").applyInArrow(assign, "bucket long, slice long, shards binary")
    schema = "slice long, shard long, passage string, copies long, places binary"
    sent = sliced.cogroup(shared.groupBy("slice")).applyInArrow(passages, schema).withColumn("passage_key", F.xxhash64("passage"))

    distinct = sent.groupBy("shard", "passage_key").agg(
        F.first("passage").alias("passage"), F.sum("copies").alias("copies"), F.max(F.col("slice") == F.col("shard")).alias("is_own")
    )
    spans = distinct.groupBy("shard").applyInArrow(match, "passage_key long, shard long, spans binary")
    found = sent.select("slice", "shard", "passage_key", "places").join(spans, ["shard", "passage_key"]).select("slice", "places", "spans")
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return sliced.cogroup(found.groupBy("slice")).applyInArrow(remove, result)
