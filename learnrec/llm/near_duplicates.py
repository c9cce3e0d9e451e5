"""Find texts that share most of their runs of five words.

Texts with the same set of runs count as one text with copies.  MinHash values of
a set are joined to bands; sets that agree in a band are candidates.  The full
sets of candidates are then compared, block by block, so that a group of any size
spreads over many tasks and only one row for each text leaves a comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.components import components
from learnrec.llm.text_arrays import distinct_hashes, mixed, owner, slices, utf8_lines, words
from learnrec.sources.store import checkpointed

RUN = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly that similarity that must become candidates.
RECALL = 0.999
#: MinHash values in a band; more of them give fewer false candidates and need more bands.
ROWS = 6
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**ROWS))
#: Runs in one block of a group, and what each text adds to them.
BLOCK, PER_TEXT = 500_000, 500
#: Bits of a run's hash.
BITS = 44

MULTIPLIERS = mixed(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each text as sorted hashes, text after text, and the ``n + 1`` offsets.

    A text of fewer than five words, but not none, has one run: all its words.
    """
    data, offsets = utf8_lines(texts)
    starts, _, distinct, index = words(data)
    counts = np.diff(np.searchsorted(starts, offsets))
    text, hashes = owner(counts), distinct_hashes(distinct)[index]
    whole = np.zeros(len(text), np.uint64)
    for k in range(RUN):
        same = text[k:] == text[: len(text) - k]
        whole[: len(text) - k][same] += mixed(hashes[k:][same] + np.uint64(k + 1))
    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    begins = (place + RUN <= counts[text]) | ((place == 0) & (counts[text] < RUN))
    key = text[begins] << BITS | (mixed(whole[begins]) >> np.uint64(64 - BITS)).astype(np.int64)
    key = np.sort(key)
    key = key[np.diff(key, prepend=-1) > 0]
    return key & ((1 << BITS) - 1), np.searchsorted(key >> BITS, np.arange(len(counts) + 1))


def set_ids(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(runs.astype(np.uint64) + np.uint64(1)))])
    return np.where(np.diff(offsets) > 0, mixed(np.diff(sums[offsets])).astype(np.int64), 0)


def band_keys(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key for each band of each set that is not empty."""
    firsts = offsets[:-1][np.diff(offsets) > 0]
    values, keys = mixed(runs.astype(np.uint64)), np.zeros((len(firsts), BANDS), np.uint64)
    for k, multiplier in enumerate(MULTIPLIERS if len(firsts) else ()):
        band = k // ROWS
        keys[:, band] = mixed(keys[:, band] + np.minimum.reduceat(values * multiplier, firsts) + np.uint64(band))
    return keys.astype(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Id of the set of runs, its size and band keys, for each row."""

    def sketched(batches):
        for rows in slices(batches, "text", most_rows=1 << 18):
            runs, offsets = run_sets(rows.column("text"))
            sizes = np.diff(offsets)
            bands = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            keys = pa.ListArray.from_arrays(pa.array(bands, pa.int32()), pa.array(band_keys(runs, offsets).ravel()))
            columns = [rows.column("doc_id"), rows.column("text_key"), pa.array(set_ids(runs, offsets)), pa.array(sizes), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "node", "size", "bands"])

    schema = "doc_id long, text_key long, node long, size long, bands array<bigint>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(sketched, schema)


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``SIMILARITY`` or more."""
    sizes = np.array([len(s) for s in sets])
    text, runs = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, uses = np.unique(runs, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    text, column = text[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[text[here], column[here] - start] = 1
        common += has @ has.T
    return common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each text to texts of the other block, and one linked text to join its class with."""
    rows = rows.drop_duplicates("node").sort_values("node")
    block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
    links = similar([np.frombuffer(r, np.int64) for r in rows["runs"]])
    np.fill_diagonal(links, False)
    if rows["first"].iloc[0] != rows["second"].iloc[0]:  # pairs within a block are compared elsewhere
        links &= block[:, None] != block
    label = np.arange(len(rows))
    while True:
        least = np.minimum(label, np.where(links, label, len(rows)).min(axis=1))
        if (least == label).all():
            break
        label = least
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "links": links @ copies, "other": nodes[label]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``first_of_class`` and ``text_key`` for each row.

    ``n_links`` counts the other rows whose text is similar; chains of links make
    a class, named by its least ``doc_id``.  ``first_of_class`` is true for one text
    of each class (for all its rows, if the same id and text are repeated).  A text
    without words, or null, has no links and is a class of its own.  A null id comes
    after all others.
    """
    rows = checkpointed(sketches(docs))
    some = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    texts = checkpointed(
        rows.where("size > 0").groupBy("node").agg(F.count("*").alias("copies"), F.min(some).alias("first"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    )
    keys = texts.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = components(keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    members = texts.drop("bands").join(groups, "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum(F.col("size") + PER_TEXT) / BLOCK).alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    def with_runs(batches):
        for part in slices(batches, "text"):
            runs, offsets = run_sets(part.column("text"))
            own = pa.array([runs[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), own], [*names, "runs"])

    wanted = members.select("node", "component", "copies", "block", "blocks", "first.doc_id", "first.text_key")
    texts_of = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    same = texts_of["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts_of["text_key"] == wanted["text_key"])
    found = texts_of.join(wanted, same).select("node", "component", "copies", "block", "blocks", "text")
    sets = found.mapInArrow(with_runs, "node long, component long, copies long, block long, blocks long, runs binary")
    pairs = sets.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "component", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"), "node", "copies", "block", "runs"
    )
    compared = checkpointed(
        pairs.groupBy("component", "first", "second").applyInPandas(compare_block, "node long, links long, other long")
    )
    classes = components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    named = texts.select("node", "copies", "first").join(links, "node", "left").join(classes, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first").alias("class_first"))
    named = named.join(firsts, "component").select("node", "class_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    is_first = F.col("doc_id").eqNullSafe(F.col("class_first.doc_id")) & (F.col("text_key") == F.col("class_first.text_key"))
    return rows.select("doc_id", "text_key", "node").join(named, "node", "left").select(
        "doc_id",
        F.when(F.col("class_first").isNull(), F.col("doc_id")).otherwise(F.col("class_first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.when(F.col("class_first").isNotNull(), is_first), F.lit(True)).alias("first_of_class"),
        "text_key",
    )
