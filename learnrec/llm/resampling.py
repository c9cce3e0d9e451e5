"""Choose texts that resemble a target by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of the target
texts and one of all texts, give each text a likelihood ratio.  Adding Gumbel
noise to its logarithm and taking the largest values draws texts without
replacement in proportion to the ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import distinct_hashes, mixed, owner, slices, utf8_lines, words
from learnrec.sources.store import checkpointed

BUCKETS = 1 << 14
#: Added to every count, so that no model rules a text out.
SMOOTHING = 1.0
#: Target texts that the target model is fitted on, at most; their ids are sent to all tasks.
MOST_TARGETS = 200_000
#: Bins of one look at the keys, and how many keys the last look may fetch.
BINS, FETCHED = 4096, 10_000


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and every pair of neighbouring words."""
    data, offsets = utf8_lines(texts)
    starts, _, distinct, index = words(data)
    text = owner(np.diff(np.searchsorted(starts, offsets)))
    hashes = distinct_hashes(distinct)[index]
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[text[:-1] == text[1:]]
    bucket = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return np.concatenate([text, text[:-1][text[:-1] == text[1:]]]), bucket.astype(np.int64)


def count_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each bucket over all texts and over those with ``is_target``."""

    def counted(batches):
        both = np.zeros((2, BUCKETS), np.int64)
        for rows in slices(batches, "text"):
            text, bucket = grams(rows.column("text"))
            target = rows.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
            both += np.stack([np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[target[text]], minlength=BUCKETS)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, both)], ["bucket", "every", "target"])

    each = docs.select("text", "is_target").mapInArrow(counted, "bucket long, every long, target long")
    sums = each.groupBy("bucket").agg(F.sum("every"), F.sum("target")).toPandas().sort_values("bucket").to_numpy().reshape(-1, 3)
    return (sums[:, 1], sums[:, 2]) if len(sums) else (np.zeros(BUCKETS), np.zeros(BUCKETS))


def log_ratios(docs: DataFrame, every: np.ndarray, target: np.ndarray) -> DataFrame:
    """All columns of ``docs`` but ``text``, with the log likelihood ratio of target to all texts."""
    smooth = [(c + SMOOTHING) / (c + SMOOTHING).sum() for c in (target, every)]
    gain, others = np.log(smooth[0] / smooth[1]), [c for c in docs.columns if c != "text"]

    def rated(batches):
        for rows in slices(batches, "text"):
            text, bucket = grams(rows.column("text"))
            ratio = np.bincount(text, weights=gain[bucket], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(ratio)], [*others, "log_ratio"])

    return docs.mapInArrow(rated, docs.select(*others).withColumn("log_ratio", F.lit(0.0)).schema)


def nth_largest(keys: DataFrame, column: str, n: int) -> float:
    """The exact ``n``-th largest value; each look at all keys narrows the range ``BINS`` times."""
    low, high, count = keys.agg(F.min(column), F.max(column), F.count(column)).first()
    while low is not None and low < high and count > FETCHED:
        place = F.least(F.floor((F.col(column) - low) / (high - low) * BINS), F.lit(BINS - 1))
        inside = keys.where(F.col(column).between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("rows"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if n <= row["rows"]:
                low, high, count = row["low"], row["high"], row["rows"]
                break
            n -= row["rows"]
    if low is None or low == high:
        return low if low is not None else 0.0
    values = sorted((r[0] for r in keys.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)
    return values[n - 1]


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0, most: int = MOST_TARGETS) -> DataFrame:
    """Draw ``share`` of the rows of ``docs``; returns all ids with ``log_ratio``, ``sample_key`` and ``kept``.

    ``target_ids`` names the target texts by ``doc_id``; of more than ``most`` ids, that
    many are drawn by a hash to fit the target model.  All texts are rated.  Other
    columns of ``docs`` are not used.  Noise depends on id,
    text and ``seed`` alone, so a repeated run draws the same; equal rows share
    their fate, which can draw a few rows more.  A null or empty text has ratio 1
    (logarithm 0).
    """
    ids = target_ids.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    target = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("is_target", F.lit(True)))
    given = docs.select("doc_id", "text").join(target, "doc_id", "left").withColumn("is_target", F.coalesce("is_target", F.lit(False)))
    every, wanted = count_grams(given)
    drawn = F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 52) - 1)
    uniform = (drawn + 0.5) / float(1 << 52)
    noisy = log_ratios(docs.select("doc_id", "text", (-F.log(-F.log(uniform))).alias("gumbel")), every, wanted)
    keys = checkpointed(noisy.select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("gumbel")).alias("sample_key")))
    n = round(keys.count() * share)
    least = nth_largest(keys, "sample_key", n) if n else float("inf")
    return keys.withColumn("kept", F.col("sample_key") >= least)
