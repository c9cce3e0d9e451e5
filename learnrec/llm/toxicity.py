"""Toxicity of texts from averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelled or
compound word that was never seen still shares most of them.  A text is the mean
of its words.  Embeddings and the linear layer are trained together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import gather, mixed, owner, slices, utf8, utf8_lines, words

BUCKETS = 1 << 20
WIDTH = 8
GRAMS = (3, 4, 5, 6)
#: Most training texts of each class; whole texts of this many rows reach the driver.
MOST_OF_CLASS = 2000
#: N-grams of a single training text get no vector: they tell that text from all others, not its class.
LEAST_TEXTS = 2
#: Variance of all scaled shares of a text together.
VARIANCE = 200
STEPS, RATE, DECAY = 50, 0.1, 1e-2


def subwords(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, word after word, and their number; bytes ``<`` and ``>`` mark its ends."""
    lower = pc.utf8_lower(distinct.cast(pa.large_string()))
    ends = [pa.scalar(x, pa.large_string()) for x in ("<", ">", "")]
    data, offsets = utf8(pc.binary_join_element_wise(ends[0], lower, ends[1], ends[2]))
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(max(GRAMS), np.uint8)]).astype(np.uint64)
    counts = sum(np.maximum(lengths - n + 1, 0) for n in GRAMS)
    starts, out = np.cumsum(counts) - counts, np.empty(int(counts.sum()), np.int64)
    key = np.zeros(len(data), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        key = key << np.uint64(8) | padded[n - 1 : n - 1 + len(data)]
        if n in GRAMS:
            own = np.maximum(lengths - n + 1, 0)
            out[gather(starts, own)] = mixed(key[gather(offsets[:-1], own)] + np.uint64(n << 56)) % np.uint64(BUCKETS)
            starts = starts + own
    return out, counts


def word_means(values: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each word, the mean of ``values`` over its buckets; each word has one at least."""
    return np.add.reduceat(values[buckets], np.cumsum(counts) - counts) / counts


def text_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much of each text's mean every bucket makes up: text, bucket and share, only for shares over 0."""
    found, before = [], 0
    for rows in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 19):
        data, offsets = utf8_lines(rows.column(0))
        starts, _, distinct, index = words(data)
        per_text = np.diff(np.searchsorted(starts, offsets))
        if len(distinct):
            pair, uses = np.unique(owner(per_text) * len(distinct) + index, return_counts=True)
            text, word = pair // len(distinct), pair % len(distinct)
            buckets, counts = subwords(distinct)
            firsts, each = np.cumsum(counts) - counts, counts[word]
            key, place = np.unique(np.repeat(text, each) * BUCKETS + buckets[gather(firsts[word], each)], return_inverse=True)
            share = np.bincount(place, weights=np.repeat(uses / per_text[text] / each, each)).astype(np.float32)
            found.append(((key // BUCKETS + before).astype(np.int32), (key % BUCKETS).astype(np.int32), share))
        before += rows.num_rows
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))


def train(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit on whole texts; returns the log odds that each bucket adds, and those of an empty text.

    The classes weigh the same.  Every n-gram of two or more texts has a vector.
    Weight decay holds back those whose shares hardly differ between the classes:
    shares are scaled by how many standard errors the class means lie apart, so
    that chance finds among many n-grams stay small.  With two classes, a softmax
    over the mean of the vectors depends on one number for each bucket, so only
    this is kept, and the layer is the difference of its two columns.
    """
    n = len(texts)
    if not 0 < toxic.sum() < n:
        return np.zeros(BUCKETS, np.float32), 6.0 if n and toxic.all() else -6.0
    text, bucket, share = text_shares(texts)
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (n - toxic.sum()))
    kept = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS)
    column = np.full(BUCKETS, -1)
    column[kept] = np.arange(len(kept))
    inside = column[bucket] >= 0
    text, column, share = text[inside].astype(np.int64), column[bucket[inside]], share[inside].astype(float)
    of_column = lambda values: np.bincount(column, values, len(kept))
    mean = of_column(share) / n
    spread = np.sqrt(np.maximum(of_column(share**2) / n - mean**2, 1e-24))
    apart = 2 * np.abs(of_column(share * (weight * np.where(toxic, 1, -1))[text])) / spread
    errors = apart / np.sqrt(1 / toxic.sum() + 1 / (n - toxic.sum()))
    scale = np.maximum(errors, 1e-3) ** 2 / np.sqrt(spread)
    scale *= np.sqrt(VARIANCE / max(np.sum((spread * scale) ** 2), 1e-24))
    share *= scale[column]
    mean *= scale

    random = np.random.default_rng(7)
    vectors, layer, bias = random.normal(0, 0.01, (len(kept), WIDTH)), random.normal(0, 1, WIDTH), np.zeros(1)
    layer /= np.linalg.norm(layer)
    parts = [vectors, layer, bias]
    moving = [np.zeros_like(x) for x in parts]
    for _ in range(STEPS):
        odds = vectors @ layer
        scores = np.bincount(text, share * odds[column], n) - mean @ odds + bias
        error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - toxic) * weight
        slope = of_column(share * error[text]) - mean * error.sum()
        slopes = (np.outer(slope, layer) + DECAY * vectors, vectors.T @ slope + DECAY * layer, error.sum())
        for part, pace, by in zip(parts, moving, slopes):
            pace *= 0.9
            pace -= RATE * by
            part += pace
    odds = vectors @ layer
    of_bucket = np.zeros(BUCKETS, np.float32)
    of_bucket[kept] = odds * scale
    return of_bucket, float(bias[0] - mean @ odds)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_OF_CLASS) -> tuple[np.ndarray, float]:
    """Train on the texts whose ``doc_id`` has a ``toxic`` label, on at most ``most`` ids of each class."""
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(most) for kind in (0, 1)]
    # At most 2 * most rows.
    chosen = F.broadcast(picked[0].union(picked[1]).dropDuplicates(["doc_id"]))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    texts = found.column("text").combine_chunks()
    return train(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), found.column("toxic").to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """All columns of ``docs`` but ``text``, with a ``score`` from 0 to 1.

    A null or empty text gets the score of no evidence.  A column named ``score``
    is replaced.
    """
    docs = docs.drop("score")
    others = [c for c in docs.columns if c != "text"]
    of_bucket, nothing = model

    def scored(batches):
        for rows in slices(batches, "text"):
            data, offsets = utf8_lines(rows.column("text"))
            starts, _, distinct, index = words(data)
            per_text = np.diff(np.searchsorted(starts, offsets))
            of_word = word_means(of_bucket, *subwords(distinct)) if len(distinct) else np.zeros(0)
            sums = np.bincount(owner(per_text), weights=of_word[index], minlength=len(per_text))
            score = 1 / (1 + np.exp(-np.clip(sums / np.maximum(per_text, 1) + nothing, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(score)], [*others, "score"])

    return docs.mapInArrow(scored, docs.select(*others).withColumn("score", F.lit(0.0)).schema)
