"""Rule-based quality of whole texts: base counts and how well a public vocabulary fits.

A subword vocabulary splits ordinary prose into few, varied pieces.  Symbol
noise, tables, shouted text, broken encodings and random characters need more
pieces for each character, fall back to single bytes, or repeat few pieces.
Each text is compared with a band around the median of its language, or of the
script that most of its words begin with where the language is unknown.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import codes, gather, owner, slices, strings, total, utf8_lines, words
from learnrec.llm.tokens import PieceIds
from learnrec.sources.store import checkpointed

#: Characters that count as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SHORTEST_WORDS = 50
REPEATED_SHARE = 0.5
WINDOW = 3


#: Tokens in the stretches of text whose entropy is measured, so that long and short texts compare.
STRETCH = 128
#: Half the width of a band, in robust standard deviations of the texts of one language.
WIDTH = 3.5
#: Least relative deviation to assume, and how much wider the band of a language with few texts is.
LEAST_SPREAD, FEW_TEXTS = 0.01, 8
#: Least distance from the median share of single-byte tokens to the upper end of its band.
BYTE_MARGIN = 0.2
#: Parts that the texts of one language are dealt into when they meet their band.
PARTS = 64

#: First bytes (from, to) of each script's letters.
FIRST_BYTES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "indic": [(0xE0, 0xE0)],
    "kana": [(0xE3, 0xE3)],
    "han": [(0xE4, 0xE9)],
    "hangul": [(0xEA, 0xED)],
    "other": [(0xCB, 0xCC), (0xD4, 0xD5), (0xDC, 0xDF), (0xE1, 0xE2), (0xEE, 0xF4)],
}

SCRIPTS = [*FIRST_BYTES, "none"]
SCRIPT_OF_BYTE = np.full(256, len(SCRIPTS) - 1)
for number, ranges in enumerate(FIRST_BYTES.values()):
    for low, high in ranges:
        SCRIPT_OF_BYTE[low : high + 1] = number

COLUMNS = (
    "doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, n_tokens long, chars_per_token double, byte_share double, token_entropy double, "
    "script string"
)


@lru_cache(maxsize=1)
def piece_model(path: str) -> tuple[PieceIds, np.ndarray]:
    """A sentencepiece vocabulary and, for each id, whether it stands for a single byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return PieceIds(lambda texts: model.encode(texts, num_threads=1)), np.array([model.is_byte(i) for i in range(model.vocab_size())])


def repeated_words(index: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which words lie in a three-word window that their own text has twice or more."""
    inside = np.zeros(len(index), bool)
    if len(index) < WINDOW:
        return inside
    size = int(index.max()) + 1
    _, pairs = np.unique(index[:-2] * size + index[1:-1], return_inverse=True)
    key = pairs * size + index[2:]
    same_doc = doc[:-2] == doc[2:]
    at = np.flatnonzero(same_doc)
    at = at[np.argsort(key[at], kind="stable")]  # stable: equal windows of one text stay together
    equal = (key[at][1:] == key[at][:-1]) & (doc[at][1:] == doc[at][:-1])
    again = np.concatenate([at[1:][equal], at[:-1][equal]])
    for k in range(WINDOW):
        inside[again + k] = True
    return inside


def repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, counted by text."""
    ends = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    _, index = codes(strings(data, ends))
    has_word = np.diff(np.searchsorted(word_starts, ends)) > 0
    doc = owner(np.diff(np.searchsorted(ends, offsets)))
    key = np.sort((doc * (int(index.max()) + 1) + index)[has_word])
    first = np.diff(key, prepend=-1) > 0
    n = len(offsets) - 1
    return np.bincount(doc[has_word], minlength=n) - np.bincount(key[first] // (int(index.max()) + 1), minlength=n)


def measure(texts: pa.Array, vocabulary: str) -> dict[str, np.ndarray]:
    ids_of, is_byte = piece_model(vocabulary)
    data, offsets = utf8_lines(texts)
    n = len(texts)
    starts, ends, distinct, index = words(data)
    per_doc = np.diff(np.searchsorted(starts, offsets))
    doc = owner(per_doc)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])[np.searchsorted(starts, offsets)]
    chars = np.diff(letters) - total((data & 0xC0) == 0x80, offsets)
    scripts = np.bincount(doc * len(SCRIPTS) + SCRIPT_OF_BYTE[data[starts]], minlength=n * len(SCRIPTS)).reshape(n, -1)
    scripts[:, -1] = 0
    out = {
        "n_words": per_doc,
        "word_chars": chars,
        "n_symbols": total(SYMBOLS[data], offsets),
        "n_dup_lines": repeated_lines(data, offsets, starts),
        "n_repeat_words": np.bincount(doc[repeated_words(index, doc)], minlength=n),
    }
    out["base_failed"] = (per_doc < SHORTEST_WORDS) | (out["n_repeat_words"] > REPEATED_SHARE * per_doc)
    ids, id_starts, id_counts = ids_of(distinct)
    each = id_counts[index]
    tokens = np.bincount(doc, weights=each, minlength=n).astype(np.int64)
    single = np.add.reduceat(np.append(is_byte[ids[gather(id_starts, id_counts)]], False), np.cumsum(id_counts) - id_counts, dtype=np.int64) if len(distinct) else np.zeros(0)
    single[id_counts == 0] = 0
    some = np.maximum(tokens, 1)
    # Stretches of equal length cover the whole text; its entropy is their mean, 1 if all tokens differ.
    stretches = np.maximum(tokens // STRETCH, 1)
    token_doc = np.repeat(doc, each)
    place = np.arange(len(token_doc)) - (np.cumsum(tokens) - tokens)[token_doc]
    stretch = (np.cumsum(stretches) - stretches)[token_doc] + place * stretches[token_doc] // some[token_doc]
    key = np.sort(stretch * len(is_byte) + ids[gather(id_starts[index], each)])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    uses = np.diff(np.append(first, len(key)))
    size = np.maximum(np.bincount(stretch, minlength=int(stretches.sum())), 2)
    entropy = 1 - np.bincount(key[first] // len(is_byte), weights=uses * np.log2(uses), minlength=len(size)) / (size * np.log2(size))
    return out | {
        "n_tokens": tokens,
        "chars_per_token": chars / some,
        "byte_share": np.bincount(doc, weights=single[index], minlength=n) / some,
        "token_entropy": np.add.reduceat(entropy, np.cumsum(stretches) - stretches) / stretches,
        "script": np.array(SCRIPTS, object)[np.argmax(scripts, axis=1)],
    }


def quality_measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each text with its base counts and vocabulary measures.

    ``text_key`` is a hash of the text: with ``doc_id`` it tells rows apart
    whose ids are repeated.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)

    def measured(batches):
        for rows in slices(batches, "text"):
            found = measure(rows.column("text"), vocabulary)
            own = [rows.column(c) for c in names[:3]]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(found[c]) for c in names[3:])], names)

    given = docs.select("doc_id", lang.cast("string").alias("lang"), F.xxhash64("text").alias("text_key"), "text")
    return given.mapInArrow(measured, COLUMNS)


def judge_quality(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Measure every text and say which to keep (``kept``).

    ``vocabulary`` is a sentencepiece file that every executor can read; by
    default the 32k one in the folder named by ``TOKENIZER_DIR``.  Words are runs
    without ASCII white space.  A text fails on its base counts, or outside a band
    of its language (of its script, where no language is given): below that of
    characters per token or token entropy, or above that of the share of
    single-byte tokens.  (On the other sides lie plain, varied texts.)  A null or
    empty text has no words and is not kept.  Repeated rows are each judged on
    their own; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = checkpointed(quality_measures(docs, path)).withColumn("band", F.coalesce("lang", "script"))
    measures = ["chars_per_token", "token_entropy", "byte_share"]
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"{m}_quartiles") for m in measures]
    bands = measured.where(~F.col("base_failed")).groupBy("band").agg(F.count("*").alias("texts"), *quartiles)
    fits = F.lit(True)
    for m in measures:
        low, middle, high = (F.col(f"{m}_quartiles")[i] for i in range(3))
        spread = F.greatest((high - low) / 1.35, LEAST_SPREAD * middle) * (1 + FEW_TEXTS / F.col("texts"))
        fits &= F.col(m) <= middle + F.greatest(WIDTH * spread, F.lit(BYTE_MARGIN)) if m == "byte_share" else F.col(m) >= middle - WIDTH * spread
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(False))
    # Most texts may be in one language: each part of them meets its own copy of the band.
    dealt = measured.withColumn("part", F.pmod("text_key", F.lit(PARTS)))
    copies = bands.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    judged = dealt.join(copies, ["band", "part"], "left").withColumn("kept", kept)
    return judged.drop("band", "part", "texts", *(f"{m}_quartiles" for m in measures))
