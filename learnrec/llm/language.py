"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, each shifted by its place in the run, and a
text is the sum of its runs.  Such random vectors hardly overlap, so the cosine
between a text and the sum of a language's training texts shows how many runs
they share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import mixed, slices

DIMENSIONS = 1024
#: Name for texts without a letter.
UNKNOWN = "und"
#: Texts multiplied together, and distinct runs whose vectors are held at a time.
TEXTS, RUNS, BYTES = 256, 8192, 1 << 20
#: Training texts are added as whole numbers, so their order does not matter.
SCALE = 1 << 20
#: Partial sums of one language that one task adds up in the first step.
GROUPS = 64


@dataclass(frozen=True)
class Profiles:
    languages: list[str]
    #: One unit vector for each language.
    vectors: np.ndarray


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The fixed random vector of each code point."""
    words = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = mixed(mixed(letters.astype(np.uint64) + np.uint64(1))[:, None] + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters in use, and the distinct runs of each text: text, run as a number to the base of the letters, count.

    Letter 0 stands for anything else, so runs show where words begin and end.
    """
    lines = "\n" + "\n".join((t or "").replace("\n", " ") for t in texts).lower() + "\n"
    points = np.frombuffer(lines.encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.cumsum(points == 0x0A) - 1
    points = np.where(is_letter()[points], points, 0)
    present = np.zeros(0x110000, bool)
    present[points] = present[0] = True
    letters = np.flatnonzero(present)
    place = np.zeros(0x110000, np.int64)
    place[letters] = np.arange(len(letters))
    rank, base = place[points], len(letters)
    runs = (rank[:-2] * base + rank[1:-1]) * base + rank[2:]
    inside = rank[1:-1] > 0
    key = np.sort(text[1:-1][inside] * base**3 + runs[inside])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return letters, key[first] // base**3, key[first] % base**3, np.diff(np.append(first, len(key)))


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The unit vector of each text; zero for a text without a letter."""
    letters, text, runs, counts = letter_runs(texts)
    of_letter = letter_vectors(letters)
    shifted = [np.roll(of_letter, shift, axis=1) for shift in (2, 1, 0)]
    distinct, column = np.unique(runs, return_inverse=True)
    out, base = np.zeros((len(texts), DIMENSIONS), np.float32), len(letters)
    for start in range(0, len(distinct), RUNS):
        some = distinct[start : start + RUNS]
        vectors = shifted[0][some // base**2] * shifted[1][some // base % base] * shifted[2][some % base]
        here = (column >= start) & (column < start + RUNS)
        amounts = np.zeros((len(texts), len(some)), np.float32)
        amounts[text[here], column[here] - start] = counts[here]
        out += amounts @ vectors.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame) -> Profiles:
    """Learn from the ``text`` of all rows whose ``lang`` is not null.

    Every text counts the same, however long.  Only one vector for each language
    reaches the driver.
    """

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for rows in slices(batches, "text", BYTES, TEXTS):
            vectors = np.rint(text_vectors(rows.column("text").to_pylist()) * SCALE).astype(np.int64)
            names = np.array(rows.column("lang").to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0)
        group = TaskContext.get().partitionId() % GROUPS
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array(list(sums), pa.string()),
                "part": pa.array([group] * len(sums), pa.int32()),
                "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64())),
            }
        )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(vector=[np.sum(np.stack(rows["vector"].to_list()), axis=0)])

    schema = "lang string, part int, vector array<bigint>"
    partial = docs.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(summed, schema)
    merged = partial.groupBy("lang", "part").applyInPandas(add_up, schema).groupBy("lang").applyInPandas(add_up, schema)
    rows = sorted(merged.select("lang", "vector").collect())
    vectors = np.array([row["vector"] for row in rows], np.float64).reshape(len(rows), DIMENSIONS)
    return Profiles([row["lang"] for row in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``lang_pred`` and its cosine ``score``.

    A null text or one without a letter is ``und`` with score 0, as is every text
    if no language was learned.  Columns with the names of added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    others = [c for c in docs.columns if c != "text"]
    names = np.array([*profiles.languages, UNKNOWN], object)
    prototypes = profiles.vectors.astype(np.float32)

    def identified(batches):
        for rows in slices(batches, "text", BYTES, TEXTS):
            vectors = text_vectors(rows.column("text").to_pylist())
            cosines = np.column_stack([vectors @ prototypes.T, np.full(len(vectors), -2.0)])
            best = np.where(vectors.any(axis=1), np.argmax(cosines, axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            arrays = [*(rows.column(c) for c in others), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(arrays, [*others, "lang_pred", "score"])

    fields = docs.select(*others).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(identified, fields)
