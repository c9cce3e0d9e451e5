"""Removal of recurring passages against a plain count of all windows, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from learnrec.llm import recurring


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 5))) for _ in range(n))


def expected(rows, width):
    texts = [re.findall("[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    counts = Counter(tuple(w[i : i + width]) for w in texts for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, texts):
        gone = {k for i in range(len(w) - width + 1) if counts[tuple(w[i : i + width])] > 1 for k in range(i, i + width)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(map(str, out))


def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    licence, other = prose(rng, 50), prose(rng, 80)
    rows = [prose(rng, 40) + " " + licence + "\n" + prose(rng, 30) for _ in range(60)]
    rows += [other.replace(other.split()[k], "changed", 1) for k in range(0, 80, 5)]  # near copies
    rows += [other, other, prose(rng, 35), prose(rng, 34), "", " \t\n", None, None, "é日本語\t" * 40, "a " * 300, "a b " * 20]
    rows += [f"{prose(rng, 9000)} {licence}  {prose(rng, 20)} {licence}"]  # a long text that repeats a passage
    twice = prose(rng, 36)
    rows += [twice, " ".join(twice.split()[:35]), " ".join(twice.split()[:34])]
    numbered = list(enumerate(rows))
    return [*numbered, (3, rows[3]), (None, prose(rng, 50)), (3, "other text")]


@pytest.mark.parametrize("slice_bytes", [8 << 20, 3000])
def test_removed_words_equal_a_plain_count_of_windows(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(recurring, "SLICE", slice_bytes)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, slice int, passage string")
    assert sorted(str(tuple(r)) for r in recurring.remove_recurring(docs.repartition(4)).collect()) == expected(rows, 35)


def test_no_rows(spark):
    assert recurring.remove_recurring(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_finds_exactly_the_stretches_of_its_text():
    rng = random.Random(1)
    for _ in range(300):
        text, words = ([rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(2))
        width = rng.randint(1, 5)
        stretches = [tuple(text[i : i + width]) for i in range(len(text) - width + 1)]
        found = recurring.SuffixAutomaton(text).windows(words, width)
        ends = [tuple(words[i - width + 1 : i + 1]) if i >= width - 1 else None for i in range(len(words))]
        assert [s >= 0 for s in found] == [e in stretches for e in ends]
        states = {e: s for e, s in zip(ends, found) if s >= 0}
        assert len(set(states.values())) == len(states)  # different stretches have different states
