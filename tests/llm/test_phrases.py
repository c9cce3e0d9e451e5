"""Phrase mining against plain counting, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from learnrec.llm import phrases


def plain(rows, least, most):
    """``rows``: lang and text."""
    uses, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                uses[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in uses.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            inner = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inner(q) for q, b in found.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(map(str, out))


def corpus():
    rng = random.Random(8)
    words = ["New", "york", "city", "hall", "é", "日本", "a b", "of", "the", "x\x01"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), line(rng.randint(0, 60)) + rng.choice([". ", "\n", ",, ;", "\t", " "]) + line(9)) for _ in range(120)]
    rows += [("en", "the licence of new york city hall, as is. " * 3)] * 50 + [("de", "so und so weiter " * 900), ("fr", None), ("fr", ""), ("fr", " . \n"), ("fr", "rare")]
    return rows


@pytest.mark.parametrize("slice_bytes, least, most", [(8 << 20, 30, 2000), (2000, 5, 40), (2000, 300, 40)])
def test_phrases_equal_plain_counting(spark, monkeypatch, slice_bytes, least, most):
    monkeypatch.setattr(phrases, "SLICE", slice_bytes)
    rows = corpus()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, slice int, phrase string")
    found = phrases.collocations(docs.repartition(4), least, most=most).collect()
    assert sorted(str(tuple(r)) for r in found) == plain(rows, least, most)


def test_chunks_of_a_slice_are_those_of_its_texts():
    texts = pa.array(["Some Words. " * 50, "An older LINE\n", None, "Last, é Words"])
    _, tokens, own = phrases.chunks(texts.slice(1))
    assert tokens.to_pylist() == ["an older line \n", "last \n é words"] and own.tolist() == [4, 4]


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
