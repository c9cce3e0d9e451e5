"""Each stage of the corpus pipeline on small documents made up for the test, with clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHES = ["row_key", "text_key", "found_at", "found_items", "n_words", "n_hit", "secrets", "_known", "given", "kept", "node", "band", "slice"]
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHES)


def prose(rng: random.Random, n: int) -> str:
    vowels, consonants = "aeiou", "bdfglmnprst"
    return " ".join("".join(rng.choice(consonants) + rng.choice(vowels) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 19 are clean; the folder holds a benchmark with one item."""
    rng = random.Random(12)
    folder, item = str(tmp_path_factory.mktemp("tables")), prose(rng, 30)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {i: prose(rng, 150) for i in range(20)}
    texts |= {30: texts[3], 31: texts[4].replace(" ", "  ", 1), 32: item + " " + prose(rng, 60), 33: "too short", 34: "", 35: None}
    texts |= {36: prose(rng, 80) + ' password = "hunter22hunter" ' + prose(rng, 80), 37: prose(rng, 6000)}
    rows = [(i, t, "xx", len(t or ""), *CLASHES) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, *rows[6][1:])], SCHEMA)
    return docs, folder


def run(spark, stage, corpus, rows=None):
    docs, folder = corpus
    found = stage(spark, docs if rows is None else docs.where(rows), folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    found = found.collect()
    assert all([r[c] for c in CLASHES] == CLASHES for r in found)
    return found


def test_poor_text_goes(spark, corpus):
    found = run(spark, corpus_pipeline.drop_poor_text, corpus)
    assert {r["doc_id"] for r in found} == {None, *range(20), 30, 31, 32, 36, 37} and len(found) == 27


def test_one_of_each_class_stays(spark, corpus):
    found = run(spark, corpus_pipeline.drop_near_copies, corpus)
    assert sorted(r["doc_id"] for r in found) == [*range(20), *range(32, 38)]


def test_benchmark_text_goes(spark, corpus):
    found = run(spark, corpus_pipeline.drop_benchmark_text, corpus)
    assert 32 not in {r["doc_id"] for r in found} and len(found) == corpus[0].count() - 1


def test_secrets_are_masked(spark, corpus):
    before = {r["doc_id"]: r["text"] for r in corpus[0].collect()}
    found = run(spark, corpus_pipeline.mask_secrets, corpus)
    assert len(found) == corpus[0].count()
    for r in found:
        if r["doc_id"] == 36:
            assert "hunter" not in r["text"] and "[SECRET]" in r["text"] and r["n_chars"] == len(r["text"])
        else:
            assert r["text"] == before[r["doc_id"]]


def test_all_documents_are_packed(spark, corpus):
    docs, folder = corpus
    found = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in found} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_take_empty_tables(spark, corpus):
    docs, folder = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).collect() == []
