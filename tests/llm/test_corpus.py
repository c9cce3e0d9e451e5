"""Corpus operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrec.llm import contamination, fertility, language, near_duplicates, packing, repeats, resampling, secrets, token_files, toxicity
from learnrec.sources.store import new_run_dir

SCHEMA = "doc_id long, text string, lang string, score string"
VOCABULARY = "word_bpe_49k.json"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeflmnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Plain, empty, null, long and repeated texts; near copies; repeated and null ids."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    near = [b.replace(b.split()[60], "changed", 1) for b in base[:5]]
    joined = [base[0][:200] + "\n" + prose(rng, 30), "é日本語 " * 40, "a\na\n\n \na", prose(rng, 5000), "", "   \n\t", "one two", "one two"]
    rows = [*enumerate([*base, *near, *joined, base[3], None])]
    return [*rows, (3, base[3]), (3, prose(rng, 60)), (None, base[7]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i and i % 2 else None, "clash") for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ordered(rows) -> list[str]:
    return sorted(str(tuple(r)) for r in rows)


def test_base_counts_equal_plain_counting(docs, none):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again), failed

    got = fertility.judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    rows = got.collect()
    assert ordered(r[:-1] for r in rows) == ordered((i, *plain(t)) for i, t in texts())
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert fertility.judge_quality(none).count() == 0


def test_token_files_hold_every_id(spark, docs, none):
    from tokenizers import Tokenizer

    path = new_run_dir(spark, "test-ids")
    token_files.write_token_ids(docs, path, vocabulary(), end_id=1)
    rows = token_files.read_token_ids(spark, path).orderBy("start").collect()
    model = Tokenizer.from_file(vocabulary())
    want = [(i, [*model.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in texts()]
    assert ordered((r["doc_id"], r["ids"]) for r in rows) == ordered(want)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    sums = {r["start"]: r["ids_crc32"] for r in token_files.checksums(token_files.read_token_ids(spark, path)).collect()}
    assert all(sums[r["start"]] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)
    empty = new_run_dir(spark, "test-no-ids")
    token_files.write_token_ids(none, empty, vocabulary(), end_id=1)
    assert token_files.read_token_ids(spark, empty).count() == 0


def test_packed_sequences_are_full_and_gapless(docs, none):
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=2, capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.1 * sum(ends.values()) / 256 + 1
    assert len({(r["doc_id"], r["piece"]) for r in rows if r["piece"] == 0}) == len({i for i, _ in texts()})
    assert packing.pack(none, vocabulary("byte_bpe_50k.json"), end_id=2, capacity=256).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece(seed):
    counts = np.random.default_rng(seed).integers(0, 10 ** (seed + 1), 513)
    counts[0] = 0
    plan = packing.plan_packing(counts)
    assert (plan.taken == counts).all()
    assert plan.sequences <= 1.05 * (counts * np.arange(513)).sum() / 512 + 2


def test_links_and_classes_equal_brute_force(docs, none):
    def runs(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = texts()
    sets = [runs(t) for _, t in rows]
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(rows))]
    least = {c: min((i is None, i) for k, (i, _) in enumerate(rows) if label[k] == c)[1] for c in set(label)}
    got = near_duplicates.near_duplicates(docs)
    assert ordered(got.select("doc_id", "class_id", "n_links").collect()) == ordered(
        (i, least[label[k]], len(linked[k])) for k, (i, _) in enumerate(rows)
    )
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [2000, 500_000])
def test_large_groups_are_compared_block_by_block(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = prose(random.Random(1), 200).split()
    rows = [(i, " ".join([*base[:i], f"word{i}", *base[i + 1 :]])) for i in range(20, 60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(20, 39)}


@pytest.mark.parametrize("many", [250, 2])
def test_repeats_equal_brute_force(docs, none, monkeypatch, many):
    monkeypatch.setattr(repeats, "SLICE", 20_000)
    monkeypatch.setattr(repeats, "MANY", many, raising=False)
    rows = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in texts()]
    first: dict[bytes, float] = {}
    for key, _, data in rows:
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(key, first.get(data[p : p + 50], key))
    want = []
    for key, doc, data in rows:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            gone[p : p + 50] |= first[data[p : p + 50]] < key
        want.append((doc, len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()))
    assert ordered(repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()) == ordered(want)
    assert repeats.remove_repeats(none).count() == 0


def test_a_line_of_all_documents_is_not_compared_in_one_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "SLICE", 40_000)
    real = repeats.answer

    def measured(table):
        (tmp_path / str(table.column("bucket")[0])).write_text(str(table.nbytes))
        return real(table)

    monkeypatch.setattr(repeats, "answer", measured)
    rng = random.Random(9)
    line = "This line stands in every one of the documents, amid other text."
    rows = [(i, f"{prose(rng, 20)} {line} {prose(rng, 20)}") for i in range(4000)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_removed").collect()
    assert all(r["n_removed"] >= len(line) if r["doc_id"] else r["n_removed"] == 0 for r in got)
    sizes = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert max(sizes) < 0.15 * sum(sizes)


@pytest.mark.parametrize("chars", [8_000_000, 300])
def test_overlap_equals_plain_search(spark, docs, none, monkeypatch, chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", chars)
    items = [(1, texts()[0][1][100:400].upper()), (2, texts()[1][1]), (3, "one, TWO"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for doc, text in texts():
        words, hit, found = split(text), set(), set()
        for item, t in items:
            own = split(t)
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        want.append((doc, len(words), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(words)))
    got = contamination.find_overlap(docs, benchmark)
    assert ordered(got.select("doc_id", "n_words", "n_hit", "n_items", "contaminated").collect()) == ordered(want)
    assert contamination.find_overlap(none, benchmark).count() == 0


def test_secrets_are_found_and_masked(spark, none):
    # All credentials here are made up for the test.
    rng = random.Random(7)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(64))
    rows = [
        (1, 'é API_KEY = "abc.def-1" and token=abc password: hunter22'),
        (2, f"id AKIA{'Q7' * 8} {'0f' * 12} {key} end"),
        (3, "TheSameWordsTheSameWordsTheSameWords1111111111111111"),
        (4, ""),
        (5, None),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in found.withColumn("masked", secrets.mask(F.col("text"), F.col("secrets"))).collect()}
    assert [s["kind"] for s in got[1]["secrets"]] == ["assign", "assign"]
    assert got[1]["masked"] == 'é [SECRET]" and token=abc [SECRET]'
    assert got[2]["masked"] == "id [SECRET] [SECRET] [SECRET] end"
    assert [s["kind"] for s in got[2]["secrets"]] == ["access", "hex", "random"]
    assert got[3]["secrets"] == got[4]["secrets"] == got[5]["secrets"] == []
    assert secrets.find_secrets(none).count() == 0


def test_nearly_all_random_keys_are_found(spark):
    """The limit allows one random string in a hundred to be dropped, so many keys are judged together."""
    rng = random.Random(2)
    symbols = {"0123456789ABCDEF": 64, secrets.ENCODINGS["base32"][1].upper(): 52, secrets.ENCODINGS["base64"][1]: 64}
    keys = ["".join(rng.choices(s, k=n)) for s, n in symbols.items() for _ in range(400)]  # made up for the test
    plain = ["".join(w.title() for w in prose(rng, 2).split() * 6) + "1" for _ in range(100)]
    rows = [(i, f"see {t} here") for i, t in enumerate([*keys, *plain])]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(secrets) > 0")
    ids = [r["doc_id"] for r in found.select("doc_id").collect()]
    assert sum(i < len(keys) for i in ids) >= 0.97 * len(keys)
    assert sum(i >= len(keys) for i in ids) <= 0.1 * len(plain)


def test_short_random_keys_of_every_form_are_found(spark):
    rng = random.Random(12)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    forms = {"hex": "abcdef" + digits, "base32": letters + "234567", "base36": letters + digits, "base64": letters + letters.upper() + digits + "+/"}
    keys = [(form, "".join(rng.choices(symbols, k=20))) for form, symbols in forms.items() for _ in range(500)]  # made up for the test
    keys += [(f"{form} capitals", key.upper()) for form, key in keys if form != "base64"]
    keys += [("uuid", str(uuid.UUID(int=rng.getrandbits(128), version=4))) for _ in range(500)]
    words = "nation interest other under strange letter mention certain german reden machen stelle entire contest".split()
    plain = [("words", "".join(rng.sample(words, 4))) for _ in range(250)] + [("names", "".join(w.title() for w in rng.sample(words, 4))) for _ in range(250)]
    table = spark.createDataFrame([(form, f"see {key} here") for form, key in [*keys, *plain]], "form string, text string")
    found = {r["form"]: r["share"] for r in secrets.find_secrets(table).groupBy("form").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert max(found.pop("words"), found.pop("names")) <= 0.05, found
    assert len(found) == 8 and min(found.values()) >= 0.97, found


def test_languages_are_told_apart(spark, docs, none):
    rng = random.Random(3)
    word = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(word[lang], k=5)) for _ in range(30)), lang) for i in range(40) for lang in word]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(table.where("doc_id < 20"))
    assert language.identify_languages(table.where("doc_id >= 20"), profiles).where("lang != lang_pred").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language.identify_languages(odd, profiles).collect()} == {("und", 0.0)}
    nothing = language.learn_profiles(none)
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_toxic_texts_score_high_with_unseen_spellings(spark, docs, none):
    rng = random.Random(4)
    rude = ["blorkhead", "grumpfish"]  # made-up insults
    text = lambda toxic, words: prose(rng, 40) + "".join(f" {rng.choice(words)}" for _ in range(3 * toxic)) + " " + prose(rng, 20)
    table = spark.createDataFrame([(i, text(i % 2, rude)) for i in range(120)], "doc_id long, text string")
    labels = table.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    model = toxicity.learn_toxicity(table, labels)
    fresh = spark.createDataFrame([(i, text(i % 2, ["blorkheads", "xgrumpfish"])) for i in range(60)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(fresh, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in scores]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)).count() == 0


def test_many_insults_of_several_languages_are_learned(spark):
    rng = random.Random(8)
    made_up = lambda letters, n: ["".join(rng.choices(letters, k=8)) for _ in range(n)]
    alphabets = ["abcdeflmnorst", "àçéèêîôùœuvwxyz", "абвгдежзиклмнопр"]
    plain, rude = [made_up(a, 800) for a in alphabets], [made_up(a, 50) for a in alphabets]  # no real insults
    text = lambda i: " ".join(rng.choices(plain[i % 3], k=60) + rng.choices(rude[i % 3], k=3 * (i // 3 % 2)))
    table = spark.createDataFrame([(i, text(i)) for i in range(1800)], "doc_id long, text string")
    labels = table.where("doc_id < 1200").selectExpr("doc_id", "cast(doc_id div 3 % 2 as int) toxic")
    scored = toxicity.score_toxicity(table.where("doc_id >= 1200"), toxicity.learn_toxicity(table, labels)).collect()
    found = {kind: np.mean([r["score"] >= 0.5 for r in scored if r["doc_id"] // 3 % 2 == kind]) for kind in (0, 1)}
    assert found[1] > 0.9 and found[0] < 0.05


def test_resampling_prefers_the_target(spark, docs, none):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) if i % 2 else " ".join(rng.choices(["zip", "zap", "zop"], k=60))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, table.where("doc_id % 2 = 0 and doc_id < 100"), share=0.5).collect()
    assert sum(r["kept"] for r in got) == 100
    assert sum(r["kept"] for r in got if r["doc_id"] % 2 == 0) >= 95
    assert resampling.resample(docs, docs, share=0.5).count() == docs.count()
    assert resampling.resample(none, table, share=0.5).count() == 0


@pytest.mark.parametrize("n", [1, 50, 999, 1000])
def test_nth_largest_is_exact(spark, monkeypatch, n):
    monkeypatch.setattr(resampling, "FETCHED", 10)
    monkeypatch.setattr(resampling, "BINS", 16)
    keys = spark.range(1000).selectExpr("cast(id * id % 701 as double) k")
    assert resampling.nth_largest(keys, "k", n) == sorted((float(i * i % 701) for i in range(1000)), reverse=True)[n - 1]


@pytest.mark.parametrize("name, kept", [(VOCABULARY, 500_000), ("byte_bpe_50k.json", 7)])
def test_special_tokens_in_texts_get_the_ids_of_the_library(name, kept):
    """The texts are made up; they hold the signs that a vocabulary reserves."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from learnrec.llm.text_arrays import utf8
    from learnrec.llm.tokens import PieceIds, encode_texts, tokenizer_ids

    signs = ["<|endoftext|>", "<|startoftext|>", "<|endoftext|", " ", "  ", "\n", "word", ".", "é", "<|ENDOFTEXT|>", ")", "　"]
    rng = random.Random(6)
    given = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    model = Tokenizer.from_file(vocabulary(name))
    store = PieceIds(tokenizer_ids(vocabulary(name)).encode, kept)
    for part in (given[:900], given[900:]):  # the second part meets kept pieces
        ids, offsets = encode_texts(store, *utf8(pa.array(part)), end_id=-1)
        for text, start, end in zip(part, offsets[:-1], offsets[1:]):
            assert ids[start:end].tolist() == [*model.encode(text, add_special_tokens=False).ids, -1], text
    assert len(store.pieces) <= kept


def test_stretches_that_differ_in_a_few_fixed_columns_have_different_hashes():
    import pyarrow as pa

    rng = random.Random(9)
    numbered = ["".join(rng.choice("01") if k % 8 == 7 else "x" for k in range(50)) for _ in range(4000)]
    distinct = sorted(set(numbered + [f"{a:08d}{b:08d}".ljust(50, "-") for a in range(60) for b in range(60)]))
    data = np.frombuffer("".join(distinct).encode(), np.uint8)
    hashes = repeats.stretch_hashes(repeats.eights(data), len(data) - 49)[::50]
    assert len(set(hashes.tolist())) == len(distinct)


def test_texts_with_more_byte_tokens_than_their_script_are_not_kept(spark):
    rng = random.Random(10)
    letters = {"greek": "αβγδεζηθικλμνο", "latin": "abcdefghijklmn"}
    prose_of = lambda alphabet, n: " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(3, 8))) for _ in range(n))
    rows = [(i, prose_of(letters["greek" if i % 2 else "latin"], 80)) for i in range(400)]
    rare = "".join(chr(c) for c in range(0x10A0, 0x10C5))  # letters that a small vocabulary spells in bytes
    rows += [(1000 + i, " ".join(a if k % 5 else prose_of(rare, 1) * 4 for k, a in enumerate(prose_of(letters["greek"], 80).split()))) for i in range(5)]
    found = fertility.judge_quality(spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")).collect()
    assert not any(r["kept"] for r in found if r["doc_id"] >= 1000)
    assert sum(r["kept"] for r in found if r["doc_id"] < 1000) > 380


def test_ratios_equal_plain_models(spark, docs):
    """Counts of hashed words and pairs, and the sum of their log ratios, in plain Python."""
    import math

    import pyarrow as pa

    rows = docs.select("doc_id", "text").collect()
    grams = lambda t: resampling.grams(pa.array([t], pa.string()))[1].tolist()
    targets = {1, 2, 3, 99}
    every, wanted = Counter(), Counter()
    for r in rows:
        every.update(grams(r["text"]))
        wanted.update(grams(r["text"]) if r["doc_id"] in targets else [])
    share = lambda c, g: (c[g] + 1) / (c.total() + resampling.BUCKETS)
    want = sorted(round(sum(math.log(share(wanted, g) / share(every, g)) for g in grams(r["text"])), 6) for r in rows)
    ids = spark.createDataFrame([(i,) for i in targets], "doc_id long")
    assert sorted(round(r["log_ratio"], 6) for r in resampling.resample(docs, ids, share=0.5).collect()) == want
