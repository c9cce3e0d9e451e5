"""Find phrases whose words stand together far more often than their parts suggest.

Counting rests on prefix-free parsing.  Every text is cut where the hash of three
neighbouring tokens says so, hence equal stretches of text are cut alike wherever they
stand.  A chunk reaches three tokens into the next one, and a phrase belongs to the
chunk in which it begins, so each occurrence of up to four words is counted once.
Distinct chunks form a dictionary with their frequencies; only the dictionary is
searched for phrases, and repeated text costs nothing more.

Most sequences of words are rare.  Slices of the dictionary first exchange counts of
hashed words and word pairs; only phrases made of frequent pairs are spelled out.
Sums of a hash are never less than the count of one of its phrases, so no frequent
phrase is lost, and the final counts are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import codes, distinct_hashes, mixed, owner, slices, strings, utf8
from learnrec.sources.store import checkpointed

LONGEST = 4
#: One place in this many ends a chunk, on average.
CHUNK = 48
#: Bytes of text in a slice of the dictionary, about.
SLICE = 4 << 20
#: Stands between pieces of text; no word holds it.
BREAK = "\n"


def token_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of tokens of each text (words and breaks, parted by blanks), the distinct tokens, and each token's index."""
    end = pa.scalar(" ", pa.large_string())
    data, offsets = utf8(pc.binary_join_element_wise(texts.cast(pa.large_string()), end, pa.scalar("", pa.large_string())))
    blank = (data == 0x20) | (data == 0x09)
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    distinct, index = codes(strings(data[~blank], np.concatenate([[0], np.cumsum(ends - starts)])))
    return np.diff(np.searchsorted(starts, offsets)), distinct, index


def joined(distinct: pa.Array, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of the tokens between neighbouring ``offsets``."""
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), distinct.cast(pa.string()).take(pa.array(tokens)))
    return pc.binary_join(lists, " ")


def chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text of origin, tokens and number of own tokens of each chunk."""
    pieces = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"[.,;:!?\n-\r][.,;:!?\n-\r \t]*", f" {BREAK} ")
    counts, distinct, index = token_codes(pc.ascii_lower(pieces))  # Arrow lower-cases only whole arrays rightly, not slices of them
    if not len(index):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)
    reach = LONGEST - 1
    hashes = np.concatenate([distinct_hashes(distinct)[index], np.zeros(reach, np.uint64)])
    trigger = np.zeros(len(index), np.uint64)
    for k in range(reach):
        trigger = mixed(trigger + hashes[k : k + len(index)])
    firsts = np.cumsum(counts) - counts
    inside = np.arange(len(index)) + reach <= np.repeat(firsts + counts, counts)
    cut = inside & (trigger % np.uint64(CHUNK) == 0)
    cut[firsts[counts > 0]] = True
    starts = np.flatnonzero(cut)
    text = owner(counts)[starts]
    own = np.diff(np.append(starts, len(index)))
    ends = np.minimum(starts + own + reach, (firsts + counts)[text])
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    tokens = index[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return text, joined(distinct, tokens, offsets), own


def parsed(docs: DataFrame) -> DataFrame:
    """The chunks of all texts, equal ones of a batch counted together."""

    def cut(batches):
        for rows in slices(batches, "text"):
            text, tokens, own = chunks(rows.column("text"))
            columns = [rows.column("lang").take(pa.array(text)), tokens, pa.array(own.astype(np.int32))]
            each = pa.table(columns, names=["lang", "chunk", "own"]).group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")])
            yield from each.select(["lang", "chunk", "own", "count_all"]).rename_columns(["lang", "chunk", "own", "n"]).to_batches()

    return docs.mapInArrow(cut, "lang string, chunk string, own int, n long")


class Dictionary:
    """One slice of the dictionary: its tokens in order, and how often each begins a phrase."""

    def __init__(self, table: pa.Table):
        self.table = table = table.combine_chunks()
        self.counts, self.distinct, self.index = token_codes(table.column("chunk").combine_chunks())
        self.chunk = owner(self.counts)
        place = np.arange(len(self.index)) - (np.cumsum(self.counts) - self.counts)[self.chunk]
        word = pc.not_equal(self.distinct.cast(pa.large_string()), BREAK).to_numpy(zero_copy_only=False)[self.index]
        #: Uses of the phrases that begin at each token; none begins at a break or in the next chunk.
        uses = table.column("n").to_numpy()[self.chunk]
        self.uses = np.where(word & (place < table.column("own").to_numpy()[self.chunk]), uses, 0)
        #: How many words follow in the same piece and chunk, the token included, up to the longest phrase.
        self.room = word.astype(np.int64)
        goes_on = word & np.append(self.chunk[1:] == self.chunk[:-1], np.zeros(min(len(word), 1), bool))
        for _ in range(LONGEST - 1):
            self.room = word + np.where(goes_on, np.append(self.room[1:], 0)[: len(word)], 0)
        lang, which = codes(table.column("lang").combine_chunks().cast(pa.large_binary()))
        self.lang, self.which = lang.cast(pa.string()), which[self.chunk]
        base = distinct_hashes(lang)[self.which] if len(self.index) else np.zeros(0, np.uint64)
        words = mixed(base + distinct_hashes(self.distinct)[self.index])
        #: Hashes of the word and of the pair of words at each token; 0 where no pair begins, as chunks come in any order.
        self.hashes = words, np.where(self.room > 1, mixed(words * np.uint64(3) + np.append(words[1:], words[:1])), np.uint64(0))

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes of words and pairs, their uses, and the place of every token's two hashes among them."""
        every = np.concatenate(self.hashes)
        uses = np.concatenate([self.uses, np.where(self.room > 1, self.uses, 0)])
        distinct, place = np.unique(every, return_inverse=True)
        return distinct, np.bincount(place, weights=uses, minlength=len(distinct)).astype(np.int64), place.reshape(2, -1)


def offer(table: pa.Table, buckets: int, enough: int) -> pa.Table:
    """Uses of hashed words and pairs of a slice, in one row for each bucket; ``enough`` uses need no exact number."""
    hashes, uses, _ = Dictionary(table).terms()
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    names, few = hashes.astype(np.uint32), np.minimum(uses, enough).astype(np.uint8)
    parts = [(int(b), n.tobytes(), u.tobytes()) for b, n, u in zip(bucket[cuts], np.split(names, cuts[1:]), np.split(few, cuts[1:]))] if len(cuts) else []
    number = table.column("slice")[0].as_py()
    columns = [[p[0] for p in parts], [number] * len(parts), [p[1] for p in parts], [p[2] for p in parts]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["bucket", "slice", "names", "uses"])


def frequent(table: pa.Table, enough: int) -> pa.Table:
    """For one bucket, tell each slice which of its hashes have ``enough`` uses in all slices together."""
    names = [np.frombuffer(x, np.uint32) for x in table.column("names").to_pylist()]
    uses = np.concatenate([np.frombuffer(x, np.uint8) for x in table.column("uses").to_pylist()])
    _, place = np.unique(np.concatenate(names), return_inverse=True)
    often = (np.bincount(place, weights=uses) >= enough)[place]
    parts = [np.packbits(x).tobytes() for x in np.split(often, np.cumsum([len(n) for n in names])[:-1])]
    sizes = pa.array([len(n) for n in names], pa.int64())
    return pa.table([table.column("bucket"), table.column("slice"), sizes, pa.array(parts, pa.binary())], names=["bucket", "slice", "size", "often"])


def count(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Uses of all phrases of a slice that consist of frequent pairs, of frequent words, and of all words together."""
    own = Dictionary(table)
    _, _, place = own.terms()
    answers = answers.sort_by("bucket")
    each = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(answers.column("often").to_pylist(), answers.column("size").to_pylist())]
    word, pair = np.concatenate([np.zeros(0, np.uint8), *each]).astype(bool)[place]
    begins = own.uses > 0
    tables = [pa.table([own.lang.take(pa.array(own.which[begins])), pa.nulls(int(begins.sum()), pa.string()), pa.array(own.uses[begins])], names=["lang", "phrase", "n"])]
    for size in range(1, LONGEST + 1):
        good = begins & (own.room >= size) & word
        for k in range(size - 1):
            good[: len(good) - k] &= pair[k:]
        at = np.flatnonzero(good)
        phrase = joined(own.distinct, own.index[(at[:, None] + np.arange(size)).ravel()], np.arange(len(at) + 1) * size)
        tables.append(pa.table([own.lang.take(pa.array(own.which[at])), phrase, pa.array(own.uses[at])], names=["lang", "phrase", "n"]))
    return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and its uses ``n`` for all phrases with ``least`` or more; a null phrase stands for all words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices_, enough = int(size // SLICE) + 1, min(least, 255)
    given = parsed(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"))
    dealt = given.withColumn("slice", F.pmod(F.xxhash64("lang", "chunk"), F.lit(slices_))).repartition("slice")
    sliced = dealt.groupBy("slice", "lang", "chunk", "own").agg(F.sum("n").alias("n")).groupBy("slice")
    offered = sliced.applyInArrow(lambda t: offer(t, slices_, enough), "bucket long, slice long, names binary, uses binary")
    often = offered.groupBy("bucket").applyInArrow(lambda t: frequent(t, enough), "bucket long, slice long, size long, often binary")
    counted = sliced.cogroup(often.groupBy("slice")).applyInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together best, up to ``most`` for each ``lang``.

    Texts are lower-cased (A to Z) and end pieces at punctuation and line ends; words
    are parted by blanks, and phrases do not cross pieces.  A phrase with ``a`` uses,
    ``least`` or more, is cut in two where its parts, with ``l`` and ``r`` uses, make
    it weakest; its ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases inside a
    longer one with ``covered`` percent of their uses are left out.  ``n`` counts all
    words of the language.  Ties go to more uses, then to the phrase that comes first in
    byte order.  A null ``lang`` is ``und``; a null text has no words; repeated rows count
    each time; other columns of ``docs`` are not used.
    """
    counts = checkpointed(phrase_counts(docs, least))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    found = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    uses = lambda name, column: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(column))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(uses("left", "l"), ["lang", "left"]).join(uses("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0))) div (l + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> struct(i, s))))"))
    inside = found.where(F.size("words") > 2).select("lang", "words", "a", spans.alias("span"))
    inside = inside.groupBy("lang", part(F.col("span.i"), F.col("span.s")).alias("phrase")).agg(F.max("a").alias("longer"))
    is_covered = F.expr(f"cast(100 as decimal(10, 0)) * longer >= cast({covered} as decimal(10, 0)) * a")
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~is_covered)

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
