"""Find benchmark passages in documents by Wu-Manber search over words.

The patterns are all runs of ``WINDOW`` words of the benchmark items.  While a
document is searched, the last two words of the current position decide how far
to go on: if no pattern has that pair near its end, the positions where a
pattern could still begin are skipped.  Only where the pair ends a pattern are
the candidates with this ending compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import slices

WINDOW = 13
#: A document is contaminated if at least one word in so many lies in passages of the benchmark.
LEAST_HIT = 20
#: Characters of benchmark text that one pass over the documents searches for; more take further passes.
BLOCK_CHARS = 8_000_000

#: Words are runs of ASCII letters and digits and of any characters beyond ASCII; letters A to Z count as lower case.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split() if text else []


class PatternTable:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple[bytes, ...], item: int) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.endings[pattern[-self.block :]][pattern].add(item)

    def search(self, words: list[bytes]):
        """Yield (start, items) of each occurrence."""
        length, block, shift, at = self.length, self.block, self.shift, self.length
        furthest = length - block + 1
        while at <= len(words):
            last = tuple(words[at - block : at])
            step = shift.get(last, furthest)
            if not step:
                items = self.endings[last].get(tuple(words[at - length : at]))
                if items:
                    yield at - length, items
                step = 1
            at += step


def pattern_tables(items: list[tuple[int, str | None]]) -> list[PatternTable]:
    """Tables for all windows of the items; an item of fewer words is one window of its own length."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = split_words((text or "").encode())
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, PatternTable(length)).add(tuple(words[start : start + length]), item)
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges, as ranges that don't touch."""
    union: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((start, end))
    return union


def _searched(state: DataFrame, items: list[tuple[int, str | None]]) -> DataFrame:
    """Add to ``found_at``, ``found_items`` and the counts what one block of items has in each document."""
    columns, types = state.columns, {f: pa.list_(pa.int64()) for f in ("found_at", "found_items")}

    def search(batches):
        tables = pattern_tables(items)
        for rows in slices(batches, "text"):
            new = {"found_at": [], "found_items": [], "n_words": [], "n_hit": []}
            texts = rows.column("text").cast(pa.large_binary())
            for text, at, ids in zip(texts.to_pylist(), rows.column("found_at").to_pylist(), rows.column("found_items").to_pylist()):
                words, spans, ids = split_words(text), list(zip(at[0::2], at[1::2])), set(ids)
                for table in tables:
                    for start, which in table.search(words):
                        ids |= which
                        spans.append((start, start + table.length))
                spans = merged(spans)
                new["found_at"].append([place for span in spans for place in span])
                new["found_items"].append(sorted(ids - {None}))
                new["n_words"].append(len(words))
                new["n_hit"].append(sum(end - start for start, end in spans))
            arrays = [pa.array(new[c], types.get(c, pa.int64())) if c in new else rows.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return state.mapInArrow(search, state.schema)


def item_blocks(benchmark: DataFrame) -> list[list[tuple[int, str | None]]]:
    """The items in blocks of bounded size, fetched one after another."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = size // BLOCK_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [[tuple(row) for row in items.where(part == k).collect()] for k in range(n)]


def find_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``.  A word is hit if it lies in a run
    of 13 words of an item, or in a whole shorter item.  ``items_sha256`` sums up
    the ids of these items, sorted as text and joined by commas.  A null text or
    item has no words.  Repeated rows are searched each on its own.  Columns of
    ``docs`` with the names of added ones are replaced.
    """
    none = F.array().cast("array<bigint>")
    state = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"), "found_at": none, "found_items": none})
    for items in item_blocks(benchmark):
        state = _searched(state, items)
    names = F.array_join(F.array_sort(F.transform("found_items", lambda i: i.cast("string"))), ",")
    return state.withColumns(
        {
            "n_items": F.size("found_items").cast("bigint"),
            "items_sha256": F.sha2(names, 256),
            "contaminated": (F.col("n_hit") > 0) & (LEAST_HIT * F.col("n_hit") >= F.col("n_words")),
        }
    ).drop("found_at", "found_items")
