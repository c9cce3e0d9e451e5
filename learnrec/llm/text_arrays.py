"""Arrow text columns seen as NumPy arrays of UTF-8 bytes, words and lines.

Every function works on the texts of one Arrow batch at once.  ``slices`` cuts
batches so that the arrays derived from them stay small; only a single text
that is longer than the limit makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, most_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``most_rows`` rows whose texts have about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            to = min(to, at + most_rows)
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the ``n + 1`` offsets of the texts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offs[0] : offs[-1]], offs - offs[0]


def utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``utf8``, with a line feed after each text, so that no word or line crosses texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    end = pa.scalar("\n", pa.large_string())
    return utf8(pc.binary_join_element_wise(texts, end, pa.scalar("", pa.large_string())))


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Adjoining pieces of ``data`` as an Arrow array, without a copy of the bytes."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    )


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run without white space; ``data`` ends with white space."""
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    return edges[0::2], edges[1::2]


def codes(pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of ``pieces`` and the index of each piece among them."""
    found = pieces.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Starts and ends of the words, the distinct words, and each word's index among them."""
    starts, ends = word_spans(data)
    letters = data[~SPACE[data]]
    distinct, index = codes(strings(letters, np.concatenate([[0], np.cumsum(ends - starts)])))
    return starts, ends, distinct, index


def owner(counts: np.ndarray) -> np.ndarray:
    """For ``counts`` items per text, the text of each item."""
    return np.repeat(np.arange(len(counts)), counts)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` of all i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def total(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many entries of ``mask``, few of them true, are true in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing step: every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def piece_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each adjoining piece of ``data``, the same in every process."""
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.uint64)
    out += lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    longest = int(lengths.max()) if len(lengths) else 0
    live = np.arange(len(lengths))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for at in range(0, longest, 8):
        live = live[lengths[live] > at]
        left = np.minimum(lengths[live] - at, 8)
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[offsets[:-1][live] + at].copy()
        eight[np.arange(8) >= left[:, None]] = 0
        out[live] = mixed(out[live] ^ eight.view(np.uint64)[:, 0]) + np.uint64(0x9E3779B97F4A7C15)
    return out


def distinct_hashes(distinct: pa.Array) -> np.ndarray:
    """``piece_hashes`` of an Arrow array of distinct words."""
    return piece_hashes(*utf8_binary(distinct))


def utf8_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offs = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offs[0] : offs[-1]], offs - offs[0]
