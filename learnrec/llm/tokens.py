"""Token ids of whole texts from public vocabularies, encoded piece by piece.

A vocabulary's split rule never joins a visible character with the white space
after it, nor a letter with the full stop or comma after it, so a text can be cut
there and its pieces encoded on their own.  Each
distinct piece is encoded once per worker process: natural text repeats most of
its words, which makes this several times faster than encoding every text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from learnrec.llm.text_arrays import SPACE, codes, gather, strings

#: Bytes of text encoded together; repeated words are looked up once in them.
TOKEN_SLICE_BYTES = 8 << 20

#: Pieces whose ids a worker keeps between batches; later ones are encoded anew.
KEPT_PIECES = 500_000

#: Signs that end a word, and the letters that a text is cut after when one of these follows.
WORD_END, ASCII_LETTER = np.zeros(256, bool), np.zeros(256, bool)
WORD_END[list(b".,;:!?)")] = True
ASCII_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True


class PieceIds:
    """Ids of distinct pieces: ``encode`` maps a list of strings to lists of ids.

    Kept pieces lie in a few flat arrays, about 40 bytes for each, because Spark
    holds on to worker processes after a stage has ended.
    """

    def __init__(self, encode, kept: int = KEPT_PIECES):
        self.encode, self.kept = encode, kept
        self.pieces = pa.array([], pa.large_binary())
        self.lengths, self.starts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in one array, with the start and number of ids of each piece."""
        place = pc.fill_null(pc.index_in(pieces, value_set=self.pieces), -1).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(place < 0)
        fresh = pieces.take(pa.array(new))
        lists = self.encode([piece.decode("utf-8") for piece in fresh.to_pylist()]) if len(new) else []
        lengths = np.fromiter(map(len, lists), np.int32, len(lists))
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum()))])
        starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        all_starts, all_lengths = (np.concatenate(x) for x in ((self.starts, starts), (self.lengths, lengths)))
        row = place.astype(np.int64)
        row[new] = len(self.pieces) + np.arange(len(new))
        kept = min(len(all_starts), self.kept)
        if kept > len(self.pieces):
            self.pieces = pa.concat_arrays([self.pieces, fresh.slice(0, kept - len(self.pieces))])
            self.starts, self.lengths = all_starts[:kept], all_lengths[:kept]
            self.ids = ids[: self.starts[-1] + self.lengths[-1]]
        return ids, all_starts[row], all_lengths[row].astype(np.int64)


@lru_cache(maxsize=2)
def tokenizer_ids(path: str) -> PieceIds:
    """A vocabulary file of the ``tokenizers`` library; one reader per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    return PieceIds(lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)])


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets of pieces: each text is cut between a visible character and white space, and between a letter and a word end.

    White space beyond ASCII is never told from a letter by one byte, so a cut
    after a character is made only where its first byte excludes white space.
    """
    space = SPACE[data]
    back = [np.concatenate([np.full(k, 0x20, np.uint8), data[:-k]])[: len(data)] for k in (1, 2, 3)]
    ascii_seen = (back[0] > 0x20) & (back[0] < 0x7F)
    two = (back[0] >= 0x80) & (back[1] >= 0xC3) & (back[1] <= 0xDF)
    three = (back[0] >= 0x80) & (back[1] >= 0x80) & (back[1] < 0xC0) & (back[2] >= 0xE4) & (back[2] <= 0xEF)
    cut = np.append((space & (ascii_seen | two | three)) | (WORD_END[data] & ASCII_LETTER[back[0]]), True)
    cut[offsets] = True
    return np.flatnonzero(cut)


def encode_texts(ids_of: PieceIds, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the ``n + 1`` offsets of the texts."""
    edges = cuts(data, offsets)
    distinct, index = codes(strings(data, edges))
    ids, starts, lengths = ids_of(distinct)
    each = lengths[index]
    flat = ids[gather(starts[index], each)]
    ends = np.concatenate([[0], np.cumsum(each)])[np.searchsorted(edges, offsets)]  # an empty text has no piece
    return np.insert(flat, ends[1:], end_id), ends + np.arange(len(ends))
