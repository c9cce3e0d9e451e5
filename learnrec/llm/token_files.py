"""Token ids of a corpus as ORC files, and reading them back.

Ids are stored as ORC integer lists (run-length encoded), documents in
ascending id order.  Each stripe holds statistics and Bloom filters of the
document ids, so a reader that looks for a few documents skips the other
stripes, and different stripes are read by different tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrec.llm.text_arrays import slices, utf8
from learnrec.llm.tokens import TOKEN_SLICE_BYTES, encode_texts, tokenizer_ids

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text with a vocabulary file and write the ids to the new folder ``path``.

    ``vocabulary`` must be readable on every executor.  A null text counts as
    empty and gives the end id alone.  Rows with the same id are all written, in
    the order of their input; other columns are left out.  Files follow each
    other in id order, and ``start_in_file`` counts the ids before a document.
    """

    def encoded(batches):
        ids_of, before = tokenizer_ids(vocabulary), 0
        for piece in slices(batches, "text", TOKEN_SLICE_BYTES):
            ids, offsets = encode_texts(ids_of, *utf8(piece.column("text")), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(np.full(piece.num_rows, TaskContext.get().partitionId(), np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                ],
                ["doc_id", "file_no", "start_in_file", "n_tokens", "ids"],
            )
            before += int(offsets[-1])

    ordered = (
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("input_row"))
        .repartitionByRange("doc_id", "input_row")
        .sortWithinPartitions("doc_id", "input_row")
        .select("doc_id", "text")
    )
    schema = "doc_id long, file_no int, start_in_file long, n_tokens long, ids array<int>"
    ordered.mapInArrow(encoded, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    stored = spark.read.orc(path)
    # One row for each file, so this window is small however many documents there are.
    per_file = stored.groupBy("file_no").agg(F.sum("n_tokens").alias("file_tokens"))
    before = F.sum("file_tokens").over(Window.orderBy("file_no")) - F.col("file_tokens")
    starts = per_file.select("file_no", before.alias("file_start"))
    return stored.join(starts, "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def checksums(stored: DataFrame) -> DataFrame:
    """Replace the ids of ``read_token_ids`` by the CRC-32 of their little-endian 32-bit values."""

    def summed(batches):
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return stored.mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
