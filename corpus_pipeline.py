"""From raw documents to packed training sequences, in stages that each write their result.

A stage takes the session, the documents that are left and the folder of tables,
and returns the documents that go on, with the columns they came with.  The last
one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.llm import contamination, fertility, near_duplicates, packing, secrets
from learnrec.sources.store import new_run_dir
from learnrec.sources.tables import table_path


#: Columns that operators read; all others travel through a stage as one column, so their names cannot clash.
READ = ("doc_id", "text", "lang")


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``lang`` (null if there is none), and all columns as ``given``."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select("doc_id", "text", lang.alias("lang"), F.struct(F.lit(0).alias("none"), *others).alias("given"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return packed.select(*(F.col(c).cast(docs.schema[c].dataType) if c in READ else F.col(f"given.`{c}`") for c in docs.columns))


def _row_key(text_key):
    return F.xxhash64("doc_id", text_key).alias("row_key")


def _chosen(packed: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``packed`` whose id and text are among those of ``judged``, with their ``row_key``."""
    keys = judged.select(_row_key("text_key")).distinct()
    return packed.select("*", _row_key(F.xxhash64("text"))).join(keys, "row_key", "left_semi")


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and badly tokenised documents; null and empty texts are short.

    Repeated rows have the same fate.
    """
    packed = _packed(docs)
    return _unpacked(_chosen(packed, fertility.judge_quality(packed).where("kept")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones, that with the least ``doc_id``.

    Of rows with the same id and text, one stays.  Texts without words, null ones
    included, are similar to no other.
    """
    packed = _packed(docs)
    firsts = near_duplicates.near_duplicates(packed).where("first_of_class")
    return _unpacked(_chosen(packed, firsts).dropDuplicates(["row_key"]), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark; null and empty texts stay."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _unpacked(contamination.find_overlap(_packed(docs), benchmark).where("not contaminated"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a sign, and count ``n_chars`` anew where there is such a column.

    All rows stay; a null text stays null.
    """
    masked = secrets.find_secrets(_packed(docs)).withColumn("text", secrets.mask(F.col("text"), F.col("secrets")))
    masked = _unpacked(masked, docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens; a null text counts as an empty one.

    Returns the pieces; other columns of the documents are not used.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs.select("doc_id", "text"), vocabulary, end_id=2, capacity=1024)


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result lies in the shared folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
