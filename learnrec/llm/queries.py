"""Jobs over the tables of a text corpus: each takes the session and the folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.llm import (
    contamination,
    fertility,
    language,
    near_duplicates,
    packing,
    phrases,
    recurring,
    repeats,
    resampling,
    secrets,
    token_files,
    toxicity,
    vector_codes,
)
from learnrec.sources.store import new_run_dir
from learnrec.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int):
    """Whether a document is kept from training, by its id alone; a missing id is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def quality_by_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and vocabulary fit of every document, with the verdict."""
    return fertility.judge_quality(_table(spark, data_dir, "documents")).drop("lang", "text_key")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to ORC files and sum up what they hold."""
    path = f"{new_run_dir(spark, 'token_ids')}/ids"
    token_files.write_token_ids(_table(spark, data_dir, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.checksums(token_files.read_token_ids(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=2, capacity=1024)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination.find_overlap(docs, _table(spark, data_dir, "benchmark")).drop("text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _held_out(4, 2))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), profiles)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    labels = _table(spark, data_dir, "labels").where(~_held_out(3, 1))
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw four fifths of the documents by how much they resemble those labelled good."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return resampling.resample(_table(spark, data_dir, "documents"), good, share=0.8)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and where all of them are."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KNOWN),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that every document belongs to, and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages found elsewhere, and a digest of the rest."""
    return recurring.remove_recurring(_table(spark, data_dir, "documents")).drop("kept")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings, with what each of them loses."""
    return vector_codes.encode_vectors(_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
