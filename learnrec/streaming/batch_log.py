"""Exactly-once micro-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its parts to a fresh attempt folder
``<table>/<part>/batch=<id>/attempt=<uuid>`` and then records the attempt in a
marker ``<table>/_batches/<id>``.  A batch replayed after a failure writes a
new attempt and moves the marker, so readers see every batch exactly once and
never a half-written one.  Upserts are merge-on-read: the row of a key from
the highest batch wins.  Nothing is ever deleted.

Running totals need no state between batches: each batch adds its own sums, and
readers add up those of all batches.  Every ``COMPACT_EVERY``-th batch also writes the
totals so far, so that a reader adds up few batches however long the stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrec.sources.store import list_names, mark_done, read_marker

MARKERS = "_batches"
COMPACT_EVERY = 20


def _batch_name(batch_id: int) -> str:
    return f"{int(batch_id):012d}"


def commit_batch(parts: dict[str, DataFrame], table_dir: str, batch_id: int) -> None:
    """Write every part of one micro-batch, then mark the batch committed."""
    spark = next(iter(parts.values())).sparkSession
    attempt = uuid.uuid4().hex
    for part, df in parts.items():
        df.write.parquet(f"{table_dir}/{part}/batch={_batch_name(batch_id)}/attempt={attempt}")
    mark_done(spark, f"{table_dir}/{MARKERS}/{_batch_name(batch_id)}", attempt)


def committed_batches(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """``(batch name, attempt)`` of every committed batch, in batch order."""
    out = []
    for name in list_names(spark, f"{table_dir}/{MARKERS}"):
        attempt = read_marker(spark, f"{table_dir}/{MARKERS}/{name}")
        if attempt:
            out.append((name, attempt.strip()))
    return out


def read_part(
    spark: SparkSession, table_dir: str, part: str, schema, before: int | None = None, first: int = 0
) -> DataFrame:
    """All committed rows of ``part`` with their ``batch`` number, from batch ``first`` on.

    ``before`` leaves out that batch and later ones: a batch that is replayed after
    a stop may have been committed already.
    """
    paths = [
        f"{table_dir}/{part}/batch={name}/attempt={attempt}"
        for name, attempt in committed_batches(spark, table_dir)
        if int(name) >= first and (before is None or int(name) < before)
    ]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    return (
        spark.read.schema(schema)
        .option("basePath", f"{table_dir}/{part}")
        .parquet(*paths)
        .select(*schema.fieldNames(), F.col("batch").cast("long"))
    )


def added(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums of all rows of each key."""
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))


def read_totals(spark: SparkSession, table_dir: str, schema, before: int | None = None) -> DataFrame:
    """Rows to add up for the totals of each key: the last written totals and the sums of later batches."""
    sums = read_part(spark, table_dir, "sums", schema, before)
    numbers = [int(name) for name, _ in committed_batches(spark, table_dir) if before is None or int(name) < before]
    whole = max((n for n in numbers if (n + 1) % COMPACT_EVERY == 0), default=None)
    if whole is not None:
        totals = read_part(spark, table_dir, "totals", schema, whole + 1, first=whole)
        sums = read_part(spark, table_dir, "sums", schema, before, first=whole + 1).unionByName(totals)
    return sums.drop("batch")


def commit_sums(sums: DataFrame, table_dir: str, batch_id: int, keys: list[str], others: dict[str, DataFrame] | None = None) -> None:
    """Commit what one batch adds to the totals, together with ``others``."""
    parts = {"sums": sums} | (others or {})
    if (batch_id + 1) % COMPACT_EVERY == 0:
        earlier = read_totals(sums.sparkSession, table_dir, sums.schema, batch_id)
        parts["totals"] = added(earlier.unionByName(sums), keys, [c for c in sums.columns if c not in keys])
    commit_batch(parts, table_dir, batch_id)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge-on-read: for every key, the row from the highest batch."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
