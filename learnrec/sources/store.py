"""Shared working folder and all-or-nothing table commits.

Spark's ``overwrite`` mode deletes the old output before the new one is
complete, so a job stopped half-way leaves a mix or nothing.  Tables written
here are instead versioned: every run writes a fresh ``v=<version>`` folder and
then creates a commit marker.  Readers take the newest committed version, so a
rerun after a stop leaves either the old or the new table, never a mix, and
nothing is ever deleted.  All file operations go through the Hadoop
``FileSystem`` API, so the same code works on local disks, HDFS and object
stores.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, exactly as ``spark.checkpoint.dir`` names it.

    Published tables and stream progress lie under it, so a later session with
    the same setting finds them again.  (Spark's own checkpoints go to a new
    subfolder for each session.)  In local mode without the setting, the session
    gets a fresh folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="learnrec-"))
    return configured or sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that later steps neither recompute it nor lose it with an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def table_location(spark: SparkSession, name: str) -> str:
    """Stable location of a job's published table under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/learnrec/tables/{name}"


def keyed_location(spark: SparkSession, name: str, source: str) -> str:
    """Location of a table derived from one input folder (keyed by its path)."""
    import hashlib

    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return table_location(spark, f"{name}-{digest}")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/learnrec/{label}/run-{_version()}"


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_committed(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of ``table_dir`` and commit it atomically.

    Returns the folder holding the committed data.
    """
    spark = df.sparkSession
    version = _version()
    data_dir = f"{table_dir.rstrip('/')}/v={version}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(data_dir)
    fs, marker = _hadoop_fs(spark, f"{table_dir.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return data_dir


def write_committed_set(dfs: dict[str, DataFrame], table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write several tables as parts of one version, committed by one marker.

    A stop before the marker leaves the previous version of every part in place.
    """
    spark = next(iter(dfs.values())).sparkSession
    version = _version()
    data_dir = f"{table_dir.rstrip('/')}/v={version}"
    for part, df in dfs.items():
        df.write.format(fmt).options(**options).mode("errorifexists").save(f"{data_dir}/{part}")
    fs, marker = _hadoop_fs(spark, f"{table_dir.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return data_dir


def latest_committed(spark: SparkSession, table_dir: str) -> str | None:
    """The data folder of the newest committed version, or None."""
    fs, commits = _hadoop_fs(spark, f"{table_dir.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    versions = sorted(status.getPath().getName() for status in fs.listStatus(commits))
    if not versions:
        return None
    return f"{table_dir.rstrip('/')}/v={versions[-1]}"


def read_committed(
    spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None, part: str | None = None, **options
) -> DataFrame:
    """Read the newest committed version of ``table_dir`` (or one ``part`` of it)."""
    data_dir = latest_committed(spark, table_dir)
    if data_dir is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    if part is not None:
        data_dir = f"{data_dir}/{part}"
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(data_dir)


def mark_done(spark: SparkSession, path: str, content: str = "") -> None:
    """Create (or replace) a small marker file; creation is atomic per file."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    if content:
        out.write(bytearray(content.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
