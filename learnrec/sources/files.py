"""CSV and keyed-JSON sources and sinks.

* Raw review CSV is read leniently: a line with too many fields is skipped, a
  short line is padded with nulls.  The read schema has one field too many, so
  Spark keeps the text of every line that does not have exactly one surplus
  field, and the commas in it tell how many fields there are.  Quoted fields may hold commas, doubled quotes and line
  breaks, so such files are read whole (``multiLine``); many files still read
  in parallel.
* The rating-log CSV is read with declared types and fails on any value that
  does not parse.
* Keyed JSON is one object ``{id: record}``.  The sink writes one member on each
  line, in order of the ids, so the part files in order form the object and each
  can still be read on its own.  The scan also reads an object on a single line.

An unquoted empty field is null and a quoted ``""`` is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrec.sources.store import read_committed, write_committed
from learnrec.sources.tables import COURSE_META, COURSE_REVIEWS, LEARNER_RATINGS

# Never occurs in text, so only unquoted empty fields read as null.
_NO_NULL_TOKEN = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_OVERFLOW, _LINE = "_overflow", "_line"


def read_lenient_csv(spark: SparkSession, path: str, schema: T.StructType = COURSE_REVIEWS) -> DataFrame:
    """Headered CSV; lines with surplus fields are skipped, short lines null-padded."""
    wide = T.StructType([*schema.fields, T.StructField(_OVERFLOW, T.StringType()), T.StructField(_LINE, T.StringType())])
    raw = (
        spark.read.schema(wide)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _LINE)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    commas = F.length(F.regexp_replace(F.regexp_replace(_LINE, '"[^"]*"', ""), "[^,]", ""))
    return raw.where(F.col(_OVERFLOW).isNull() & (commas < len(schema))).select(*schema.fieldNames())


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType = LEARNER_RATINGS) -> DataFrame:
    """Headered CSV with declared types; any malformed value fails the read."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    # Spark parses only the columns in use; this condition is always true and uses all of them.
    return rows.where(F.size(F.array(*[F.col(c).cast("string") for c in schema.fieldNames()])) == len(schema))


def write_csv(df: DataFrame, table_dir: str) -> str:
    """Write a headered CSV folder (no index column) as a new committed version."""
    return write_committed(
        df,
        table_dir,
        fmt="csv",
        header="true",
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampFormat=TIMESTAMP_FORMAT,
        timestampNTZFormat=TIMESTAMP_FORMAT,
    )


def read_committed_csv(spark: SparkSession, table_dir: str, schema: T.StructType = LEARNER_RATINGS) -> DataFrame:
    return read_committed(
        spark,
        table_dir,
        fmt="csv",
        schema=schema,
        header="true",
        mode="FAILFAST",
        escape='"',
        timestampFormat=TIMESTAMP_FORMAT,
        timestampNTZFormat=TIMESTAMP_FORMAT,
    )


def read_keyed_json(
    spark: SparkSession,
    path: str,
    key_col: str,
    value_type: T.DataType,
    whole_file: bool = False,
) -> DataFrame:
    """Rows ``(key_col, value)`` from a JSON object keyed by decimal ids.

    By default every line holds one member (the sink's layout) or a whole object;
    ``whole_file`` reads each file as one object, which may span lines.
    """
    text = spark.read.text(path, wholetext=whole_file)
    member = F.regexp_replace("value", "^,", "")
    whole = F.when(F.startswith("value", F.lit("{")), F.col("value")).otherwise(F.concat(F.lit("{"), member, F.lit("}")))
    lines = text if whole_file else text.where("trim(value) not in ('{', '}', '')").select(whole.alias("value"))
    parsed = lines.select(F.explode(F.from_json("value", T.MapType(T.StringType(), value_type))).alias("k", "v"))
    return parsed.select(F.col("k").cast("long").alias(key_col), F.col("v").alias("value"))


CATALOG_RECORD = T.StructType([f for f in COURSE_META.fields if f.name != "course_id"])


def read_keyed_catalog(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """A course catalog stored as ``{course_id: {name, institution, course_url, course_idname}}``."""
    rows = read_keyed_json(spark, path, "course_id", CATALOG_RECORD, whole_file)
    return rows.select("course_id", *[F.col(f"value.{f.name}").alias(f.name) for f in CATALOG_RECORD.fields])


def write_keyed_json(df: DataFrame, key_col: str, value: F.Column, table_dir: str) -> str:
    """Write one object ``{key: value}``, a member on each line, as a committed version."""
    pair = F.to_json(F.create_map(F.col(key_col).cast("string"), value), {"ignoreNullFields": "false"})
    least = df.agg(F.min(key_col)).first()[0]
    comma = F.when(F.col(key_col) == least, "").otherwise(",")
    members = df.select(F.lit(1).alias("part"), F.col(key_col).alias("key"), F.concat(comma, F.substring(pair, F.lit(2), F.length(pair) - 2)).alias("value"))
    braces = df.sparkSession.createDataFrame([(0, None, "{"), (2, None, "}")], members.schema)
    ordered = members.unionByName(braces).repartitionByRange("part", "key").sortWithinPartitions("part", "key")
    return write_committed(ordered.select("value"), table_dir, fmt="text")


def write_keyed_catalog(meta: DataFrame, table_dir: str) -> str:
    record = F.struct(*[F.col(f.name) for f in CATALOG_RECORD.fields])
    return write_keyed_json(meta, "course_id", record, table_dir)


def write_keyed_names(names: DataFrame, table_dir: str) -> str:
    return write_keyed_json(names, "user_id", F.col("reviewer"), table_dir)
