"""Batch ingestion of raw play files into the month-partitioned play table.

Raw files are read with the declared schema; a file set whose columns are missing or
typed differently fails the job before any row is read. Rows that cannot be loaded
(no song, unknown listener, unknown song) go to a quarantine folder with their reason;
loadable rows collapse to one row per natural key with the first ingestion time and
are appended, partitioned by ``play_month``, for keys that the table does not hold yet or
holds with a later time only.
Nothing is ever overwritten or deleted: running the job again on the same input adds
nothing, so it yields the same table, and each run's quarantine goes to its own folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.dates import month_label
from encore.operators.plays import PLAY_KEY, classify_plays
from encore.session import checkpointed, work_dir
from encore.sources.schemas import SOURCE_SCHEMAS
from encore.sources.tables import read_table, table_path


class SchemaMismatch(ValueError):
    """Raised when raw files lack a declared column or store it with another type."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with ``schema`` after checking that the files agree with it.

    The files' own schema is merged from their footers (a metadata pass); conflicting
    types across files fail there, and a declared column that is absent or typed
    differently raises :class:`SchemaMismatch`. So does a single file that lacks a column which
    others have: its rows would read as nulls.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    rows = spark.read.schema(schema).parquet(path)
    # Only a file without a single value in some column can lack that column; such files are rare,
    # so their footers are read one by one, up to the first that does.
    values = [F.count(name).alias(name) for name in schema.fieldNames()]
    counts = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*values)
    suspects = counts.filter(F.least(*schema.fieldNames()) == 0).select("_file")
    for suspect in suspects.toLocalIterator():
        file = unquote(suspect["_file"])
        absent = set(schema.fieldNames()) - set(spark.read.parquet(file).columns)
        if absent:
            raise SchemaMismatch(f"{file}: missing column {', '.join(sorted(absent))}")
    return rows


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per natural key with its month and first ingestion time."""
    return (
        valid.groupBy(*PLAY_KEY)
        .agg(F.min("ingested_at").alias("first_ingested_at"))
        .select(*PLAY_KEY, month_label("play_date").alias("play_month"), "first_ingested_at")
    )


def ingest_play_history(
    spark: SparkSession, raw_path: str, listener: DataFrame, song: DataFrame, out_root: str
) -> DataFrame:
    """Validate, deduplicate and append raw plays under ``out_root``; return the play table."""
    raw = read_declared(spark, raw_path, SOURCE_SCHEMAS["play_history"])
    classified = checkpointed(classify_plays(raw, listener, song))
    run = uuid.uuid4().hex
    classified.filter(F.col("reason").isNotNull()).write.parquet(
        f"{out_root}/quarantine/play_history/run={run}"
    )
    valid = classified.filter(F.col("reason").isNull()).drop("reason")
    target = table_path(out_root, "plays")
    fresh = first_deliveries(valid)
    if _exists(spark, target):
        held = spark.read.schema(PLAY_TABLE_SCHEMA).parquet(target).groupBy(*PLAY_KEY)
        held = held.agg(F.min("first_ingested_at").alias("held_at"))
        earlier = F.col("held_at").isNull() | (F.col("first_ingested_at") < F.col("held_at"))
        # Materialized before the append, so the rows to add never depend on files
        # that this run is writing into the same table.
        fresh = checkpointed(fresh.join(held, PLAY_KEY, "left").filter(earlier).drop("held_at"))
    (
        fresh
        # Already hash-partitioned on the full key by the deduplication: no second shuffle.
        .sortWithinPartitions("play_month", "play_date", "listener_id")
        .write.mode("append")
        .partitionBy("play_month")
        .parquet(target)
    )
    # A key that a later run delivers with an earlier time has a row for each; the earliest counts.
    stored = spark.read.schema(PLAY_TABLE_SCHEMA).parquet(target).groupBy(*PLAY_KEY, "play_month")
    return stored.agg(F.min("first_ingested_at").alias("first_ingested_at"))


PLAY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("play_date", T.DateType()),
        T.StructField("first_ingested_at", T.TimestampNTZType()),
        T.StructField("play_month", T.StringType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest_play_history_job(spark: SparkSession, root: str) -> DataFrame:
    listener = read_table(spark, root, "listener")
    song = read_table(spark, root, "song")
    return ingest_play_history(
        spark, table_path(root, "play_history"), listener, song, work_dir(spark, "ingest")
    )


INGEST_PLAY_HISTORY_SQL = """
SELECT listener_id, song_id, play_date, strftime(play_date, '%Y-%m') AS play_month,
       MIN(ingested_at) AS first_ingested_at
FROM play_history
WHERE song_id IS NOT NULL
  AND listener_id IN (SELECT listener_id FROM listener) AND song_id IN (SELECT song_id FROM song)
GROUP BY 1, 2, 3"""
