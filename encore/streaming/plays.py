"""Streaming ingestion of the play log and per-month play counts.

Raw play files are read as a stream with the declared schema. Each micro-batch:

1. classifies its rows; unloadable rows go to a quarantine table with their reason;
2. reduces the loadable rows to one row per natural key (first ingestion time);
3. leaves out keys already stored with no later time, reading back only the months the
   batch touches (partition pruning on ``play_month``), so a re-delivered key never counts
   twice however late it arrives;
4. appends the new keys as one committed batch.

Per-month counts follow from the same new-key rows: each batch appends how many new
keys it added per month, and the current counts are the sum of committed increments
(one row per month and batch). A replayed batch is skipped by its id, and the
stream's own checkpoint records progress, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.dates import month_label
from encore.operators.plays import PLAY_KEY, classify_plays
from encore.session import work_dir
from encore.sources.schemas import SOURCE_SCHEMAS
from encore.sources.tables import read_table, table_path
from encore.streaming.log import BatchTable, stream_source

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("play_date", T.DateType()),
        T.StructField("first_ingested_at", T.TimestampNTZType()),
        T.StructField("play_month", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType([*SOURCE_SCHEMAS["play_history"].fields, T.StructField("reason", T.StringType())])
MONTH_COUNT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("added", T.LongType())]
)


def read_play_stream(
    spark: SparkSession, folder: str, name_glob: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """Raw play files arriving in ``folder`` (those matching ``name_glob``) as a stream.

    A batch takes all files that have arrived unless ``files_per_batch`` limits them.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["play_history"]).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _new_keys(batch: DataFrame, table: BatchTable) -> DataFrame:
    """Keys of the batch that the table does not hold, or holds with a later ingestion time only.

    ``known`` tells the second kind, which is stored as a further row: readers take the smallest
    time of a key.
    """
    keyed = (
        batch.groupBy(*PLAY_KEY)
        .agg(F.min("ingested_at").alias("first_ingested_at"))
        .withColumn("play_month", month_label("play_date"))
    )
    # The months of one batch: at most one value per calendar month, a bounded list.
    months = [r.m for r in batch.select(month_label("play_date").alias("m")).distinct().collect()]
    held = table.read("plays", F.col("play_month").isin(months)).groupBy(*PLAY_KEY)
    held = held.agg(F.min("first_ingested_at").alias("held_at"))
    joined = keyed.join(held, PLAY_KEY, "left").withColumn("known", F.col("held_at").isNotNull())
    return joined.filter(~F.col("known") | (F.col("first_ingested_at") < F.col("held_at"))).drop("held_at")


class PlayIngest:
    """The ``foreachBatch`` sink of the play stream."""

    def __init__(self, spark: SparkSession, out_root: str, listener: DataFrame, song: DataFrame):
        self.table = BatchTable(
            spark,
            out_root,
            {"plays": (PLAYS_SCHEMA, ["play_month"]), "quarantine": (QUARANTINE_SCHEMA, [])},
        )
        self.listener = listener
        self.song = song

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.committed():
            return
        classified = classify_plays(batch, self.listener, self.song).persist()
        valid = classified.filter(F.col("reason").isNull()).drop("reason")
        self.table.append(
            batch_id,
            {
                "quarantine": classified.filter(F.col("reason").isNotNull()),
                "plays": _new_keys(valid, self.table),
            },
        )
        classified.unpersist()

    def plays(self) -> DataFrame:
        rows = self.table.read("plays").groupBy(*PLAY_KEY, "play_month")
        return rows.agg(F.min("first_ingested_at").alias("first_ingested_at"))


class MonthlyCounts:
    """The ``foreachBatch`` sink that keeps per-month counts of distinct plays."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.table = BatchTable(
            spark,
            out_root,
            {"plays": (PLAYS_SCHEMA, ["play_month"]), "increments": (MONTH_COUNT_SCHEMA, [])},
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.committed():
            return
        fresh = _new_keys(batch.filter(F.col("song_id").isNotNull()), self.table).persist()
        added = fresh.filter(~F.col("known")).groupBy(F.col("play_month").alias("month")).agg(F.count(F.lit(1)).alias("added"))
        # Keys and increments commit together: a replay after a crash redoes both or neither.
        self.table.append(batch_id, {"plays": fresh, "increments": added})
        fresh.unpersist()

    def counts(self) -> DataFrame:
        return (
            self.table.read("increments")
            .groupBy("month")
            .agg(F.sum("added").cast("long").alias("play_count"))
        )


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True):
    """Start ``stream`` into a ``foreachBatch`` sink; with ``available_now`` wait until done."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_ingest_plays(
    spark: SparkSession, folder: str, listener: DataFrame, song: DataFrame, out_root: str, name_glob: str = "*"
) -> DataFrame:
    """Ingest all raw play files available now; return the resulting play table."""
    sink = PlayIngest(spark, out_root, listener, song)
    run_stream(read_play_stream(spark, folder, name_glob), sink, f"{out_root}/_stream_checkpoint")
    return sink.plays()


def stream_monthly_plays(spark: SparkSession, folder: str, out_root: str, name_glob: str = "*") -> DataFrame:
    """Per-month counts of distinct plays after all raw files available now have arrived."""
    sink = MonthlyCounts(spark, out_root)
    run_stream(read_play_stream(spark, folder, name_glob), sink, f"{out_root}/_stream_checkpoint")
    return sink.counts()


# --- entry points -----------------------------------------------------------------

def stream_ingest_plays_job(spark: SparkSession, root: str) -> DataFrame:
    listener = read_table(spark, root, "listener")
    song = read_table(spark, root, "song")
    folder, name = stream_source(spark, table_path(root, "play_history"))
    out = stream_ingest_plays(spark, folder, listener, song, work_dir(spark, "stream-plays"), name)
    return out.select(*PLAY_KEY, "play_month", "first_ingested_at")


STREAM_INGEST_PLAYS_SQL = """
SELECT listener_id, song_id, play_date, strftime(play_date, '%Y-%m') AS play_month,
       MIN(ingested_at) AS first_ingested_at
FROM play_history
WHERE song_id IS NOT NULL
  AND listener_id IN (SELECT listener_id FROM listener) AND song_id IN (SELECT song_id FROM song)
GROUP BY 1, 2, 3"""


def stream_monthly_plays_job(spark: SparkSession, root: str) -> DataFrame:
    folder, name = stream_source(spark, table_path(root, "play_history"))
    counts = stream_monthly_plays(spark, folder, work_dir(spark, "stream-months"), name)
    return counts.orderBy("month")


STREAM_MONTHLY_PLAYS_SQL = """
SELECT strftime(play_date, '%Y-%m') AS month, COUNT(*) AS play_count
FROM (SELECT DISTINCT listener_id, song_id, play_date FROM play_history WHERE song_id IS NOT NULL)
GROUP BY 1 ORDER BY 1"""
