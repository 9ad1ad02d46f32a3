"""Jobs on the raw play log: quarantine of unloadable rows and delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.plays import classify_plays, dedupe_play_history
from encore.session import checkpointed, work_dir
from encore.sources.tables import read_sources, table_path


def split_plays(play_history: DataFrame, listener: DataFrame, song: DataFrame, out_root: str) -> DataFrame:
    """Write loadable rows and quarantined rows (with reason) as two tables; return the quarantine."""
    classified = checkpointed(classify_plays(play_history, listener, song))
    classified.filter(F.col("reason").isNull()).drop("reason").write.parquet(table_path(out_root, "valid_plays"))
    quarantined = classified.filter(F.col("reason").isNotNull())
    quarantined.write.parquet(table_path(out_root, "quarantined_plays"))
    return classified.sparkSession.read.schema(quarantined.schema).parquet(table_path(out_root, "quarantined_plays"))


def quarantine_invalid_plays_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, with_feeds=False)
    return split_plays(src.play_history, src.listener, src.song, work_dir(spark, "play-split"))


QUARANTINE_INVALID_PLAYS_SQL = """
SELECT listener_id, song_id, play_date, ingested_at,
       CASE WHEN song_id IS NULL THEN 'null_song'
            WHEN listener_id NOT IN (SELECT listener_id FROM listener) THEN 'unknown_listener'
            ELSE 'unknown_song' END AS reason
FROM play_history
WHERE song_id IS NULL OR listener_id NOT IN (SELECT listener_id FROM listener)
   OR song_id NOT IN (SELECT song_id FROM song)"""


def dedupe_play_history_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_play_history(read_sources(spark, root, with_feeds=False).play_history)


DEDUPE_PLAY_HISTORY_SQL = """
SELECT listener_id, song_id, play_date, MIN(ingested_at) AS first_ingested_at,
       MAX(ingested_at) AS last_ingested_at, COUNT(*) AS deliveries
FROM play_history WHERE song_id IS NOT NULL GROUP BY 1, 2, 3"""
