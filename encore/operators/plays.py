"""The play log: natural-key deduplication, delivery statistics and quarantine.

A play means "this listener played this song on this day", so its natural key is
(listener_id, song_id, play_date) and every play count counts distinct keys. The raw
log repeats rows and re-delivers keys with a later ``ingested_at``; both collapse here.

Deduplication hashes on the full key, so a song or listener that holds a large share
of the log is spread over many tasks; later counts per song or listener aggregate
partially on the map side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.lookup import spread_join

PLAY_KEY = ["listener_id", "song_id", "play_date"]


#: Shares into which the days of every listener are split, so one listener's plays spread over tasks.
SHARES = 8
LISTENER_SHARE = "_listener_share"


def listener_share() -> F.Column:
    """The share of a listener's days in which ``play_date`` falls."""
    return F.pmod(F.unix_date("play_date"), F.lit(SHARES))


def _one_of_each(rows: DataFrame) -> DataFrame:
    """The distinct ``rows``, found by sorting each partition.

    Nearly all plays differ. Hash tables of them all, which ``distinct`` builds twice, take several times
    the memory of the sorted rows and spill early.
    """
    alike = Window.partitionBy(*rows.columns).orderBy(*rows.columns)
    return rows.withColumn("_place", F.row_number().over(alike)).filter("_place = 1").drop("_place")


def distinct_plays(play_history: DataFrame) -> DataFrame:
    """Distinct (listener_id, song_id, play_date) with a known song.

    Few plays repeat, so rows are shuffled before they are compared: a task then holds the plays of
    one shuffle partition, not those of a whole part of a file.
    """
    return _one_of_each(play_history.filter(F.col("song_id").isNotNull()).select(*PLAY_KEY).repartition(*PLAY_KEY))


def distinct_plays_by_listener(play_history: DataFrame) -> DataFrame:
    """Distinct plays with their ``LISTENER_SHARE``, hash-partitioned on listener and share.

    Partitioning on part of the key still places every copy of a play together, so the
    deduplication needs no second shuffle, and a later join on listener and share reuses
    the partitioning.
    """
    return _one_of_each(
        play_history.filter(F.col("song_id").isNotNull())
        .select(*PLAY_KEY, listener_share().alias(LISTENER_SHARE))
        .repartition("listener_id", LISTENER_SHARE)
    )


def dedupe_play_history(play_history: DataFrame) -> DataFrame:
    """One row per natural key with first and last ingestion times and delivery count."""
    return (
        play_history.filter(F.col("song_id").isNotNull())
        .groupBy(*PLAY_KEY)
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def classify_plays(play_history: DataFrame, listener: DataFrame, song: DataFrame) -> DataFrame:
    """Every raw play row with a ``reason`` column: null when loadable, else why not.

    Reasons, first match wins: ``null_song``, ``unknown_listener``, ``unknown_song``.
    The existence checks are left outer joins against the distinct parent keys, so the
    raw rows (repeats included) pass through unchanged.
    """
    listeners = listener.select("listener_id").distinct().withColumn("_l_ok", F.lit(True))
    songs = song.select("song_id").distinct().withColumn("_s_ok", F.lit(True))
    joined = spread_join(spread_join(play_history, "listener_id", listeners, "listener_id"), "song_id", songs, "song_id")
    reason = (
        F.when(F.col("song_id").isNull(), F.lit("null_song"))
        .when(F.col("_l_ok").isNull(), F.lit("unknown_listener"))
        .when(F.col("_s_ok").isNull(), F.lit("unknown_song"))
    )
    return joined.select(*play_history.columns, reason.alias("reason"))


def quarantine_invalid_plays(play_history: DataFrame, listener: DataFrame, song: DataFrame) -> DataFrame:
    """Raw play rows that cannot be loaded, each with its reason; repeats are kept."""
    return classify_plays(play_history, listener, song).filter(F.col("reason").isNotNull())
