"""Corrections of a loaded warehouse: profile changes that arrive late, and listeners to be erased."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.dates import key_to_date, months_before, ts_literal
from encore.operators.lookup import spread_join
from encore.plans.history import LISTENER_VERSIONS_CTE, build_listener_history
from encore.plans.load_reports import DEFAULT_AS_OF, commit_load
from encore.plans.warehouse import DEFAULT_RUN_TS
from encore.session import checkpointed, work_dir
from encore.sources.store import WarehouseStore
from encore.sources.tables import SourceTables, Warehouse, read_sources, write_tables

PLAY = ["listener_id", "song_id", "play_date"]

# --- profile changes that arrive late ------------------------------------------------

FIRST_RUN = dt.datetime(2025, 1, 1)
LOST_FROM, LOST_TO = dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1)


def stored_plays_by_id(dw: Warehouse) -> DataFrame:
    """Stored plays by source ids, with the ``listener_key`` of the version to which they are linked."""
    songs = dw.dim_song.select("song_key", F.col("source_song_id").alias("song_id"))
    return dw.fact_play_history.join(songs, "song_key").select(
        F.col("source_listener_id").alias("listener_id"), "song_id", key_to_date("play_date_key").alias("play_date"), "listener_key"
    )


def numbered_profiles(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two states of the listener dimension with a ``profile`` number for each version.

    Versions of a listener have the same number, in both states, where name and email are the same. Plays
    can then be compared by a number instead of carrying both texts through every shuffle.
    """
    columns = ["listener_key", "source_listener_id", "from_dt", "listener_name", "email"]
    both = before.select(*columns, F.lit(True).alias("_before")).unionByName(after.select(*columns, F.lit(False).alias("_before")))
    alike = Window.partitionBy("source_listener_id", "listener_name", "email")
    numbered = both.withColumn("profile", F.min("listener_key").over(alike))
    return numbered.filter("_before").drop("_before"), numbered.filter("not _before").drop("_before")


def backfill_profile_changes(
    store: WarehouseStore,
    src: SourceTables,
    first_run: dt.datetime = FIRST_RUN,
    lost_from: dt.datetime = LOST_FROM,
    lost_to: dt.datetime = LOST_TO,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Load twice, first without the profile changes of a lost period, and report what the second run repaired.

    The first run knows what had arrived before ``first_run``. The second gets everything: it adds the
    versions that the lost changes open, shortens their neighbours and moves stored plays to the version
    that was really in force. Returns each stored play with its version and whether the second run
    added it, corrected its name or email, or kept it.
    """
    updated, at = F.col("updated_at"), ts_literal(first_run)
    lost = (updated >= ts_literal(lost_from)) & (updated < ts_literal(lost_to))
    early = src.replace(
        play_history=src.play_history.filter(F.col("ingested_at") < at),
        listener_update=src.listener_update.filter((updated < at) & ~lost),
    )
    history = lambda part: build_listener_history(part.listener, part.listener_update)
    first = commit_load(store, early, first_run, listener_history=history(early))
    commit_load(store, src, run_ts, relink=True, listener_history=history(src))
    earlier, latest = store.after(first), store.latest()
    old_profiles, profiles = numbered_profiles(earlier.dim_listener, latest.dim_listener)
    before = (
        stored_plays_by_id(earlier)
        .join(old_profiles.select("listener_key", F.col("profile").alias("_before")), "listener_key")
        .select(*PLAY, "_before")
    )
    versions = profiles.select("listener_key", F.col("from_dt").alias("version_from_dt"), "listener_name", "email", "profile")
    other = F.col("_before") != F.col("profile")
    outcome = F.when(F.col("_before").isNull(), "added").when(other, "corrected").otherwise("kept")
    # Names and emails come last, so no shuffle of plays carries them.
    return (
        stored_plays_by_id(latest)
        .join(before, PLAY, "left")
        .join(versions, "listener_key")
        .select(*PLAY, "version_from_dt", "listener_name", "email", outcome.alias("outcome"))
    )


# --- erasure of inactive listeners ----------------------------------------------------

INACTIVE_MONTHS = 6


def inactive_listeners(listener: DataFrame, play_history: DataFrame, as_of: dt.date, months: int = INACTIVE_MONTHS) -> DataFrame:
    """Ids of listeners who signed up more than ``months`` months before ``as_of`` and have not played since then."""
    limit = F.lit(months_before(as_of, months))
    active = play_history.filter(F.col("play_date") >= limit).select("listener_id").distinct()
    return listener.filter(F.col("created_date") < limit).select("listener_id").distinct().join(active, "listener_id", "left_anti")


def without_listeners(src: SourceTables, erased: DataFrame) -> SourceTables:
    """The source tables without the listeners in ``erased`` and all that belongs to them."""
    doomed = src.playlist.join(erased, "listener_id", "left_semi").select("playlist_id").distinct()
    return src.replace(
        listener=src.listener.join(erased, "listener_id", "left_anti"),
        listener_update=src.listener_update.join(erased, "listener_id", "left_anti"),
        play_history=spread_join(src.play_history, "listener_id", erased, "listener_id", "left_anti"),
        playlist=src.playlist.join(erased, "listener_id", "left_anti"),
        playlist_song=spread_join(src.playlist_song, "playlist_id", doomed, "playlist_id", "left_anti"),
    )


def rows_of_listeners(src: SourceTables, erased: DataFrame) -> DataFrame:
    """How many rows of each source table belong to every listener in ``erased``."""
    count = lambda df, name: df.groupBy("listener_id").agg(F.count(F.lit(1)).alias(name))
    owned = src.playlist.join(erased, "listener_id", "left_semi").select("playlist_id", "listener_id").distinct()
    entries = src.playlist_song.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n")).join(owned, "playlist_id")
    parts = [
        count(src.listener_update, "profile_changes"),
        count(src.play_history, "plays"),
        count(src.playlist, "playlists"),
        entries.groupBy("listener_id").agg(F.sum("n").alias("playlist_entries")),
    ]
    found = erased
    for part in parts:
        found = found.join(part, "listener_id", "left")
    return found.fillna(0)


def erase_from_warehouse(store: WarehouseStore, erased: DataFrame, run_ts: dt.datetime) -> str:
    """Commit the warehouse without the listeners in ``erased``: no versions, playlists or facts of theirs.

    The play fact is written anew, so no current file holds an erased play and the runs before this one
    can be removed from storage.
    """
    dw = store.latest()
    gone = erased.withColumnRenamed("listener_id", "source_listener_id")
    playlists = dw.dim_playlist.join(gone, "source_listener_id", "left_anti")
    kept = dw.replace(
        dim_listener=dw.dim_listener.join(gone, "source_listener_id", "left_anti"),
        dim_playlist=playlists,
        fact_playlist_song=dw.fact_playlist_song.join(
            dw.dim_playlist.join(gone, "source_listener_id", "left_semi").select("playlist_key"), "playlist_key", "left_anti"
        ),
        fact_play_history=spread_join(dw.fact_play_history, "source_listener_id", gone, "source_listener_id", "left_anti"),
    )
    return store.commit(kept, kept.fact_play_history, run_ts, reset=True)


def erase_inactive_listeners(
    store: WarehouseStore, src: SourceTables, target: str, run_ts: dt.datetime, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Erase inactive listeners from the warehouse and write the source tables without them to ``target``.

    Later loads read ``target``, so nothing of them comes back. Returns the number of rows removed from
    each table for every erased listener.
    """
    erased = checkpointed(inactive_listeners(src.listener, src.play_history, as_of))
    removed = checkpointed(rows_of_listeners(src, erased))
    write_tables(without_listeners(src, erased).as_dict(), target)
    erase_from_warehouse(store, erased, run_ts)
    return removed


# --- jobs -------------------------------------------------------------------------

def backfill_profile_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return backfill_profile_changes(WarehouseStore(spark, work_dir(spark, "warehouse")), read_sources(spark, root))


def erase_inactive_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, then erase from it and from a copy of the source tables."""
    src = read_sources(spark, root)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    commit_load(store, src, DEFAULT_RUN_TS, listener_history=build_listener_history(src.listener, src.listener_update))
    return erase_inactive_listeners(store, src, work_dir(spark, "source"), DEFAULT_RUN_TS + dt.timedelta(days=1))


# --- SQL statements ----------------------------------------------------------------

_KNOWN_FIRST = """updated_at < TIMESTAMP '2025-01-01 00:00:00'
    AND NOT (updated_at >= TIMESTAMP '2024-07-01 00:00:00' AND updated_at < TIMESTAMP '2024-10-01 00:00:00')"""

BACKFILL_PROFILE_CHANGES_SQL = f"""
WITH first_versions AS ({LISTENER_VERSIONS_CTE.replace(
    "FROM listener_update WHERE", f"FROM listener_update WHERE {_KNOWN_FIRST} AND")} SELECT * FROM versions),
last_versions AS ({LISTENER_VERSIONS_CTE} SELECT * FROM versions),
plays AS (
    SELECT listener_id, song_id, play_date, MIN(ingested_at) < TIMESTAMP '2025-01-01 00:00:00' AS early FROM play_history
    WHERE song_id IN (SELECT song_id FROM song) GROUP BY 1, 2, 3
)
SELECT p.listener_id, p.song_id, p.play_date, v.from_dt AS version_from_dt, v.listener_name, v.email,
       CASE WHEN b.source_listener_id IS NULL THEN 'added'
            WHEN b.listener_name <> v.listener_name OR b.email <> v.email THEN 'corrected' ELSE 'kept' END AS outcome
FROM plays p JOIN last_versions v ON v.source_listener_id = p.listener_id
 AND v.from_dt <= CAST(p.play_date AS TIMESTAMP) AND CAST(p.play_date AS TIMESTAMP) <= v.to_dt
LEFT JOIN first_versions b ON p.early AND b.source_listener_id = p.listener_id
 AND b.from_dt <= CAST(p.play_date AS TIMESTAMP) AND CAST(p.play_date AS TIMESTAMP) <= b.to_dt"""

ERASE_INACTIVE_LISTENERS_SQL = """
WITH erased AS (
    SELECT DISTINCT listener_id FROM listener
    WHERE created_date < DATE '2025-07-01' - INTERVAL 6 MONTH
      AND listener_id NOT IN (SELECT listener_id FROM play_history WHERE play_date >= DATE '2025-07-01' - INTERVAL 6 MONTH)
)
SELECT listener_id,
       (SELECT COUNT(*) FROM listener_update u WHERE u.listener_id = e.listener_id) AS profile_changes,
       (SELECT COUNT(*) FROM play_history p WHERE p.listener_id = e.listener_id) AS plays,
       (SELECT COUNT(*) FROM playlist l WHERE l.listener_id = e.listener_id) AS playlists,
       (SELECT COUNT(*) FROM playlist_song s JOIN playlist l USING (playlist_id) WHERE l.listener_id = e.listener_id) AS playlist_entries
FROM erased e"""
