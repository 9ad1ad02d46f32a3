"""Jobs that run warehouse loads and report what they produced.

Each job reads the source tables under a folder, runs one or more loads and returns a
DataFrame that shows the outcome: a loaded dimension, the fact rows as source ids, row
counts per table, differences between two runs, or invariant violations. Loads that
must persist (the full run, reruns, late plays, resets) write to a fresh warehouse
folder under the cluster's shared checkpoint directory through
:class:`~encore.sources.store.WarehouseStore`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.dates import OPEN_END, key_to_date, midnight, minus_minute, months_before, ts_literal
from encore.operators.changes import delete_matching
from encore.operators.plays import distinct_plays, distinct_plays_by_listener
from encore.operators.sequence import neighbour
from encore.plans.history import LISTENER_VERSIONS_CTE, build_listener_history, listener_snapshot_at
from encore.plans.warehouse import (
    DEFAULT_RUN_TS,
    LoadedWarehouse,
    build_dim_date,
    current_versions,
    empty_warehouse,
    history_warehouse,
    load_dim_artist,
    load_dim_genre,
    load_dim_listener,
    plays_with_versions,
    relinked_plays,
    run_etl,
)
from encore.session import checkpointed, work_dir
from encore.sources.schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES
from encore.sources.store import WarehouseStore
from encore.sources.tables import SourceTables, Warehouse, append_rows, count_rows, read_sources

DEFAULT_AS_OF = dt.date(2025, 7, 1)
DEFAULT_GENRES = (10, 15)

# Natural identity of each warehouse table's rows, used to compare two loads.
TABLE_KEYS: dict[str, list[str]] = {
    "dim_genre": ["source_genre_id"],
    "dim_artist": ["source_artist_id"],
    "dim_listener": ["listener_key"],
    "dim_song": ["song_key"],
    "dim_playlist": ["playlist_key"],
    "dim_date": ["date_key"],
    "fact_playlist_song": ["playlist_key", "song_key"],
    "fact_play_history": ["source_listener_id", "song_key", "play_date_key"],
}


def _rts(run_ts: dt.datetime) -> str:
    return f"TIMESTAMP '{run_ts:%Y-%m-%d %H:%M:%S}'"


# --- dimension loads ------------------------------------------------------------

def load_dim_genre_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, with_feeds=False)
    return load_dim_genre(empty_warehouse(spark).dim_genre, src.genre, DEFAULT_RUN_TS).orderBy("source_genre_id")


LOAD_DIM_GENRE_SQL = f"""
SELECT 0 AS source_genre_id, 'Unknown' AS genre_name, {_rts(DEFAULT_RUN_TS)} AS updated_dt
UNION ALL
SELECT genre_id, COALESCE(genre_name, 'Unknown'), {_rts(DEFAULT_RUN_TS)} FROM genre
ORDER BY 1"""


def load_dim_artist_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, with_feeds=False)
    return load_dim_artist(empty_warehouse(spark).dim_artist, src.artist, DEFAULT_RUN_TS).orderBy(
        "source_artist_id"
    )


LOAD_DIM_ARTIST_SQL = f"""
SELECT 0 AS source_artist_id, 'Unknown' AS artist_name, {_rts(DEFAULT_RUN_TS)} AS updated_dt
UNION ALL
SELECT artist_id, COALESCE(artist_name, 'Unknown'), {_rts(DEFAULT_RUN_TS)} FROM artist
ORDER BY 1"""


def load_dim_listener_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, with_feeds=False)
    dim = load_dim_listener(empty_warehouse(spark).dim_listener, src.listener, DEFAULT_RUN_TS)
    return dim.select(
        "listener_key", "source_listener_id", "listener_name", "email", "created_date", "from_dt", "to_dt"
    ).orderBy("source_listener_id")


LOAD_DIM_LISTENER_SQL = """
SELECT 0 AS listener_key, 0 AS source_listener_id, 'Unknown' AS listener_name, 'Unknown' AS email,
       CAST(NULL AS DATE) AS created_date, TIMESTAMP '2000-01-01 00:00:00' AS from_dt,
       TIMESTAMP '2079-01-01 00:00:00' AS to_dt
UNION ALL
SELECT listener_id, listener_id, COALESCE(listener_name, 'Unknown'),
       COALESCE(email, 'Unknown'), created_date, TIMESTAMP '2000-01-01 00:00:00',
       TIMESTAMP '2079-01-01 00:00:00'
FROM listener
ORDER BY 2"""


def _initial(spark: SparkSession, root: str, with_feeds: bool = False) -> LoadedWarehouse:
    return run_etl(read_sources(spark, root, with_feeds=with_feeds), None, DEFAULT_RUN_TS)


def load_dim_song_job(spark: SparkSession, root: str) -> DataFrame:
    dw = _initial(spark, root)
    return dw.dim_song.drop("song_key").orderBy("source_song_id")


LOAD_DIM_SONG_SQL = f"""
SELECT 0 AS source_song_id, 'Unknown' AS song_name, 0 AS source_artist_id, 'Unknown' AS artist_name,
       0 AS source_genre_id, 'Unknown' AS genre_name, {_rts(DEFAULT_RUN_TS)} AS updated_dt
UNION ALL
SELECT s.song_id, COALESCE(s.song_name, 'Unknown'),
       CASE WHEN s.artist_id IS NULL THEN 0 ELSE a.artist_id END,
       CASE WHEN s.artist_id IS NULL THEN 'Unknown' WHEN a.artist_id IS NULL THEN NULL
            ELSE COALESCE(a.artist_name, 'Unknown') END,
       CASE WHEN s.genre_id IS NULL THEN 0 ELSE g.genre_id END,
       CASE WHEN s.genre_id IS NULL THEN 'Unknown' WHEN g.genre_id IS NULL THEN NULL
            ELSE COALESCE(g.genre_name, 'Unknown') END,
       {_rts(DEFAULT_RUN_TS)}
FROM song s LEFT JOIN artist a ON a.artist_id = s.artist_id LEFT JOIN genre g ON g.genre_id = s.genre_id
ORDER BY 1"""


def load_dim_playlist_job(spark: SparkSession, root: str) -> DataFrame:
    dw = _initial(spark, root)
    return dw.dim_playlist.select(
        "source_playlist_id", "playlist_name", "source_listener_id", "listener_name"
    ).orderBy("source_playlist_id")


LOAD_DIM_PLAYLIST_SQL = """
SELECT 0 AS source_playlist_id, 'Unknown' AS playlist_name, 0 AS source_listener_id,
       'Unknown' AS listener_name
UNION ALL
SELECT p.playlist_id, COALESCE(p.playlist_name, 'Unknown'),
       CASE WHEN p.listener_id IS NULL THEN 0 ELSE l.listener_id END,
       CASE WHEN p.listener_id IS NULL THEN 'Unknown' WHEN l.listener_id IS NULL THEN NULL
            ELSE COALESCE(l.listener_name, 'Unknown') END
FROM playlist p LEFT JOIN listener l ON l.listener_id = p.listener_id
ORDER BY 1"""


def build_dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, with_feeds=False)
    return build_dim_date(src.play_history).orderBy("date_key")


BUILD_DIM_DATE_SQL = """
WITH span AS (SELECT MIN(play_date) AS lo, MAX(play_date) AS hi FROM play_history),
days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM span, generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY) t(d)
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month
FROM days ORDER BY 1"""


def assign_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Load songs with odd ids, then all songs, and show the keys after the second load."""
    src = read_sources(spark, root, with_feeds=False)
    first = run_etl(src.replace(song=src.song.filter(F.col("song_id") % 2 == 1)), None, DEFAULT_RUN_TS)
    before = Warehouse(**{**empty_warehouse(spark).as_dict(), "dim_song": first.dim_song})
    second = run_etl(src, before, DEFAULT_RUN_TS + dt.timedelta(days=1))
    return second.dim_song.select("source_song_id", "song_key").orderBy("source_song_id")


ASSIGN_SURROGATE_KEYS_SQL = """
WITH odd AS (SELECT song_id, song_id AS k FROM song WHERE song_id % 2 = 1),
even AS (
    SELECT song_id, (SELECT MAX(k) FROM odd) + song_id AS k FROM song WHERE song_id % 2 = 0
)
SELECT 0 AS source_song_id, 0 AS song_key
UNION ALL SELECT song_id, k FROM odd
UNION ALL SELECT song_id, k FROM even
ORDER BY 1"""


# --- facts -----------------------------------------------------------------------

def playlist_fact_as_ids(dw: Warehouse | LoadedWarehouse) -> DataFrame:
    """The playlist fact shown as the source ids its keys stand for."""
    playlists = dw.dim_playlist.select("playlist_key", "source_playlist_id")
    songs = dw.dim_song.select("song_key", "source_song_id")
    return dw.fact_playlist_song.join(playlists, "playlist_key").join(songs, "song_key").select(
        "source_playlist_id", "source_song_id"
    )


def load_fact_playlist_song_job(spark: SparkSession, root: str) -> DataFrame:
    return playlist_fact_as_ids(_initial(spark, root)).orderBy("source_playlist_id", "source_song_id")


LOAD_FACT_PLAYLIST_SONG_SQL = """
SELECT DISTINCT playlist_id AS source_playlist_id, song_id AS source_song_id FROM playlist_song
WHERE playlist_id IN (SELECT playlist_id FROM playlist) AND song_id IN (SELECT song_id FROM song)
ORDER BY 1, 2"""


def prune_playlist_song_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all memberships, then reload with only odd playlist ids; show the pruned fact."""
    src = read_sources(spark, root, with_feeds=False)
    first = run_etl(src, None, DEFAULT_RUN_TS).materialized()
    kept = src.replace(playlist_song=src.playlist_song.filter(F.col("playlist_id") % 2 == 1))
    second = run_etl(kept, first, DEFAULT_RUN_TS + dt.timedelta(days=1))
    return playlist_fact_as_ids(second).orderBy("source_playlist_id", "source_song_id")


PRUNE_PLAYLIST_SONG_FACT_SQL = """
SELECT DISTINCT playlist_id AS source_playlist_id, song_id AS source_song_id FROM playlist_song
WHERE playlist_id % 2 = 1
  AND playlist_id IN (SELECT playlist_id FROM playlist) AND song_id IN (SELECT song_id FROM song)
ORDER BY 1, 2"""


def play_fact_as_ids(dw: Warehouse | LoadedWarehouse) -> DataFrame:
    """The play fact shown as source ids, with the from_dt of the listener version it points to."""
    versions = dw.dim_listener.select("listener_key", F.col("from_dt").alias("version_from_dt"))
    songs = dw.dim_song.select("song_key", "source_song_id")
    return dw.fact_play_history.join(versions, "listener_key").join(songs, "song_key").select(
        "source_listener_id", "version_from_dt", "source_song_id", "play_date_key"
    )


def load_fact_play_history_job(spark: SparkSession, root: str) -> DataFrame:
    return play_fact_as_ids(history_warehouse(read_sources(spark, root)))


def point_in_time_listener_lookup(src: SourceTables) -> DataFrame:
    """Each distinct play with the listener name and email valid on its date."""
    history = build_listener_history(src.listener, src.listener_update)
    dim = run_etl(src, None, DEFAULT_RUN_TS, listener_history=history).dim_listener
    linked = plays_with_versions(distinct_plays_by_listener(src.play_history), dim)
    names = dim.select("listener_key", "listener_name", "email")
    return linked.join(names, "listener_key").select(
        "listener_id", "song_id", "play_date", "listener_name", "email"
    )


def point_in_time_listener_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return point_in_time_listener_lookup(read_sources(spark, root))


LOAD_FACT_PLAY_HISTORY_SQL = LISTENER_VERSIONS_CTE + """,
plays AS (SELECT DISTINCT listener_id, song_id, play_date FROM play_history WHERE song_id IS NOT NULL)
SELECT p.listener_id AS source_listener_id, v.from_dt AS version_from_dt, p.song_id AS source_song_id,
       CAST(year(p.play_date) * 10000 + month(p.play_date) * 100 + day(p.play_date) AS INTEGER) AS play_date_key
FROM plays p JOIN versions v ON v.source_listener_id = p.listener_id
 AND v.from_dt <= CAST(p.play_date AS TIMESTAMP) AND CAST(p.play_date AS TIMESTAMP) <= v.to_dt
WHERE p.song_id IN (SELECT song_id FROM song)"""

POINT_IN_TIME_LISTENER_LOOKUP_SQL = LISTENER_VERSIONS_CTE + """,
plays AS (SELECT DISTINCT listener_id, song_id, play_date FROM play_history WHERE song_id IS NOT NULL)
SELECT p.listener_id, p.song_id, p.play_date, v.listener_name, v.email
FROM plays p JOIN versions v ON v.source_listener_id = p.listener_id
 AND v.from_dt <= CAST(p.play_date AS TIMESTAMP) AND CAST(p.play_date AS TIMESTAMP) <= v.to_dt"""


# --- persisted loads ---------------------------------------------------------------

def commit_load(store: WarehouseStore, src: SourceTables, run_ts: dt.datetime, relink: bool = False, **kw) -> str:
    """Run one load on top of the store's latest committed state and commit it.

    With ``relink``, stored plays move to the listener versions in which profile changes that came
    late put them; otherwise they stay with the version they were loaded for.
    """
    before = store.latest()
    loaded = run_etl(src, before, run_ts, **kw)
    if relink and before is not None:
        moved = checkpointed(relinked_plays(before.fact_play_history, before.dim_listener, loaded.dim_listener, run_ts))
        return store.commit(loaded, append_rows(loaded.new_plays, moved), run_ts, deleted=moved)
    # The rows to add are compared against committed batches only, so writing them into
    # the same fact folder cannot change what they are.
    return store.commit(loaded, loaded.new_plays, run_ts)


LATE_CUTOFF = dt.datetime(2025, 6, 15)


def incremental_load_late_plays_job(spark: SparkSession, root: str) -> DataFrame:
    """Load plays ingested before the cutoff, then everything; show what the second run adds."""
    src = read_sources(spark, root, with_feeds=False)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    early = src.replace(play_history=src.play_history.filter(F.col("ingested_at") < ts_literal(LATE_CUTOFF)))
    commit_load(store, early, LATE_CUTOFF)
    second = commit_load(store, src, DEFAULT_RUN_TS)
    dw = store.latest()
    added = store.fact_plays([second]).join(dw.dim_song.select("song_key", "source_song_id"), "song_key")
    day = key_to_date("play_date_key")
    return added.select(
        F.col("source_listener_id").alias("listener_id"),
        F.col("source_song_id").alias("song_id"),
        day.alias("play_date"),
        (day < F.lit(LATE_CUTOFF.date())).alias("is_late"),
    )


INCREMENTAL_LOAD_LATE_PLAYS_SQL = """
WITH loadable AS (
    SELECT DISTINCT listener_id, song_id, play_date FROM play_history
    WHERE song_id IN (SELECT song_id FROM song) AND listener_id IN (SELECT listener_id FROM listener)
),
early AS (
    SELECT DISTINCT listener_id, song_id, play_date FROM play_history
    WHERE ingested_at < TIMESTAMP '2025-06-15 00:00:00'
)
SELECT l.listener_id, l.song_id, l.play_date, l.play_date < DATE '2025-06-15' AS is_late
FROM loadable l
WHERE NOT EXISTS (
    SELECT 1 FROM early e
    WHERE e.listener_id = l.listener_id AND e.song_id = l.song_id AND e.play_date = l.play_date
)"""


def run_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Full initial load into a new warehouse folder; row counts of every table written."""
    src = read_sources(spark, root, with_feeds=False)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    commit_load(store, src, DEFAULT_RUN_TS)
    return count_rows(store.latest().as_dict(), WAREHOUSE_TABLES)


RUN_ETL_SQL = """
SELECT 'dim_genre' AS table_name, (SELECT COUNT(*) + 1 FROM genre) AS rows
UNION ALL SELECT 'dim_artist', (SELECT COUNT(*) + 1 FROM artist)
UNION ALL SELECT 'dim_listener', (SELECT COUNT(*) + 1 FROM listener)
UNION ALL SELECT 'dim_song', (SELECT COUNT(*) + 1 FROM song)
UNION ALL SELECT 'dim_playlist', (SELECT COUNT(*) + 1 FROM playlist)
UNION ALL SELECT 'dim_date', (
    SELECT make_date(year(MAX(play_date)), 12, 31) - make_date(year(MIN(play_date)), 1, 1) + 1
    FROM play_history)
UNION ALL SELECT 'fact_playlist_song', (
    SELECT COUNT(*) FROM (SELECT DISTINCT playlist_id, song_id FROM playlist_song
    WHERE playlist_id IN (SELECT playlist_id FROM playlist) AND song_id IN (SELECT song_id FROM song)))
UNION ALL SELECT 'fact_play_history', (
    SELECT COUNT(*) FROM (SELECT DISTINCT listener_id, song_id, play_date FROM play_history
    WHERE song_id IN (SELECT song_id FROM song) AND listener_id IN (SELECT listener_id FROM listener)))"""


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows added, removed and changed (any column) from ``old`` to ``new``, matched on ``keys``."""
    rest = [c for c in old.columns if c not in keys]
    o = old.select(*keys, F.struct(*rest).alias("_o"))
    n = new.select(*keys, F.struct(*rest).alias("_n"))
    both = o.join(n, list(keys), "full_outer")
    return both.agg(
        F.count_if(F.col("_o").isNull()).alias("rows_added"),
        F.count_if(F.col("_n").isNull()).alias("rows_removed"),
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~F.col("_o").eqNullSafe(F.col("_n"))).alias(
            "rows_changed"
        ),
    )


def etl_rerun_noop_job(spark: SparkSession, root: str) -> DataFrame:
    """Load twice on the same source; the second run must change nothing."""
    src = read_sources(spark, root, with_feeds=False)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    commit_load(store, src, dt.datetime(2025, 7, 2))
    before = store.latest()
    commit_load(store, src, dt.datetime(2025, 7, 3))
    after = store.latest()
    parts = [
        diff_tables(getattr(before, name), getattr(after, name), TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), "rows_added", "rows_removed", "rows_changed"
        )
        for name in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", *[F.col(c).cast("long").alias(c) for c in ("rows_added", "rows_removed", "rows_changed")]
    )


ETL_RERUN_NOOP_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', 0, 0, 0)" for name in WAREHOUSE_TABLES
) + ") t(table_name, rows_added, rows_removed, rows_changed)"


# --- a second load after the source archived its older plays ------------------------

ARCHIVE_CUTOFF = dt.datetime(2025, 1, 1)


def load_after_archive(store: WarehouseStore, src: SourceTables, cutoff: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Load what had arrived before ``cutoff``, then a source that holds only the later plays.

    The second load knows all profile changes. Returns the stored plays with the run (1 or 2) that
    stored them and the listener version to which they are linked.
    """
    at = ts_literal(cutoff)
    early = src.replace(
        play_history=src.play_history.filter(F.col("ingested_at") < at),
        listener_update=src.listener_update.filter(F.col("updated_at") < at),
    )
    late = src.replace(play_history=src.play_history.filter(F.col("ingested_at") >= at))
    for part, loaded_at in ((early, cutoff), (late, run_ts)):
        history = build_listener_history(part.listener, part.listener_update)
        commit_load(store, part, loaded_at, listener_history=history)
    dw = store.latest()
    versions = dw.dim_listener.select("listener_key", F.col("from_dt").alias("version_from_dt"), "listener_name", "email")
    return (
        dw.fact_play_history.withColumn("load_run", F.when(F.col("updated_dt") == at, 1).otherwise(2))
        .join(versions, "listener_key")
        .join(dw.dim_song.select("song_key", F.col("source_song_id").alias("song_id")), "song_key")
        .select(
            F.col("source_listener_id").alias("listener_id"), "song_id", key_to_date("play_date_key").alias("play_date"),
            "load_run", "version_from_dt", "listener_name", "email",
        )
    )


def load_after_source_archive_job(spark: SparkSession, root: str) -> DataFrame:
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    return load_after_archive(store, read_sources(spark, root), ARCHIVE_CUTOFF, DEFAULT_RUN_TS)


# --- invariants ------------------------------------------------------------------

def warehouse_invariants(dw: Warehouse | LoadedWarehouse, src: SourceTables) -> DataFrame:
    """Violation counts of the warehouse invariants (all 0 for a correct load).

    ``overlapping_versions`` counts the pairs of non-empty versions of a listener that share an
    instant. Where any two overlap, so do two neighbours in from_dt order: only listeners with
    such neighbours are counted further, by the versions still open at each start.
    """
    open_end = ts_literal(OPEN_END)
    real = dw.dim_listener.filter(F.col("source_listener_id") > 0)
    one_current = (
        real.groupBy("source_listener_id")
        .agg(F.count_if(F.col("to_dt") == open_end).alias("n"))
        .agg(F.count_if(F.col("n") != 1).alias("v"))
    )
    non_empty = real.filter(F.col("from_dt") <= F.col("to_dt")).select(
        "source_listener_id", "from_dt", "listener_key", "to_dt"
    )
    with_prev = neighbour(non_empty, ["source_listener_id"], ["from_dt", "listener_key"], ["to_dt"], step=-1)
    suspect = with_prev.filter(F.col("from_dt") <= F.col("prev_to_dt")).select("source_listener_id").distinct()
    suspect = non_empty.join(suspect, "source_listener_id", "left_semi")
    # A version ends after the starts at its last instant, which it still shares.
    events = suspect.select("source_listener_id", F.col("from_dt").alias("at"), F.lit(1).alias("step")).unionByName(
        suspect.select("source_listener_id", F.col("to_dt").alias("at"), F.lit(-1).alias("step"))
    )
    before = Window.partitionBy("source_listener_id").orderBy("at", F.col("step").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlapping = (
        events.withColumn("open", F.sum("step").over(before))
        .filter("step = 1")
        .agg(F.coalesce(F.sum("open"), F.lit(0)).alias("v"))
    )

    songs = dw.dim_song.select("song_key", F.col("source_song_id").alias("song_id"))
    held = (
        dw.fact_play_history.join(songs, "song_key")
        .select(
            F.col("source_listener_id").alias("listener_id"),
            "song_id",
            key_to_date("play_date_key").alias("play_date"),
            F.lit(True).alias("_f"),
        )
    )
    # Stated as a plain range join, not by the load's own lookup, which this is to check.
    versions = real.select(F.col("source_listener_id").alias("_listener"), "from_dt", "to_dt")
    at = midnight("play_date")
    holds = (F.col("listener_id") == F.col("_listener")) & (F.col("from_dt") <= at) & (at <= F.col("to_dt"))
    source_plays = distinct_plays(src.play_history)
    held_days = source_plays.select("listener_id", "play_date").distinct().join(versions, holds, "left_semi")
    loadable = (
        source_plays.join(held_days, ["listener_id", "play_date"], "left_semi")
        .join(src.song.select("song_id"), "song_id", "left_semi")
        .select("listener_id", "song_id", "play_date", F.lit(True).alias("_s"))
    )
    play_diff = held.join(loadable, ["listener_id", "song_id", "play_date"], "full_outer").agg(
        F.count_if(F.col("_f").isNull() | F.col("_s").isNull()).alias("v")
    )
    listed = (
        playlist_fact_as_ids(dw)
        .select(
            F.col("source_playlist_id").alias("playlist_id"),
            F.col("source_song_id").alias("song_id"),
            F.lit(True).alias("_f"),
        )
    )
    source_pairs = (
        src.playlist_song.select("playlist_id", "song_id")
        .distinct()
        .join(src.playlist.select("playlist_id"), "playlist_id", "left_semi")
        .join(src.song.select("song_id"), "song_id", "left_semi")
        .withColumn("_s", F.lit(True))
    )
    list_diff = listed.join(source_pairs, ["playlist_id", "song_id"], "full_outer").agg(
        F.count_if(F.col("_f").isNull() | F.col("_s").isNull()).alias("v")
    )
    # A row counts once, however many of its keys match nothing.
    days = F.broadcast(dw.dim_date.select(F.col("date_key").alias("play_date_key")))
    linked_plays = (
        dw.fact_play_history.join(dw.dim_listener.select("listener_key"), "listener_key", "left_semi")
        .join(dw.dim_song.select("song_key"), "song_key", "left_semi")
        .join(days, "play_date_key", "left_semi")
    )
    linked_lists = dw.fact_playlist_song.join(
        dw.dim_playlist.select("playlist_key"), "playlist_key", "left_semi"
    ).join(dw.dim_song.select("song_key"), "song_key", "left_semi")
    counted = lambda df, sign: df.agg((F.count(F.lit(1)) * sign).alias("v"))
    dangling = (
        counted(dw.fact_play_history, 1)
        .unionByName(counted(dw.fact_playlist_song, 1))
        .unionByName(counted(linked_plays, -1))
        .unionByName(counted(linked_lists, -1))
        .agg(F.sum("v").alias("v"))
    )
    named = [
        ("one_current_version", one_current),
        ("overlapping_versions", overlapping),
        ("play_fact_matches_source", play_diff),
        ("playlist_fact_matches_source", list_diff),
        ("dangling_fact_keys", dangling),
    ]
    out = None
    for name, frame in named:
        part = frame.select(F.lit(name).alias("invariant"), F.col("v").cast("long").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def check_warehouse_invariants_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    commit_load(store, src, DEFAULT_RUN_TS, listener_history=build_listener_history(src.listener, src.listener_update))
    return warehouse_invariants(store.latest(), src)


CHECK_WAREHOUSE_INVARIANTS_SQL = """
SELECT * FROM (VALUES ('one_current_version', 0), ('overlapping_versions', 0),
    ('play_fact_matches_source', 0), ('playlist_fact_matches_source', 0), ('dangling_fact_keys', 0))
    t(invariant, violations)"""


# --- reset -----------------------------------------------------------------------

def reset_warehouse(dw: Warehouse) -> Warehouse:
    """Every dimension reduced to its unknown member (id 0) and both facts emptied."""
    ids = {
        "dim_genre": "source_genre_id",
        "dim_artist": "source_artist_id",
        "dim_listener": "source_listener_id",
        "dim_song": "source_song_id",
        "dim_playlist": "source_playlist_id",
    }
    kept = {name: getattr(dw, name).filter(F.col(col) <= 0) for name, col in ids.items()}
    return dw.replace(
        **kept,
        fact_playlist_song=dw.fact_playlist_song.limit(0),
        fact_play_history=dw.fact_play_history.limit(0),
    )


def reset_sources(src: SourceTables) -> SourceTables:
    """Every operational table emptied (same schemas)."""
    return src.replace(**{name: getattr(src, name).limit(0) for name in OPERATIONAL_TABLES})


def reset_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load fully, then reset sources and warehouse; row counts after the reset."""
    src = read_sources(spark, root, with_feeds=False)
    base = work_dir(spark, "reset")
    store = WarehouseStore(spark, f"{base}/warehouse")
    commit_load(store, src, DEFAULT_RUN_TS)
    cleared = reset_warehouse(store.latest())
    store.commit(cleared, cleared.fact_play_history, DEFAULT_RUN_TS + dt.timedelta(days=1), reset=True)
    from encore.sources.tables import write_tables

    emptied = reset_sources(src)
    write_tables({n: getattr(emptied, n) for n in OPERATIONAL_TABLES}, f"{base}/source")
    after_src = read_sources(spark, f"{base}/source", with_feeds=False)
    after = store.latest()
    names = [*OPERATIONAL_TABLES, "dim_genre", "dim_artist", "dim_listener", "dim_song", "dim_playlist",
             "fact_playlist_song", "fact_play_history"]
    tables = {**after_src.as_dict(), **after.as_dict()}
    return count_rows(tables, names)


RESET_TABLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{n}', 0)" for n in OPERATIONAL_TABLES]
    + [f"('{n}', 1)" for n in ("dim_genre", "dim_artist", "dim_listener", "dim_song", "dim_playlist")]
    + ["('fact_playlist_song', 0)", "('fact_play_history', 0)"]
) + ") t(table_name, rows)"


# --- type-2 change detection ----------------------------------------------------

def scd2_expire_changed(src: SourceTables, first_ts: dt.datetime, second_ts: dt.datetime, at: dt.datetime) -> DataFrame:
    """Load listeners at ``first_ts``, reload at ``second_ts`` from the table as of ``at``;
    the versions the second load closed, with the values before and after."""
    spark = src.genre.sparkSession
    first = load_dim_listener(empty_warehouse(spark).dim_listener, src.listener, first_ts)
    snapshot = listener_snapshot_at(src.listener, src.listener_update, at)
    second = load_dim_listener(first, snapshot, second_ts)
    closed_at = minus_minute(ts_literal(second_ts))
    closed = second.filter((F.col("to_dt") == closed_at) & (F.col("source_listener_id") > 0)).select(
        F.col("source_listener_id").alias("listener_id"),
        F.col("listener_name").alias("old_name"),
        F.col("email").alias("old_email"),
        F.col("to_dt").alias("closed_to_dt"),
    )
    opened = current_versions(second).filter(F.col("from_dt") == ts_literal(second_ts)).select(
        F.col("source_listener_id").alias("listener_id"),
        F.col("listener_name").alias("new_name"),
        F.col("email").alias("new_email"),
        F.col("from_dt").alias("new_from_dt"),
    )
    return closed.join(opened, "listener_id").select(
        "listener_id", "old_name", "old_email", "new_name", "new_email", "closed_to_dt", "new_from_dt"
    )


def scd2_expire_changed_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return scd2_expire_changed(
        src, dt.datetime(2024, 1, 1), dt.datetime(2025, 7, 2), dt.datetime(2025, 7, 1)
    ).orderBy("listener_id")


SCD2_EXPIRE_CHANGED_SQL = """
WITH latest AS (
    SELECT listener_id, listener_name, email,
           ROW_NUMBER() OVER (PARTITION BY listener_id ORDER BY updated_at DESC) AS rn
    FROM listener_update WHERE updated_at <= TIMESTAMP '2025-07-01 00:00:00'
),
snap AS (
    SELECT l.listener_id,
           COALESCE(CASE WHEN u.listener_id IS NULL THEN l.listener_name ELSE u.listener_name END, 'Unknown') AS n,
           COALESCE(CASE WHEN u.listener_id IS NULL THEN l.email ELSE u.email END, 'Unknown') AS e
    FROM listener l LEFT JOIN latest u ON u.listener_id = l.listener_id AND u.rn = 1
)
SELECT l.listener_id, COALESCE(l.listener_name, 'Unknown') AS old_name, COALESCE(l.email, 'Unknown') AS old_email,
       s.n AS new_name, s.e AS new_email,
       TIMESTAMP '2025-07-01 23:59:00' AS closed_to_dt, TIMESTAMP '2025-07-02 00:00:00' AS new_from_dt
FROM listener l JOIN snap s ON s.listener_id = l.listener_id
WHERE COALESCE(l.listener_name, 'Unknown') <> s.n OR COALESCE(l.email, 'Unknown') <> s.e
ORDER BY 1"""


# --- bulk deletes ------------------------------------------------------------------

def purge_recent_plays(
    play_history: DataFrame, song: DataFrame, genres: Sequence[int] = DEFAULT_GENRES, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The play log without last month's plays of songs in ``genres``.

    Older rows never meet the join: the log is split on the date (both halves are
    pushed-down scans), and only the recent half is anti-joined with the genres' songs.
    """
    since = F.lit(months_before(as_of, 1))
    doomed = song.filter(F.col("genre_id").isin(list(genres))).select("song_id")
    older = play_history.filter(F.col("play_date") < since)
    recent = delete_matching(play_history.filter(F.col("play_date") >= since), doomed, ["song_id"])
    return older.unionByName(recent.select(*play_history.columns))


def purge_recent_plays_job(spark: SparkSession, root: str) -> DataFrame:
    from encore.sources.tables import table_path

    src = read_sources(spark, root, with_feeds=False)
    out = work_dir(spark, "purged-source")
    purge_recent_plays(src.play_history, src.song).write.parquet(table_path(out, "play_history"))
    return spark.read.schema(src.play_history.schema).parquet(table_path(out, "play_history"))


PURGE_RECENT_PLAYS_SQL = """
SELECT * FROM play_history p
WHERE NOT (p.play_date >= DATE '2025-07-01' - INTERVAL 1 MONTH
           AND p.song_id IN (SELECT song_id FROM song WHERE genre_id IN (10, 15)))
   OR p.song_id IS NULL"""


def recent_fact_plays(
    dw: Warehouse | LoadedWarehouse, genres: Sequence[int] = DEFAULT_GENRES, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Last month's fact rows of songs whose genre is in ``genres``."""
    since = months_before(as_of, 1)
    of_genres = dw.dim_song.filter(F.col("source_genre_id").isin(list(genres))).select("song_key")
    recent = dw.fact_play_history.filter(
        (F.col("play_month") >= since.year * 100 + since.month) & (F.col("play_date_key") >= int(since.strftime("%Y%m%d")))
    )
    return recent.join(of_genres, "song_key", "left_semi")


def dw_purge_recent_plays(
    store: WarehouseStore, run_ts: dt.datetime, genres: Sequence[int] = DEFAULT_GENRES, as_of: dt.date = DEFAULT_AS_OF
) -> str:
    """Delete last month's plays of ``genres`` from the stored fact, by writing their keys alone."""
    dw = store.latest()
    return store.commit(dw, dw.fact_play_history.limit(0), run_ts, deleted=recent_fact_plays(dw, genres, as_of))


def dw_purge_recent_plays_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    commit_load(store, src, DEFAULT_RUN_TS, listener_history=build_listener_history(src.listener, src.listener_update))
    dw_purge_recent_plays(store, DEFAULT_RUN_TS + dt.timedelta(days=1))
    dw = store.latest()
    return dw.fact_play_history.join(dw.dim_song.select("song_key", "source_song_id"), "song_key").select(
        "source_listener_id", "source_song_id", "play_date_key"
    )


DW_PURGE_RECENT_PLAYS_SQL = LISTENER_VERSIONS_CTE + """,
plays AS (SELECT DISTINCT listener_id, song_id, play_date FROM play_history WHERE song_id IS NOT NULL),
fact AS (
    SELECT p.listener_id, p.song_id, p.play_date
    FROM plays p JOIN versions v ON v.source_listener_id = p.listener_id
     AND v.from_dt <= CAST(p.play_date AS TIMESTAMP) AND CAST(p.play_date AS TIMESTAMP) <= v.to_dt
    WHERE p.song_id IN (SELECT song_id FROM song)
)
SELECT f.listener_id AS source_listener_id, f.song_id AS source_song_id,
       CAST(year(f.play_date) * 10000 + month(f.play_date) * 100 + day(f.play_date) AS INTEGER) AS play_date_key
FROM fact f JOIN song s ON s.song_id = f.song_id
WHERE NOT (f.play_date >= DATE '2025-07-01' - INTERVAL 1 MONTH AND s.genre_id IS NOT NULL AND s.genre_id IN (10, 15))"""
