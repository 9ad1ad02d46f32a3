"""Warehouse history from successive source states: one load per change time.

The change feeds describe how the source looked over time: ``listener_update`` gives
each listener's profile from ``updated_at`` on, ``catalog_change`` renames genres,
artists, songs and playlists at ``changed_at``. Replaying them means an initial load
of the base tables one minute before the first change, then one load at every change
time of the source as it stood then.

Running thousands of loads one after another would be a driver loop whose cost grows
with the number of changes. The state after all of them is computed directly instead,
as the same joins and ordered scans a single load uses:

- the listener dimension holds exactly the versions of the replayed feed (each opened
  by the load at its change time, which stamps ``updated_dt``);
- a type-1 row ends with its last name, and its ``updated_dt`` is the time of the last
  load that changed it: its own last effective rename, or, for songs and playlists,
  the last effective rename of their artist or genre, or the last name change of
  their owner, whichever is latest;
- the play and membership facts are loaded by the initial load (the play and
  membership tables do not change during the replay), so plays point to the listener
  version in force then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import OPEN_END, ts_literal
from encore.functions.text import differs, or_unknown
from encore.operators.plays import distinct_plays_by_listener
from encore.operators.sequence import neighbour
from encore.plans.history import (
    INITIAL_CHANGE,
    CATALOG_NAMES,
    apply_catalog_changes,
    build_listener_history,
    known_updates,
    renamed_sources,
)
from encore.plans.warehouse import (
    build_dim_date,
    empty_warehouse,
    history_keys,
    load_dim_playlist,
    load_dim_song,
    load_fact_playlist_song,
    new_fact_plays,
    run_etl,
    unknown_member,
)
from encore.session import checkpointed, work_dir
from encore.sources.schemas import WAREHOUSE_TABLES
from encore.sources.store import WarehouseStore
from encore.sources.tables import SourceTables, Warehouse, count_rows, read_sources


def change_times(src: SourceTables) -> DataFrame:
    """Distinct change instants of both feeds (applicable rows only)."""
    listener_times = known_updates(src.listener, src.listener_update).select(F.col("updated_at").alias("t"))
    names = _catalog_ids(src)
    catalog_times = src.catalog_change.join(names, ["entity", "entity_id"], "left_semi").select(
        F.col("changed_at").alias("t")
    )
    return listener_times.unionByName(catalog_times).distinct()


def _catalog_ids(src: SourceTables) -> DataFrame:
    parts = [
        getattr(src, entity).select(F.lit(entity).alias("entity"), F.col(id_col).alias("entity_id"))
        for entity, (id_col, _) in CATALOG_NAMES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def initial_load_time(src: SourceTables) -> dt.datetime | None:
    """One minute before the first change (a single aggregate value), or None without changes."""
    first = change_times(src).agg(F.min("t").alias("t")).first().t
    return None if first is None else first - dt.timedelta(minutes=1)


def last_effective_renames(src: SourceTables) -> DataFrame:
    """Per renamed catalog row: the time of the last load that changed its dimension name.

    Loads see the names as of their time, so several changes at one instant count as
    their last one; a change is effective when the resulting dimension name (missing
    reads as the placeholder) differs from the one before.
    """
    at_time = (
        src.catalog_change.join(_catalog_ids(src), ["entity", "entity_id"], "left_semi")
        .groupBy("entity", "entity_id", "changed_at")
        .agg(F.max_by("new_name", "change_id").alias("name"))
        .select("entity", "entity_id", "changed_at", or_unknown("name").alias("dim_name"))
    )
    originals = apply_catalog_changes(src).select(
        "entity",
        "entity_id",
        ts_literal(INITIAL_CHANGE).alias("changed_at"),
        or_unknown("original_name").alias("dim_name"),
    )
    steps = originals.unionByName(at_time)
    with_prev = neighbour(steps, ["entity", "entity_id"], ["changed_at"], ["dim_name"], step=-1)
    effective = with_prev.filter(
        F.col("prev_dim_name").isNotNull() & differs(F.col("dim_name"), F.col("prev_dim_name"))
    )
    return effective.groupBy("entity", "entity_id").agg(F.max("changed_at").alias("renamed_at"))


def owner_name_changes(history: DataFrame) -> DataFrame:
    """Per listener: the change time of its last version whose name differs from the one before."""
    changed = history.filter(F.col("changed_at") > ts_literal(INITIAL_CHANGE)).select("source_listener_id").distinct()
    steps = history.join(changed, "source_listener_id", "left_semi").select(
        "source_listener_id", "changed_at", "listener_name"
    )
    with_prev = neighbour(steps, ["source_listener_id"], ["changed_at"], ["listener_name"], step=-1)
    return (
        with_prev.filter(
            F.col("prev_listener_name").isNotNull()
            & differs(F.col("listener_name"), F.col("prev_listener_name"))
        )
        .groupBy("source_listener_id")
        .agg(F.max("changed_at").alias("renamed_at"))
    )


def _restamp(dim: DataFrame, id_col: str, t0: dt.datetime, *times: DataFrame) -> DataFrame:
    """Set ``updated_dt`` to the latest of the initial load and the given change times."""
    out = dim
    cols = []
    for i, frame in enumerate(times):
        name = f"_t{i}"
        out = out.join(frame.withColumnRenamed("renamed_at", name), id_col, "left")
        cols.append(F.col(name))
    stamp = F.greatest(ts_literal(t0), *cols) if cols else ts_literal(t0)
    return out.select(*[stamp.alias(c) if c == "updated_dt" else F.col(c) for c in dim.columns])


def replayed_listener_dim(history: DataFrame, t0: dt.datetime) -> DataFrame:
    """The replayed versions as a listener dimension, each stamped by the load that opened it.

    A listener's first version has its smallest key (see ``history_keys``).
    """
    keyed = history_keys(history)
    stamped = keyed.withColumn(
        "updated_dt",
        F.when(F.col("changed_at") == ts_literal(INITIAL_CHANGE), ts_literal(t0)).otherwise(F.col("changed_at")),
    )
    member = unknown_member(history.sparkSession, "dim_listener", t0)
    return member.unionByName(stamped.select(*member.columns))


def initial_dimension_view(dim_listener: DataFrame) -> DataFrame:
    """The listener dimension as the initial load saw it: first versions, still open."""
    first = dim_listener.groupBy("source_listener_id").agg(F.min("listener_key").alias("listener_key"))
    return dim_listener.join(first, ["source_listener_id", "listener_key"], "left_semi").withColumn(
        "to_dt", ts_literal(OPEN_END)
    )


def replay_source_snapshots(src: SourceTables, start: dt.datetime | None = None) -> Warehouse:
    """The warehouse after an initial load at ``start`` and one load per change time."""
    spark = src.genre.sparkSession
    t0 = start or initial_load_time(src) or dt.datetime(2000, 1, 1)
    empty = empty_warehouse(spark)
    renames = checkpointed(last_effective_renames(src))
    final = renamed_sources(src, apply_catalog_changes(src))

    def times(entity: str, id_col: str) -> DataFrame:
        return renames.filter(F.col("entity") == entity).select(F.col("entity_id").alias(id_col), "renamed_at")

    first = run_etl(final, None, t0)
    dim_genre = checkpointed(_restamp(first.dim_genre, "source_genre_id", t0, times("genre", "source_genre_id")))
    dim_artist = checkpointed(_restamp(first.dim_artist, "source_artist_id", t0, times("artist", "source_artist_id")))

    history = build_listener_history(src.listener, src.listener_update)
    dim_listener = checkpointed(replayed_listener_dim(history, t0))

    refs = final.song.select(
        F.col("song_id").alias("source_song_id"), F.col("artist_id").alias("_a"), F.col("genre_id").alias("_g")
    )
    cascade = (
        refs.join(times("artist", "_a").withColumnRenamed("renamed_at", "_ta"), "_a", "left")
        .join(times("genre", "_g").withColumnRenamed("renamed_at", "_tg"), "_g", "left")
        .select("source_song_id", F.greatest("_ta", "_tg").alias("renamed_at"))
        .filter(F.col("renamed_at").isNotNull())
    )
    songs = load_dim_song(empty.dim_song, final.song, dim_artist, dim_genre, t0)
    dim_song = checkpointed(_restamp(songs, "source_song_id", t0, times("song", "source_song_id"), cascade))

    owners = (
        final.playlist.select(
            F.col("playlist_id").alias("source_playlist_id"), F.col("listener_id").alias("source_listener_id")
        )
        .join(owner_name_changes(history), "source_listener_id")
        .select("source_playlist_id", "renamed_at")
    )
    playlists = load_dim_playlist(empty.dim_playlist, final.playlist, dim_listener, t0)
    dim_playlist = checkpointed(
        _restamp(playlists, "source_playlist_id", t0, times("playlist", "source_playlist_id"), owners)
    )

    fact_play_history = new_fact_plays(
        empty.fact_play_history, distinct_plays_by_listener(src.play_history), initial_dimension_view(dim_listener), dim_song, t0
    )
    fact_playlist_song = load_fact_playlist_song(
        empty.fact_playlist_song, src.playlist_song, dim_playlist, dim_song, t0
    )
    return Warehouse(
        dim_genre=dim_genre,
        dim_artist=dim_artist,
        dim_listener=dim_listener,
        dim_song=dim_song,
        dim_playlist=dim_playlist,
        dim_date=build_dim_date(src.play_history),
        fact_playlist_song=fact_playlist_song,
        fact_play_history=fact_play_history,
    )


def replay_source_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay both feeds into a new warehouse folder; row counts of every table."""
    src = read_sources(spark, root)
    store = WarehouseStore(spark, work_dir(spark, "replay"))
    dw = replay_source_snapshots(src)
    store.commit(dw, dw.fact_play_history, initial_load_time(src) or dt.datetime(2000, 1, 1))
    return count_rows(store.latest().as_dict(), WAREHOUSE_TABLES)
