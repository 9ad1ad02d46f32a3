"""Warehouse load: five dimensions, a calendar and two factless facts.

The load is a pure function from (source tables, previous warehouse, run_ts) to the
next warehouse. One ``run_ts`` covers the whole run. Dimensions are computed before the
facts that look up their keys and are checkpointed once computed, so the facts (and a
following load) read materialized keys rather than re-planning every merge.

Dimensions
    ``dim_genre`` and ``dim_artist`` are type 1 keyed by source id. ``dim_song`` and
    ``dim_playlist`` are type 1 with surrogate keys and names copied in from the freshly
    loaded artist, genre and (current) listener dimensions, so renames cascade.
    ``dim_listener`` is type 2. Each has an unknown member with id and key 0 that
    absorbs null references; a reference to an id found nowhere stays null.

Facts
    ``fact_playlist_song`` mirrors the source membership (pairs removed at the source
    are deleted). ``fact_play_history`` is append-only: each play is linked to the
    listener version in force at the play date's midnight, and a later run adds only
    plays it does not hold yet, so late rows are picked up and nothing is loaded twice.

The point-in-time lookup joins plays with the spans of days that versions hold, on the
listener and a share of the listener's days. Versions are first reduced to at most one per
(listener, day), so a play meets no more of them than there are calendar days, however often
the listener changes. The first load removes repeated plays in the partitions of that join,
so its plays are shuffled once for both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.dates import (
    key_to_date,
    HISTORY_START,
    OPEN_END,
    date_key,
    midnight,
    ts_literal,
)
from encore.functions.text import UNKNOWN, or_unknown
from encore.operators.keys import with_unknown_member
from encore.operators.lookup import spread_join
from encore.operators.plays import LISTENER_SHARE, SHARES, distinct_plays, distinct_plays_by_listener, listener_share
from encore.operators.scd import scd1_merge, scd2_load
from encore.operators.sequence import RANGE, number_rows
from encore.plans.history import build_listener_history
from encore.sources.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from encore.session import checkpointed
from encore.sources.tables import SourceTables, Warehouse, append_rows, empty_table

DEFAULT_RUN_TS = dt.datetime(2025, 7, 2)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(**{name: empty_table(spark, name) for name in WAREHOUSE_TABLES})


def _member(spark: SparkSession, table: str, values: dict, run_ts: dt.datetime) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    row = {f.name: values.get(f.name) for f in schema.fields}
    row["updated_dt"] = run_ts
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def unknown_member(
    spark: SparkSession, table: str, run_ts: dt.datetime, placeholder: str = UNKNOWN
) -> DataFrame:
    """The one-row unknown member of a dimension: id and key 0, text ``placeholder``."""
    u = placeholder
    values = {
        "dim_genre": {"source_genre_id": 0, "genre_name": u},
        "dim_artist": {"source_artist_id": 0, "artist_name": u},
        "dim_listener": {
            "listener_key": 0,
            "source_listener_id": 0,
            "listener_name": u,
            "email": u,
            "from_dt": HISTORY_START,
            "to_dt": OPEN_END,
        },
        "dim_song": {
            "song_key": 0,
            "source_song_id": 0,
            "song_name": u,
            "source_artist_id": 0,
            "artist_name": u,
            "source_genre_id": 0,
            "genre_name": u,
        },
        "dim_playlist": {
            "playlist_key": 0,
            "source_playlist_id": 0,
            "playlist_name": u,
            "source_listener_id": 0,
            "listener_name": u,
        },
    }[table]
    return _member(spark, table, values, run_ts)


def _seeded(dim: DataFrame, table: str, id_col: str, run_ts: dt.datetime) -> DataFrame:
    member = unknown_member(dim.sparkSession, table, run_ts)
    return with_unknown_member(dim, member, id_col)


# --- type-1 dimensions -------------------------------------------------------------

def load_dim_genre(dim: DataFrame, genre: DataFrame, run_ts: dt.datetime) -> DataFrame:
    source = genre.select(
        F.col("genre_id").alias("source_genre_id"), or_unknown("genre_name").alias("genre_name")
    )
    seeded = _seeded(dim, "dim_genre", "source_genre_id", run_ts)
    return scd1_merge(seeded, source, "source_genre_id", ["genre_name"], run_ts)


def load_dim_artist(dim: DataFrame, artist: DataFrame, run_ts: dt.datetime) -> DataFrame:
    source = artist.select(
        F.col("artist_id").alias("source_artist_id"), or_unknown("artist_name").alias("artist_name")
    )
    return scd1_merge(
        _seeded(dim, "dim_artist", "source_artist_id", run_ts), source, "source_artist_id", ["artist_name"], run_ts
    )


SONG_TRACKED = ["song_name", "source_artist_id", "artist_name", "source_genre_id", "genre_name"]


def song_rows(song: DataFrame, dim_artist: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Source songs denormalized with artist and genre names from their dimensions.

    A null reference is looked up as the unknown member (id 0); an id found nowhere
    gives a null id and a null name.
    """
    artists = dim_artist.select(
        F.col("source_artist_id").alias("_aid"), "source_artist_id", "artist_name"
    )
    genres = F.broadcast(
        dim_genre.select(F.col("source_genre_id").alias("_gid"), "source_genre_id", "genre_name")
    )
    return (
        song.join(artists, F.coalesce(F.col("artist_id"), F.lit(0)) == F.col("_aid"), "left")
        .join(genres, F.coalesce(F.col("genre_id"), F.lit(0)) == F.col("_gid"), "left")
        .select(
            F.col("song_id").alias("source_song_id"),
            or_unknown("song_name").alias("song_name"),
            "source_artist_id",
            "artist_name",
            "source_genre_id",
            "genre_name",
        )
    )


def load_dim_song(
    dim: DataFrame, song: DataFrame, dim_artist: DataFrame, dim_genre: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    return scd1_merge(
        _seeded(dim, "dim_song", "source_song_id", run_ts),
        song_rows(song, dim_artist, dim_genre),
        "source_song_id",
        SONG_TRACKED,
        run_ts,
        key_col="song_key",
    )


PLAYLIST_TRACKED = ["playlist_name", "source_listener_id", "listener_name"]


def current_versions(dim_listener: DataFrame) -> DataFrame:
    """The open version of each listener (the unknown member included)."""
    return dim_listener.filter(F.col("to_dt") == ts_literal(OPEN_END))


def playlist_rows(playlist: DataFrame, dim_listener: DataFrame) -> DataFrame:
    owners = current_versions(dim_listener).select(
        F.col("source_listener_id").alias("_lid"), "source_listener_id", "listener_name"
    )
    return playlist.join(owners, F.coalesce(F.col("listener_id"), F.lit(0)) == F.col("_lid"), "left").select(
        F.col("playlist_id").alias("source_playlist_id"),
        or_unknown("playlist_name").alias("playlist_name"),
        "source_listener_id",
        "listener_name",
    )


def load_dim_playlist(
    dim: DataFrame, playlist: DataFrame, dim_listener: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    return scd1_merge(
        _seeded(dim, "dim_playlist", "source_playlist_id", run_ts),
        playlist_rows(playlist, dim_listener),
        "source_playlist_id",
        PLAYLIST_TRACKED,
        run_ts,
        key_col="playlist_key",
    )


# --- type-2 listener dimension ----------------------------------------------------

LISTENER_TRACKED = ["listener_name", "email"]


def listener_rows(listener: DataFrame, placeholder: str = UNKNOWN) -> DataFrame:
    return listener.select(
        F.col("listener_id").alias("source_listener_id"),
        or_unknown("listener_name", placeholder).alias("listener_name"),
        or_unknown("email", placeholder).alias("email"),
        "created_date",
    )


def load_dim_listener(
    dim: DataFrame,
    listener: DataFrame,
    run_ts: dt.datetime,
    first_from: dt.datetime = HISTORY_START,
) -> DataFrame:
    """Type-2 load of the listener table as it stands at ``run_ts``."""
    return scd2_load(
        _seeded(dim, "dim_listener", "source_listener_id", run_ts),
        listener_rows(listener),
        "source_listener_id",
        "listener_key",
        LISTENER_TRACKED,
        run_ts,
        first_from,
        carried=["created_date"],
    )


def history_keys(history: DataFrame) -> DataFrame:
    """Keys for replayed versions: a listener's first version takes its id; later versions
    take dense numbers above the largest id, in (listener, change time) order.

    Later versions are numbered on the range partitioning the replay already pinned, so
    no new ordering pass is needed; first versions need no numbering at all.
    """
    from encore.plans.history import INITIAL_CHANGE

    first = F.col("changed_at") == ts_literal(INITIAL_CHANGE)
    top = history.agg(F.coalesce(F.max("source_listener_id"), F.lit(0)).alias("m")).scalar()
    firsts = history.filter(first).withColumn("listener_key", F.col("source_listener_id").cast("long"))
    later = number_rows(
        history.filter(~first), ["source_listener_id", "changed_at"], start=top + F.lit(1), name="listener_key"
    )
    return firsts.drop(RANGE).unionByName(later)


#: What tells the versions of a replay from each other, with their number among equal ones.
VERSION_IDENTITY = ["source_listener_id", "from_dt", "listener_name", "email", "_same"]


def reloaded_listener_dim(previous: DataFrame, history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The listener dimension after a further replay, in which stored versions keep their keys.

    A replayed version that the dimension holds keeps its key, and its ``updated_dt`` unless its
    end has moved. New versions are numbered above the largest key. A stored version that a late
    change has made void stays with an empty interval, so facts that point to it still resolve;
    stored facts are never linked anew.
    """
    columns = WAREHOUSE_SCHEMAS["dim_listener"].fieldNames()
    alike = Window.partitionBy(*VERSION_IDENTITY[:-1])
    held = previous.filter(F.col("source_listener_id") > 0).withColumn("_same", F.row_number().over(alike.orderBy("listener_key")))
    replayed = history.drop(RANGE).withColumn("_same", F.row_number().over(alike.orderBy("changed_at")))
    known = held.select(*VERSION_IDENTITY, "listener_key", F.col("to_dt").alias("_to"), F.col("updated_dt").alias("_updated"))
    matched = checkpointed(replayed.join(known, VERSION_IDENTITY, "left"))
    top = previous.agg(F.coalesce(F.max("listener_key"), F.lit(0)).alias("m")).scalar()
    now = ts_literal(run_ts)
    kept = matched.filter(F.col("listener_key").isNotNull()).withColumn(
        "updated_dt", F.when(F.col("_to") == F.col("to_dt"), F.col("_updated")).otherwise(now)
    )
    fresh = number_rows(
        matched.filter(F.col("listener_key").isNull()).drop("listener_key"),
        ["source_listener_id", "changed_at"],
        start=top + F.lit(1),
        name="listener_key",
    ).withColumn("updated_dt", now)
    void = held.join(replayed.select(*VERSION_IDENTITY), VERSION_IDENTITY, "left_anti").withColumns(
        {"to_dt": F.col("from_dt") - F.expr("INTERVAL 1 MINUTE"), "updated_dt": now}
    )
    unknown = previous.filter(F.col("source_listener_id") <= 0)
    return unknown.select(*columns).unionByName(kept.select(*columns)).unionByName(fresh.select(*columns)).unionByName(void.select(*columns))


def listener_dim_from_history(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A listener dimension holding every replayed version, keyed in version order."""
    keyed = history_keys(history).withColumn("updated_dt", ts_literal(run_ts))
    member = unknown_member(history.sparkSession, "dim_listener", run_ts)
    columns = WAREHOUSE_SCHEMAS["dim_listener"].fieldNames()
    return member.unionByName(keyed.select(*columns))


# --- calendar ---------------------------------------------------------------------

def build_dim_date(play_history: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """One row per day from January 1 of the first play year to December 31 of the last.

    The days of ``previous``, the calendar before this load, stay covered: plays that the source
    has given up since are still in the fact.

    The span is a two-value aggregate; the days are generated from it (one row per
    calendar day, a size bounded by the time span, not the data).
    """
    span = play_history.agg(F.min("play_date").alias("lo"), F.max("play_date").alias("hi"))
    if previous is not None:
        before = previous.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
        span = span.unionByName(before).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
            )
        ).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.month("full_date").cast("int").alias("month"),
    )


# --- point-in-time lookup -----------------------------------------------------------

def versions_in_force(plays: DataFrame, versions: DataFrame, listener: str = "listener_id") -> DataFrame:
    """``plays`` with the version of their ``listener`` that holds the midnight of their ``play_date``.

    ``versions`` has source_listener_id, listener_key, from_dt and to_dt. A version takes effect on
    the first midnight at or after its ``from_dt``; of several taking effect on one day only the last
    can hold a midnight. Versions that end before they begin hold no midnight and hide none: a late
    change can leave such a version behind. Adds version_key, version_from_dt and version_to_dt. Plays
    whose midnight no version holds are dropped.
    """
    start_day = F.to_date("from_dt")
    effective_day = F.when(F.col("from_dt") == midnight(start_day), start_day).otherwise(
        F.date_add(start_day, 1)
    )
    version = F.struct(
        F.col("listener_key").alias("version_key"),
        F.col("from_dt").alias("version_from_dt"),
        F.col("to_dt").alias("version_to_dt"),
    )
    points = versions.filter(F.col("from_dt") <= F.col("to_dt")).groupBy(
        F.col("source_listener_id").alias("_listener"), effective_day.alias("_first")
    ).agg(F.max_by(version, F.struct("from_dt", "listener_key")).alias("v"))
    # A listener has at most one point per day here, so the window is bounded by the calendar span.
    following = F.lead("_first").over(Window.partitionBy("_listener").orderBy("_first"))
    spans = (
        points.withColumn("_last", F.least(F.to_date("v.version_to_dt"), F.date_sub(following, 1)))
        .filter(F.col("_first") <= F.col("_last"))
        .select("_listener", "_first", "_last", "v.*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    )
    if LISTENER_SHARE not in plays.columns:
        plays = plays.withColumn(LISTENER_SHARE, listener_share())
    # The spans are never broadcast: their copies, one per share, escape Spark's size estimate.
    holds = (
        (F.col(listener) == F.col("_listener"))
        & (F.col(LISTENER_SHARE) == F.col("_share"))
        & F.col("play_date").between(F.col("_first"), F.col("_last"))
    )
    return plays.join(spans.hint("shuffle_hash"), holds).drop("_listener", "_first", "_last", "_share", LISTENER_SHARE)


def plays_with_versions(plays: DataFrame, dim_listener: DataFrame) -> DataFrame:
    """Distinct plays joined to the listener version in force on their date."""
    linked = versions_in_force(plays, dim_listener.filter(F.col("source_listener_id") > 0))
    return linked.withColumnRenamed("version_key", "listener_key")


# --- facts ----------------------------------------------------------------------

def fact_play_rows(plays: DataFrame, dim_listener: DataFrame, dim_song: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Loadable plays as fact rows: listener version key, song key and date key."""
    songs = dim_song.filter(F.col("source_song_id") > 0).select(
        F.col("source_song_id").alias("song_id"), "song_key"
    )
    linked = spread_join(plays_with_versions(plays, dim_listener), "song_id", songs, "song_id", "inner")
    return linked.select(
        "listener_key",
        "song_key",
        date_key("play_date").alias("play_date_key"),
        ts_literal(run_ts).alias("updated_dt"),
        F.col("listener_id").alias("source_listener_id"),
        (F.year("play_date") * 100 + F.month("play_date")).cast("int").alias("play_month"),
    )


def new_fact_plays(
    fact: DataFrame, plays: DataFrame, dim_listener: DataFrame, dim_song: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Fact rows for plays the fact does not hold yet (matched on source ids and date).

    Held plays are left out before the version lookup, so a rerun looks up new plays only; a
    play whose song arrives later is still new then.
    """
    songs = dim_song.select("song_key", F.col("source_song_id").alias("song_id"))
    held = fact.join(songs, "song_key").select(
        F.col("source_listener_id").alias("listener_id"), "song_id", key_to_date("play_date_key").alias("play_date")
    )
    return fact_play_rows(plays.join(held, held.columns, "left_anti"), dim_listener, dim_song, run_ts)


def delivered_months(plays: DataFrame) -> list[int]:
    """The months (yyyyMM) in which ``plays`` lie; their number is bounded by the calendar."""
    month = (F.year("play_date") * 100 + F.month("play_date")).alias("play_month")
    return sorted(r[0] for r in plays.select(month).distinct().collect() if r[0] is not None)


def relinked_plays(fact: DataFrame, before: DataFrame, after: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact rows that belong to another listener version in dimension ``after`` than in ``before``.

    Returned as they should be now. Only listeners with a version that is new or ends at another time are
    looked at, and of their plays only those from the first changed moment on.
    """
    old = before.select("listener_key", F.col("to_dt").alias("_old_to"))
    moment = F.when(F.col("_old_to").isNull(), F.col("from_dt")).when(F.col("_old_to") != F.col("to_dt"), F.least("_old_to", "to_dt"))
    changed = (
        after.join(old, "listener_key", "left")
        .groupBy(F.col("source_listener_id").alias("_listener"))
        .agg(F.to_date(F.min(moment)).alias("_since"))
        .filter("_since is not null")
    )
    day = key_to_date("play_date_key")
    concerned = spread_join(fact.withColumn("play_date", day), "source_listener_id", changed, "_listener", "inner").filter(
        F.col("play_date") >= F.col("_since")
    )
    return (
        versions_in_force(concerned, after.filter(F.col("source_listener_id") > 0), "source_listener_id")
        .filter(F.col("version_key") != F.col("listener_key"))
        .withColumns({"listener_key": F.col("version_key"), "updated_dt": ts_literal(run_ts)})
        .select(*fact.columns)
    )


def load_fact_playlist_song(
    fact: DataFrame,
    playlist_song: DataFrame,
    dim_playlist: DataFrame,
    dim_song: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Mirror the source membership: keep held pairs, add new ones, delete removed ones.

    Fact rows whose keys match no dimension row are left alone.
    """
    playlists = dim_playlist.filter(F.col("source_playlist_id") > 0).select(
        F.col("source_playlist_id").alias("playlist_id"), "playlist_key"
    )
    songs = dim_song.filter(F.col("source_song_id") > 0).select(
        F.col("source_song_id").alias("song_id"), "song_key"
    )
    current = (
        playlist_song.select("playlist_id", "song_id")
        .distinct()
        .join(playlists, "playlist_id")
        .join(songs, "song_id")
        .select("playlist_key", "song_key")
    )
    pair = ["playlist_key", "song_key"]
    kept = fact.join(current, pair, "left_semi")
    added = current.join(fact.select(*pair), pair, "left_anti").withColumn(
        "updated_dt", ts_literal(run_ts)
    )
    dangling = fact.join(dim_playlist.select("playlist_key"), "playlist_key", "left_anti").unionByName(
        fact.join(dim_playlist.select("playlist_key"), "playlist_key", "left_semi").join(
            dim_song.select("song_key"), "song_key", "left_anti"
        )
    )
    columns = fact.columns
    return kept.select(*columns).unionByName(added.select(*columns)).unionByName(dangling.select(*columns))


# --- the whole load --------------------------------------------------------------

class LoadedWarehouse:
    """The warehouse after one load, each table computed on first use.

    Tables depend on each other in load order (dimensions before facts). Computing
    them on first use means a report that reads only the play fact and the song
    dimension never builds the playlist dimension. ``as_dict`` forces all of them in
    load order, as a full load that writes every table does. With ``pin_dimensions``
    the keyed dimensions are checkpointed once built, which keeps the plans of chained
    loads from growing with every load.
    """

    def __init__(
        self,
        src: SourceTables,
        previous: Warehouse | None,
        run_ts: dt.datetime,
        listener_history: DataFrame | None = None,
        pin_dimensions: bool = True,
    ):
        self.src = src
        self.reload = previous is not None
        self.previous = previous or empty_warehouse(src.genre.sparkSession)
        self.run_ts = run_ts
        self.listener_history = listener_history
        self.pin_dimensions = pin_dimensions
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self.pin_dimensions and name in ("dim_listener", "dim_song", "dim_playlist"):
                # A keyed dimension feeds several later steps (other dimensions, both
                # facts, the next load). Materializing it once keeps those plans small
                # and its keys fixed, instead of re-planning the merge in every consumer.
                df = checkpointed(df)
            self._cache[name] = df
        return self._cache[name]

    @property
    def dim_genre(self) -> DataFrame:
        return self._get(
            "dim_genre", lambda: load_dim_genre(self.previous.dim_genre, self.src.genre, self.run_ts)
        )

    @property
    def dim_artist(self) -> DataFrame:
        return self._get(
            "dim_artist", lambda: load_dim_artist(self.previous.dim_artist, self.src.artist, self.run_ts)
        )

    @property
    def dim_listener(self) -> DataFrame:
        def build() -> DataFrame:
            if self.listener_history is not None and self.reload:
                return reloaded_listener_dim(self.previous.dim_listener, self.listener_history, self.run_ts)
            if self.listener_history is not None:
                return listener_dim_from_history(self.listener_history, self.run_ts)
            return load_dim_listener(self.previous.dim_listener, self.src.listener, self.run_ts)

        return self._get("dim_listener", build)

    @property
    def dim_song(self) -> DataFrame:
        return self._get(
            "dim_song",
            lambda: load_dim_song(
                self.previous.dim_song, self.src.song, self.dim_artist, self.dim_genre, self.run_ts
            ),
        )

    @property
    def dim_playlist(self) -> DataFrame:
        return self._get(
            "dim_playlist",
            lambda: load_dim_playlist(
                self.previous.dim_playlist, self.src.playlist, self.dim_listener, self.run_ts
            ),
        )

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.src.play_history, self.previous.dim_date))

    @property
    def fact_playlist_song(self) -> DataFrame:
        return self._get(
            "fact_playlist_song",
            lambda: load_fact_playlist_song(
                self.previous.fact_playlist_song,
                self.src.playlist_song,
                self.dim_playlist,
                self.dim_song,
                self.run_ts,
            ),
        )

    @property
    def new_plays(self) -> DataFrame:
        """The play fact rows this run adds.

        Of the stored plays only the months that the source delivers are read. Plays deleted from
        the warehouse count as stored.
        """

        # A reload first compares whole plays with those it holds, a first load links them at once.
        distinct = distinct_plays if self.reload else distinct_plays_by_listener

        def known_plays() -> DataFrame:
            stored = self.previous.extras.get("stored_plays", self.previous.fact_play_history)
            return stored.filter(F.col("play_month").isin(delivered_months(self.src.play_history))) if self.reload else stored

        return self._get(
            "new_plays",
            lambda: new_fact_plays(
                known_plays(),
                distinct(self.src.play_history),
                self.dim_listener,
                self.dim_song,
                self.run_ts,
            ),
        )

    @property
    def fact_play_history(self) -> DataFrame:
        return self._get(
            "fact_play_history", lambda: append_rows(self.previous.fact_play_history, self.new_plays)
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def materialized(self) -> Warehouse:
        return Warehouse(**self.as_dict())


def run_etl(
    src: SourceTables,
    dw: Warehouse | None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    listener_history: DataFrame | None = None,
) -> LoadedWarehouse:
    """Load ``src`` into ``dw`` (or an empty warehouse) at ``run_ts``.

    With ``listener_history`` (versions from :func:`build_listener_history`), the
    listener dimension holds those versions instead of a type-2 load of the listener
    table; use this to build a warehouse whose history replays the change feed.
    """
    return LoadedWarehouse(src, dw, run_ts, listener_history)


def history_warehouse(
    src: SourceTables, run_ts: dt.datetime = DEFAULT_RUN_TS, pin_dimensions: bool = True
) -> LoadedWarehouse:
    """A warehouse loaded from the source tables with listener versions replayed from the feed.

    Dimensions are pinned by default: reports read the song and listener dimensions
    both through the fact and directly, and recomputing the merges costs more than
    one checkpoint each.
    """
    history = build_listener_history(src.listener, src.listener_update)
    return LoadedWarehouse(src, None, run_ts, history, pin_dimensions=pin_dimensions)
