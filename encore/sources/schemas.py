"""Declared schemas of the source and warehouse tables.

Source tables are read with these schemas rather than inferred, so a file with a
missing or mistyped column fails the read instead of silently changing a job's meaning.
Identifiers are 64-bit. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "genre": _struct(("genre_id", L), ("genre_name", S)),
    "artist": _struct(("artist_id", L), ("artist_name", S)),
    "song": _struct(("song_id", L), ("song_name", S), ("artist_id", L), ("genre_id", L)),
    "listener": _struct(
        ("listener_id", L), ("listener_name", S), ("email", S), ("created_date", D)
    ),
    "playlist": _struct(("playlist_id", L), ("playlist_name", S), ("listener_id", L)),
    "playlist_song": _struct(("playlist_id", L), ("song_id", L)),
    "play_history": _struct(
        ("listener_id", L), ("song_id", L), ("play_date", D), ("ingested_at", TS)
    ),
    "listener_update": _struct(
        ("listener_id", L), ("listener_name", S), ("email", S), ("updated_at", TS)
    ),
    "catalog_change": _struct(
        ("change_id", L), ("entity", S), ("entity_id", L), ("new_name", S), ("changed_at", TS)
    ),
}

# The seven tables of the operational model; the two change feeds are extra inputs.
OPERATIONAL_TABLES = (
    "genre",
    "artist",
    "song",
    "listener",
    "playlist",
    "playlist_song",
    "play_history",
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_genre": _struct(("source_genre_id", L), ("genre_name", S), ("updated_dt", TS)),
    "dim_artist": _struct(("source_artist_id", L), ("artist_name", S), ("updated_dt", TS)),
    "dim_listener": _struct(
        ("listener_key", L),
        ("source_listener_id", L),
        ("listener_name", S),
        ("email", S),
        ("created_date", D),
        ("from_dt", TS),
        ("to_dt", TS),
        ("updated_dt", TS),
    ),
    "dim_song": _struct(
        ("song_key", L),
        ("source_song_id", L),
        ("song_name", S),
        ("source_artist_id", L),
        ("artist_name", S),
        ("source_genre_id", L),
        ("genre_name", S),
        ("updated_dt", TS),
    ),
    "dim_playlist": _struct(
        ("playlist_key", L),
        ("source_playlist_id", L),
        ("playlist_name", S),
        ("source_listener_id", L),
        ("listener_name", S),
        ("updated_dt", TS),
    ),
    "dim_date": _struct(("date_key", I), ("full_date", D), ("year", I), ("month", I)),
    "fact_playlist_song": _struct(("playlist_key", L), ("song_key", L), ("updated_dt", TS)),
    # source_listener_id is kept on the fact as a degenerate key: it identifies a play
    # independently of which listener version it points to, which the append-only load
    # uses to skip plays it already holds. play_month (yyyyMM) is the storage partition.
    "fact_play_history": _struct(
        ("listener_key", L),
        ("song_key", L),
        ("play_date_key", I),
        ("updated_dt", TS),
        ("source_listener_id", L),
        ("play_month", I),
    ),
}

# Load order: dimensions before the facts that look up their keys.
WAREHOUSE_TABLES = (
    "dim_genre",
    "dim_artist",
    "dim_listener",
    "dim_song",
    "dim_playlist",
    "dim_date",
    "fact_playlist_song",
    "fact_play_history",
)
