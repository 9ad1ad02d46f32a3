"""The set-wise replay equals a literal fold of one load per change time (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions.dates import ts_literal
from encore.plans.history import apply_catalog_changes, listener_snapshot_at, renamed_sources
from encore.plans.load_reports import play_fact_as_ids, playlist_fact_as_ids
from encore.plans.replay import change_times, initial_load_time, replay_source_snapshots
from encore.plans.warehouse import run_etl
from encore.session import checkpointed
from encore.sources.tables import SourceTables, Warehouse
from tests.builders import D, T, make_sources


def source_state_at(src: SourceTables, at: dt.datetime) -> SourceTables:
    """The source tables as they stood at ``at`` according to both feeds."""
    renames = apply_catalog_changes(src, src.catalog_change.filter(F.col("changed_at") <= ts_literal(at)))
    state = renamed_sources(src, renames)
    return state.replace(listener=listener_snapshot_at(src.listener, src.listener_update, at))


def fold_loads(src: SourceTables, times: list[dt.datetime], start: dt.datetime) -> Warehouse:
    """The literal replay: an initial load at ``start``, then one load per time, in order.

    Each step runs a full load and materializes it before the next.
    """
    dw = run_etl(src, None, start).materialized()
    for t in sorted(times):
        loaded = run_etl(source_state_at(src, t), dw, t)
        dw = Warehouse(**{name: checkpointed(df) for name, df in loaded.as_dict().items()})
    return dw


def _src(spark):
    return make_sources(
        spark,
        genre=[(1, "Rock"), (2, "Jazz")],
        artist=[(1, "Ann"), (2, "Bob")],
        song=[(1, "a", 1, 1), (2, "b", 2, 2), (3, None, None, 1)],
        listener=[(1, "Lee", None, D(2024, 1, 1)), (2, "Kim", "k@x", D(2024, 1, 1))],
        playlist=[(1, "p1", 1), (2, None, 2), (3, "p3", None)],
        playlist_song=[(1, 1), (1, 2), (2, 3)],
        play_history=[(1, 1, D(2025, 1, 5)), (2, 2, D(2025, 2, 5)), (1, 3, D(2025, 3, 5))],
        listener_update=[
            (1, "Leo", "l@x", T(2025, 1, 10, 8)),
            (1, "Leo", "l@x", T(2025, 1, 11, 8)),
            (2, "Kim", "k2@x", T(2025, 2, 1, 9, 0, 10)),
            (2, "Kit", "k2@x", T(2025, 2, 1, 9, 0, 20)),
        ],
        catalog_change=[
            (1, "artist", 1, "Anna", T(2025, 1, 20)),
            (2, "artist", 1, "Anna", T(2025, 1, 21)),
            (3, "genre", 2, "Bebop", T(2025, 2, 2)),
            (4, "song", 1, None, T(2025, 2, 3)),
            (5, "playlist", 3, "p3b", T(2025, 2, 4)),
            (6, "artist", 9, "Nobody", T(2025, 2, 5)),
            (7, "song", 2, "b2", T(2025, 2, 6)),
            (8, "song", 2, "b3", T(2025, 2, 6)),
        ],
    )


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_replay_equals_fold(spark):
    src = _src(spark)
    start = initial_load_time(src)
    times = [r.t for r in change_times(src).collect()]
    fold = fold_loads(src, times, start)
    replay = replay_source_snapshots(src, start)
    for name in ("dim_genre", "dim_artist"):
        assert _rows(getattr(replay, name)) == _rows(getattr(fold, name)), name
    assert _rows(replay.dim_song, ["song_key"]) == _rows(fold.dim_song, ["song_key"])
    assert _rows(replay.dim_playlist, ["playlist_key", "updated_dt"]) == _rows(fold.dim_playlist, ["playlist_key", "updated_dt"])
    assert _rows(replay.dim_playlist.select("source_playlist_id", "updated_dt")) == _rows(
        fold.dim_playlist.select("source_playlist_id", "updated_dt")
    )
    assert _rows(replay.dim_listener, ["listener_key"]) == _rows(fold.dim_listener, ["listener_key"])
    assert _rows(playlist_fact_as_ids(replay)) == _rows(playlist_fact_as_ids(fold))
    assert _rows(play_fact_as_ids(replay)) == _rows(play_fact_as_ids(fold))
