"""Behaviour on hand-built edge cases; every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from encore.plans.history import build_listener_history
from encore.plans.load_reports import play_fact_as_ids, playlist_fact_as_ids
from encore.plans.warehouse import history_warehouse, run_etl
from tests.builders import D, T, base_catalog, make_sources


def _names(df, col):
    return [r[col] for r in df.collect()]


def test_play_on_the_day_of_a_midday_rename_goes_to_the_old_version(spark):
    src = make_sources(
        spark,
        **base_catalog(),
        song=[(1, "a", 1, 1)],
        play_history=[(1, 1, D(2025, 3, 10)), (1, 1, D(2025, 3, 11))],
        listener_update=[(1, "Leo", "lee@x", T(2025, 3, 10, 12, 0, 0))],
    )
    dw = history_warehouse(src)
    facts = {r.play_date_key: r.version_from_dt for r in play_fact_as_ids(dw).collect()}
    assert facts[20250310] == dt.datetime(2000, 1, 1)
    assert facts[20250311] == dt.datetime(2025, 3, 10, 12, 0)


def test_artist_rename_cascades_without_changing_keys(spark):
    cat = base_catalog()
    src = make_sources(spark, **cat, song=[(1, "a", 1, 1), (2, "b", 2, 1)])
    first = run_etl(src, None, T(2025, 7, 2)).materialized()
    renamed = make_sources(spark, **cat | {"artist": [(1, "Annie"), (2, "Bob")]}, song=[(1, "a", 1, 1), (2, "b", 2, 1)])
    second = run_etl(renamed, first, T(2025, 7, 3))
    before = {r.source_song_id: r for r in first.dim_song.collect()}
    after = {r.source_song_id: r for r in second.dim_song.collect()}
    assert after[1].artist_name == "Annie" and after[1].updated_dt == T(2025, 7, 3)
    assert after[2].updated_dt == before[2].updated_dt
    assert {k: r.song_key for k, r in after.items()} == {k: r.song_key for k, r in before.items()}
    artists = {r.source_artist_id: r.artist_name for r in second.dim_artist.collect()}
    assert artists[1] == "Annie"


def test_removed_membership_leaves_the_fact_but_plays_stay(spark):
    cat = base_catalog()
    common = dict(song=[(1, "a", 1, 1), (2, "b", 1, 1)], playlist=[(1, "p", 1)])
    src = make_sources(spark, **cat, **common, playlist_song=[(1, 1), (1, 2)], play_history=[(1, 1, D(2025, 1, 1))])
    first = run_etl(src, None, T(2025, 7, 2)).materialized()
    later = make_sources(spark, **cat, **common, playlist_song=[(1, 1)], play_history=[])
    second = run_etl(later, first, T(2025, 7, 3))
    assert sorted(tuple(r) for r in playlist_fact_as_ids(second).collect()) == [(1, 1)]
    assert play_fact_as_ids(second).count() == 1
