"""Second loads, damaged warehouses and tables stored in parts. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.plans.history import build_listener_history
from encore.plans.load_reports import warehouse_invariants
from encore.plans.reports import compare_results
from encore.plans.warehouse import history_warehouse, run_etl
from encore.sources.ingest import ingest_play_history
from encore.streaming.listeners import stream_listener_history_job
from encore.streaming.plays import PlayIngest, stream_ingest_plays_job, stream_monthly_plays_job
from tests.builders import D, T, base_catalog, make_sources

SONGS = [(1, "a", 1, 1), (2, "b", 1, 1)]


def _reload(spark, before, after, first_feed, second_feed):
    make = lambda plays, feed: make_sources(spark, **base_catalog(), song=SONGS, play_history=plays, listener_update=feed)
    one, two = make(before, first_feed), make(after, second_feed)
    history = lambda src: build_listener_history(src.listener, src.listener_update)
    first = run_etl(one, None, T(2025, 7, 2), history(one)).materialized()
    return first, run_etl(two, first, T(2025, 7, 3), history(two)).materialized()


def test_keys_and_facts_stay_with_their_listener(spark):
    plays = [(2, 1, D(2025, 3, 1)), (1, 1, D(2025, 3, 2))]
    kit = [(2, "Kit", "kim@x", T(2025, 2, 1))]
    first, second = _reload(spark, plays, [*plays, (1, 2, D(2025, 6, 1))], kit, [*kit, (1, "Leo", "lee@x", T(2025, 1, 1))])
    keys = lambda dw: {(r.source_listener_id, r.from_dt): (r.listener_key, r.updated_dt) for r in dw.dim_listener.collect()}
    before, after = keys(first), keys(second)
    assert {k: v[0] for k, v in after.items() if k in before} == {k: v[0] for k, v in before.items()}
    assert after[2, T(2025, 2, 1)] == before[2, T(2025, 2, 1)]
    assert len(after) == 5 and len({v[0] for v in after.values()}) == 5
    names = second.fact_play_history.join(second.dim_listener, "listener_key").select("play_date_key", "listener_name")
    # The play of March 2 was loaded before Leo's change was known and keeps its version.
    assert {tuple(r) for r in names.collect()} == {(20250301, "Kit"), (20250302, "Lee"), (20250601, "Leo")}


def test_no_play_is_lost_after_a_late_profile_change(spark):
    plays = [(1, 1, D(2025, 1, 5))]
    late = [(1, 1, D(2025, 6, 1)), (1, 2, D(2025, 6, 2))]
    known = [(1, "Leo", "lee@x", T(2025, 2, 10, 10))]
    # The same change arrives again with an earlier date, which makes the stored version void.
    first, second = _reload(spark, plays, plays + late, known, [*known, (1, "Leo", "lee@x", T(2025, 2, 9, 9))])
    assert first.fact_play_history.count() == 1
    assert second.fact_play_history.count() == 3
    source = make_sources(spark, **base_catalog(), song=SONGS, play_history=plays + late)
    count = lambda dw: {r.invariant: r.violations for r in warehouse_invariants(dw, source).collect()}["play_fact_matches_source"]
    assert count(second) == 0
    assert count(second.replace(fact_play_history=second.fact_play_history.filter("play_date_key < 20250601"))) == 2


def test_invariants_count_planted_damage(spark):
    src = make_sources(spark, **base_catalog(), song=SONGS, play_history=[(1, 1, D(2025, 1, 1)), (2, 2, D(2025, 1, 1))])
    dw = history_warehouse(src).materialized()
    lee = dw.dim_listener.filter("source_listener_id = 1").withColumn("listener_key", F.lit(900).cast("long"))
    # One long version and two short ones inside it: two pairs share an instant.
    inner = [lee.withColumns({"from_dt": F.lit(a).cast("timestamp_ntz"), "to_dt": F.lit(b).cast("timestamp_ntz")}) for a, b in (("2024-01-01", "2024-02-01"), ("2024-03-01", "2024-04-01"))]
    lost = dw.fact_play_history.limit(1).withColumns({"listener_key": F.lit(77).cast("long"), "song_key": F.lit(77).cast("long")})
    bad = dw.replace(
        dim_listener=dw.dim_listener.unionByName(inner[0]).unionByName(inner[1]),
        fact_play_history=dw.fact_play_history.unionByName(lost),
    )
    found = {r.invariant: r.violations for r in warehouse_invariants(bad, src).collect()}
    assert (found["overlapping_versions"], found["dangling_fact_keys"]) == (2, 1)
    assert not any(r.violations for r in warehouse_invariants(dw, src).collect())


@pytest.mark.parametrize("a,b,equal", [(1.0, 1.000000004, False), (1.0, 1.0 + 1e-10, True), (0.123456785, 0.123456785 + 2e-14, True), (None, 1.0, False)])
def test_doubles_compare_by_relative_difference(spark, a, b, equal):
    left, right = (spark.createDataFrame([("x", v), ("y", 2.0)], "name string, v double") for v in (a, b))
    assert tuple(compare_results(left, right).first()) == (2, 2, equal)


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same tables with each table as one file and as a folder of parts."""
    src = make_sources(
        spark,
        **base_catalog(),
        song=SONGS,
        play_history=[(1 + i % 2, 1 + i % 2, D(2025, 1 + i % 3, 1 + i % 7), T(2025, 7, 1, i % 20)) for i in range(60)],
        listener_update=[(1, f"L{i}", "lee@x", T(2025, 1, 1 + i)) for i in range(9)],
    )
    roots = [str(tmp_path_factory.mktemp(n)) for n in ("files", "folders")]
    for name in ("listener", "song", "play_history", "listener_update"):
        rows = getattr(src, name)
        rows.repartition(3).write.parquet(f"{roots[1]}/{name}.parquet")
        rows.toPandas().to_parquet(f"{roots[0]}/{name}.parquet", coerce_timestamps="us", index=False)
    return roots


@pytest.mark.parametrize("job", [stream_ingest_plays_job, stream_monthly_plays_job, stream_listener_history_job])
def test_streams_read_files_and_folders_alike(spark, layouts, job):
    one, parts = (sorted(map(tuple, job(spark, root).collect()), key=str) for root in layouts)
    assert one == parts and len(one) >= 3


def test_the_earliest_delivery_counts_when_it_comes_last(spark, tmp_path):
    src = make_sources(spark, **base_catalog(), song=SONGS)
    batch = lambda hour: make_sources(spark, play_history=[(1, 1, D(2025, 1, 1), T(2025, 1, 2, hour))]).play_history
    sink = PlayIngest(spark, str(tmp_path / "stream"), src.listener, src.song)
    for number, hour in enumerate((9, 3, 5)):
        sink(batch(hour), number)
        batch(hour).write.parquet(str(tmp_path / f"raw{number}"))
        table = ingest_play_history(spark, str(tmp_path / f"raw{number}"), src.listener, src.song, str(tmp_path / "batch"))
    assert [r.first_ingested_at for r in sink.plays().collect()] == [T(2025, 1, 2, 3)]
    assert [r.first_ingested_at for r in table.collect()] == [T(2025, 1, 2, 3)]
