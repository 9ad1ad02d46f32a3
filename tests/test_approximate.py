"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd

from encore.operators.plays import distinct_plays
from encore.plans.approximate import approx_avg_monthly_plays, approx_monthly_play_quantiles, approx_top_songs
from encore.sources.tables import read_table
from tests.conftest import data_dir


def _plays(spark):
    return read_table(spark, os.path.join(data_dir(), "sf0.01"), "play_history")


def test_average_within_three_percent(spark):
    raw = _plays(spark)
    exact = distinct_plays(raw).toPandas()
    per_month = exact.groupby(["listener_id", exact.play_date.map(lambda d: (d.year, d.month))]).size()
    want = per_month.mean()
    got = approx_avg_monthly_plays(raw).first()[0]
    assert abs(got - want) <= 0.03 * want


def test_top_songs_within_bound(spark):
    raw = _plays(spark)
    exact = distinct_plays(raw).groupBy("song_id").count().toPandas().set_index("song_id")["count"]
    total = exact.sum()
    got = approx_top_songs(raw).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r.play_count_estimate - exact[r.song_id]) <= 0.001 * total
    c20 = exact.sort_values(ascending=False).iloc[19]
    must = set(exact[exact > c20 + 0.002 * total].index)
    assert must <= {r.song_id for r in got}


def test_quantiles_within_one_percent_rank(spark):
    raw = _plays(spark)
    exact = distinct_plays(raw).toPandas()
    exact["month"] = exact.play_date.map(lambda d: f"{d.year:04d}-{d.month:02d}")
    counts = exact.groupby(["month", "listener_id"]).size()
    got = {r.month: r for r in approx_monthly_play_quantiles(raw).collect()}
    for month, series in counts.groupby(level=0):
        values = sorted(series.values)
        n = len(values)
        row = got[month]
        assert row.listeners == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    assert set(got) == set(counts.index.get_level_values(0))
    assert isinstance(pd.__version__, str)


def test_a_song_with_half_of_all_plays_is_counted_within_the_bound(spark):
    # 30,000 listeners play song 1, each of 30,000 other songs has one play; every play comes twice.
    plays = spark.range(60_000).selectExpr(
        "id AS listener_id", "IF(id % 2 = 0, 1, id) AS song_id", "DATE'2025-01-01' AS play_date"
    )
    top = approx_top_songs(plays.union(plays)).collect()
    # The other songs have a play each, so none of them has to be named.
    assert 1 <= len(top) <= 20 and top[0].song_id == 1 and abs(top[0].play_count_estimate - 30_001) <= 60
    assert approx_top_songs(plays.limit(0)).count() == 0
