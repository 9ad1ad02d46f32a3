"""Plays linked to listener versions, and how far they are shuffled for it. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from encore.operators.plays import distinct_plays, distinct_plays_by_listener
from encore.plans.warehouse import plays_with_versions
from encore.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from tests.builders import D, T


def _stored(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.schema(schema).parquet(str(path))


def _version(key, listener, start, end):
    return (key, listener, f"n{key}", f"{key}@x", None, start, end, T(2025, 7, 1))


def _tables(spark, path):
    end = T(2079, 1, 1)
    versions = [
        _version(1, 1, T(2000, 1, 1), T(2025, 1, 2, 9, 59)),
        _version(2, 1, T(2025, 1, 2, 10), T(2025, 1, 2, 10, 59)),  # holds no midnight
        _version(3, 1, T(2025, 1, 2, 11), T(2025, 1, 4, 23, 59)),
        _version(4, 1, T(2025, 1, 5), end),
        _version(5, 1, T(2025, 1, 8), T(2025, 1, 7, 23, 59)),  # void, hides none
        _version(6, 2, T(2025, 1, 3), end),
    ]
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    plays = [(listener, 7, day, T(2025, 7, 1)) for listener in (1, 2, 3) for day in days]
    plays += plays[:5] + [(1, None, days[0], None), (1, 7, None, None), (None, 7, days[0], None)]
    return (
        _stored(spark, path / "plays", plays, SOURCE_SCHEMAS["play_history"]),
        _stored(spark, path / "versions", versions, WAREHOUSE_SCHEMAS["dim_listener"]),
    )


def test_plays_meet_the_version_of_their_midnight(spark, tmp_path):
    plays, versions = _tables(spark, tmp_path)
    want = [(1, d, 1 if d < 3 else 3 if d < 5 else 4) for d in range(1, 11)] + [(2, d, 6) for d in range(3, 11)]
    for distinct in (distinct_plays, distinct_plays_by_listener):
        found = plays_with_versions(distinct(plays), versions).collect()
        assert sorted((r.listener_id, r.play_date.day, r.listener_key) for r in found) == want


def test_a_first_load_shuffles_its_plays_once(spark, tmp_path):
    plays, versions = _tables(spark, tmp_path)
    plan = plays_with_versions(distinct_plays_by_listener(plays), versions)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "ShuffledHashJoin" in text
    assert sum("FileScan" in line and "play_date" in line for line in text.splitlines()) == 1
    assert text.count("REPARTITION_BY_COL") == 1 and text.count("Exchange hashpartitioning") <= 4
