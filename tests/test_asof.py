"""The as-of join against a plain range join. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators.asof import as_of
from tests.builders import T

VERSIONS = "id long, since timestamp_ntz, name string"
EVENTS = "id long, at timestamp_ntz, n long"


def test_as_of_equals_a_range_join(spark):
    rng = random.Random(3)
    minute = lambda: T(2025, 1, rng.randint(1, 9), rng.randint(0, 23), rng.randint(0, 59))
    versions = {(i, minute()): rng.choice("abc") for i in (1, 1, 1, 1, 2, 3) for _ in range(5)}
    versions[2, T(2025, 1, 5)] = None
    # Listener 1 has most events, many of them at one instant.
    events = [(1, T(2025, 1, 4), i) for i in range(300)] + [(rng.choice([1, 1, 1, 2, 3, 4]), minute(), 1000 + i) for i in range(600)]
    events += [(2, T(2025, 1, 5), 7), (2, T(2025, 1, 5), 7), (None, T(2025, 1, 5), 8), (1, None, 9)]
    frame = spark.createDataFrame(events, EVENTS)
    got = as_of(frame, spark.createDataFrame([(*k, v) for k, v in versions.items()], VERSIONS), "id", "at", "since", ["name", "since"], 7)
    want = []
    for i, at, n in events:
        since = max((t for k, t in versions if k == i and at and t <= at), default=None)
        want.append((i, at, n, versions.get((i, since)), since))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_a_key_with_many_events_is_split(spark):
    events = spark.range(20_000).select(F.lit(1).cast("long").alias("id"), F.lit(T(2025, 1, 1)).cast("timestamp_ntz").alias("at"), F.col("id").alias("n"))
    versions = spark.createDataFrame([(1, T(2024, 1, 1), "a")], VERSIONS)
    found = as_of(events, versions, "id", "at", "since", ["name"], 8)
    assert found.filter("name = 'a'").count() == 20_000
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 20_000


def test_empty_sides(spark):
    events, versions = spark.createDataFrame([(1, T(2025, 1, 1), 1)], EVENTS), spark.createDataFrame([], VERSIONS)
    assert as_of(events, versions, "id", "at", "since", ["name"]).collect()[0]["name"] is None
    assert as_of(events.limit(0), versions, "id", "at", "since", ["name"]).count() == 0
