"""Repeated plays are removed once, in bounded memory. All rows are made up for the test."""

from __future__ import annotations

from encore.operators.plays import distinct_plays
from encore.sources.schemas import SOURCE_SCHEMAS
from tests.builders import D, T


def test_plays_are_shuffled_before_they_are_compared(spark, tmp_path):
    rows = [(1, 7, D(2025, 1, 1), T(2025, 7, 1)), (1, 7, D(2025, 1, 1), T(2025, 7, 2)), (None, 7, None, None), (None, 7, None, None), (1, None, None, None)]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["play_history"]).write.parquet(str(tmp_path / "plays"))
    plays = distinct_plays(spark.read.parquet(str(tmp_path / "plays")))
    lines = plays._jdf.queryExecution().executedPlan().toString().splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("Aggregate" in line or "Window" in line for line in lines[exchange:])
    assert sorted(map(tuple, plays.collect()), key=repr) == [(1, 7, D(2025, 1, 1)), (None, 7, None)]
