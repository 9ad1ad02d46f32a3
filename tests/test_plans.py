"""Physical plans of the heavy jobs: no Python UDFs, no cartesian products, pushed filters."""

from __future__ import annotations

import os

import pytest
from encore.operators.scd import scd1_merge
from encore.sources.tables import read_sources
from tests.builders import T
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, os.path.join(data_dir(), "sf0.001"))


def test_type1_merge_joins_its_tables_once(spark):
    old, new = T(2025, 1, 1), T(2025, 7, 2)
    dim = spark.createDataFrame([(5, 1, "a", old), (6, 2, "b", old)], "k long, id long, name string, updated_dt timestamp_ntz")
    source = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], "id long, name string")
    merged = scd1_merge(dim, source, "id", ["name"], new, key_col="k")
    assert _plan(merged).count("Join [") == 1
    assert sorted(tuple(r) for r in merged.collect()) == [(5, 1, "a", old), (6, 2, "c", new), (9, 3, "d", new)]
