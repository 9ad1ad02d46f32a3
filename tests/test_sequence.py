"""The range-partitioned neighbour and numbering operators against brute force.

One key holds most rows, so ranges must split it; results must not depend on the
number of ranges.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest

from encore.operators.sequence import neighbour, number_rows


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, i * 10 + rnd.randint(0, 5), rnd.randint(0, 3)))
    return rows


def _expected(rows, step):
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["want"] = pdf.groupby("k")["v"].shift(1 if step == -1 else -1)
    return {(r.k, r.t): (None if pd.isna(r.want) else int(r.want)) for r in pdf.itertuples()}


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
@pytest.mark.parametrize("step", [-1, 1])
def test_neighbour_matches_shift(spark, parts, step):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = neighbour(df, ["k"], ["t"], ["v"], step=step, prefix="n_", partitions=parts).collect()
    want = _expected(rows, step)
    assert len(got) == len(rows)
    assert {(r.k, r.t): r.n_v for r in got} == want


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_number_rows_is_dense_and_ordered(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = number_rows(df, ["k", "t"], start=5, name="n", partitions=parts).collect()
    ordered = sorted((r.k, r.t) for r in got)
    by_key = {(r.k, r.t): r.n for r in got}
    assert [by_key[x] for x in ordered] == list(range(5, 5 + len(rows)))
