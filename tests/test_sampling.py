"""Samples of a fixed size from every group. All rows are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from encore.operators.sampling import sample_groups


def test_size_repeats_and_order(spark):
    rows = spark.range(6_000).select((F.col("id") % 3).alias("g"), "id").filter("g > 0 or id < 60")
    rows = rows.unionByName(spark.createDataFrame([(None, 1)], "g long, id long"))
    drawn = lambda df, seed=0: {tuple(r) for r in sample_groups(df, "g", ["id"], 100, seed).collect()}
    first = drawn(rows)
    assert Counter(g for g, _ in first) == {0: 20, 1: 100, 2: 100}
    assert first <= {tuple(r) for r in rows.collect()}
    assert drawn(rows.unionByName(rows).repartition(7)) == first
    assert drawn(rows, 1) != first
    assert sample_groups(rows.limit(0), "g", ["id"], 5).count() == 0


def test_every_row_is_equally_likely(spark):
    rows = spark.range(200).select(F.lit(1).alias("g"), "id")
    times = Counter(r.id for seed in range(24) for r in sample_groups(rows, "g", ["id"], 50, seed).select("id").collect())
    # Each of 200 rows is drawn 6 times on average, with a standard deviation of 2.1.
    assert sum(times.values()) == 1_200 and len(times) > 190
    assert sum((n - 6) ** 2 for n in times.values()) / 200 < 2 * 2.1**2 and max(times.values()) < 17
