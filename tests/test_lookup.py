"""A join that spreads the rows of one key over several tasks. Rows are made up."""

from __future__ import annotations

import pytest

from encore.operators.lookup import spread_join


@pytest.mark.parametrize("how,want", [
    ("left", 44), ("inner", 40), ("left_semi", 40), ("left_anti", 4),
])
def test_spread_join_keeps_every_row_once(spark, how, want):
    rows = spark.createDataFrame([(1, i % 30) for i in range(40)] + [(None, 1), (None, 1), (7, 1), (7, 2)], "k int, v int")
    keyed = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    found = spread_join(rows, "k", keyed, "k", how)
    assert found.count() == want
    assert found.columns == (["k", "v", "name"] if how in ("left", "inner") else ["k", "v"])
    if how == "left":
        assert {(r.k, r.name) for r in found.collect()} == {(1, "one"), (None, None), (7, None)}


def test_spread_join_does_not_copy_the_keyed_rows(spark, tmp_path):
    # Copies made inside the plan escape Spark's size estimate, and a broadcast of them can fill the memory.
    spark.range(100).selectExpr("id AS k", "id % 7 AS v").write.parquet(str(tmp_path / "rows"))
    spark.range(50).write.parquet(str(tmp_path / "keyed"))
    rows, keyed = spark.read.parquet(str(tmp_path / "rows")), spark.read.parquet(str(tmp_path / "keyed"))
    found = spread_join(rows, "k", keyed, "id", "inner")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Generate" not in plan
    assert found.count() == 50


def test_frequent_keys_stay_splittable_before_a_grouping(spark, tmp_path):
    spark.range(3000).selectExpr("id % 3 * 0 AS k", "id AS v").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    joined = spread_join(rows, "k", spark.range(50).hint("merge"), "id", "inner")
    grouped = joined.groupBy("k", "v").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 3
    assert grouped.count() == 3000
