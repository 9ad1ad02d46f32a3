"""Text compared without regard to letter case and spaces at the end, where a caller asks for it."""

from __future__ import annotations

from encore.functions.text import ANY_CASE
from encore.operators.scd import scd1_merge
from tests.builders import T


def test_a_merge_can_keep_names_that_change_in_case_only(spark):
    old, new = T(2025, 1, 1), T(2025, 2, 1)
    dim = spark.createDataFrame([(1, "Rock", old), (2, "Jazz", old), (3, None, old)], "id int, name string, updated_dt timestamp_ntz")
    source = spark.createDataFrame([(1, "ROCK "), (2, "Folk"), (3, ""), (4, "new")], "id int, name string")
    merged = lambda **kw: sorted(tuple(r) for r in scd1_merge(dim, source, "id", ["name"], new, **kw).collect())
    assert merged() == [(1, "ROCK ", new), (2, "Folk", new), (3, "", new), (4, "new", new)]
    result = scd1_merge(dim, source, "id", ["name"], new, collation=ANY_CASE)
    assert result.schema["name"].dataType == dim.schema["name"].dataType
    assert merged(collation=ANY_CASE) == [(1, "Rock", old), (2, "Folk", new), (3, "", new), (4, "new", new)]
