"""Joins of a large table with a keyed one, in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, column: str, keyed: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` with the columns of the ``keyed`` row whose ``key`` equals ``column``.

    The keyed rows are joined as they are, so Spark broadcasts them only when they are really
    small. Otherwise adaptive execution splits the rows of a frequent key over several tasks. For
    that, the join has a reference column of its own: a later grouping by ``column`` then can't
    insist on finding all rows of a key in one partition.

    ``key`` must be distinct in ``keyed``. Its other columns may not be named like those of
    ``rows``. A null ``column`` matches nothing. ``how`` is left, inner, left_semi or left_anti.
    """
    referring = rows.withColumn("_ref", F.col(column))
    keyed = keyed.withColumnRenamed(key, "_key")
    return referring.join(keyed, F.col("_ref") == F.col("_key"), how).drop("_ref", "_key")
