"""Bulk changes on immutable tables: conditional updates, lookups and deletes.

Parquet files cannot be updated in place, so each operation returns the next state of
the table, which the caller writes as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``cond`` holds; other rows are unchanged.

    Every right-hand side is evaluated against the old row, as in SQL ``UPDATE``
    (``SET a = b, b = a`` swaps). A null condition leaves the row unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def update_from(
    df: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of rows whose ``key`` matches a row of ``changes``.

    ``changes`` must hold at most one row per key. Values are copied as they are,
    nulls included; rows without a match are unchanged.
    """
    incoming = changes.select(
        *key, *[F.col(c).alias("_new_" + c) for c in columns], F.lit(True).alias("_hit")
    )
    joined = df.join(incoming, list(key), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[
            F.when(hit, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def delete_matching(df: DataFrame, doomed: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``doomed`` on ``on`` (nulls never match)."""
    return df.join(doomed.select(*on).distinct(), list(on), "left_anti")
