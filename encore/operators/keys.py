"""Stable surrogate keys.

New dimension rows get keys above every key already issued, so keys never change
across loads and never depend on partitioning or run order. Two ways are offered:

- :func:`offset_keys`: the largest existing key plus the row's natural id. When every
  new row has a distinct positive id (one row per id, as a type-1 load or one type-2
  load produces), this needs no ordering job at all; keys leave gaps, which surrogate
  keys may.
- :func:`assign_keys`: dense numbers in a given order, through the range-partitioned
  counter in :mod:`encore.operators.sequence` rather than a global ``row_number`` (one
  task) or ``monotonically_increasing_id`` (partition-dependent). Used where one load
  adds several rows per natural id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.sequence import number_rows


def assign_keys(
    new_rows: DataFrame,
    existing: DataFrame | None,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """``new_rows`` with a ``key`` column: max existing key + 1, + 2, ... in ``order``.

    ``order`` must be unique among ``new_rows``. With no existing rows, keys start at 1.
    """
    if existing is None:
        start = F.lit(1)
    else:
        top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("k")).scalar()
        start = top + F.lit(1)
    return number_rows(new_rows, order, start=start, name=key)


def _top_key(existing: DataFrame | None, key: str):
    if existing is None:
        return F.lit(0)
    return existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("k")).scalar()


def offset_keys(new_rows: DataFrame, existing: DataFrame | None, key: str, id_col: str) -> DataFrame:
    """``new_rows`` with ``key`` = largest existing key (0 if none) + ``id_col``.

    ``id_col`` must be positive and distinct among ``new_rows``.
    """
    return new_rows.withColumn(key, offset_key(existing, key, id_col))


def offset_key(existing: DataFrame | None, key: str, id_col: str) -> F.Column:
    """The key that :func:`offset_keys` gives a new row, as a column."""
    return (_top_key(existing, key) + F.col(id_col)).cast("long")


def with_unknown_member(dim: DataFrame, member: DataFrame, id_col: str) -> DataFrame:
    """Add the unknown-member row (id 0) unless the dimension already has one."""
    # The dimension side is reduced to its id-0 rows first, so the anti join is a
    # broadcast of at most a row or two, not a shuffle of the dimension.
    present = dim.filter(F.col(id_col) == 0).select(id_col)
    missing = member.join(F.broadcast(present), id_col, "left_anti")
    return dim.unionByName(missing.select(*dim.columns))
