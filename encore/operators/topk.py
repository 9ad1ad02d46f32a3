"""Top-k selection.

``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its k best
rows, then one merge of at most k rows per task), so the full input is never sorted
or gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of ``df`` in the given order."""
    return df.orderBy(*order).limit(k)
