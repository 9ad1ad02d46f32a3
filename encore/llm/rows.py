"""Decisions about single rows of a document table, whose ids may be missing or repeated.

A row is known by its id and a hash of its text, so rows with different texts under one id, or
under none, are judged apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, text): ``row`` holds what a row is known by and sorts by id, missing ids last."""
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return docs.select(row.alias("row"), F.col(text_col).alias("text"))


def matched(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """``docs`` with only those rows that stand in column ``row`` of ``rows`` (left_semi) or do not (left_anti)."""
    known = rows.select(F.col("row.id").alias("_id"), F.col("row.text_hash").alias("_text_hash"))
    return docs.join(known, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text_hash")), how)
