"""Random samples of a fixed size from every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_groups(rows: DataFrame, group: str, key: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """``k`` different rows of every group, drawn at random without replacement, or all if there are no more.

    ``key`` names the columns that tell rows apart; rows that repeat a key must be equal and count
    once. Every row gets a random number from ``seed`` and its key, and the ``k`` smallest win, so the
    sample does not depend on the order, number or partitioning of the input rows. Rows with a null
    group are left out.

    A first pass counts, for each group, how many random numbers have how many binary digits. That tells
    how short a number must be to have a chance, so the second pass sends on about 2 k rows a group.
    """
    number = F.xxhash64(F.lit(seed), *key).bitwiseAND(F.lit(2**63 - 1))
    drawn = rows.filter(F.col(group).isNotNull()).withColumn("_number", number)
    drawn = drawn.withColumn("_digits", F.floor(F.log2(F.col("_number") + 1.0)).cast("int"))
    shorter = Window.partitionBy(group).orderBy("_digits").rowsBetween(Window.unboundedPreceding, -1)
    limits = (
        drawn.select(group, "_digits", *[c for c in key if c != group])
        .distinct()
        .groupBy(group, "_digits")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(shorter), F.lit(0)))
        .filter(F.col("_before") < k)
        .groupBy(F.col(group).alias("_group"))
        .agg(F.max("_digits").alias("_most"))
    )
    first = Window.partitionBy(group).orderBy("_number", *key)
    return (
        drawn.join(limits, (F.col(group) == F.col("_group")) & (F.col("_digits") <= F.col("_most")))
        .select(*rows.columns, "_number")
        .dropDuplicates([group, *key])
        .withColumn("_place", F.row_number().over(first))
        .filter(F.col("_place") <= k)
        .select(*rows.columns)
    )
