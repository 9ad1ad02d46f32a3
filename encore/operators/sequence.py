"""Ordered operations that stay balanced when one key holds a large share of rows.

A window partitioned by a business key (``Window.partitionBy("listener_id")``) sends
every row of a key to one task, so a listener with a third of all changes would be
processed by a single task. These operators instead range-partition on
(key, order): range boundaries may fall inside a hot key, splitting it across tasks.
Each range is processed on its own, and the one row per (key, range) that needs a
neighbour from an adjacent range is fixed up from a small table of range tails with
one row per (key, range).

The range-partitioned input is checkpointed to the cluster's shared checkpoint folder,
which pins the range boundaries (so every branch of the plan sees the same ranges)
and cuts the lineage, so a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

RANGE = "_range"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranged(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on (keys, order), tag each row with its range number, checkpoint."""
    checkpoint_dir(df.sparkSession)
    cols = [*keys, *order]
    # Range boundaries come from a sampling pass over the input, and the shuffle reads it
    # again; persisting the input lets both passes share one computation of it. Lost
    # cached blocks are recomputed from the (deterministic) lineage.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.repartitionByRange(_partitions(df, partitions), *cols).withColumn(
        RANGE, F.spark_partition_id()
    )
    pinned = out.checkpoint(eager=True)
    held.unpersist()
    return pinned


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    step: int = -1,
    prefix: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, for every row, the ``cols`` of the previous (``step=-1``) or next (``step=1``) row
    of the same key in ``order``; null at the start or end of a key.

    ``order`` must be unique within a key. The new columns are named ``prefix + col``
    (``prev_`` or ``next_`` by default). A frame that already carries range tags from
    :func:`ranged` on the same (keys, order), or any filtered subset of one, is used as
    it is: a subset of range-ordered rows is still range-ordered.
    """
    if step not in (-1, 1):
        raise ValueError("step must be -1 or 1")
    prefix = prefix if prefix is not None else ("prev_" if step == -1 else "next_")
    r = df if RANGE in df.columns else ranged(df, keys, order, partitions)
    order_cols = [F.col(c) for c in order]
    # Walking backwards for step=1 turns "next" into "previous", so one lag serves both.
    walk = order_cols if step == -1 else [c.desc() for c in order_cols]
    in_range = Window.partitionBy(*keys, RANGE).orderBy(*walk)
    # Within a (key, range) group, the neighbour is a plain lag.
    local = r.select(
        "*",
        *[F.lag(c).over(in_range).alias(prefix + c) for c in cols],
        (F.row_number().over(in_range) == 1).alias("_edge"),
    )
    # The edge row of each (key, range) takes its neighbour from the adjacent range of the key.
    packed = F.struct(*[F.col(c) for c in cols])
    by_order = F.struct(*order_cols)
    if step == -1:
        tails = r.groupBy(*keys, RANGE).agg(F.max_by(packed, by_order).alias("_tail"))
        across = Window.partitionBy(*keys).orderBy(RANGE)
        carry = tails.select(*keys, RANGE, F.lag("_tail").over(across).alias("_carry"))
    else:
        heads = r.groupBy(*keys, RANGE).agg(F.min_by(packed, by_order).alias("_tail"))
        across = Window.partitionBy(*keys).orderBy(RANGE)
        carry = heads.select(*keys, RANGE, F.lead("_tail").over(across).alias("_carry"))
    joined = local.join(carry, [*keys, RANGE], "left")
    fixed = [
        F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in cols
    ]
    return joined.select(*df.columns, *fixed)


def number_rows(
    df: DataFrame, order: Sequence[str], start: Column | int = 1, name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (unique), plus ``start``, without a single-task sort.

    Rows are range-partitioned on ``order``; each range is numbered locally and
    shifted by the row count of all earlier ranges. The per-range counts form a table
    with one row per range, so the running total is cheap. The result depends only on
    the rows and the order, never on partitioning. A frame (or a filtered subset of a
    frame) already tagged by :func:`ranged` on the same order is used as it is.
    """
    r = df if RANGE in df.columns else ranged(df, [], order, partitions)
    counts = r.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        RANGE,
        (F.sum("_n").over(Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select(RANGE, F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    local = Window.partitionBy(RANGE).orderBy(*[F.col(c) for c in order])
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = r.withColumn("_local", F.row_number().over(local) - 1).join(
        F.broadcast(offsets), RANGE
    )
    return numbered.select(
        *[c for c in df.columns if c != RANGE],
        (start_col + F.col("_off") + F.col("_local")).cast("long").alias(name),
    )
