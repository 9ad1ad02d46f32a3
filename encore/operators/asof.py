"""As-of join: each event gets the version of its key that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.sequence import RANGE, ranged


def as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    columns: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``events`` with ``columns`` of the last version of the same ``key`` at or before the event.

    Both frames have the column ``key``; ``version_time`` is when a version takes effect and must be
    unique within a key. Events without such a version get nulls, and so do events with a null key
    or time. ``columns`` may not be named like columns of ``events``.

    Events and versions are merged in one order of (key, time), cut into ranges of about equal size.
    A key with very many events spans several ranges; each range then starts with the version that
    was in force at the end of the one before, taken from a table with one row per key and range.
    Work and memory thus never depend on how many versions meet how many events.
    """
    event = F.struct(*[F.col(c) for c in events.columns])
    version = F.struct(*[F.col(c) for c in columns])
    merged = (
        versions.select(
            F.col(key).alias("_key"), F.col(version_time).alias("_at"), F.lit(0).alias("_kind"),
            F.lit(0).cast("long").alias("_spread"), version.alias("_version"),
        )
        .filter("_key is not null and _at is not null")
        .unionByName(
            events.select(
                F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.lit(1).alias("_kind"),
                # Events of one key and instant may go to different ranges.
                F.xxhash64(*events.columns).alias("_spread"), event.alias("_event"),
            ),
            allowMissingColumns=True,
        )
    )
    steps = ranged(merged, ["_key"], ["_at", "_kind", "_spread"], partitions)
    before = Window.partitionBy("_key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        steps.groupBy("_key", RANGE)
        .agg(F.max_by("_version", F.when(F.col("_kind") == 0, F.col("_at"))).alias("_last"))
        .select(
            F.col("_key").alias("_carried_key"), F.col(RANGE).alias("_carried_range"),
            F.last("_last", ignorenulls=True).over(before).alias("_carried"),
        )
        .filter("_carried is not null")
    )
    upto = Window.partitionBy("_key", RANGE).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = steps.withColumn("_found", F.last("_version", ignorenulls=True).over(upto)).filter("_kind = 1")
    joined = found.join(carried, (F.col("_key") == F.col("_carried_key")) & (F.col(RANGE) == F.col("_carried_range")), "left")
    in_force = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_carried"))
    return joined.withColumn("_in_force", in_force).select("_event.*", *[F.col("_in_force")[c].alias(c) for c in columns])
