"""Monthly play counts that every load leaves beside its play batch.

``plays_by_song`` counts plays by song and month, ``plays_by_listener`` by listener version and month.
Each run stores only its own share: what it added, less what it deleted or moved. The shares of all runs
add up to the counts of the play fact, so a report after a small load adds up a few small tables instead
of passing over the fact again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns by which each summary counts plays.
SUMMARY_KEYS = {
    "plays_by_song": ["song_key", "play_month"],
    "plays_by_listener": ["listener_key", "source_listener_id", "play_month"],
}


def summary_schema(name: str) -> str:
    types = {"play_month": "int"}
    return ", ".join(f"{c} {types.get(c, 'bigint')}" for c in SUMMARY_KEYS[name]) + ", plays bigint"


def changed_counts(name: str, added: DataFrame, gone: DataFrame | None) -> DataFrame:
    """The share of one run in a summary: fact rows ``added`` less fact rows ``gone``."""
    rows = added.select(*SUMMARY_KEYS[name], F.lit(1).alias("n"))
    if gone is not None:
        rows = rows.unionByName(gone.select(*SUMMARY_KEYS[name], F.lit(-1).alias("n")))
    return rows.groupBy(*SUMMARY_KEYS[name]).agg(F.sum("n").alias("plays")).filter("plays <> 0")


def add_up(name: str, shares: DataFrame) -> DataFrame:
    """The summary after all runs whose ``shares`` are given; counts that fell to 0 are left out."""
    return shares.groupBy(*SUMMARY_KEYS[name]).agg(F.sum("plays").alias("plays")).filter("plays > 0")


def day_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def plays_between(fact: DataFrame, first: dt.date | None, before: dt.date | None = None) -> DataFrame:
    """Fact plays from ``first`` on, up to the day ahead of ``before``, where given.

    The fact is stored by month: the bounds on ``play_month`` spare the files of other months,
    those on ``play_date_key`` the row groups of other days.
    """
    day, month = F.col("play_date_key"), F.col("play_month")
    if first is not None:
        fact = fact.filter((month >= day_key(first) // 100) & (day >= day_key(first)))
    if before is not None:
        fact = fact.filter((month <= day_key(before) // 100) & (day < day_key(before)))
    return fact


def counted_plays(
    fact: DataFrame, summary: DataFrame | None, name: str, first: dt.date | None = None, before: dt.date | None = None
) -> DataFrame:
    """Rows with the columns of summary ``name`` whose ``plays`` add up to the plays of a span of days.

    Whole months come from ``summary``; only the days of a month that the span cuts are read from the fact.
    Without a summary every row is one play of the fact. A key can have several rows.
    """
    columns = [*SUMMARY_KEYS[name], "plays"]
    singles = lambda rows: rows.withColumn("plays", F.lit(1).cast("long")).select(*columns)
    if summary is None:
        return singles(plays_between(fact, first, before))
    parts, month = [], F.col("play_month")
    whole = summary
    if first is not None:
        start = first if first.day == 1 else (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        if start > first:
            parts.append(singles(plays_between(fact, first, start if before is None else min(start, before))))
        whole = whole.filter(month >= day_key(start) // 100)
    if before is not None:
        end = before.replace(day=1)
        if end < before and (first is None or start <= end):
            parts.append(singles(plays_between(fact, end, before)))
        whole = whole.filter(month < day_key(end) // 100)
    whole = whole.select(*columns)
    for part in parts:
        whole = whole.unionByName(part)
    return whole
