"""Approximate play reports for logs too large to deduplicate exactly in every report.

- ``approx_avg_monthly_plays``: distinct plays (a HyperLogLog++ sketch of 64-bit key
  hashes, merged map-side, so no play key is shuffled) over distinct active
  listener-months (counted exactly; there are at most listeners x months of them).
- ``approx_top_songs``: a summary of frequent items with a fixed size finds the songs that can be
  among the most played; only their plays are deduplicated and counted.
- ``approx_monthly_play_quantiles``: exact per-listener monthly counts, then
  ``percentile_approx`` per month, a mergeable quantile sketch with 0.1% rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import month_label
from encore.operators.plays import distinct_plays
from encore.sources.tables import read_table


def _known(play_history: DataFrame) -> DataFrame:
    return play_history.filter(F.col("song_id").isNotNull())


def _key_hash() -> F.Column:
    return F.xxhash64("listener_id", "song_id", "play_date")


def approx_avg_monthly_plays(play_history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated plays per listener per active month (null when there are no plays).

    The numerator (distinct plays) comes from a HyperLogLog++ sketch; the denominator
    (distinct active listener-months, at most listeners x months) is counted exactly by
    a partial aggregate, so the ratio carries the sketch's error only: 1% standard
    error, within 3% with about 99.7% confidence.
    """
    plays = _known(play_history)
    sketch = plays.agg(F.approx_count_distinct(_key_hash(), rsd).alias("plays"))
    months = (
        plays.groupBy("listener_id", F.year("play_date"), F.month("play_date"))
        .count()
        .agg(F.count(F.lit(1)).alias("months"))
        .scalar()
    )
    return sketch.select(
        F.when(months > 0, F.col("plays").cast("double") / months)
        .cast("double")
        .alias("avg_plays_per_listener_month")
    )


#: Songs that the summary names, and songs it keeps track of: its size, whatever the catalog's.
SONG_CANDIDATES, SONGS_TRACKED = 2_000, 20_000


def approx_top_songs(play_history: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` most played song ids with their distinct play counts.

    The counts are exact; which songs are counted is not. A song with more than a 2,000th of the log's
    rows is always counted, so while the log holds up to four rows a play, no song with more than
    0.2 % of all plays is missed. Fewer than ``k`` songs come back where no others stand out.
    """
    known = _known(play_history)
    frequent = known.agg(F.expr(f"approx_top_k(song_id, {SONG_CANDIDATES}, {SONGS_TRACKED})").alias("top"))
    songs = F.broadcast(frequent.select(F.explode("top.item").alias("song_id")))
    plays = distinct_plays(known.join(songs, "song_id", "left_semi"))
    counts = plays.groupBy("song_id").agg(F.count(F.lit(1)).cast("double").alias("play_count_estimate"))
    return counts.orderBy(F.col("play_count_estimate").desc(), F.col("song_id").asc()).limit(k)


def approx_monthly_play_quantiles(play_history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per month: active listeners and approximate 50th, 90th and 99th percentiles of their plays."""
    per_listener = distinct_plays(play_history).groupBy(
        month_label("play_date").alias("month"), "listener_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_listener.groupBy("month")
        .agg(F.count(F.lit(1)).cast("long").alias("listeners"), q.alias("q"))
        .select(
            "month",
            "listeners",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
        .orderBy("month")
    )


def approx_avg_monthly_plays_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_avg_monthly_plays(read_table(spark, root, "play_history"))


def approx_top_songs_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_songs(read_table(spark, root, "play_history"))


def approx_monthly_play_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_play_quantiles(read_table(spark, root, "play_history"))
