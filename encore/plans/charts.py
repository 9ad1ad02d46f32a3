"""Reports for labels and editors: weekly charts, statements for rights holders and samples of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.dates import month_label, ts_literal
from encore.operators.asof import as_of
from encore.operators.lookup import spread_join
from encore.operators.plays import PLAY_KEY, dedupe_play_history, distinct_plays
from encore.operators.sampling import sample_groups
from encore.plans.history import INITIAL_CHANGE
from encore.sources.tables import read_table

CHART_SIZE = 40


def weekly_charts(play_history: DataFrame, song: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most played songs of every week (Monday to Sunday) with their chart history.

    Plays are counted by week and song before anything else, so what is ranked has one row for each
    song and week, and what is compared between weeks only the charted songs.
    """
    week = F.date_sub("play_date", F.weekday("play_date")).alias("week_start")
    counts = distinct_plays(play_history).groupBy(week, "song_id").agg(F.count(F.lit(1)).alias("play_count"))
    rank = Window.partitionBy("week_start").orderBy(F.desc("play_count"), "song_id")
    chart = (
        counts.join(song.select("song_id"), "song_id", "left_semi")
        .withColumn("position", F.row_number().over(rank))
        .filter(F.col("position") <= size)
    )
    of_song = Window.partitionBy("song_id").orderBy("week_start")
    so_far = of_song.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(of_song) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "position", "song_id", "play_count",
        F.when(week_before, F.lag("position").over(of_song)).alias("last_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"),
    )


def _names_over_time(changes: DataFrame, entity: str, table: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id, since, name) for every row of ``table``: its own name first, then one row for each change."""
    renames = (
        changes.filter(F.col("entity") == entity)
        .groupBy(F.col("entity_id").alias("id"), F.col("changed_at").alias("since"))
        .agg(F.max_by(F.struct(F.col("new_name").alias("name")), "change_id").alias("to"))
        .select("id", "since", "to.name")
        .join(table.select(F.col(id_col).alias("id")), "id", "left_semi")
    )
    start = table.select(F.col(id_col).alias("id"), ts_literal(INITIAL_CHANGE).alias("since"), F.col(name_col).alias("name"))
    return start.unionByName(renames)


def title_history(song: DataFrame, artist: DataFrame, catalog_change: DataFrame) -> DataFrame:
    """Every song's title and artist name over time: (song_id, since, song_name, artist_id, artist_name).

    A song has a row for each time at which it or its artist got a new name. An artist's changes are
    repeated for each of its songs; both are small beside the plays.
    """
    titles = _names_over_time(catalog_change, "song", song, "song_id", "song_name").select(
        F.col("id").alias("song_id"), "since", F.struct("name").alias("title")
    )
    owners = song.select("song_id", F.col("artist_id").alias("id")).filter("id is not null")
    artists = _names_over_time(catalog_change, "artist", artist, "artist_id", "artist_name")
    names = artists.join(owners, "id").select("song_id", "since", F.struct("name").alias("artist"))
    steps = titles.unionByName(names, allowMissingColumns=True).groupBy("song_id", "since").agg(
        F.any_value("title", True).alias("title"), F.any_value("artist", True).alias("artist")
    )
    upto = Window.partitionBy("song_id").orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = steps.select(
        F.col("song_id").alias("_song"), "since",
        F.last("title", ignorenulls=True).over(upto)["name"].alias("song_name"),
        F.last("artist", ignorenulls=True).over(upto)["name"].alias("artist_name"),
    )
    return filled.join(song.select("song_id", "artist_id"), F.col("_song") == F.col("song_id")).select(
        "song_id", "since", "song_name", "artist_id", "artist_name"
    )


def rights_holder_statement(
    play_history: DataFrame, song: DataFrame, artist: DataFrame, catalog_change: DataFrame
) -> DataFrame:
    """Plays of every song by the month of their first report, under the names in force at that moment.

    Only plays of songs whose title or artist was ever renamed are put in the order of time; the others
    are counted by month and song and get their one pair of names afterwards.
    """
    plays = dedupe_play_history(play_history).select("song_id", F.col("first_ingested_at").alias("reported_at"))
    history = title_history(song, artist, catalog_change)
    renamed = history.filter(F.col("since") > ts_literal(INITIAL_CHANGE)).select("song_id").distinct()
    named = ["song_name", "artist_id", "artist_name"]
    month = month_label("reported_at").alias("report_month")

    moving = spread_join(plays, "song_id", renamed, "song_id", "left_semi")
    at_report = as_of(moving, history.join(renamed, "song_id", "left_semi"), "song_id", "reported_at", "since", named)
    changing = at_report.groupBy(month, "song_id", *named).agg(F.count(F.lit(1)).alias("play_count"))

    counts = plays.groupBy(month, "song_id").agg(F.count(F.lit(1)).alias("play_count"))
    fixed = counts.join(history.join(renamed, "song_id", "left_anti"), "song_id")
    return changing.unionByName(fixed.select(*changing.columns))


SAMPLE_SIZE = 1000


def sample_plays_per_genre(
    play_history: DataFrame, song: DataFrame, genre: DataFrame, k: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """``k`` random plays of every genre, all different, or all its plays if there are no more."""
    genres = song.join(F.broadcast(genre.select("genre_id")), "genre_id", "left_semi").select(
        F.col("song_id").alias("_song"), "genre_id"
    )
    plays = spread_join(play_history.select(*PLAY_KEY), "song_id", genres, "_song", "inner")
    return sample_groups(plays, "genre_id", PLAY_KEY, k, seed).select("genre_id", *PLAY_KEY)


# --- jobs -------------------------------------------------------------------------

def weekly_charts_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_charts(read_table(spark, root, "play_history"), read_table(spark, root, "song"))


def rights_holder_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return rights_holder_statement(*[read_table(spark, root, t) for t in ("play_history", "song", "artist", "catalog_change")])


def sample_plays_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_plays_per_genre(*[read_table(spark, root, t) for t in ("play_history", "song", "genre")])


# --- SQL statements ----------------------------------------------------------------

WEEKLY_CHARTS_SQL = """
WITH plays AS (SELECT DISTINCT listener_id, song_id, play_date FROM play_history WHERE song_id IN (SELECT song_id FROM song)),
counts AS (SELECT CAST(date_trunc('week', play_date) AS DATE) AS week_start, song_id, COUNT(*) AS play_count FROM plays GROUP BY 1, 2),
chart AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id) AS INTEGER) AS position FROM counts
    QUALIFY position <= 40
)
SELECT c.week_start, c.position, c.song_id, c.play_count, b.position AS last_position,
       (SELECT MIN(position) FROM chart o WHERE o.song_id = c.song_id AND o.week_start <= c.week_start) AS peak_position,
       (SELECT COUNT(*) FROM chart o WHERE o.song_id = c.song_id AND o.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart b ON b.song_id = c.song_id AND b.week_start = c.week_start - 7"""

RIGHTS_HOLDER_STATEMENT_SQL = """
WITH plays AS (
    SELECT song_id, MIN(ingested_at) AS reported_at FROM play_history
    WHERE song_id IN (SELECT song_id FROM song) GROUP BY listener_id, song_id, play_date
),
renames AS (
    SELECT entity, entity_id, changed_at, new_name FROM catalog_change
    QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, entity_id, changed_at ORDER BY change_id DESC) = 1
),
titled AS (
    SELECT p.song_id, p.reported_at, s.artist_id, CASE WHEN r.entity_id IS NULL THEN s.song_name ELSE r.new_name END AS song_name
    FROM plays p JOIN song s ON s.song_id = p.song_id
    ASOF LEFT JOIN (SELECT * FROM renames WHERE entity = 'song') r ON r.entity_id = p.song_id AND p.reported_at >= r.changed_at
),
named AS (
    SELECT t.*, CASE WHEN r.entity_id IS NULL OR a.artist_id IS NULL THEN a.artist_name ELSE r.new_name END AS artist_name
    FROM titled t LEFT JOIN artist a ON a.artist_id = t.artist_id
    ASOF LEFT JOIN (SELECT * FROM renames WHERE entity = 'artist') r ON r.entity_id = t.artist_id AND t.reported_at >= r.changed_at
)
SELECT strftime(reported_at, '%Y-%m') AS report_month, song_id, song_name, artist_id, artist_name, COUNT(*) AS play_count
FROM named GROUP BY ALL"""
