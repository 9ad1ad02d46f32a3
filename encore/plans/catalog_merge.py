"""Merging duplicate genres, artists and songs into the row with the lowest id.

Names are alike when equal without regard to case and trailing spaces. Artists merge before songs,
so two songs are alike when their names are and their artists are the same after merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.lookup import spread_join
from encore.operators.plays import distinct_plays
from encore.session import checkpointed, work_dir
from encore.sources.tables import SourceTables, read_sources, read_table, write_tables


def name_form(column: str) -> F.Column:
    """The form in which names are compared; null for names of only spaces or tabs."""
    named = F.btrim(F.col(column), F.lit(" \t")) != ""
    return F.when(named, F.rtrim(F.lower(column)))


def survivors(rows: DataFrame, id_column: str, alike: list[str]) -> DataFrame:
    """``old_id`` and ``survivor``, the lowest id among the rows alike; those with a null are alone."""
    present = rows.dropna(subset=alike)
    group = F.struct(*alike)
    first = present.groupBy(group.alias("_alike")).agg(F.min(id_column).alias("_first"))
    whole = F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in alike]), lambda x: x), group)
    keyed = rows.select(F.col(id_column).alias("old_id"), whole.alias("_group"))
    merged = spread_join(keyed, "_group", first, "_alike")
    return merged.select("old_id", F.coalesce("_first", "old_id").alias("survivor"))


def redirected(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` whose references point at the survivors; null and unknown ones stay."""
    columns = rows.columns
    found = spread_join(rows, column, merged, "old_id")
    return found.withColumn(column, F.coalesce("survivor", column)).select(*columns)


def merge_duplicate_catalog(src: SourceTables, root: str) -> DataFrame:
    """Write the merged tables and the merged ids under ``root``; one row per surviving song."""
    spark = src.genre.sparkSession
    genres = checkpointed(survivors(src.genre.withColumn("_name", name_form("genre_name")), "genre_id", ["_name"]))
    artists = checkpointed(survivors(src.artist.withColumn("_name", name_form("artist_name")), "artist_id", ["_name"]))
    song = spread_join(src.song, "artist_id", artists.withColumnRenamed("survivor", "_artist"), "old_id")
    songs = checkpointed(survivors(song.withColumn("_name", name_form("song_name")), "song_id", ["_name", "_artist"]))

    def kept(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
        gone = merged.filter(F.col("old_id") != F.col("survivor")).select(F.col("old_id").alias(column))
        return rows.join(gone, column, "left_anti").select(*rows.columns)

    ids = None
    for entity, merged in (("genre", genres), ("artist", artists), ("song", songs)):
        part = merged.filter(F.col("old_id") != F.col("survivor")).select(F.lit(entity).alias("entity"), "old_id", "survivor")
        ids = part if ids is None else ids.unionByName(part)
    write_tables(
        {
            "genre": kept(src.genre, "genre_id", genres),
            "artist": kept(src.artist, "artist_id", artists),
            "song": redirected(redirected(kept(src.song, "song_id", songs), "artist_id", artists), "genre_id", genres),
            "playlist_song": redirected(src.playlist_song, "song_id", songs),
            "play_history": redirected(src.play_history, "song_id", songs),
            "merged_ids": ids,
        },
        root,
    )

    counted = lambda rows, name: rows.groupBy("song_id").agg(F.count(F.lit(1)).alias(name))
    entries = read_table(spark, root, "playlist_song").select("playlist_id", "song_id").distinct()
    return (
        read_table(spark, root, "song")
        .join(counted(songs.select(F.col("survivor").alias("song_id")), "merged_songs"), "song_id")
        .join(counted(distinct_plays(read_table(spark, root, "play_history")), "play_count"), "song_id", "left")
        .join(counted(entries, "playlist_count"), "song_id", "left")
        .select("song_id", "song_name", "artist_id", "genre_id", "merged_songs", "play_count", "playlist_count")
        .fillna(0, ["play_count", "playlist_count"])
    )


def merge_duplicate_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_catalog(read_sources(spark, root, with_feeds=False), work_dir(spark, "merged-catalog"))


MERGE_DUPLICATE_CATALOG_SQL = """
WITH genres AS (
    SELECT genre_id, CASE WHEN trim(genre_name, ' \t') <> '' THEN MIN(genre_id) OVER (PARTITION BY rtrim(lower(genre_name), ' '))
        ELSE genre_id END AS kept
    FROM genre
),
artists AS (
    SELECT artist_id, CASE WHEN trim(artist_name, ' \t') <> '' THEN MIN(artist_id) OVER (PARTITION BY rtrim(lower(artist_name), ' '))
        ELSE artist_id END AS kept
    FROM artist
),
songs AS (
    SELECT s.song_id, a.kept AS artist, CASE WHEN trim(song_name, ' \t') <> '' AND a.kept IS NOT NULL
        THEN MIN(s.song_id) OVER (PARTITION BY rtrim(lower(song_name), ' '), a.kept) ELSE s.song_id END AS kept
    FROM song s LEFT JOIN artists a USING (artist_id)
),
plays AS (
    SELECT kept, COUNT(DISTINCT (listener_id, play_date)) AS n FROM play_history JOIN songs USING (song_id) GROUP BY kept
),
entries AS (SELECT kept, COUNT(DISTINCT playlist_id) AS n FROM playlist_song JOIN songs USING (song_id) GROUP BY kept),
merged AS (SELECT kept, COUNT(*) AS n FROM songs GROUP BY kept)
SELECT s.song_id, s.song_name, COALESCE(k.artist, s.artist_id) AS artist_id, COALESCE(g.kept, s.genre_id) AS genre_id,
       m.n AS merged_songs, COALESCE(p.n, 0) AS play_count, COALESCE(e.n, 0) AS playlist_count
FROM song s JOIN songs k USING (song_id) JOIN merged m ON m.kept = s.song_id
LEFT JOIN genres g ON g.genre_id = s.genre_id
LEFT JOIN plays p ON p.kept = s.song_id LEFT JOIN entries e ON e.kept = s.song_id"""
