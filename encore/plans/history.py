"""Change feeds: listener profile history and catalog renames.

``listener_update`` carries a listener's full new (name, email) at ``updated_at``. The
type-2 history opens a version for each *effective* change (the values, with missing
text read as the placeholder, differ exactly from the version before), with validity
rounded to the minute: a change at t closes the previous version at t - 1 minute and
opens a new one at t. Two changes within one minute leave an empty version
(``from_dt > to_dt``), which is kept.

Only listeners that appear in the feed need ordered processing; the others keep their
single initial version. The ordered steps use the range-partitioned neighbour
operator, so a listener with a very long change history is still split over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import (
    HISTORY_START,
    OPEN_END,
    minus_minute,
    round_to_minute,
    ts_literal,
)
from encore.functions.text import UNKNOWN, differs, or_unknown
from encore.operators.changes import update_from
from encore.operators.sequence import RANGE, neighbour, ranged
from encore.session import checkpointed, work_dir
from encore.sources.tables import SourceTables, read_sources

# Order value of a listener's initial version: earlier than any real change.
INITIAL_CHANGE = dt.datetime(1, 1, 1)

VERSION_COLUMNS = [
    "source_listener_id",
    "listener_name",
    "email",
    "created_date",
    "from_dt",
    "to_dt",
]


def known_updates(listener: DataFrame, listener_update: DataFrame) -> DataFrame:
    """Distinct feed rows of listeners that exist (exact copies collapse)."""
    return (
        listener_update.select("listener_id", "listener_name", "email", "updated_at")
        .distinct()
        .join(listener.select("listener_id"), "listener_id", "left_semi")
    )


def listener_snapshot_at(
    listener: DataFrame, listener_update: DataFrame, at: dt.datetime = dt.datetime(2025, 7, 1)
) -> DataFrame:
    """The listener table as it stood at ``at``: each listener's last update at or before it.

    Nulls in an update are copied as null. The latest update per listener is a
    ``max_by`` aggregate, which combines partially before it shuffles.
    """
    latest = (
        listener_update.filter(F.col("updated_at") <= ts_literal(at))
        .groupBy("listener_id")
        .agg(
            F.max_by(F.struct("listener_name", "email"), "updated_at").alias("_u"),
        )
    )
    joined = listener.join(latest, "listener_id", "left")
    has = F.col("_u").isNotNull()
    return joined.select(
        "listener_id",
        F.when(has, F.col("_u.listener_name")).otherwise(F.col("listener_name")).alias("listener_name"),
        F.when(has, F.col("_u.email")).otherwise(F.col("email")).alias("email"),
        "created_date",
    )


def initial_versions(
    listener: DataFrame, placeholder: str = UNKNOWN, history_start: dt.datetime = HISTORY_START
) -> DataFrame:
    """One open version per listener, as a listener with no feed rows has."""
    return listener.select(
        F.col("listener_id").alias("source_listener_id"),
        or_unknown("listener_name", placeholder).alias("listener_name"),
        or_unknown("email", placeholder).alias("email"),
        "created_date",
        ts_literal(history_start).alias("from_dt"),
        ts_literal(OPEN_END).alias("to_dt"),
        ts_literal(INITIAL_CHANGE).alias("changed_at"),
    )


def build_listener_history(
    listener: DataFrame,
    listener_update: DataFrame,
    placeholder: str = UNKNOWN,
    history_start: dt.datetime = HISTORY_START,
) -> DataFrame:
    """Type-2 versions of every listener after replaying the change feed.

    Columns: ``VERSION_COLUMNS`` plus ``changed_at``, the feed time that opened the
    version (``INITIAL_CHANGE`` for the first one), which orders versions of a listener,
    and the range tag of the ordered replay (null for listeners without changes).
    """
    base = listener.select(
        F.col("listener_id").alias("source_listener_id"),
        or_unknown("listener_name", placeholder).alias("listener_name"),
        or_unknown("email", placeholder).alias("email"),
        "created_date",
    )
    feed = known_updates(listener, listener_update).select(
        F.col("listener_id").alias("source_listener_id"),
        or_unknown("listener_name", placeholder).alias("listener_name"),
        or_unknown("email", placeholder).alias("email"),
        F.col("updated_at").alias("changed_at"),
    )
    touched = feed.select("source_listener_id").distinct()
    start, open_end = ts_literal(history_start), ts_literal(OPEN_END)

    untouched = base.join(touched, "source_listener_id", "left_anti").select(
        *VERSION_COLUMNS[:4],
        start.alias("from_dt"),
        open_end.alias("to_dt"),
        ts_literal(INITIAL_CHANGE).alias("changed_at"),
        F.lit(None).cast("int").alias(RANGE),
    )

    first = base.join(touched, "source_listener_id", "left_semi").withColumn(
        "changed_at", ts_literal(INITIAL_CHANGE)
    )
    created = base.select("source_listener_id", "created_date")
    steps = ranged(
        first.unionByName(feed.join(created, "source_listener_id")),
        ["source_listener_id"],
        ["changed_at"],
    )
    # Both passes run over the same range-partitioned, checkpointed steps.
    with_prev = neighbour(
        steps, ["source_listener_id"], ["changed_at"], ["listener_name", "email"], step=-1
    )
    effective = with_prev.filter(
        F.col("prev_listener_name").isNull()
        | differs(F.col("listener_name"), F.col("prev_listener_name"))
        | differs(F.col("email"), F.col("prev_email"))
    ).select(
        *VERSION_COLUMNS[:4],
        F.when(F.col("changed_at") == ts_literal(INITIAL_CHANGE), start)
        .otherwise(round_to_minute("changed_at"))
        .alias("from_dt"),
        "changed_at",
        RANGE,
    )
    with_next = neighbour(
        effective, ["source_listener_id"], ["changed_at"], ["from_dt"], step=1
    )
    changed = with_next.select(
        *VERSION_COLUMNS[:5],
        F.coalesce(minus_minute("next_from_dt"), open_end).alias("to_dt"),
        "changed_at",
        RANGE,
    )
    # The range tags of the replay are kept (null for listeners with no change) so that
    # later ordered steps over the versions can reuse its partitioning.
    return untouched.unionByName(changed)


def current_listeners(history: DataFrame) -> DataFrame:
    """Each listener's open version and its number of versions (empty ones included)."""
    return (
        history.groupBy("source_listener_id")
        .agg(
            F.max_by(F.struct("listener_name", "email", "from_dt"), "changed_at").alias("_c"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(
            "source_listener_id",
            F.col("_c.listener_name").alias("listener_name"),
            F.col("_c.email").alias("email"),
            F.col("_c.from_dt").alias("from_dt"),
            F.col("versions").cast("long").alias("versions"),
        )
    )


# --- catalog renames --------------------------------------------------------------

# Catalog entities that can be renamed: entity -> (id column, name column).
CATALOG_NAMES = {
    "genre": ("genre_id", "genre_name"),
    "artist": ("artist_id", "artist_name"),
    "song": ("song_id", "song_name"),
    "playlist": ("playlist_id", "playlist_name"),
}


def catalog_names(src: SourceTables) -> DataFrame:
    """(entity, entity_id, original_name) for every genre, artist, song and playlist."""
    parts = []
    for entity, (id_col, name_col) in CATALOG_NAMES.items():
        table = getattr(src, entity)
        parts.append(
            table.select(
                F.lit(entity).alias("entity"),
                F.col(id_col).alias("entity_id"),
                F.col(name_col).alias("original_name"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_catalog_changes(src: SourceTables, catalog_change: DataFrame | None = None) -> DataFrame:
    """Final name of every renamed catalog row, after applying its changes in order.

    Changes of one entity apply in ``changed_at`` order, ties by ``change_id``; the last
    one wins and may clear the name. Changes are first reduced to one row per entity
    (a partial aggregate), then matched to existing rows, so changes to ids that exist
    nowhere are dropped without ever meeting the catalog row by row.
    """
    changes = catalog_change if catalog_change is not None else src.catalog_change
    per_entity = changes.groupBy("entity", "entity_id").agg(
        F.max_by("new_name", F.struct("changed_at", "change_id")).alias("final_name"),
        F.count(F.lit(1)).alias("changes"),
        F.max("changed_at").alias("last_changed_at"),
    )
    applied = per_entity.join(catalog_names(src), ["entity", "entity_id"])
    return applied.select(
        "entity",
        "entity_id",
        "original_name",
        "final_name",
        F.col("changes").cast("long").alias("changes"),
        "last_changed_at",
        differs(F.col("final_name"), F.col("original_name")).alias("changed"),
    )


def renamed_sources(src: SourceTables, renames: DataFrame) -> SourceTables:
    """The source tables with final names from ``apply_catalog_changes`` written in."""
    updated = {}
    for entity, (id_col, name_col) in CATALOG_NAMES.items():
        names = renames.filter(F.col("entity") == entity).select(
            F.col("entity_id").alias(id_col), F.col("final_name").alias(name_col)
        )
        updated[entity] = update_from(getattr(src, entity), names, [id_col], [name_col])
    return src.replace(**updated)


# --- entry points -----------------------------------------------------------------

def listener_snapshot_at_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return listener_snapshot_at(src.listener, src.listener_update).orderBy("listener_id")


def build_listener_history_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return build_listener_history(src.listener, src.listener_update).select(*VERSION_COLUMNS)


def current_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return current_listeners(build_listener_history(src.listener, src.listener_update)).orderBy(
        "source_listener_id"
    )


def apply_catalog_changes_job(spark: SparkSession, root: str) -> DataFrame:
    from encore.sources.tables import write_tables

    src = read_sources(spark, root)
    report = checkpointed(apply_catalog_changes(src))
    out = work_dir(spark, "renamed-sources")
    renamed = renamed_sources(src, report)
    write_tables({name: getattr(renamed, name) for name in CATALOG_NAMES}, out)
    return report.orderBy("entity", "entity_id")


# --- SQL statements ----------------------------------------------------------------

LISTENER_VERSIONS_CTE = """
WITH base AS (
    SELECT listener_id, COALESCE(listener_name, 'Unknown') AS n, COALESCE(email, 'Unknown') AS e,
           created_date
    FROM listener
),
feed AS (
    SELECT DISTINCT listener_id, COALESCE(listener_name, 'Unknown') AS n,
           COALESCE(email, 'Unknown') AS e, updated_at AS t
    FROM listener_update WHERE listener_id IN (SELECT listener_id FROM listener)
),
steps AS (
    SELECT listener_id, n, e, TIMESTAMP '0001-01-01 00:00:00' AS t FROM base
    UNION ALL SELECT listener_id, n, e, t FROM feed
),
marked AS (
    SELECT *, LAG(n) OVER w AS pn, LAG(e) OVER w AS pe
    FROM steps WINDOW w AS (PARTITION BY listener_id ORDER BY t)
),
eff AS (
    SELECT listener_id, n, e, t,
           CASE WHEN pn IS NULL THEN TIMESTAMP '2000-01-01 00:00:00'
                ELSE date_trunc('minute', t + INTERVAL 30 SECOND) END AS from_dt
    FROM marked WHERE pn IS NULL OR n <> pn OR e <> pe
),
versions AS (
    SELECT eff.listener_id AS source_listener_id, eff.n AS listener_name, eff.e AS email, b.created_date,
           from_dt,
           COALESCE(LEAD(from_dt) OVER (PARTITION BY eff.listener_id ORDER BY t) - INTERVAL 1 MINUTE,
                    TIMESTAMP '2079-01-01 00:00:00') AS to_dt,
           eff.t
    FROM eff JOIN base b ON b.listener_id = eff.listener_id
)"""

BUILD_LISTENER_HISTORY_SQL = LISTENER_VERSIONS_CTE + """
SELECT source_listener_id, listener_name, email, created_date, from_dt, to_dt FROM versions"""

CURRENT_LISTENERS_SQL = LISTENER_VERSIONS_CTE + """
SELECT v.source_listener_id, v.listener_name, v.email, v.from_dt, c.versions
FROM versions v JOIN (
    SELECT source_listener_id, COUNT(*) AS versions, MAX(t) AS last_t FROM versions GROUP BY 1
) c ON c.source_listener_id = v.source_listener_id AND c.last_t = v.t
ORDER BY v.source_listener_id"""

LISTENER_SNAPSHOT_AT_SQL = """
WITH latest AS (
    SELECT listener_id, listener_name, email,
           ROW_NUMBER() OVER (PARTITION BY listener_id ORDER BY updated_at DESC) AS rn
    FROM listener_update WHERE updated_at <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT l.listener_id,
       CASE WHEN u.listener_id IS NULL THEN l.listener_name ELSE u.listener_name END AS listener_name,
       CASE WHEN u.listener_id IS NULL THEN l.email ELSE u.email END AS email,
       l.created_date
FROM listener l LEFT JOIN latest u ON u.listener_id = l.listener_id AND u.rn = 1
ORDER BY l.listener_id"""

APPLY_CATALOG_CHANGES_SQL = """
WITH names AS (
    SELECT 'genre' AS entity, genre_id AS entity_id, genre_name AS original_name FROM genre
    UNION ALL SELECT 'artist', artist_id, artist_name FROM artist
    UNION ALL SELECT 'song', song_id, song_name FROM song
    UNION ALL SELECT 'playlist', playlist_id, playlist_name FROM playlist
),
applicable AS (
    SELECT c.*, n.original_name,
           ROW_NUMBER() OVER (PARTITION BY c.entity, c.entity_id ORDER BY c.changed_at DESC, c.change_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY c.entity, c.entity_id) AS changes,
           MAX(c.changed_at) OVER (PARTITION BY c.entity, c.entity_id) AS last_changed_at
    FROM catalog_change c JOIN names n ON n.entity = c.entity AND n.entity_id = c.entity_id
)
SELECT entity, entity_id, original_name, new_name AS final_name, changes, last_changed_at,
       new_name IS DISTINCT FROM original_name AS changed
FROM applicable WHERE rn = 1 ORDER BY entity, entity_id"""
