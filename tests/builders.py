"""Small hand-built source tables for behaviour tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from encore.sources.schemas import SOURCE_SCHEMAS
from encore.sources.tables import SourceTables

D = dt.date
T = dt.datetime


def make_sources(spark, **tables) -> SourceTables:
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        if name == "play_history":
            rows = [r if len(r) == 4 else (*r, T(2025, 7, 1)) for r in rows]
        frames[name] = spark.createDataFrame(rows, schema)
    return SourceTables(**frames)


def base_catalog():
    return dict(
        genre=[(1, "Rock"), (2, "Jazz"), (3, "Folk")],
        artist=[(1, "Ann"), (2, "Bob")],
        listener=[(1, "Lee", "lee@x", D(2024, 1, 1)), (2, "Kim", "kim@x", D(2025, 1, 1))],
    )
