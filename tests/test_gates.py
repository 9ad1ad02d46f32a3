"""Load gates: schema enforcement on raw files, the validation gate and its quarantine,
and idempotent batch ingestion. Rows here are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from encore.sources.ingest import SchemaMismatch, ingest_play_history, read_declared
from encore.sources.schemas import SOURCE_SCHEMAS
from encore.sources.tables import init_tables, read_table
from tests.builders import D, T, base_catalog, make_sources


def _raw(folder, arrays, names, file="part.parquet"):
    pq.write_table(pa.Table.from_arrays(arrays, names=names), os.path.join(folder, file))


def test_missing_or_mistyped_columns_fail(spark):
    missing = tempfile.mkdtemp(prefix="raw-")
    _raw(missing, [pa.array([1]), pa.array([2])], ["listener_id", "song_id"])
    with pytest.raises(SchemaMismatch, match="missing column play_date"):
        read_declared(spark, missing, SOURCE_SCHEMAS["play_history"])
    mistyped = tempfile.mkdtemp(prefix="raw-")
    _raw(
        mistyped,
        [pa.array([1]), pa.array(["x"]), pa.array([D(2025, 1, 1)]), pa.array([T(2025, 1, 1)], pa.timestamp("us"))],
        ["listener_id", "song_id", "play_date", "ingested_at"],
    )
    with pytest.raises(SchemaMismatch, match="song_id is string"):
        read_declared(spark, mistyped, SOURCE_SCHEMAS["play_history"])


def test_one_file_without_a_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="raw files-")
    names = ["listener_id", "song_id", "play_date", "ingested_at"]
    days, times = pa.array([D(2025, 1, 1)]), pa.array([T(2025, 1, 1)], pa.timestamp("us"))
    _raw(folder, [pa.array([1]), pa.array([2]), days, times], names, "a.parquet")
    # Nothing but nulls is no fault as long as the column is there.
    _raw(folder, [pa.array([1]), pa.array([None], pa.int64()), days, times], names, "b.parquet")
    assert read_declared(spark, folder, SOURCE_SCHEMAS["play_history"]).count() == 2
    _raw(folder, [pa.array([1]), days, times], ["listener_id", "play_date", "ingested_at"], "c.parquet")
    with pytest.raises(SchemaMismatch, match="c.parquet: missing column song_id"):
        read_declared(spark, folder, SOURCE_SCHEMAS["play_history"])


def test_ingest_twice_yields_the_same_table(spark):
    src = make_sources(spark, **base_catalog(), song=[(1, "a", 1, 1)])
    raw = tempfile.mkdtemp(prefix="raw-")
    _raw(
        raw,
        [
            pa.array([1, 1, 2, 9]),
            pa.array([1, 1, None, 1]),
            pa.array([D(2025, 1, 1)] * 4),
            pa.array([T(2025, 1, 1, 1), T(2025, 1, 2), T(2025, 1, 1), T(2025, 1, 1)], pa.timestamp("us")),
        ],
        ["listener_id", "song_id", "play_date", "ingested_at"],
    )
    out = tempfile.mkdtemp(prefix="out-")
    first = sorted(tuple(r) for r in ingest_play_history(spark, raw, src.listener, src.song, out).collect())
    second = sorted(tuple(r) for r in ingest_play_history(spark, raw, src.listener, src.song, out).collect())
    assert first == second == [(1, 1, D(2025, 1, 1), "2025-01", T(2025, 1, 1, 1))]


def test_init_tables_creates_empty_typed_tables(spark):
    root = tempfile.mkdtemp(prefix="init-") + "/fresh"
    init_tables(spark, root, ["song", "dim_song"])
    assert read_table(spark, root, "song").count() == 0
    assert read_table(spark, root, "dim_song").schema.fieldNames()[0] == "song_key"
