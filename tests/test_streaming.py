"""Streaming jobs: exact results across several files, late and re-delivered rows,
restarts, and replayed batches. The play rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.sources.schemas import SOURCE_SCHEMAS
from encore.streaming.listeners import stream_listener_history
from encore.plans.history import build_listener_history
from encore.streaming.plays import MonthlyCounts, PlayIngest, read_play_stream, run_stream
from tests.builders import D, T, base_catalog, make_sources


def _write_files(folder, batches, start=0):
    """Each batch as one Parquet file directly in ``folder``, as arriving raw files are."""
    schema = pa.schema(
        [("listener_id", pa.int64()), ("song_id", pa.int64()), ("play_date", pa.date32()), ("ingested_at", pa.timestamp("us"))]
    )
    for i, rows in enumerate(batches, start):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, f"{folder}/part{i:03d}.parquet")


def _plays_batches():
    early = [(1, 1, D(2025, 1, 5), T(2025, 1, 5, 3)), (1, 1, D(2025, 1, 5), T(2025, 1, 5, 3)), (2, 1, D(2025, 1, 6), T(2025, 1, 6, 2))]
    late = [(1, 2, D(2025, 1, 7), T(2025, 3, 1)), (1, 1, D(2025, 1, 5), T(2025, 3, 2))]  # late row and re-delivery
    bad = [(9, 1, D(2025, 2, 1), T(2025, 3, 3)), (1, None, D(2025, 2, 1), T(2025, 3, 3)), (2, 2, D(2025, 2, 2), T(2025, 3, 3))]
    return [early, late, bad]


def test_ingest_across_restarts_adds_each_key_once(spark):
    src = make_sources(spark, **base_catalog(), song=[(1, "a", 1, 1), (2, "b", 1, 1)])
    raw = tempfile.mkdtemp(prefix="raw-")
    out = tempfile.mkdtemp(prefix="out-")
    batches = _plays_batches()
    _write_files(raw, batches[:2])
    sink = PlayIngest(spark, out, src.listener, src.song)
    run_stream(read_play_stream(spark, raw, "*.parquet"), sink, f"{out}/_ckpt")
    _write_files(raw, batches[2:], start=2)  # a new file arrives after a stop
    sink = PlayIngest(spark, out, src.listener, src.song)
    run_stream(read_play_stream(spark, raw, "*.parquet"), sink, f"{out}/_ckpt")
    got = sorted((r.listener_id, r.song_id, r.play_date, r.first_ingested_at) for r in sink.plays().collect())
    assert got == [
        (1, 1, D(2025, 1, 5), T(2025, 1, 5, 3)),
        (1, 2, D(2025, 1, 7), T(2025, 3, 1)),
        (2, 1, D(2025, 1, 6), T(2025, 1, 6, 2)),
        (2, 2, D(2025, 2, 2), T(2025, 3, 3)),
    ]
    reasons = sorted(r.reason for r in sink.table.read("quarantine").collect())
    assert reasons == ["null_song", "unknown_listener"]


def test_replayed_batch_is_skipped(spark):
    out = tempfile.mkdtemp(prefix="out-")
    sink = MonthlyCounts(spark, out)
    rows = spark.createDataFrame(_plays_batches()[0], SOURCE_SCHEMAS["play_history"])
    sink(rows, 0)
    sink(rows, 0)  # the same batch delivered again after a failure
    late = spark.createDataFrame(_plays_batches()[1], SOURCE_SCHEMAS["play_history"])
    sink(late, 1)
    assert {r.month: r.play_count for r in sink.counts().collect()} == {"2025-01": 3}


def test_listener_history_from_out_of_order_feed(spark):
    src = make_sources(
        spark,
        **base_catalog(),
        listener_update=[
            (1, "L2", "lee@x", T(2025, 3, 1)),
            (1, "L1", "lee@x", T(2025, 2, 1)),
            (1, "L1", "lee@x", T(2025, 2, 1)),
            (2, "Kim", None, T(2025, 4, 1)),
        ],
    )
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = src.listener_update.orderBy(F.col("updated_at").desc()).collect()
    schema = pa.schema(
        [("listener_id", pa.int64()), ("listener_name", pa.string()), ("email", pa.string()), ("updated_at", pa.timestamp("us"))]
    )
    for i, r in enumerate(feed):  # the newest change arrives first
        table = pa.Table.from_arrays([pa.array([v], type=f.type) for v, f in zip(tuple(r), schema)], schema=schema)
        pq.write_table(table, f"{folder}/f{i:03d}.parquet")
    got = stream_listener_history(spark, folder, src.listener, tempfile.mkdtemp(prefix="out-"), "*.parquet")
    want = build_listener_history(src.listener, src.listener_update)
    cols = ["source_listener_id", "listener_name", "email", "from_dt", "to_dt"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    assert dt.datetime(2025, 3, 1) in {r.from_dt for r in got.collect()}
