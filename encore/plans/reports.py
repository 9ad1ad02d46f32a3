"""Cross-model reports: metric parity between the two models, and the dashboard refresh.

``metric_parity_report`` computes metrics 1 to 13 on the source tables and on the
warehouse loaded from them, and compares each pair as multisets of rows, doubles by their
relative difference.

``refresh_dashboard_tables`` loads the warehouse once, commits it, and computes all
seventeen warehouse metrics from that one committed snapshot, writing each as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans import source_metrics as sm
from encore.plans import warehouse_metrics as wm
from encore.plans.history import build_listener_history
from encore.plans.load_reports import commit_load
from encore.plans.warehouse import DEFAULT_RUN_TS, history_warehouse
from encore.operators.plays import distinct_plays
from encore.session import checkpointed, work_dir
from encore.sources.store import WarehouseStore
from encore.sources.tables import SourceTables, count_rows, read_sources, table_path

# Metric names (without prefix) that have both a source and a warehouse form.
PAIRED = [
    "avg_monthly_plays",
    "top_songs",
    "plays_by_new_listeners",
    "top_genres",
    "top_fans",
    "top_songs_last_month",
    "top_genres_last_quarter",
    "lapsed_genres",
    "monthly_plays",
    "top_songs_timeline",
    "top_genres_timeline",
    "top_risers",
    "play_to_playlist_ratio",
]


#: Relative difference up to which two doubles count as equal.
TOLERANCE = 1e-9


def _numbered(df: DataFrame, value: str) -> DataFrame:
    """Rows keyed by their other columns as text and a number among equal ones; doubles in ``value``."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    others = [F.col(c) for c in df.columns if c not in doubles] or [F.lit(0).alias("none")]
    key = F.to_json(F.struct(*others), {"ignoreNullFields": "false"})
    rows = df.select(key.alias("key"), F.array(*[F.col(c).cast("double") for c in doubles]).alias(value))
    return rows.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(value)))


def compare_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: row counts of both sides and whether they hold the same multiset of rows.

    Doubles may differ by ``TOLERANCE``, relative to the larger one. The sides are small reports.
    """
    joined = _numbered(left, "a").join(_numbered(right, "b"), ["key", "n"], "full_outer")
    close = lambda x, y: x.eqNullSafe(y) | F.coalesce(
        F.abs(x - y) <= TOLERANCE * F.greatest(F.abs(x), F.abs(y)), F.lit(False)
    )
    same = F.coalesce(F.forall(F.zip_with("a", "b", close), lambda x: x), F.lit(False))
    return joined.agg(
        F.count("a").alias("source_rows"),
        F.count("b").alias("warehouse_rows"),
        F.coalesce(F.bool_and(same), F.lit(True)).alias("equal"),
    )


def metric_parity_report(src: SourceTables) -> DataFrame:
    # All 26 metrics read the same plays and the same fact: materialize each once.
    plays = checkpointed(distinct_plays(src.play_history))
    src = src.replace(play_history=plays)
    loaded = history_warehouse(src)
    dw = loaded.materialized().replace(fact_play_history=checkpointed(loaded.fact_play_history))
    parts = []
    for name in PAIRED:
        source = getattr(sm, name)(src)
        warehouse = wm.WAREHOUSE_METRICS["dw_" + name](dw)
        parts.append(
            compare_results(source, warehouse).select(
                F.lit(name).alias("metric"), "source_rows", "warehouse_rows", "equal"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_parity_report_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_parity_report(read_sources(spark, root))


def refresh_dashboard_tables(src: SourceTables, warehouse_root: str) -> DataFrame:
    """Load, commit, then write every warehouse metric of that one snapshot; row counts."""
    spark = src.genre.sparkSession
    store = WarehouseStore(spark, warehouse_root)
    history = build_listener_history(src.listener, src.listener_update)
    run_id = commit_load(store, src, DEFAULT_RUN_TS, listener_history=history)
    snapshot = store.latest()
    out = f"{warehouse_root}/dashboard/{run_id}"
    for name, metric in wm.WAREHOUSE_METRICS.items():
        metric(snapshot).write.parquet(table_path(out, name))
    written = {name: spark.read.parquet(table_path(out, name)) for name in wm.WAREHOUSE_METRICS}
    return count_rows(written, list(wm.WAREHOUSE_METRICS)).withColumnRenamed("table_name", "metric")


def refresh_dashboard_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard_tables(read_sources(spark, root), work_dir(spark, "dashboard"))
