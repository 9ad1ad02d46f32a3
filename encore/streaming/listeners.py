"""The type-2 listener history maintained from the profile change feed read as a stream.

Feed rows may arrive in any ``updated_at`` order, and a late change can reshape the
history after it (which later resends are effective, where versions end). Each
micro-batch therefore

1. keeps the feed rows it has not seen before (anti-join with the stored feed),
2. appends them to the stored feed,
3. rebuilds the versions of just the listeners those rows touch, from their whole
   stored feed, with the same skew-safe replay as the batch history, and
4. stores those versions under the batch's load id.

The current history of a listener is its versions from the latest load that touched
it; listeners never touched keep their initial version from the listener table. The
feed, the versions and the commit of a batch are written together, so a restart
resumes without lost or doubled versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.history import (
    BUILD_LISTENER_HISTORY_SQL,
    VERSION_COLUMNS,
    build_listener_history,
    initial_versions,
)
from encore.session import work_dir
from encore.sources.schemas import SOURCE_SCHEMAS
from encore.sources.tables import read_table, table_path
from encore.streaming.log import BatchTable, stream_source
from encore.streaming.plays import run_stream

FEED_SCHEMA = SOURCE_SCHEMAS["listener_update"]
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("source_listener_id", T.LongType()),
        T.StructField("listener_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("from_dt", T.TimestampNTZType()),
        T.StructField("to_dt", T.TimestampNTZType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)


def read_feed_stream(
    spark: SparkSession, folder: str, name_glob: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class ListenerHistorySink:
    """The ``foreachBatch`` sink that keeps the listener history current."""

    def __init__(self, spark: SparkSession, out_root: str, listener: DataFrame):
        self.listener = listener
        self.table = BatchTable(
            spark, out_root, {"feed": (FEED_SCHEMA, []), "versions": (VERSION_SCHEMA, [])}
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.committed():
            return
        known = self.listener.select("listener_id")
        stored = self.table.read("feed")
        fresh = (
            batch.select(*FEED_SCHEMA.fieldNames())
            .distinct()
            .join(known, "listener_id", "left_semi")
            .join(stored.select("listener_id", "updated_at"), ["listener_id", "updated_at"], "left_anti")
            .persist()
        )
        touched = fresh.select("listener_id").distinct()
        feed = stored.join(touched, "listener_id", "left_semi").unionByName(fresh)
        versions = build_listener_history(self.listener.join(touched, "listener_id", "left_semi"), feed)
        self.table.append(batch_id, {"feed": fresh, "versions": versions})
        fresh.unpersist()

    def history(self) -> DataFrame:
        stored = self.table.read("versions", with_load=True)
        latest = stored.groupBy("source_listener_id").agg(F.max("load").alias("load"))
        current = stored.join(latest, ["source_listener_id", "load"], "left_semi").drop("load")
        untouched = initial_versions(
            self.listener.join(
                latest.select(F.col("source_listener_id").alias("listener_id")), "listener_id", "left_anti"
            )
        )
        return current.unionByName(untouched.select(*VERSION_SCHEMA.fieldNames()))


def stream_listener_history(
    spark: SparkSession, folder: str, listener: DataFrame, out_root: str, name_glob: str = "*"
) -> DataFrame:
    """The listener history after every feed file available now has arrived."""
    sink = ListenerHistorySink(spark, out_root, listener)
    run_stream(read_feed_stream(spark, folder, name_glob), sink, f"{out_root}/_stream_checkpoint")
    return sink.history()


def stream_listener_history_job(spark: SparkSession, root: str) -> DataFrame:
    listener = read_table(spark, root, "listener")
    folder, name = stream_source(spark, table_path(root, "listener_update"))
    out = stream_listener_history(spark, folder, listener, work_dir(spark, "stream-listeners"), name)
    return out.select(*VERSION_COLUMNS)


# The stream ends in the same versions as the batch replay of the whole feed.
STREAM_LISTENER_HISTORY_SQL = BUILD_LISTENER_HISTORY_SQL
