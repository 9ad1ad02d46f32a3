"""Append-only tables written by streaming micro-batches, with exactly-once commits.

Structured Streaming replays a micro-batch after a failure, so a ``foreachBatch`` sink
must be idempotent. A :class:`BatchTable` writes each batch's rows into a fresh
``load=<batch>-<attempt>`` partition and then records (batch id, load) in a commit log;
readers only see committed loads, and a replayed batch whose id is already committed
is skipped. A stopped attempt leaves an uncommitted folder that nobody reads.

Keeping the deduplication state in such a table (instead of the streaming state store)
keeps it exact for rows that arrive arbitrarily late, and a batch reads back only the
partitions its own rows can collide with.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("load", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_source(spark: SparkSession, table: str) -> tuple[str, str]:
    """(folder, name pattern) to stream a stored table from.

    A table is a folder of part files, or a single file, which a stream can only read as one
    name in the folder around it.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(p).isDirectory():
        return table, "*"
    folder, _, name = table.rpartition("/")
    return folder, name


class BatchTable:
    """Append-only Parquet tables ("parts") fed one committed micro-batch at a time.

    All parts written for one batch share one load id and one commit row, so a batch
    is visible in every part or in none.
    """

    def __init__(self, spark: SparkSession, root: str, parts: dict[str, tuple[T.StructType, Sequence[str]]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = {name: (schema, list(partition_by)) for name, (schema, partition_by) in parts.items()}

    def part_path(self, part: str) -> str:
        return f"{self.root}/{part}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame:
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def committed(self) -> dict[int, str]:
        """batch id -> committed load (the log has one small row per batch)."""
        return {r.batch_id: r.load for r in self._log().collect()}

    def read(self, part: str, where=None, with_load: bool = False) -> DataFrame:
        """Committed rows of one part; ``with_load`` keeps the (batch-ordered) load id."""
        schema, _ = self.parts[part]
        loads = list(self.committed().values())
        path = self.part_path(part)
        full = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        if not loads or not _exists(self.spark, path):
            return self.spark.createDataFrame([], full if with_load else schema)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        df = df.filter(F.col("load").isin(loads))
        if where is not None:
            df = df.filter(where)
        return df if with_load else df.select(*schema.fieldNames())

    def append(self, batch_id: int, rows: dict[str, DataFrame]) -> bool:
        """Write one batch's rows for every part, then commit it; skip a committed batch."""
        if batch_id in self.committed():
            return False
        load = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        for part, df in rows.items():
            schema, partition_by = self.parts[part]
            (
                df.select(*schema.fieldNames())
                .withColumn("load", F.lit(load))
                .write.mode("append")
                .partitionBy(*partition_by, "load")
                .parquet(self.part_path(part))
            )
        self.spark.createDataFrame(
            [(int(batch_id), load, dt.datetime.now())], LOG_SCHEMA
        ).write.mode("append").parquet(self.log_path)
        return True
