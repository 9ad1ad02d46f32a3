"""Session settings and shared storage locations.

The jobs never create their own session; they take one. ``recommended_conf`` lists the
settings the jobs are designed for (adaptive execution with skew-join splitting, UTC
session time, ANSI mode). ``work_dir`` hands out fresh folders under the cluster's
shared checkpoint directory for intermediate tables that must survive executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Adaptive execution re-plans joins from runtime sizes
# (size-checked broadcasts), coalesces small shuffle partitions and splits skewed join
# partitions, which matters because one song or listener may hold a large share of plays.
#
# Partition sizing: scans split files into ~256 MB inputs, and shuffles start from
# ``spark.sql.shuffle.partitions`` (set it per cluster to roughly shuffled bytes / 256 MB,
# e.g. tens of thousands for a 100 TB play log) and are coalesced by adaptive execution
# towards the advisory size, so small stages do not pay for thousands of tiny tasks.
# The range-partitioned ordered operators use the same number of ranges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def recommended_conf() -> dict[str, str]:
    """Return a copy of the settings the jobs are designed for."""
    return dict(RECOMMENDED_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that holds intermediate results, the same rule for every master.

    The configured checkpoint folder comes first (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting), then a folder under ``spark.sql.warehouse.dir``. A
    machine-local warehouse is refused on a cluster: what one executor writes there, the
    others cannot read.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
                raise RuntimeError(
                    "no shared folder for intermediate results: set spark.checkpoint.dir "
                    "to a folder that every executor can read and write"
                )
            found = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir()
    return found


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the shared checkpoint directory."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/encore-{purpose}-{uuid.uuid4().hex}"


def checkpointed(df, eager: bool = True):
    """``df`` written to the shared checkpoint directory, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
