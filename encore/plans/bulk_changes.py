"""Bulk edits of source tables, returned as the next table state.

``fill_missing_contact`` is a conditional update in the SQL ``UPDATE ... SET a = ..., b
= ... WHERE ...`` sense: on listener rows missing a name or an email, the name takes the
email when it is missing and the email takes the (old) name when it is missing. Both
right-hand sides read the row as it was before the update, so a row missing both stays
missing both and no value moves twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changes import update_where
from encore.session import work_dir
from encore.sources.tables import read_table, table_path


def fill_missing_contact(listener: DataFrame) -> DataFrame:
    incomplete = F.col("listener_name").isNull() | F.col("email").isNull()
    return update_where(
        listener,
        incomplete,
        {
            "listener_name": F.coalesce(F.col("listener_name"), F.col("email")),
            "email": F.coalesce(F.col("email"), F.col("listener_name")),
        },
    )


def update_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing listener contact fields and write the table as a new snapshot."""
    out = table_path(work_dir(spark, "updated-source"), "listener")
    listener = read_table(spark, root, "listener")
    fill_missing_contact(listener).write.parquet(out)
    return spark.read.schema(listener.schema).parquet(out)


UPDATE_WHERE_SQL = """
SELECT listener_id,
       CASE WHEN listener_name IS NULL OR email IS NULL THEN COALESCE(listener_name, email)
            ELSE listener_name END AS listener_name,
       CASE WHEN listener_name IS NULL OR email IS NULL THEN COALESCE(email, listener_name)
            ELSE email END AS email,
       created_date
FROM listener"""
