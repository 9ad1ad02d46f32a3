"""Results do not depend on the session time zone (timestamps carry none)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from encore.functions.dates import round_to_minute
from encore.plans import history as hist
from tests.conftest import data_dir, duck, rows_of, sql_rows


def test_rounding_in_a_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 29, 45),)], "t timestamp_ntz")
        got = df.select(round_to_minute(F.col("t")).alias("r")).first().r
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2025, 3, 9, 2, 30)


def test_history_under_another_session_zone(spark):
    root = os.path.join(data_dir(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = rows_of(hist.build_listener_history_job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sql_rows(duck(root), hist.BUILD_LISTENER_HISTORY_SQL)
