"""Slowly changing dimension merges.

Type 1 overwrites a changed row in place; type 2 closes the current version and opens
a new one. Both are pure functions ``(dimension, source, run_ts) -> next dimension``:
Parquet files cannot be updated in place, so a load writes the returned frame as a
new snapshot. Change detection compares exactly and null-safely, so a change to or
from null is a change. Rows that vanish from the source stay in the dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.dates import OPEN_END, minus_minute, round_to_minute, ts_literal
from encore.functions.text import differs
from encore.operators.keys import offset_key, offset_keys


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def scd1_merge(
    dim: DataFrame,
    source: DataFrame,
    id_col: str,
    tracked: Sequence[str],
    run_ts: dt.datetime,
    key_col: str | None = None,
    updated_col: str = "updated_dt",
    collation: str | None = None,
) -> DataFrame:
    """Type-1 merge of ``source`` (``id_col`` + ``tracked``) into ``dim``.

    New ids are inserted with ``updated_dt = run_ts`` (and, when ``key_col`` is given,
    the surrogate key largest-existing-key + id); rows whose tracked values differ take
    the source values and ``run_ts``; unchanged rows and rows missing from the source
    are kept as they were. With a ``collation``, tracked text that is equal under it counts as
    unchanged and keeps the spelling of ``dim``; all ``tracked`` columns must be text then.
    """
    run = ts_literal(run_ts)
    src = source.select(
        id_col, *[F.col(c).alias("_s_" + c) for c in tracked], F.lit(True).alias("_in_src")
    )
    old = dim.withColumn("_in_dim", F.lit(True))
    joined = old.join(src, id_col, "full_outer")
    in_dim = F.coalesce(F.col("_in_dim"), F.lit(False))
    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    changed = in_dim & in_src & _any([differs(F.col(c), F.col("_s_" + c), collation) for c in tracked])
    taken = in_src if collation is None else changed | ~in_dim
    values = [F.when(taken, F.col("_s_" + c)).otherwise(F.col(c)).alias(c) for c in tracked]
    stamp = F.when(changed | ~in_dim, run).otherwise(F.col(updated_col)).alias(updated_col)
    merged = joined.select(
        *([key_col] if key_col else []), id_col, *values, stamp, in_dim.alias("_old")
    )
    columns = dim.columns
    if key_col is None:
        return merged.select(*columns)
    # Old and new rows stay together: taken apart, each part would join both tables again.
    key = F.when(F.col("_old"), F.col(key_col)).otherwise(offset_key(dim, key_col, id_col))
    return merged.withColumn(key_col, key).select(*columns)


def scd2_changes(
    current: DataFrame, source: DataFrame, id_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Current versions whose tracked values differ from the source, with both sets of values.

    Columns: every column of ``current`` plus ``new_<col>`` for each tracked column.
    """
    src = source.select(id_col, *[F.col(c).alias("new_" + c) for c in tracked])
    return current.join(src, id_col).filter(
        _any([differs(F.col(c), F.col("new_" + c)) for c in tracked])
    )


def scd2_load(
    dim: DataFrame,
    source: DataFrame,
    id_col: str,
    key_col: str,
    tracked: Sequence[str],
    run_ts: dt.datetime,
    first_from: dt.datetime,
    carried: Sequence[str] = (),
    updated_col: str = "updated_dt",
) -> DataFrame:
    """Type-2 load of ``source`` into ``dim`` at ``run_ts``.

    A current version (``to_dt`` = open end) whose tracked values changed is closed at
    ``run_ts`` rounded to the minute, minus one minute, keeping its ``updated_dt``; a new
    version opens at the rounded ``run_ts``. Ids never seen before open their first
    version at ``first_from``. ``carried`` columns (such as a creation date) are copied
    from the source into new versions without being tracked.
    """
    run = ts_literal(run_ts)
    t = round_to_minute(run)
    open_end = ts_literal(OPEN_END)
    is_current = F.col("to_dt") == open_end
    current = dim.filter(is_current & (F.col(id_col) > 0))
    changes = scd2_changes(current, source, id_col, tracked).select(id_col, F.lit(True).alias("_closed"))
    marked = dim.join(changes, id_col, "left")
    closing = is_current & F.coalesce(F.col("_closed"), F.lit(False))
    closed = marked.select(
        *[
            F.when(closing, minus_minute(t)).otherwise(F.col("to_dt")).alias("to_dt")
            if c == "to_dt"
            else F.col(c)
            for c in dim.columns
        ]
    )
    fresh = source.join(dim.select(id_col).distinct(), id_col, "left_anti").withColumn(
        "from_dt", ts_literal(first_from)
    )
    reopened = source.join(changes, id_col, "left_semi").withColumn("from_dt", t)
    opened = (
        fresh.unionByName(reopened)
        .select(id_col, *tracked, *carried, "from_dt")
        .withColumn("to_dt", open_end)
        .withColumn(updated_col, run)
    )
    keyed = offset_keys(opened, dim, key_col, id_col)
    return closed.unionByName(keyed.select(*dim.columns))
