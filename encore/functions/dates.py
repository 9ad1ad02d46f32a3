"""Date and time expressions shared by the jobs.

Month shifts clamp to the end of the month (``add_months``), the month label is
``yyyy-MM`` and the integer date key is ``yyyyMMdd``. Date bounds are always written
as plain comparisons on the date column so the Parquet scan receives them as pushed
filters; a comparison on a formatted string would not be pushed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a current type-2 version and the start of a first version.
OPEN_END = dt.datetime(2079, 1, 1)
HISTORY_START = dt.datetime(2000, 1, 1)


def months_before(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` shifted back by whole months, keeping the day and clamping to month end."""
    year, month = as_of.year, as_of.month - months
    while month < 1:
        month += 12
        year -= 1
    last_day = _month_length(year, month)
    return dt.date(year, month, min(as_of.day, last_day))


def _month_length(year: int, month: int) -> int:
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day


def month_start(day: dt.date, months_back: int = 0) -> dt.date:
    """First day of the calendar month ``months_back`` months before ``day``'s month."""
    year, month = day.year, day.month - months_back
    while month < 1:
        month += 12
        year -= 1
    return dt.date(year, month, 1)


def month_label(date_col: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def date_key(date_col: Column | str) -> Column:
    """Integer key ``year*10000 + month*100 + day`` of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(key_col: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    c = F.col(key_col) if isinstance(key_col, str) else key_col
    return F.make_date(
        (c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100
    )


def round_to_minute(ts_col: Column | str) -> Column:
    """Round a timestamp without time zone to the nearest minute, half a minute up.

    Built from the wall-clock fields rather than ``date_trunc``, which goes through a
    zoned timestamp in the session time zone and would move times that fall in a
    daylight-saving gap of that zone.
    """
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    shifted = F.timestamp_add("SECOND", F.lit(30), c)
    return F.make_timestamp_ntz(
        F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted), F.minute(shifted), F.lit(0)
    )


def minus_minute(ts_col: Column | str) -> Column:
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.timestamp_add("MINUTE", F.lit(-1), c)


def ts_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    """A ``DATE`` literal."""
    return F.lit(value.isoformat()).cast("date")


def midnight(date_col: Column | str) -> Column:
    """A date read as its midnight, as a timestamp without time zone."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c.cast("timestamp_ntz")
