"""Text expressions: the placeholder for missing text and comparisons of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the warehouse stores in place of a missing value; a real value equal to it
# cannot be told apart from a missing one.
UNKNOWN = "Unknown"


def or_unknown(c: Column | str, placeholder: str = UNKNOWN) -> Column:
    """Replace null with the placeholder text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(placeholder))


#: Collation under which letter case and spaces at the end make no difference ('Rock' equals 'ROCK ').
ANY_CASE = "UTF8_LCASE_RTRIM"


def collated(c: Column | str, collation: str | None) -> Column:
    """The text compared, grouped and joined by ``collation``; as it is without one."""
    col = F.col(c) if isinstance(c, str) else c
    return col if collation is None else F.collate(col, collation)


def differs(a: Column, b: Column, collation: str | None = None) -> Column:
    """True when two values differ, treating null as equal to null.

    Values are compared exactly, texts by ``collation`` where one is given.
    """
    return ~collated(a, collation).eqNullSafe(collated(b, collation))
