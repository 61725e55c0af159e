"""Row filters written as Column expressions so Catalyst can push them into scans.

SQL comparison semantics apply: a NULL operand makes a comparison NULL, and a NULL
condition keeps no row in ``where``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def between(column: str, lo, hi) -> Column:
    """Inclusive range test; NULL for a NULL value."""
    return F.col(column).between(F.lit(lo), F.lit(hi))


def any_range(column: str, ranges: Iterable[tuple]) -> Column:
    """OR of inclusive ranges; FALSE for an empty list."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | between(column, lo, hi)
    return cond
