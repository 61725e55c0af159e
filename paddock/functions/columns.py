"""Column expressions and small DataFrame reshapes shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the data path. Conversions of text that may be malformed
use the ``try_*`` forms, so bad input gives NULL under ANSI mode instead of failing
the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL, never a partial name.

    ``concat`` propagates NULL, unlike ``concat_ws`` which would skip it.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


# A start time must be exactly two-digit hours, minutes and seconds.
_HMS = r"^(\d{2}):(\d{2}):(\d{2})$"


def combine_date_time(date: Column | str, time: Column | str, tz: str = "UTC") -> Column:
    """A DATE and an ``HH:mm:ss`` text as one timestamp in time zone ``tz``.

    NULL when the date is NULL or the text is not a valid time of exactly that
    pattern (``\\N``, ``15:00``, ``TBC``, ``24:75:00``, ``12:00:60``). The zone is
    explicit, so the result does not depend on the session's time zone.
    """
    d, t = _col(date), _col(time)
    parts = [F.regexp_extract(t, _HMS, i) for i in (1, 2, 3)]
    hh, mi, ss = (p.try_cast("int") for p in parts)
    valid = t.rlike(_HMS) & (hh < 24) & (mi < 60) & (ss < 60)
    stamp = F.try_make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), hh, mi, ss.cast("decimal(8,6)"), F.lit(tz)
    )
    return F.when(valid, stamp)


# A lap time such as ``1:23.456``: minutes (one or more digits), two-digit seconds,
# three decimals.
_LAP = r"^(\d+):(\d{2})\.(\d{3})$"


def lap_time_ms(text: Column | str) -> Column:
    """An ``m:ss.fff`` lap time in milliseconds as INT; NULL for any other text."""
    t = _col(text)
    minutes = F.regexp_extract(t, _LAP, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, _LAP, 2).try_cast("bigint")
    millis = F.regexp_extract(t, _LAP, 3).try_cast("bigint")
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(t.rlike(_LAP), total.try_cast("int"))


def rescore(base: int, position: Column | str) -> Column:
    """``base - position``, the points a placing earns under a linear scale."""
    return F.lit(base) - _col(position)


def conform_types(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Cast and order ``df``'s columns to ``schema`` by name.

    Missing columns become typed NULLs. With ``strict`` the casts are ANSI casts that
    fail on bad values; otherwise ``try_cast`` turns them into NULL.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            c = c.cast(f.dataType) if strict else c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def audit_time(now: datetime | None = None) -> Column:
    """The load time: one value for the whole query, fixed when ``now`` is given."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def align_columns(df: DataFrame, by: str | Iterable[str], order: Iterable[str] | None = None) -> DataFrame:
    """Moves partition columns last, or selects ``order`` when a target table exists.

    Positional writers such as ``insertInto`` bind by place, so the input must be in
    the target's column order; equal types would otherwise swap silently.
    """
    if order is not None:
        return df.select(*order)
    keys = [by] if isinstance(by, str) else list(by)
    return df.select(*[c for c in df.columns if c not in keys], *keys)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
