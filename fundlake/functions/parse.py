"""Lenient parsing of landed text: numbers, dates in several layouts, packed date-times.

Extracts carry numbers with thousands separators, currency signs and
accounting negatives, dates day-first or as ``yyyyMMdd`` text, and legacy
systems store a date as an integer ``yyyyMMdd`` next to a time as an integer
``HHmmssff`` (hundredths).  Each helper is a built-in expression that gives
NULL where the text cannot be read, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts tried in order by to_date_lenient.
DATE_LAYOUTS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "d/M/yyyy", "dd-MM-yyyy", "yyyyMMdd"]


def to_number(c: Column, scale: int = 4) -> Column:
    """Text to ``decimal(19, scale)``: spaces, ``$`` and thousands commas dropped,
    ``(12.50)`` read as -12.50; unreadable text is NULL."""
    t = F.regexp_replace(F.trim(c.cast("string")), r"[\s$,]", "")
    neg = t.rlike(r"^\(.*\)$")
    t = F.regexp_replace(t, r"^\((.*)\)$", "$1")
    v = t.try_cast(f"decimal(19,{scale})")
    return F.when(neg, -v).otherwise(v)


def to_date_lenient(c: Column, layouts: Sequence[str] = tuple(DATE_LAYOUTS)) -> Column:
    """The first layout that reads the trimmed text, as a date; else NULL."""
    t = F.trim(c.cast("string"))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(fmt))) for fmt in layouts])


def packed_datetime(date_int: Column, time_int: Column | None = None) -> Column:
    """A timestamp from an integer ``yyyyMMdd`` date and an optional ``HHmmssff`` time.

    Zero or NULL dates are NULL; a NULL time means midnight.
    """
    d = F.when(date_int > 0, F.to_date(F.try_to_timestamp(date_int.cast("string"), F.lit("yyyyMMdd"))))
    if time_int is None:
        return d.cast("timestamp_ntz")
    t = F.coalesce(time_int.cast("long"), F.lit(0))
    hh, mm = F.floor(t / 1_000_000), F.floor(t / 10_000) % 100
    secs = (F.floor(t / 100) % 100) + (t % 100) / 100
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, secs.cast("decimal(8,6)"))
