"""Date and time expressions (all native Column expressions, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_start(x: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(x)), "month")


def as_ntz(x: Column) -> Column:
    """A date (or timestamp) as a timestamp without time zone."""
    return x.cast("timestamp_ntz")


def add_months_ntz(x: Column | str, n: int | Column) -> Column:
    """``x`` plus ``n`` months, kept as timestamp_ntz (time of day dropped)."""
    return as_ntz(F.add_months(F.to_date(_c(x)), n))


def fiscal_offset(start_month: int = 7) -> int:
    return (13 - start_month) % 12


def fiscal_year(x: Column | str, start_month: int = 7) -> Column:
    """Fiscal year named for the calendar year it ends in (July start by default)."""
    return F.year(F.add_months(F.to_date(_c(x)), fiscal_offset(start_month)))


def fiscal_period(x: Column | str, start_month: int = 7) -> Column:
    """Period 1..12 within the fiscal year; the start month is period 1."""
    return F.month(F.add_months(F.to_date(_c(x)), fiscal_offset(start_month)))


def period_key(x: Column | str, start_month: int = 7) -> Column:
    """``fiscal_year * 100 + period``, e.g. 202501 for July 2024."""
    return fiscal_year(x, start_month) * 100 + fiscal_period(x, start_month)


def period_key_to_month(key: Column | str, start_month: int = 7) -> Column:
    """Inverse of :func:`period_key`: the first day of that calendar month."""
    k = _c(key)
    fy, per = (k / 100).cast("int"), (k % 100).cast("int")
    return F.add_months(F.make_date(fy, F.lit(1), F.lit(1)), per - 1 - fiscal_offset(start_month))


def week_ending(x: Column | str, day: str = "Sun") -> Column:
    """The given weekday on or after the date (a date on that weekday maps to itself)."""
    return F.next_day(F.date_sub(F.to_date(_c(x)), 1), day)


def completed_years(start: Column | str, end: Column | str, rule: str = "anniversary") -> Column:
    """Completed years from ``start`` to ``end`` (dates; time of day ignored).

    ``anniversary``: the birthday is reached when ``add_months(start, 12 * n)``
    is on or before ``end`` - someone born on 29 February reaches it on 28
    February of a common year.  ``month_day``: reached when (month, day) of
    ``end`` is not before that of ``start`` - 29 February births reach it on
    1 March.
    """
    s, e = F.to_date(_c(start)), F.to_date(_c(end))
    years = F.year(e) - F.year(s)
    if rule == "anniversary":
        before = F.add_months(s, years * 12) > e
    elif rule == "month_day":
        before = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def year_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed (SQL ``DATEDIFF(year, ...)``)."""
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(F.to_timestamp(_c(end))) - F.unix_micros(F.to_timestamp(_c(start)))) / 1e6


def format_duration(seconds: Column | str) -> Column:
    """Whole seconds as ``'3d 2h 15m 10s'``, omitting zero parts; ``'0s'`` for zero."""
    s = F.floor(_c(seconds)).cast("long")
    d, h = F.floor(s / 86400), F.floor((s % 86400) / 3600)
    m, sec = F.floor((s % 3600) / 60), s % 60

    def part(v: Column, unit: str) -> Column:
        return F.when(v > 0, F.concat(v.cast("string"), F.lit(unit)))

    text = F.concat_ws(" ", part(d, "d"), part(h, "h"), part(m, "m"), part(sec, "s"))
    return F.when(s.isNull(), F.lit(None).cast("string")).when(text == "", F.lit("0s")).otherwise(text)


def format_clock(seconds: Column | str) -> Column:
    """Seconds as ``HH:mm:ss``, hours allowed beyond 24."""
    s = F.floor(_c(seconds)).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def to_local(ts: Column | str, zone: str = "Australia/Sydney") -> Column:
    """A UTC wall-clock timestamp converted to local time in ``zone`` (DST aware)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz"))
