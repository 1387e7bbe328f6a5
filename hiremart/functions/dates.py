"""Calendar expressions with SQL-warehouse semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the month, as a DATE (not a timestamp)."""
    return F.trunc(_c(col).cast("date"), "month")


def quarter_start(col: Column | str) -> Column:
    return F.trunc(_c(col).cast("date"), "quarter")


def year_start(col: Column | str) -> Column:
    return F.trunc(_c(col).cast("date"), "year")


def truncate_date(col: Column | str, unit: str) -> Column:
    """Start of the month, quarter or year containing ``col`` as a DATE."""
    return F.trunc(_c(col).cast("date"), unit)


def weekday_number(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def weekday_name(col: Column | str) -> Column:
    """English weekday name, 'Sunday' ... 'Saturday'."""
    return F.date_format(_c(col), "EEEE")


def date_parts(col: Column | str) -> dict[str, Column]:
    c = _c(col)
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "weekday": weekday_number(c),
    }


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    s, e = _c(start), _c(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def days_crossed(start: Column | str, end: Column | str) -> Column:
    return F.datediff(_c(end).cast("date"), _c(start).cast("date"))


def shift(col: Column | str, months: int = 0, days: int = 0, hours: int = 0) -> Column:
    """Add calendar months and days to a date or timestamp, keeping its time of day."""
    c = _c(col)
    if months:
        c = c + F.make_ym_interval(F.lit(0), F.lit(months))
    if days or hours:
        c = c + F.make_dt_interval(F.lit(days), F.lit(hours))
    return c


def quarter_name(col: Column | str) -> Column:
    """'Q1' ... 'Q4' for a date."""
    return F.concat(F.lit("Q"), F.quarter(_c(col)).cast("string"))


def year_quarter(col: Column | str) -> Column:
    """'2024-Q3' style label for a date."""
    c = _c(col)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), quarter_name(c))
