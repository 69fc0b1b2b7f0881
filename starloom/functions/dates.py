"""Calendar expressions for the date dimension and the monthly mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date (or of a timestamp's date)."""
    day = _col(d).cast("date")
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date, as a date."""
    return F.date_trunc("week", _col(d).cast("date")).cast("date")


def month_key_hash(month: str | Column, label: str | Column) -> Column:
    """Lower-case hex MD5 of the month start as ``yyyy-MM-dd``, a pipe and the label.

    ``concat`` (not ``concat_ws``) so that a NULL label gives a NULL key instead of hiding it.
    """
    return F.md5(F.concat(F.date_format(_col(month), "yyyy-MM-dd"), F.lit("|"), _col(label)))


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar attributes of a date, in the date dimension's column order.

    The week is ISO-8601 while the year stays the calendar year, so 2022-01-01 is year 2022,
    week 52. Month and day names are full English names. Saturday and Sunday are the weekend.
    """
    day = _col(d).cast("date")
    return [
        date_key(day).alias("date_sk"),
        day.alias("full_date"),
        F.year(day).cast("smallint").alias("year"),
        F.quarter(day).cast("smallint").alias("quarter"),
        F.month(day).cast("smallint").alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).cast("smallint").alias("week_number"),
        F.dayofmonth(day).cast("smallint").alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    ]
