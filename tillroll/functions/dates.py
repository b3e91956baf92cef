"""Date and time expressions: yyyymmdd keys, calendar parts, Monday-based weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The integer yyyymmdd of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_valid_date_key(k: Column) -> Column:
    """True when an integer yyyymmdd names a real calendar date (false for NULL)."""
    y = (k / 10000).cast("int")
    m = ((k / 100).cast("int") % 100)
    d = k % 100
    first = F.make_date(y, F.lit(1), F.lit(1))
    month_ok = (m >= 1) & (m <= 12) & (y >= 1) & (y <= 9999)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.coalesce(
        F.when(month_ok & first.isNotNull(), (d >= 1) & (d <= last_day)).otherwise(F.lit(False)),
        F.lit(False),
    )


def date_of_key(k: Column) -> Column:
    """The date named by an integer yyyymmdd key; NULL when it is not a calendar date."""
    y = (k / 10000).cast("int")
    m = ((k / 100).cast("int") % 100)
    d = k % 100
    return F.when(is_valid_date_key(k), F.make_date(y, m, d))


def monday_week_number(d: Column) -> Column:
    """Week of the year with weeks starting on Monday; days before the first Monday are 0.

    Equals ``strftime('%W')``: (day of year + 6 - days since Monday) div 7.
    """
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The ten date-dimension columns derived from one date column."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        monday_week_number(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def full_date_text(text: Column) -> Column:
    """Text that begins with a year, month and day; NULL for any other, such as a year or a time alone."""
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text)


def calendar_date(text: Column) -> Column:
    """The date that the whole text names as year-month-day, with one or two digits for month and day; else NULL."""
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"), text).try_cast("date")


def utc_wall_time(text: Column) -> Column:
    """Parse ISO-like text into UTC wall-clock time; offsets are applied, no zone means UTC.

    Unparseable text gives NULL. Relies on the session time zone being UTC.
    """
    return F.try_to_timestamp(full_date_text(text)).cast("timestamp_ntz")
