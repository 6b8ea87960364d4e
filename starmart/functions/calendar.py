"""Calendar arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_MONTH_OF_SEASON = 7


def date_id(date: Column | dt.date) -> Column:
    """Convert a date to an integer yyyyMMdd date key."""
    date = F.lit(date)
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def date_from_id(date_key: Column) -> Column:
    """Convert an integer yyyyMMdd date key to a date. Inverse of `date_id`."""
    return F.make_date(
        (date_key / 10000).cast("int"),
        (date_key / 100).cast("int") % 100,
        date_key % 100,
    )


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(date) + 1


def season_of(date: Column) -> Column:
    """Return the start year of the season containing `date`."""
    return F.year(date) - (F.month(date) < FIRST_MONTH_OF_SEASON).cast("int")


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """Truncate a TIMESTAMP_NTZ to a multiple of `minutes` past the hour."""
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        minute - minute % minutes,
        F.lit(0),
    )
