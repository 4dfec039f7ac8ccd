"""Calendar parts of TIMESTAMP_NTZ wall-clock times.

All functions work on the wall clock as written: none of them depends on the
session time zone, and results that are timestamps stay TIMESTAMP_NTZ.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dow(c) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def weekend_flag(c) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), 1).otherwise(0).cast("int")


def hour_start(c) -> Column:
    """Start of the clock hour, kept as TIMESTAMP_NTZ."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_start(c) -> Column:
    """Midnight starting the day, as TIMESTAMP_NTZ."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def month_name(c) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_col(c), "MMMM")


def hour_slot_label(h) -> Column:
    """Label of the hour slot (h, (h + 1) % 24), such as '23:00 to 0:00'."""
    h = _col(h)
    return F.format_string("%d:00 to %d:00", h, F.pmod(h + 1, F.lit(24)))


def hours_between(start, end) -> Column:
    """Whole and fractional hours from start to end (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 3.6e9


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value) -> dt.datetime:
    """A parameter given as text or datetime, as a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
