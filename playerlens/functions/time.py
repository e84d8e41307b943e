"""Business-time expressions.

A business day starts at 08:00 device time: its date is the date of the event time minus
the offset. Range filters are written on the raw timestamp so that Parquet scans can skip
row groups; the shifted value is only computed for rows that survive the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerlens.schema import BUSINESS_DAY_OFFSET_HOURS


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO string or a date and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: str | dt.date) -> Column:
    """A typed DATE literal."""
    return F.lit(as_date(value))


def ntz_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with zone-less columns push down to the scan."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def business_start(day: str | dt.date, offset_hours: int = BUSINESS_DAY_OFFSET_HOURS) -> dt.datetime:
    """Wall-clock instant at which a business day starts."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(hours=offset_hours)


def shifted(ts: Column | str, offset_hours: int = BUSINESS_DAY_OFFSET_HOURS) -> Column:
    """Event time moved back by the business-day offset."""
    return F.timestamp_add("HOUR", F.lit(-offset_hours), F.col(ts) if isinstance(ts, str) else ts)


def business_day(ts: Column | str = "event_time", offset_hours: int = BUSINESS_DAY_OFFSET_HOURS) -> Column:
    """Date of the event time minus the offset."""
    return F.to_date(shifted(ts, offset_hours))


def business_hour(ts: Column | str = "event_time", offset_hours: int = BUSINESS_DAY_OFFSET_HOURS) -> Column:
    """Hour 0-23 of the shifted time."""
    return F.hour(shifted(ts, offset_hours))


def business_days_between(first: str | dt.date, last: str | dt.date, ts: str = "event_time",
                          offset_hours: int = BUSINESS_DAY_OFFSET_HOURS) -> Column:
    """Predicate on the raw time: the business day lies in [first, last]."""
    lo = business_start(first, offset_hours)
    hi = business_start(as_date(last) + dt.timedelta(days=1), offset_hours)
    return (F.col(ts) >= ntz_lit(lo)) & (F.col(ts) < ntz_lit(hi))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col)


def week_monday(day: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding a date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_sub(F.next_day(col, "Mon"), 7)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def yyyymm(day: Column) -> Column:
    """Month of a date as the number yyyyMM."""
    return (F.year(day) * 100 + F.month(day)).cast("bigint")


def train_window_start(month: Column, months_back: int = 10) -> Column:
    """First day of the month `months_back` before a month start."""
    return F.add_months(F.trunc(month, "month"), -months_back)


def train_window_end(month: Column, months_back: int = 7) -> Column:
    """Last day of the month `months_back` before a month start."""
    return F.last_day(F.add_months(F.trunc(month, "month"), -months_back))


def local_time_millis(day: Column, hour: int, zone: str) -> Column:
    """Epoch milliseconds of a date at a given hour in a fixed zone such as '+08:00'."""
    ts = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0),
                          F.lit(0).cast("decimal(16,6)"), F.lit(zone))
    return F.unix_millis(ts)
