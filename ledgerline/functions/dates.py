"""Date and time expressions that do not depend on the session time zone.

Days are computed from epoch microseconds, so a job gives the same UTC days
whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def yyyymm(day) -> Column:
    """``yyyyMM`` text of a date."""
    return F.date_format(col_(day), "yyyyMM")


def date_lit(d: dt.date | str | Column) -> Column:
    """A date literal. A column stays as it is, for jobs in which each row has its own date."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def ts_lit(t: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def age_days(as_of: dt.date | str, day) -> Column:
    """Whole days from ``day`` to ``as_of`` (positive for the past)."""
    return F.datediff(date_lit(as_of), col_(day))


def months_before(as_of: dt.date | str, months: int) -> Column:
    return F.add_months(date_lit(as_of), -months)


def date_epoch_millis(day) -> Column:
    """Milliseconds since the epoch of a date at UTC midnight."""
    return F.unix_date(col_(day)).cast("long") * F.lit(MILLIS_PER_DAY)
