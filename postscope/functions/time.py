"""Calendar parts of epoch seconds, computed without depending on the session time zone.

Hour, date, month and year come from integer arithmetic on the epoch value and
``date_from_unix_date``, so the results are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP instant."""
    return F.timestamp_seconds(epoch_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds (floor division, correct before 1970 too)."""
    days = (epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Two-digit UTC hour of day, '00' to '23'."""
    hour = (F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_month(epoch_seconds: Column) -> Column:
    """Two-digit UTC month, '01' to '12'."""
    return F.lpad(F.month(utc_date(epoch_seconds)).cast("string"), 2, "0")


def utc_year(epoch_seconds: Column) -> Column:
    """Four-digit UTC year such as '2016'."""
    return F.lpad(F.year(utc_date(epoch_seconds)).cast("string"), 4, "0")


def year_bounds(year: int) -> tuple[int, int]:
    """Half-open epoch-second range [start, end) of a UTC calendar year."""
    import datetime as _dt

    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
    end = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc)
    return int(start.timestamp()), int(end.timestamp())
