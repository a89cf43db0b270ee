"""UTC calendar days of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(F.unix_seconds(_c(ts)) / _DAY)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_add(F.lit("1970-01-01").cast("date"), utc_day_number(ts).cast("int"))


def utc_day_start(ts, plus_days: int = 0) -> Column:
    """Midnight UTC opening the timestamp's day, moved by ``plus_days`` days."""
    return F.timestamp_seconds((utc_day_number(ts) + plus_days) * _DAY)
