"""Calendar bucketing of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant (epoch arithmetic, so the
    session's ``spark.sql.session.timeZone`` does not shift it)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """The first instant (00:00 UTC on day 1) of the UTC calendar month of an instant."""
    first_day = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first_day).cast("long") * SECONDS_PER_DAY)
