"""Timestamp helpers. All times are TIMESTAMP_NTZ: no zone, microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(c) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_of(c) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def timestamp_ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text.

    ``F.lit(datetime)`` builds a zoned timestamp that shifts with the session
    time zone; going through ISO text keeps the wall-clock value exact to the
    microsecond.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
