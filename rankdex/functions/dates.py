"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever spark.sql.session.timeZone says."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def midnight_utc(d: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * _MICROS_PER_DAY)


def month_of(d: Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")
