"""Audit timestamps.

Every written row carries the time of the statement that wrote it.  Jobs take
that time as a parameter so that a whole run stamps one value and a rerun with
the same time reproduces the same tables.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(at: datetime | None) -> datetime:
    """The given instant as an aware UTC datetime; naive values are read as UTC."""
    if at is None:
        return datetime.now(timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc)


def timestamp_value(at: datetime | None) -> Column:
    """A timestamp literal for ``at`` (now when None)."""
    return F.lit(as_utc(at)).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
