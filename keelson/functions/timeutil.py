"""UTC time helpers that do not depend on the session time zone.

Dates, hours and stamps are computed from microseconds since the epoch, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(text: str) -> datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` as a UTC instant."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    if isinstance(value, str):
        value = utc(value)
    return F.timestamp_micros(F.lit(int(value.timestamp() * MICROS_PER_SECOND)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_stamp(ts: Column | str) -> Column:
    """Compact UTC stamp ``yyyyMMdd'T'HHmmss'Z'`` of a timestamp."""
    micros = F.unix_micros(_col(ts))
    secs_of_day = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_SECOND)
    hh = F.lpad(F.floor(secs_of_day / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("T"), hh, mm, ss, F.lit("Z"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def plus_seconds(ts: Column | str, seconds: int | float) -> Column:
    """A timestamp moved by a fixed number of seconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds * MICROS_PER_SECOND)))
