"""UTC calendar arithmetic on epoch microseconds.

``date_trunc`` and ``date_format`` follow the session time zone; these
expressions do not, so an hour bucket is the same instant in every session.
All are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, unit: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``unit``."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(unit))


def utc_hour(ts) -> Column:
    """Start of the UTC hour containing ``ts``; hh:00:00 belongs to hh."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))


def utc_date(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    days = (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds; NULL if either is NULL."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def format_utc_minute(ts) -> Column:
    """``ts`` in UTC as 'YYYY-MM-DD HH:MM' (24-hour clock, zero padded)."""
    us = F.unix_micros(_col(ts))
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    hour = (in_day / F.lit(MICROS_PER_HOUR)).cast("int")
    minute = (F.pmod(us, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"))
