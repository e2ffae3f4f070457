"""Event-time helpers that do not depend on the session time zone.

All day and hour boundaries are UTC. They are computed from microseconds since
the epoch, so a session configured for another zone still gets UTC results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000

# ISO-8601 instant with an explicit zone: Z or +hh:mm / -hh:mm, optional fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone to a timestamp; any other text gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, as a DATE."""
    us = F.unix_micros(_col(ts))
    days = (us - F.pmod(us, F.lit(_US_PER_DAY))) / F.lit(_US_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def iso_utc_millis(ts: Column | str) -> Column:
    """Render an instant as ISO-8601 UTC text with milliseconds and Z, e.g. 2026-03-02T00:00:22.287Z."""
    us = F.unix_micros(_col(ts))
    rem = F.pmod(us, F.lit(_US_PER_DAY))
    hh = F.floor(rem / 3_600_000_000)
    mm = F.floor(rem / 60_000_000) % 60
    ss = F.floor(rem / 1_000_000) % 60
    ms = F.floor(rem / 1_000) % 1000
    return F.when(
        us.isNotNull(),
        F.format_string("%sT%02d:%02d:%02d.%03dZ", utc_day(ts).cast("string"), hh, mm, ss, ms),
    )


def truncate_millis(ts: Column | str) -> Column:
    """Drop the sub-millisecond part of an instant."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def interval_micros(duration: str) -> int:
    """Microseconds of a duration such as '10 minutes' or '15 minutes'."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    factor = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": _US_PER_DAY,
    }[unit]
    return int(float(amount) * factor)
