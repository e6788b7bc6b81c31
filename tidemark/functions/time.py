"""Time column functions: local wall-clock text, epoch windows, zone display.

All arithmetic is done on epoch microseconds so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time without zone: date, 'T', hours and minutes, optional
# seconds and fraction (the forms a local date-time parser accepts).
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

# Fixed offset of the order application's local times; no daylight saving.
ORDER_TIME_OFFSET = "-06:00"


def to_micros(delta: _dt.timedelta | int) -> int:
    """A duration as whole microseconds (ints are taken as milliseconds)."""
    if isinstance(delta, _dt.timedelta):
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return int(delta) * 1000


def is_iso_local(text: Column) -> Column:
    """Whether the text is an ISO local date-time that exists: 30 February does not."""
    return text.rlike(ISO_LOCAL_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def local_text_to_instant(text: Column, offset: str = ORDER_TIME_OFFSET) -> Column:
    """Read ISO local text at a fixed UTC offset as an absolute timestamp.

    Null for null text; null for text that is not an ISO local date-time.
    """
    return F.when(is_iso_local(text), F.concat(text, F.lit(offset)).try_cast("timestamp"))


def local_text_to_ntz(text: Column) -> Column:
    """ISO local text as a zone-less timestamp."""
    return F.when(is_iso_local(text), text.try_cast("timestamp_ntz"))


def window_start(ts: Column, size: _dt.timedelta | int) -> Column:
    """Start of the epoch-aligned window of ``size`` holding ``ts``."""
    us = to_micros(size)
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(us)))


def add_duration(ts: Column, delta: _dt.timedelta | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(to_micros(delta)))


def epoch_millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def wall_clock_in_zone(ts: Column, zone: str) -> Column:
    """The instant ``ts`` as zone-less wall-clock time in ``zone`` (DST applied)."""
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))
