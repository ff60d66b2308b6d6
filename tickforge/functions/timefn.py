"""Time functions that do not depend on the session time zone.

Wall-clock values are ``TIMESTAMP_NTZ``: an epoch is first placed on the UTC
wall clock by adding seconds to the NTZ epoch, then shifted with
``convert_timezone``.  Epochs outside years 1 to 9999 become null instead of
failing the query.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of years 1 to 9999, as epoch seconds (UTC).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch_seconds(seconds) -> Column:
    return _col(seconds).between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def from_epoch(value, unit: str = "seconds") -> Column:
    """Epoch seconds or milliseconds -> instant (TIMESTAMP); null outside years 1 to 9999."""
    v = _col(value)
    if unit == "seconds":
        return F.when(valid_epoch_seconds(v), F.timestamp_seconds(v))
    if unit == "millis":
        ok = v.between(F.lit(MIN_EPOCH_SECONDS * 1000), F.lit(MAX_EPOCH_SECONDS * 1000 + 999))
        return F.when(ok, F.timestamp_millis(v))
    raise ValueError(f"unknown epoch unit {unit!r}")


def utc_wall_clock(seconds) -> Column:
    """Epoch seconds -> UTC wall clock as TIMESTAMP_NTZ; null outside years 1 to 9999."""
    s = _col(seconds)
    return F.when(valid_epoch_seconds(s), F.timestamp_add("SECOND", s, F.expr(_NTZ_EPOCH)))


def instant_wall_clock(instant) -> Column:
    """Instant (TIMESTAMP) -> UTC wall clock as TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_NTZ_EPOCH))


def to_local(seconds, zone: str) -> Column:
    """Epoch seconds -> wall clock in ``zone`` (TIMESTAMP_NTZ), daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(seconds))


def instant_to_local(instant, zone: str) -> Column:
    """Instant -> wall clock in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant_wall_clock(instant))


def trade_date(wall_clock, offset: int = 0) -> Column:
    """Calendar date of a wall-clock time, optionally shifted by ``offset`` days."""
    d = F.to_date(_col(wall_clock))
    return d if offset == 0 else F.date_add(d, offset)


def iso_utc_text(instant) -> Column:
    """ISO 8601 text with microseconds and a +00:00 offset, e.g. 2026-05-01T00:00:00.000000+00:00."""
    wall = instant_wall_clock(instant)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def timestamp_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of any time zone setting."""
    if value.tzinfo is None:
        raise ValueError("pass a time-zone aware datetime")
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value: _dt.datetime) -> int:
    """Microseconds since the epoch of an aware datetime, computed exactly."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (value - epoch) // _dt.timedelta(microseconds=1)


def audit_time(now: _dt.datetime | None = None) -> Column:
    """Processing time stamp: ``now`` if given, else the query's current_timestamp()."""
    return F.current_timestamp() if now is None else timestamp_literal(now)


def utcnow() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)
