"""GTFS time-of-day and epoch conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"


def _part(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_WHOLE), trimmed.try_cast("bigint"))


def gtfs_time_seconds(text: Column) -> Column:
    """``H:MM:SS`` to seconds after the service day's midnight.

    Hours may pass 23 (``25:15:35`` is 90935).  The minute is the second
    ``:``-separated part and the second is the last part, so ``08:05`` counts
    its minutes twice (29105).  NULL when the text is NULL or any part is not
    a whole number.
    """
    hour = _part(F.substring_index(text, ":", 1))
    minute = _part(F.substring_index(F.substring_index(text, ":", 2), ":", -1))
    second = _part(F.substring_index(text, ":", -1))
    return hour * 3600 + minute * 60 + second


def service_midnight(yyyymmdd: Column) -> Column:
    """Midnight of a ``yyyyMMdd`` service date as wall-clock time."""
    return F.try_to_date(yyyymmdd, "yyyyMMdd").cast("timestamp_ntz")


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def scheduled_arrival(start_date: Column, seconds: Column) -> Column:
    """Service-date midnight plus seconds; NULL when either is NULL."""
    return add_seconds(service_midnight(start_date), seconds)


def epoch_to_local(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """POSIX seconds as wall-clock time in ``tz``."""
    utc = add_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), epoch_seconds)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def instant_to_local(ts: Column, session_tz: str, tz: str = "UTC") -> Column:
    """A TIMESTAMP instant as wall-clock time in ``tz``.

    ``session_tz`` is the session time zone the cast to TIMESTAMP_NTZ uses.
    """
    wall = ts.cast("timestamp_ntz")
    if session_tz == tz:
        return wall
    return F.convert_timezone(F.lit(session_tz), F.lit(tz), wall)


def utc_hour(ts: Column) -> Column:
    """The UTC hour of an instant, truncated, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
