"""Time parsing and rendering expressions.

Every reader validates the exact text form with a regular expression
first and then converts with a ``try_`` function, so bad input becomes
null instead of failing the task under ANSI mode. All results are
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _instant(text: Column) -> Column:
    """ISO-8601 text that carries its own zone to a timestamp, else null."""
    return text.try_cast("timestamp")


def rfc3339_instant(col: Column) -> Column:
    """RFC 3339 date-time with ``T``, up to 9 fraction digits (truncated
    to microseconds) and ``Z`` or an offset; anything else gives null."""
    ok = col.rlike("\\A" + _DATE + "T" + _TIME + "(?:\\.[0-9]{1,9})?" + _ZONE + "\\z")
    return F.when(ok, _instant(col))


def millis_instant(col: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.S{1,3}`` plus ``Z`` or ``±hh:mm``, with no
    other text; impossible dates give null. ``.5`` means 500 ms."""
    ok = col.rlike("\\A" + _DATE + "T" + _TIME + "\\.[0-9]{1,3}" + _ZONE + "\\z")
    return F.when(ok, _instant(col))


def wall_clock_in_zone(wall_utc: Column, zone: str) -> Column:
    """Turn a wall-clock time read as if it were UTC into the instant it
    names in ``zone``."""
    return F.to_utc_timestamp(wall_utc, zone)


def render_millis(ts: Column, zone: str = "UTC") -> Column:
    """Render an instant as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` in ``zone``,
    followed by ``Z`` for UTC or by the zone's ``±hh:mm`` offset."""
    wall = F.from_utc_timestamp(ts, zone)
    # from the count of milliseconds, as date_format would go through the session zone and its clock changes
    ms = F.pmod(F.unix_millis(wall), F.lit(86_400_000))
    two = lambda unit, size: F.lpad(F.floor(ms / unit % size).cast("string"), 2, "0")
    clock = F.concat(two(3_600_000, 24), F.lit(":"), two(60_000, 60), F.lit(":"), two(1000, 60), F.lit("."), F.lpad((ms % 1000).cast("string"), 3, "0"))
    body = F.concat(utc_date(wall).cast("string"), F.lit("T"), clock)
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.concat(body, F.lit("Z"))
    offset_min = ((F.unix_micros(wall) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(offset_min)
    return F.concat(body, sign, F.format_string("%02d:%02d", (a / 60).cast("int"), a % 60))


def tracking_instant(col: Column, zone: str = "Europe/Paris") -> Column:
    """Parcel scan time: ``yyyy-MM-ddTHH:mm:ss`` or ``dd/MM/yyyy HH:mm`` as
    local time in ``zone``; a trailing ``Z`` or ``±hh:mm`` wins. Other
    forms give null."""
    iso = "\\A(" + _DATE + "T" + _TIME + ")(" + _ZONE + ")?\\z"
    dmy = "\\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})(" + _ZONE + ")?\\z"
    iso_wall = F.regexp_extract(col, iso, 1)
    iso_zone = F.regexp_extract(col, iso, 2)
    dmy_wall = F.concat_ws(
        "",
        F.regexp_extract(col, dmy, 3), F.lit("-"),
        F.regexp_extract(col, dmy, 2), F.lit("-"),
        F.regexp_extract(col, dmy, 1), F.lit("T"),
        F.regexp_extract(col, dmy, 4), F.lit(":00"),
    )
    dmy_zone = F.regexp_extract(col, dmy, 5)
    wall = F.when(col.rlike(iso), iso_wall).when(col.rlike(dmy), dmy_wall)
    zone_text = F.when(col.rlike(iso), iso_zone).when(col.rlike(dmy), dmy_zone)
    return (
        F.when(wall.isNull(), F.lit(None).cast("timestamp"))
        .when(zone_text != "", _instant(F.concat(wall, zone_text)))
        .otherwise(wall_clock_in_zone(_instant(F.concat(wall, F.lit("Z"))), zone))
    )


def navigation_instant(col: Column) -> Column:
    """Navigation event time: ISO with ``Z`` or an offset, ``yyyy-MM-dd
    HH:mm:ss`` as UTC, or a date alone as midnight UTC; else null."""
    iso = "\\A" + _DATE + "T" + _TIME + "(?:\\.[0-9]+)?" + _ZONE + "\\z"
    spaced = "\\A" + _DATE + " " + _TIME + "(?:\\.[0-9]+)?\\z"
    day = "\\A" + _DATE + "\\z"
    return (
        F.when(col.rlike(iso), _instant(col))
        .when(col.rlike(spaced), _instant(F.concat(F.regexp_replace(col, " ", "T"), F.lit("Z"))))
        .when(col.rlike(day), _instant(F.concat(col, F.lit("T00:00:00Z"))))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
