"""Time bucketing that does not depend on the session time zone.

Timestamps are UTC instants. Buckets (minute, hour, 5 seconds) are computed on
epoch microseconds, and the business calendar (day, month, hour of day) is the
instant shifted by a fixed offset, UTC+8 by default. All of it stays inside
whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_OFFSET_HOURS = 8
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch."""
    step = seconds * US_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def minute_of(ts: Column | str) -> Column:
    """Floor an instant to its minute."""
    return floor_ts(ts, 60)


def hour_of(ts: Column | str) -> Column:
    """Floor an instant to its hour."""
    return floor_ts(ts, 3600)


def local_date(ts: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in a fixed-offset zone (UTC+8 by default)."""
    us = F.unix_micros(_col(ts)) + F.lit(offset_hours * US_PER_HOUR)
    return F.date_from_unix_date(F.floor(us / F.lit(US_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """Hour of day (0-23) of an instant in a fixed-offset zone."""
    us = F.unix_micros(_col(ts)) + F.lit(offset_hours * US_PER_HOUR)
    return F.pmod(F.floor(us / F.lit(US_PER_HOUR)), F.lit(24)).cast("int")


def month_of_date(d: Column | str) -> Column:
    """``yyyy-MM`` of a date column."""
    d = _col(d)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant."""
    return F.unix_millis(_col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of an instant."""
    return F.unix_seconds(_col(ts))


def local_instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
                  offset_hours: int = BUSINESS_OFFSET_HOURS) -> dt.datetime:
    """A business-calendar wall time as an aware UTC datetime."""
    zone = dt.timezone(dt.timedelta(hours=offset_hours))
    return dt.datetime(year, month, day, hour, minute, tzinfo=zone).astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    us = int(value.timestamp() * US_PER_SECOND)
    return F.timestamp_micros(F.lit(us))


def local_stamp(ts: Column | str, fmt: str = "yyyyMMddHHmmss",
                offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """An instant's wall time in a fixed-offset zone as digits, whatever the session zone.

    ``fmt`` is ``yyyyMMddHHmmss`` (to the second) or ``yyyyMMddHHmm`` (to the minute).
    """
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_hours * 3600)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    hh, mm, ss = (sod / 3600).cast("int"), (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60))
    if fmt == "yyyyMMddHHmmss":
        clock = F.format_string("%02d%02d%02d", hh, mm, ss.cast("int"))
    elif fmt == "yyyyMMddHHmm":
        clock = F.format_string("%02d%02d", hh, mm)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return F.concat(F.date_format(day, "yyyyMMdd"), clock)


def parse_local_stamp(text: Column | str, fmt: str = "yyyyMMddHHmm",
                      offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """The instant of a fixed-offset wall-time string of digits (null when it does not parse).

    ``fmt`` is ``yyyyMMddHHmm`` or ``yyyyMMddHHmmss``; the zone is explicit, so
    the result does not depend on the session zone.
    """
    t = _col(text)
    if fmt not in ("yyyyMMddHHmm", "yyyyMMddHHmmss"):
        raise ValueError(f"unsupported format: {fmt}")

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("int")
    secs = part(13, 2) if fmt.endswith("ss") else F.lit(0)
    sign = "+" if offset_hours >= 0 else "-"
    zone = F.lit(f"{sign}{abs(offset_hours):02d}:00")
    ok = t.rlike("^[0-9]{%d}$" % len(fmt))
    return F.when(ok, F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                           secs.cast("decimal(16,6)"), zone))


#: Epoch milliseconds of the years 1 to 9999, all that a timestamp column can hold.
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def epoch_millis(value: Column) -> Column:
    """Text of epoch milliseconds as a timestamp; null when it is no number or beyond any calendar year."""
    ms = value.try_cast("bigint")
    return F.when(ms.between(FIRST_MILLI, LAST_MILLI), F.timestamp_millis(F.when(ms.between(FIRST_MILLI, LAST_MILLI), ms)))
