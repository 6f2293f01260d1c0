"""Time conversions, calendar buckets and argument parsing (all UTC)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpulse.schemas import GRAINS

# Epoch milliseconds of 0001-01-01 and 10000-01-01 UTC: the timestamp range.
MIN_EPOCH_MS = -62135596800000
END_EPOCH_MS = 253402300800000

# ISO-8601 request arguments: date, 'T', time with 1-6 fraction digits and an
# offset of Z, +HHMM, -HHMM, +HH:MM or -HH:MM.
ISO_TIME_BODY = (r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                 r"\.[0-9]{1,6})(Z|[+-][0-9]{2}:?[0-9]{2})")
# The same pattern anchored for Spark's (Java) regular expressions.
ISO_TIME = r"\A" + ISO_TIME_BODY + r"\z"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    return grain


def epoch_ms_to_time(ms: Column) -> Column:
    """UTC instant of an epoch-millisecond count; null outside years 1-9999."""
    in_range = (ms >= MIN_EPOCH_MS) & (ms < END_EPOCH_MS)
    return F.when(in_range, F.timestamp_millis(ms))


def bucket_start(ts: Column, grain: str) -> Column:
    """Start of the calendar period of ``grain`` holding ``ts``.

    Weeks start on Monday.  Needs the session time zone to be UTC.
    """
    return F.date_trunc(check_grain(grain), ts)


def grain_buckets(ts: Column, grains=GRAINS) -> Column:
    """Array of (frequency, recorded_time) for each grain, to ``inline``."""
    return F.array(*[
        F.struct(F.lit(g).alias("frequency"),
                 bucket_start(ts, g).alias("recorded_time"))
        for g in grains])


def iso_time(text: Column) -> Column:
    """Parse an ISO-8601 argument to a UTC instant; null if malformed.

    The local time is read as UTC and the offset, up to 99:59 with or without
    a colon, is taken off.  Invalid dates such as month 13 give null.
    """
    local = F.try_to_timestamp(F.concat(F.regexp_extract(text, ISO_TIME, 1), F.lit("Z")), F.lit(ISO_TIME_FORMAT))
    zone = F.regexp_replace(F.regexp_extract(text, ISO_TIME, 2), ":", "")
    minutes = F.coalesce(zone.substr(2, 2).try_cast("int") * 60 + zone.substr(4, 2).try_cast("int"), F.lit(0))
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.when(text.rlike(ISO_TIME), local - F.make_dt_interval(mins=ahead))


def parse_iso_argument(text: str | None) -> dt.datetime:
    """Driver-side parse of one range argument, same rules as ``iso_time``.

    Returns a naive UTC datetime; raises ``ValueError`` when absent or
    malformed.
    """
    match = re.fullmatch(ISO_TIME_BODY, text or "")
    if match is None:
        raise ValueError(f"malformed time argument {text!r}")
    head, zone = match.groups()
    local = dt.datetime.fromisoformat(head.split(".")[0]) + dt.timedelta(
        microseconds=int(head.split(".")[1].ljust(6, "0")))
    digits = zone[1:].replace(":", "")
    if not digits:
        return local
    offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return local + offset if zone[0] == "-" else local - offset


def check_range(start: str | None, end: str | None):
    """Both range ends are required and ordered; returns UTC datetimes."""
    if not start or not end:
        raise ValueError("both start and end are required")
    lo, hi = parse_iso_argument(start), parse_iso_argument(end)
    if hi < lo:
        raise ValueError("end is before start")
    return lo, hi


def archive_folder(ts: Column) -> Column:
    """Unpadded ``year/month/day`` folder of the UTC date of ``ts``."""
    return F.concat_ws("/", F.year(ts), F.month(ts), F.dayofmonth(ts))
