"""Time expressions that do not depend on the session time zone.

All bucketing works on microseconds since the epoch, so UTC days, hour windows
and the stored text forms come out the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_number(ts: Column | str, seconds: int) -> Column:
    """Number of the ``seconds``-wide epoch-aligned bucket that holds ``ts``."""
    m = F.unix_micros(_c(ts))
    step = seconds * MICROS_PER_SECOND
    return ((m - F.pmod(m, F.lit(step))) / F.lit(step)).cast("long")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of ``ts`` in UTC."""
    return bucket_number(ts, 86_400)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Latest epoch-aligned multiple of ``seconds`` not after ``ts``."""
    m = F.unix_micros(_c(ts))
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def ceil_ts(ts: Column | str, seconds: int) -> Column:
    """Earliest epoch-aligned multiple of ``seconds`` not before ``ts``."""
    m = F.unix_micros(_c(ts))
    step = seconds * MICROS_PER_SECOND
    r = F.pmod(m, F.lit(step))
    return F.timestamp_micros(F.when(r == 0, m).otherwise(m - r + F.lit(step)))


def iso_text(ts: Column | str, sep: str = "T", offset: str = "+0000") -> Column:
    """``ts`` in UTC as ``YYYY-MM-DD<sep>HH:MM:SS.ffffff<offset>``, always six fraction digits."""
    m = F.unix_micros(_c(ts))
    day = F.date_from_unix_date(utc_day_number(ts).cast("int"))
    in_day = F.pmod(m, F.lit(MICROS_PER_DAY))
    secs = (in_day / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(sep),
        F.format_string(
            "%02d:%02d:%02d.%06d",
            (secs / 3600).cast("long"),
            (F.pmod(secs, F.lit(3600)) / 60).cast("long"),
            F.pmod(secs, F.lit(60)),
            F.pmod(in_day, F.lit(MICROS_PER_SECOND)),
        ),
        F.lit(offset),
    )


# Stored time texts: ISO date, 'T' or one space, time with an optional 1-6 digit
# fraction, and a UTC offset written +00:00 or +0000.
ISO_UTC_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(\+00:00|\+0000)\z"
)


def parse_utc_text(text: Column | str) -> Column:
    """Parse the stored UTC time texts; NULL for anything malformed or impossible."""
    t = _c(text)
    ok = t.rlike(ISO_UTC_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_UTC_PATTERN, i)

    frac = F.rpad(part(8), 6, "0")
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(8,6)")
    made = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    return F.when(ok & (part(6).cast("int") < 60), made)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``; NULL if one is missing."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3600.0 * MICROS_PER_SECOND)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def day_micros(day: Column) -> Column:
    """Microseconds since the epoch at which a UTC date begins."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
