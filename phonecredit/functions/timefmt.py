"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonecredit.constants import DATETIME_FORMAT

_MICROS_PER_DAY = 86_400_000_000
# year-month-day hour:minute:second with one- or two-digit fields and a
# four-digit year.
DATETIME_TEXT_REGEX = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def ntz_epoch_micros(ntz: Column | str) -> Column:
    """Microseconds since the epoch of a zoneless time read as UTC wall clock."""
    t = F.col(ntz) if isinstance(ntz, str) else ntz
    day_micros = F.unix_date(F.to_date(t)).cast("long") * F.lit(_MICROS_PER_DAY)
    secs = F.hour(t) * 3600 + F.minute(t) * 60
    frac = F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)
    return day_micros + secs.cast("long") * F.lit(1_000_000) + frac.cast("long")


def checked_ntz(year: Column, month: Column, day: Column,
                hour: Column, minute: Column, second: Column) -> Column:
    """A zoneless time from parts, or null unless they form a real time with
    year 1-9999, hour 0-23 and minute and second 0-59."""
    in_range = (year.between(1, 9999) & hour.between(0, 23)
                & minute.between(0, 59) & second.between(0, 59))
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_datetime_text(text: Column) -> Column:
    """Parse ``y-M-d H:m:s`` text (one- or two-digit fields) into a zoneless time."""
    parts = [F.regexp_extract(text, DATETIME_TEXT_REGEX, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(DATETIME_TEXT_REGEX), checked_ntz(*parts))


def format_datetime(ntz: Column) -> Column:
    """A zoneless time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ntz, DATETIME_FORMAT)
