"""Clock times as integer seconds since midnight, and the half-hour slot grid.

Spark has no usable TIME type, so a time of day is an INT of seconds and is
written out as ``HH:MM:SS`` text. The operating day runs from 10:00 to 01:00 the
next morning in 30 half-hour slots: position 0 starts 10:00:00, position 29
starts 00:30:00 and ends 01:00:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.config import DEMAND

SLOT_SECONDS = 1800
DAY_SECONDS = 86400

# Lenient clock time: optional surrounding spaces, an optional leading date,
# H:MM or HH:MM:SS, and optional fractional seconds that are dropped.
_TIME_PATTERN = (
    r"^\s*(?:\d{4}-\d{2}-\d{2}[ T])?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\s*$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time(text: Column | str) -> Column:
    """Seconds since midnight of a lenient clock text, NULL when missing or unparsable.

    Hours must be 0-23 and minutes and seconds 0-59, so ``24:00:00`` fails.
    """
    t = _c(text)
    hit = t.rlike(_TIME_PATTERN)
    h = F.regexp_extract(t, _TIME_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, _TIME_PATTERN, 2).try_cast("int")
    s = F.coalesce(F.regexp_extract(t, _TIME_PATTERN, 3).try_cast("int"), F.lit(0))
    valid = hit & (h <= 23) & (m <= 59) & (s <= 59)
    lenient = F.when(valid, h * 3600 + m * 60 + s)
    # Fast path for the usual exact HH:MM:SS text: read as a time of the first day in UTC, no regular expression.
    exact = ((F.length(t) == 8) & (F.substring(t, 3, 1) == ":") & (F.substring(t, 6, 1) == ":")
             & F.substring(t, 8, 1).between("0", "9"))
    fast = F.unix_seconds(F.concat(F.lit("1970-01-01 "), t, F.lit("Z")).try_cast("timestamp")).cast("int")
    return F.coalesce(F.when(exact, fast), lenient).cast("int")


def operating_slot(seconds: Column) -> Column:
    """The half-hour slot start of a time inside the operating window, else NULL.

    ``seconds`` appears several times; within one projection whole-stage codegen
    evaluates the repeated subexpression once.
    """
    return F.when(in_operating_hours(seconds), slot_floor(seconds))


def time_failed(text: Column | str, seconds: Column) -> Column:
    """True only for a non-NULL text that did not parse; a missing time is not a failure."""
    return _c(text).isNotNull() & seconds.isNull()


def _clock(*parts: Column) -> Column:
    """Two digits for each part, joined by colons; takes a third of the time of ``format_string``."""
    digits = [F.lpad(part.cast("int").cast("string"), 2, "0") for part in parts]
    return F.concat(digits[0], *[x for d in digits[1:] for x in (F.lit(":"), d)])


def format_hms(seconds: Column) -> Column:
    return _clock(F.floor(seconds / 3600), F.floor((seconds % 3600) / 60), seconds % 60)


def read_hms(text: Column | str) -> Column:
    """Seconds since midnight of a text that :func:`format_hms` wrote; quicker than :func:`parse_time`."""
    hours, minutes, seconds = (F.substring(_c(text), start, 2).cast("int") for start in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def format_hm(seconds: Column) -> Column:
    return _clock(F.floor(seconds / 3600), F.floor((seconds % 3600) / 60))


def hour_of(seconds: Column) -> Column:
    return F.floor(seconds / 3600).cast("int")


def slot_floor(seconds: Column) -> Column:
    """The time floored to its half hour, in seconds."""
    return (seconds - seconds % SLOT_SECONDS).cast("int")


def in_operating_hours(seconds: Column) -> Column:
    """At or after opening or at or before closing; exactly 01:00:00 is kept (its own slot)."""
    return (seconds >= DEMAND.open_seconds) | (seconds <= DEMAND.close_seconds)


def slot_pos(seconds: Column) -> Column:
    """Grid position of a time: 10:00 is 0, 00:30 is 29; 01:00 maps to 30, off the grid."""
    return F.floor(F.pmod(seconds - DEMAND.open_seconds, F.lit(DAY_SECONDS)) / SLOT_SECONDS).cast("int")


def slot_start_seconds(pos: Column) -> Column:
    return F.pmod(pos * SLOT_SECONDS + DEMAND.open_seconds, F.lit(DAY_SECONDS)).cast("int")


def slot_end_hm(pos: Column) -> Column:
    """HH:MM at which position ``pos`` ends; position 29 ends at 01:00."""
    return format_hm(slot_start_seconds(pos + 1))


def on_grid(seconds: Column, slots: int = 30) -> Column:
    """True for a half-hour start inside the grid (10:00:00 to 00:30:00)."""
    return (seconds % SLOT_SECONDS == 0) & (slot_pos(seconds) < slots)


def day_of_week(date: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_c(date)) - 1).cast("int")


def slot_timestamp(date: Column | str, seconds: Column) -> Column:
    """Timestamp of a clock time on a business date; times before opening fall on the next day."""
    base = F.to_timestamp_ntz(F.date_format(_c(date), "yyyy-MM-dd"))
    shift = F.when(seconds < DEMAND.open_seconds, seconds + DAY_SECONDS).otherwise(seconds)
    return F.timestamp_add("SECOND", shift, base)
