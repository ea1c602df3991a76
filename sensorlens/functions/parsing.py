"""Parsing of landed logger text into numbers and timestamps.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.schema import MISSING_SENTINEL

# An optional minus sign, digits, and optionally one decimal comma or point with digits. Never steps back, to be fast.
NUMBER_PATTERN = r"^-?+[0-9]++(?:[.,][0-9]++)?+$"
# Day-first date: day and month of one or two digits, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}+/[0-9]{1,2}+/[0-9]{4}$"
# Time of day with either separator used throughout: H.mm.ss or H:mm:ss.
TIME_PATTERN = r"^[0-9]{1,2}+(?:\.[0-9]{2}\.|:[0-9]{2}:)[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(cell: Column | str) -> Column:
    """True when a text cell is null or holds only spaces."""
    c = _col(cell)
    return c.isNull() | (F.trim(c) == "")


def parse_number(cell: Column | str) -> Column:
    """Text with a decimal comma or point as a double; anything else is null."""
    t = F.trim(_col(cell))
    return F.when(t.rlike(NUMBER_PATTERN), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def sensor_number(cell: Column | str, sentinel: float = MISSING_SENTINEL) -> Column:
    """A sensor reading: parsed number, with the missing-value sentinel turned into null.

    Other negative values are real readings (cold days, faults) and stay.
    """
    return F.nullif(parse_number(cell), F.lit(float(sentinel)))


def _date_parts(cell: Column | str) -> tuple[Column, Column, Column, Column]:
    t = F.trim(_col(cell))
    ok = t.rlike(DATE_PATTERN)
    parts = F.split(t, "/")
    day = F.when(ok, parts.getItem(0).try_cast("int"))
    month = F.when(ok, parts.getItem(1).try_cast("int"))
    year = F.when(ok, parts.getItem(2).try_cast("int"))
    return ok, year, month, day


def _time_parts(cell: Column | str) -> tuple[Column, Column, Column, Column]:
    t = F.trim(_col(cell))
    ok = t.rlike(TIME_PATTERN)
    parts = F.split(F.translate(t, ".", ":"), ":")
    hour = F.when(ok, parts.getItem(0).try_cast("int"))
    minute = F.when(ok, parts.getItem(1).try_cast("int"))
    second = F.when(ok, parts.getItem(2).try_cast("int"))
    in_range = ok & (hour <= 23) & (minute <= 59) & (second <= 59)
    return in_range, hour, minute, second


def date_is_valid(cell: Column | str) -> Column:
    """True when the text is a real calendar date written d/M/yyyy."""
    ok, y, m, d = _date_parts(cell)
    return F.coalesce(ok & F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull(), F.lit(False))


def time_is_valid(cell: Column | str) -> Column:
    """True when the text is a time of day written H.mm.ss or H:mm:ss."""
    ok, _, _, _ = _time_parts(cell)
    return F.coalesce(ok, F.lit(False))


def landed_timestamp(date_cell: Column | str, time_cell: Column | str) -> Column:
    """Local timestamp (no zone) of a day-first date and a dotted or coloned time.

    Null when either part is missing or invalid.  The value is taken as written,
    so it never shifts for clock changes.
    """
    date, time = F.trim(_col(date_cell)), F.trim(_col(time_cell))
    # One cast of the rearranged text: taking the six numbers out one by one costs a match of the patterns for each.
    year = F.rtrim(F.substring_index(date, "/", -1), F.lit("\r\n"))  # the pattern allows a final line break
    month, day = F.substring_index(F.substring_index(date, "/", 2), "/", -1), F.substring_index(date, "/", 1)
    written = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.replace(time, F.lit("."), F.lit(":")))
    return F.when(date.rlike(DATE_PATTERN) & time.rlike(TIME_PATTERN), written.try_cast("timestamp_ntz"))
