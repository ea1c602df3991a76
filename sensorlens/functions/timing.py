"""Arithmetic on local timestamps (timestamp_ntz) that never involves a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`, both local timestamps, counted on the wall clock."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def local_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime (or date), built from its text so no zone applies."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
