"""Dashboard filters as Column predicates over scored readings.

Filters never refit or rescore; they apply to the stored scores.  Bounds are
literals, so Catalyst folds them and pushes the timestamp range and the other
comparisons into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.timing import local_literal


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def in_period(start: dt.date | str | None, end: dt.date | str | None, ts: str = "ts") -> Column:
    """Whole days from `start` to `end`, both included: start 00:00 <= ts < (end + 1 day) 00:00.

    If either bound is missing the whole range is kept.
    """
    if start is None or end is None:
        return F.lit(True)
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    return (F.col(ts) >= local_literal(lo)) & (F.col(ts) < local_literal(hi))


def in_labels(labels: Iterable[str], col: str = "label") -> Column:
    """Class membership; an empty list matches nothing."""
    values = list(labels)
    return F.col(col).isin(values) if values else F.lit(False)


def in_months(months: Iterable[int], col: str = "month") -> Column:
    """Month of year in the set, whatever the year; an empty set matches nothing."""
    values = sorted({int(m) for m in months})
    return F.col(col).isin(values) if values else F.lit(False)


def in_hours(lo: int, hi: int, col: str = "hour") -> Column:
    """lo <= hour <= hi, without wrapping past midnight (lo > hi matches nothing)."""
    return (F.col(col) >= F.lit(int(lo))) & (F.col(col) <= F.lit(int(hi)))


def score_at_least(x: float, col: str = "anomaly_score") -> Column:
    return F.col(col) >= F.lit(float(x))


def filter_readings(
    df: DataFrame,
    period: tuple[dt.date | str | None, dt.date | str | None] | None = None,
    labels: Sequence[str] | None = None,
    months: Iterable[int] | None = None,
    hours: tuple[int, int] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """All dashboard filters combined with AND; a filter given as None keeps everything."""
    cond = F.lit(True)
    if period is not None:
        cond = cond & in_period(*period)
    if labels is not None:
        cond = cond & in_labels(labels)
    if months is not None:
        cond = cond & in_months(months)
    if hours is not None:
        cond = cond & in_hours(*hours)
    if min_score is not None:
        cond = cond & score_at_least(min_score)
    return df.where(cond)


def anomalies_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_anomaly") == 1)
