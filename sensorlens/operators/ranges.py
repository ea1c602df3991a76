"""The normal range of each sensor of a unit by season and hour of day."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.schema import SENSORS

#: Half-width of a range in robust standard deviations, and what turns a median deviation into one.
WIDTH = 3.0
NORMAL_MAD = 1.4826

SCHEMA = (
    "unit_id long, variable string, month int, hour int, n_values long, expected double, low double, high double, "
    "n_own long, n_outside long"
)


def _medians(rows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the first `n` values of each sorted row; the rest is padding."""
    low, high = (np.take_along_axis(rows, np.maximum(i, 0)[:, None], axis=1)[:, 0] for i in ((n - 1) // 2, n // 2))
    return (low + high) / 2


def _by_hour(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Values in order of their hour as one row for each hour, filled up with NaN."""
    rows = np.full((len(counts), counts.max(initial=1)), np.nan)
    rows[np.arange(rows.shape[1]) < counts[:, None]] = values
    return rows


def _ranges(cells: np.ndarray, values: np.ndarray, width: float) -> np.ndarray:
    """Ranges of one sensor of one unit, one per row. Cells, which ascend, are months x hours; both wrap around."""
    counts = np.bincount(cells, minlength=288).reshape(12, 24)
    ends = np.append(0, np.cumsum(counts.sum(axis=1)))
    own = [_by_hour(values[ends[m] : ends[m + 1]], counts[m]) for m in range(12)]
    found = []
    # the hours of a month together, as each call costs more than the few values of an hour
    for month in np.flatnonzero(counts.any(axis=1)):
        season = [(month + i) % 12 for i in (-1, 0, 1)]
        hours = np.hstack([own[m] for m in season])
        near = np.sort(np.hstack([np.roll(hours, i, axis=0) for i in (-1, 0, 1)]), axis=1)
        n = counts[season].sum(axis=0)
        n = np.roll(n, -1) + n + np.roll(n, 1)
        expected = _medians(near, n)
        reach = width * NORMAL_MAD * _medians(np.sort(np.abs(near - expected[:, None]), axis=1), n)
        low, high = expected - reach, expected + reach
        outside = ((own[month] < low[:, None]) | (own[month] > high[:, None])).sum(axis=1)
        rows = [np.full(24, month + 1), np.arange(24), n, expected, low, high, counts[month], outside]
        found.append(np.column_stack(rows)[counts[month] > 0])
    return np.vstack(found)


def unit_normal_ranges(readings: DataFrame, sensors: Sequence[str] = SENSORS, width: float = WIDTH) -> DataFrame:
    """One row per unit, sensor, month of year and hour with a value: its normal range and what lies outside.

    A range rests on the same and the adjacent months and hours: their median, plus and minus
    `width` robust standard deviations. Each unit is one group, which holds one reading per hour of
    service.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def of_unit(readings: pd.DataFrame) -> pd.DataFrame:
        cells = (readings["month"].to_numpy() - 1) * 24 + readings["hour"].to_numpy()
        order = np.argsort(cells, kind="stable")
        cells, found = cells[order], {}
        for sensor in sensors:
            values = readings[sensor].to_numpy(dtype=np.float64)[order]
            known = ~np.isnan(values)
            if known.any():
                found[sensor] = _ranges(cells[known], values[known], width)
        if not found:
            return pd.DataFrame(columns=names)
        rows = pd.DataFrame(np.vstack(list(found.values())), columns=names[2:])
        variable = np.repeat(list(found), [len(r) for r in found.values()])
        return rows.assign(unit_id=readings["unit_id"].iloc[0], variable=variable)[names]

    wanted = readings.select("unit_id", "month", "hour", *[F.col(s).cast("double").alias(s) for s in sensors])
    return wanted.where(F.coalesce(*sensors).isNotNull()).groupBy("unit_id").applyInPandas(of_unit, SCHEMA)
