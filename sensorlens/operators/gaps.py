"""Fill missing sensor values from the nearest reading in time at the same station."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.timing import local_literal, micros_between
from sensorlens.schema import LINE_KEY, SENSORS

EPOCH = dt.datetime(1970, 1, 1)
MAX_HOURS = 6
HOUR = 3_600_000_000
#: Hours of a station that are filled together, which bounds the readings that a task holds at once.
PERIOD_HOURS = 30 * 24


def _nearest(times: np.ndarray, at: np.ndarray, values: np.ndarray, missing: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, their values): missing values that have a value at most `limit` away. Row i is of time `times[at[i]]`."""
    counts = np.bincount(at[~missing], minlength=len(times))
    known, rows = np.flatnonzero(counts), np.flatnonzero(missing)
    if not len(known) or not len(rows):
        return rows[:0], values[:0]
    means = np.bincount(at[~missing], values[~missing], minlength=len(times))[known] / counts[known]
    before, after = known.searchsorted(at[rows], "right") - 1, known.searchsorted(at[rows])
    own, far = times[at[rows]], limit + 1
    back = np.where(before >= 0, own - times[known[before]], far)
    ahead = np.where(after < len(known), times[known[np.minimum(after, len(known) - 1)]] - own, far)
    near = np.minimum(back, ahead) <= limit
    return rows[near], means[np.where(back <= ahead, before, after)[near]]


def fill_from_station(readings: DataFrame, sensors: Sequence[str] = SENSORS, max_hours: float = MAX_HOURS) -> DataFrame:
    """(key, station_id, ts, sensors, n_filled): missing values taken from the station's nearest time.

    A station's value at a time is the mean over its units that measured then. The nearest time at
    most `max_hours` away counts, the earlier of two equally near ones. Measured values stay, and
    filled ones never fill others.

    Readings move once, to the others of their station and period. Those within `max_hours` of another
    period go there too, as its neighbours.
    """
    limit = int(max_hours * HOUR)
    period = max(PERIOD_HOURS * HOUR, 8 * limit)
    columns = [*LINE_KEY, "station_id", "ts"]

    def fill(table: pa.Table) -> pa.Table:
        times, at = np.unique(table["_at"].to_numpy(), return_inverse=True)
        n_filled = np.zeros(len(at), np.int32)
        filled = {}
        for s in sensors:
            missing = table[s].is_null().to_numpy()
            values = table[s].to_numpy().copy()
            rows, found = _nearest(times, at, values, missing, limit)
            values[rows], missing[rows] = found, False
            n_filled[rows] += 1
            filled[s] = pa.array(values, mask=missing)
        out = pa.table({**{c: table[c] for c in columns}, **filled, "n_filled": n_filled})
        return out.filter(table["_own"])

    at = micros_between(local_literal(EPOCH), "ts")
    first, own, last = (F.floor((F.col("_at") + shift) / period) for shift in (-limit, 0, limit))
    values = [F.col(s).cast("double").alias(s) for s in sensors]
    placed = readings.where(F.col("ts").isNotNull()).select(*columns, *values, at.alias("_at"))
    placed = placed.select("*", own.alias("_home"), F.explode(F.sequence(first, last)).alias("_period"))
    placed = placed.withColumn("_own", F.col("_home") == F.col("_period")).drop("_home")
    schema = placed.select(*columns, *sensors, F.lit(0).alias("n_filled")).schema
    return placed.groupBy("station_id", "_period").applyInArrow(fill, schema)
