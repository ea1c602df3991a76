"""Days on which a sensor unit began to drift: lasting shifts against the rest of the network.

A unit's daily mean anomaly score is compared with the median unit of the same day, so weather
and pollution, which all units see, cancel out. The series is then cut into segments of steady
level by dynamic programming: the best segmentation up to each day builds on those of earlier days.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 7
#: Cost of a boundary, in multiples of the series' own noise times ln(days).
PENALTY = 3.0


def change_points(values: np.ndarray, min_size: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """Where the later segments begin, in the split with the least squared error plus boundary costs.

    Of equally good splits the one with the fewest segments counts.
    """
    n = len(values)
    if n < 2 * min_size:
        return []
    cost = penalty * float(np.mean(np.diff(values) ** 2)) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    tie = 1e-12 * (1e-300 + squares[-1])
    best, segments, previous = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0] = -cost
    for end in range(min_size, n + 1):
        starts = np.arange(end - min_size + 1)
        errors = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + cost + np.maximum(errors, 0)
        good = starts[totals <= totals.min() + tie]
        previous[end] = good[np.argmin(segments[good])]
        best[end], segments[end] = totals[previous[end]], segments[previous[end]] + 1
    found, end = [], previous[n]
    while end > 0:
        found.append(int(end))
        end = previous[end]
    return found[::-1]


def daily_offsets(scored: DataFrame) -> DataFrame:
    """(unit_id, day, value): a unit's mean anomaly score of a day minus the median of all units that day."""
    means = scored.groupBy("unit_id", F.to_date("ts").alias("day")).agg(F.avg("anomaly_score").alias("mean"))
    # the median holds one value per unit
    network = means.groupBy(F.col("day").alias("network_day")).agg(F.median("mean").alias("usual"))
    return means.join(network, F.col("day") == F.col("network_day")).select("unit_id", "day", (F.col("mean") - F.col("usual")).alias("value"))


def drift_onsets(scored: DataFrame, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """(unit_id, onset_day, mean_before, mean_after, shift) for each lasting shift of a unit; none for steady units."""

    def onsets(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values = series["value"].to_numpy()
        found = change_points(values, min_days, penalty)
        means = [part.mean() for part in np.split(values, found)]
        return pd.DataFrame(
            {
                "unit_id": series["unit_id"].iloc[: len(found)].to_numpy(),
                "onset_day": series["day"].to_numpy()[found],
                "mean_before": means[:-1],
                "mean_after": means[1:],
                "shift": np.diff(means),
            }
        )

    schema = "unit_id long, onset_day date, mean_before double, mean_after double, shift double"
    return daily_offsets(scored).groupBy("unit_id").applyInPandas(onsets, schema)  # one row per day of a unit
