"""Calibrate metal-oxide sensors against the reference analysers of the same unit.

Every month a least-squares fit predicts each analyser from its metal-oxide response,
temperature and humidity over three months. Readings are only summed once, per month, as
products of these values: sums of several months add up, and coefficients and errors follow
from them, also the error over the next month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Metal-oxide response that belongs to each reference analyser.
RESPONSES = {"co": "pt08_s1_co", "c6h6": "pt08_s2_nmhc", "nox": "pt08_s3_nox", "no2": "pt08_s4_no2"}
MONTHS = 3
MIN_ROWS = 30
#: Typical response, temperature and humidity. Sums are taken from there, so that they lose no digits.
CENTRE = np.array([1000.0, 20.0, 50.0, 0.0])
#: Share of its own size below which the spread of a value, or of a combination, counts as none.
NO_SPREAD = 1e-10

SCHEMA = (
    "unit_id long, analyser string, month_start date, n_rows long, intercept double, b_response double, b_t double, "
    "b_rh double, rmse double, next_rmse double"
)


def fit_from_sums(sums: np.ndarray) -> np.ndarray | None:
    """(intercept, b_response, b_t, b_rh) in centred values, or None if the best fit is not unique.

    `sums` is the 5 x 5 matrix of summed products of (1, response, t, rh, analyser).
    """
    n = sums[0, 0]
    means, seconds = sums[0, 1:] / n, sums[1:, 1:] / n
    spread = seconds - np.outer(means, means)
    own = np.diag(spread)[:3]
    if (own <= NO_SPREAD * np.diag(seconds)[:3]).any():
        return None
    scale = np.sqrt(own)
    correlation = spread[:3, :3] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < NO_SPREAD:
        return None
    slopes = np.linalg.solve(correlation, spread[:3, 3] / scale) / scale
    return np.append(means[3] - slopes @ means[:3], slopes)


def error_from_sums(sums: np.ndarray, fit: np.ndarray) -> float:
    """Root of the mean squared error of a fit over the readings behind `sums`."""
    n = sums[0, 0]
    means, weights = sums[0, 1:] / n, np.append(-fit[1:], 1.0)
    spread = sums[1:, 1:] / n - np.outer(means, means)
    return float(np.sqrt(max(weights @ spread @ weights, 0.0) + (weights @ means - fit[0]) ** 2))


def _fit_months(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for unit, analyser, month, sums, later in batch.itertuples(index=False):
            matrices = []
            for products in (sums, later):
                matrix = np.zeros((5, 5))
                matrix[np.triu_indices(5)] = products
                matrices.append(np.triu(matrix, 1).T + matrix)
            fit, errors = fit_from_sums(matrices[0]), (None, None)
            shown = (None,) * 4
            if fit is not None:
                errors = (error_from_sums(m, fit) if m[0, 0] else None for m in matrices)
                shown = (fit[0] - fit[1:] @ CENTRE[:3], *fit[1:])
            start = dt.date(month // 12, month % 12 + 1, 1)
            rows.append((unit, analyser, start, int(matrices[0][0, 0]), *shown, *errors))
        yield pd.DataFrame(rows, columns=[part.split()[0] for part in SCHEMA.split(", ")])


def calibrate(readings: DataFrame, responses: Mapping[str, str] = RESPONSES, months: int = MONTHS, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per unit, analyser and month with a usable reading: the fit over `months` months and its errors.

    A reading is usable if analyser, response, t and rh are all present. Months with fewer than
    `min_rows` usable readings in their period are left out. next_rmse is the error over the
    following month, null without readings there.
    """
    pairs = [F.struct(F.lit(a).alias("analyser"), F.col(a).alias("y"), F.col(r).cast("double").alias("x")) for a, r in responses.items()]
    usable = readings.select("unit_id", "ts", "t", "rh", F.inline(F.array(*pairs))).dropna(subset=["x", "t", "rh", "y"])
    values = [F.lit(1.0), *[F.col(c) - float(centre) for c, centre in zip(("x", "t", "rh", "y"), CENTRE)]]
    products = [values[i] * values[j] for i, j in zip(*np.triu_indices(5))]
    month = (F.year("ts") * 12 + F.month("ts") - 1).cast("int")
    monthly = usable.groupBy("unit_id", "analyser", month.alias("month")).agg(*[F.sum(p).alias(f"p{i}") for i, p in enumerate(products)])

    # a month's sums count for itself, for the fits of the next months, and as the month after the one before
    role = F.explode(F.sequence(F.lit(-1), F.lit(months - 1)))
    placed = monthly.select("*", role.alias("role")).withColumn("month", F.col("month") + F.col("role"))

    def total(wanted: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(wanted, F.col(f"p{i}"))), F.lit(0.0)) for i in range(len(products))])

    periods = placed.groupBy("unit_id", "analyser", "month").agg(
        total(F.col("role") >= 0).alias("sums"), total(F.col("role") < 0).alias("later"), F.bool_or(F.col("role") == 0).alias("own")
    )
    wanted = periods.where(F.col("own") & (F.col("sums")[0] >= min_rows)).drop("own")
    return wanted.mapInPandas(_fit_months, SCHEMA)
