"""Estimate a sensor that is mostly missing from the other sensors of the same reading.

A ridge regression on standardised values and their squares is fitted where the sensor was
measured. Readings are dealt out in folds by a hash of their key, and each fold is estimated from
the others, so an estimate never rests on the reading's own value. Each task only adds up one
small matrix per fold; the fits of all folds come from sums of these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.sampling import uniform_hash
from sensorlens.schema import LINE_KEY

FOLDS = 5
RIDGE = 1e-6
#: Standardised values beyond this count as this much, so that faults do not decide the fit.
CLIP = 3.0


def _basis(values: np.ndarray, means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """1, standardised values and their squares; missing values count as average."""
    z = np.clip(np.nan_to_num((values - means) / scales), -CLIP, CLIP)
    return np.hstack([np.ones((len(z), 1)), z, z**2])


def _fold_weights(sums: np.ndarray) -> np.ndarray:
    """Regression weights of each fold, from the other folds' sums of products; the target comes last."""
    weights = []
    for fold in range(len(sums)):
        others = sums.sum(axis=0) - sums[fold]
        ridge = RIDGE * (others[0, 0] + 1) * np.eye(len(others) - 1)
        ridge[0, 0] = 0.0 if others[0, 0] else 1.0
        weights.append(np.linalg.solve(others[:-1, :-1] + ridge, others[:-1, -1]))
    return np.array(weights)


def estimate_sensor(readings: DataFrame, target: str, evidence: Sequence[str], key_cols: Sequence[str] = LINE_KEY, seed: int = 42) -> DataFrame:
    """Add `<target>_estimate`, never null, to every reading. Fails, naming it, with fewer than two measured values.

    `evidence` columns that are absent are left out; where all its values are missing, a reading gets the
    average. With so few measured values that all lie in one fold, each of its readings gets the mean of the others.
    """
    evidence = [c for c in evidence if c in readings.columns]
    if target not in readings.columns:
        raise ValueError(f"{target} is absent from the readings")
    stats = readings.agg(
        F.count(target).alias("n"), F.sum(target).alias("sum"),
        F.array(*[F.avg(c) for c in evidence]).alias("means"), F.array(*[F.stddev_pop(c) for c in evidence]).alias("scales"),
    ).first()
    n, total = stats["n"], float(stats["sum"] or 0)
    if n < 2:
        raise ValueError(f"{target} needs two measured values at least, found {n}")
    means, scales = (np.array([x or 0.0 for x in stats[c]], float) for c in ("means", "scales"))
    scales[scales == 0] = 1.0
    size = 2 * len(evidence) + 2
    placed = readings.withColumn("_fold", (uniform_hash(seed, *key_cols) * FOLDS).cast("int"))
    values = [F.col(c).cast("double").alias(c) for c in evidence]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            products = np.column_stack([_basis(batch[evidence].to_numpy(float), means, scales), batch["_target"]])
            for fold in range(FOLDS):
                own = products[batch["_fold"] == fold]
                sums[fold] += own.T @ own
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    measured = placed.where(F.col(target).isNotNull()).select("_fold", *values, F.col(target).cast("double").alias("_target"))
    added = measured.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(FOLDS * size * size)  # a fixed number of sums, whatever the number of readings
    sums[added["place"]] = added["value"]
    sums = sums.reshape(FOLDS, size, size)
    weights = _fold_weights(sums)

    @F.pandas_udf("double")
    def predict(fold: pd.Series, values: pd.DataFrame) -> pd.Series:
        return pd.Series((_basis(values.to_numpy(float), means, scales) * weights[fold.to_numpy()]).sum(axis=1))

    # the only fold with measured values, if there is just one
    alone = [fold for fold in range(FOLDS) if sums[fold, 0, 0] == n]
    others = (F.lit(total) - F.coalesce(F.col(target).cast("double"), F.lit(0.0))) / (F.lit(n) - F.col(target).isNotNull().cast("int"))
    estimate = predict("_fold", F.struct(*values))
    return placed.withColumn(f"{target}_estimate", F.when(F.col("_fold").isin(alone), others).otherwise(estimate)).drop("_fold")
