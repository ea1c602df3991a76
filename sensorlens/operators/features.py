"""Model preprocessing: median imputation, standardisation and principal axes.

Fitting returns small Python values (one number per feature, a d x d matrix);
applying them is a projection of built-in column expressions, so scoring
needs no shuffle and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.quantiles import exact_quantiles
from sensorlens.schema import SENSORS


def require_columns(df: DataFrame, cols: Sequence[str], what: str = "model feature") -> None:
    """Fail, naming them, when columns the model needs are absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what}{'s' if len(missing) > 1 else ''} absent from the readings: {', '.join(missing)}")


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "variable") -> DataFrame:
    """Unpivot `cols` into (keep..., variable, value) rows, keeping nulls."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keep), list(cols), name, "value"
    )


def fit_medians(df: DataFrame, cols: Sequence[str] = SENSORS) -> DataFrame:
    """Median of each feature's non-null values (mean of the middle two for an even count).

    Returns feature, position, n_values, median.  A feature with no values fails, naming it.
    """
    require_columns(df, cols)
    long = long_values(df, cols)
    med = exact_quantiles(long, "value", [0.5], by=["variable"], names=["median"]).collect()
    found = {r["variable"]: (r["n"], r["median"]) for r in med}
    empty = [c for c in cols if c not in found]
    if empty:
        raise ValueError(f"feature{'s' if len(empty) > 1 else ''} without values: {', '.join(empty)}")
    rows = [(c, i, int(found[c][0]), float(found[c][1])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "feature string, position int, n_values bigint, median double")


def imputed(cols: Sequence[str], medians: Sequence[float]) -> list[Column]:
    """Each feature with nulls replaced by its median."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(float(m))).alias(c) for c, m in zip(cols, medians)]


def impute(df: DataFrame, cols: Sequence[str], medians: Sequence[float], keep: Sequence[str] = ()) -> DataFrame:
    require_columns(df, cols)
    return df.select(*keep, *imputed(cols, medians))


def fit_scaler(df: DataFrame, cols: Sequence[str], medians: Sequence[float]) -> list[tuple[float, float]]:
    """Mean and population standard deviation of each imputed feature; a deviation of 0 becomes 1."""
    require_columns(df, cols)
    x = df.select(*imputed(cols, medians))
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = x.agg(*aggs).collect()[0]
    out = []
    for c in cols:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        if mean is None:
            raise ValueError("cannot fit a scaler on an empty table")
        out.append((float(mean), 1.0 if not sd else float(sd)))
    return out


def z_columns(
    cols: Sequence[str], medians: Sequence[float], means: Sequence[float], scales: Sequence[float], prefix: str = "z_"
) -> list[Column]:
    """z = (x or its median - mean) / scale, one column per feature."""
    return [
        ((F.coalesce(F.col(c).cast("double"), F.lit(float(m))) - F.lit(float(mu))) / F.lit(float(s))).alias(f"{prefix}{c}")
        for c, m, mu, s in zip(cols, medians, means, scales)
    ]


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    medians: Sequence[float],
    means: Sequence[float],
    scales: Sequence[float],
    keep: Sequence[str] = (),
    prefix: str = "z_",
) -> DataFrame:
    require_columns(df, cols)
    return df.select(*keep, *z_columns(cols, medians, means, scales, prefix))


def fit_pca(df: DataFrame, zcols: Sequence[str], k: int = 2) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Principal axes of the columns `zcols`: (column means, axes k x d, variance ratios k).

    One aggregate returns the d means and d (d + 1) / 2 co-moments; the d x d
    eigenproblem is solved on the driver.  Each axis's sign makes its largest
    absolute loading positive.
    """
    d = len(zcols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    # One (pair, x, y) row per unordered pair keeps the aggregate small in generated code.
    expanded = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(zcols[i]).alias("x"), F.col(zcols[j]).alias("y")) for i, j in pairs]))
    )
    stats = expanded.groupBy("i", "j").agg(F.avg("x").alias("m"), F.covar_pop("x", "y").alias("c")).collect()
    means = [0.0] * d
    cov = np.zeros((d, d))
    for r in stats:
        i, j = r["i"], r["j"]
        cov[i, j] = cov[j, i] = float(r["c"])
        if i == j:
            means[i] = float(r["m"])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    axes = vecs[:, :k].T.copy()
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1.0
    ratios = vals[:k] / total if total > 0 else np.zeros(k)
    return means, axes, ratios


def projection_columns(
    zcols: Sequence[str], pca_means: Sequence[float], loadings: Sequence[Sequence[float]], k: int = 2
) -> list[Column]:
    """pca_j = sum over features p of (z_p - pca_mean_p) * loading_p[j], summed in feature order."""
    out = []
    for j in range(k):
        acc = None
        for zc, m, load in zip(zcols, pca_means, loadings):
            term = (F.col(zc) - F.lit(float(m))) * F.lit(float(load[j]))
            acc = term if acc is None else acc + term
        out.append(acc.alias(f"pca_{j + 1}"))
    return out
