"""How well the detector separates normal from anomalous readings.

Davies-Bouldin runs on all rows as two aggregates (centroids, then mean
distance to the own centroid).  Silhouette is quadratic, so it runs on a
repeatable sample of at most `n` rows: the sample is broadcast (its size is
bounded by `n`) and each task scores its share of sample rows against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.sampling import uniform_hash

# Sample rows whose distances to the whole sample a task holds at once.
BLOCK_ROWS = 64


def seeded_sample(df: DataFrame, n: int = 2000, seed: int = 42, key_cols: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement, the same on any layout.

    Rows are ranked by a hash of the seed and their key, and the n smallest are
    kept: a per-task top-n and a merge, with no full sort.
    """
    keys = list(key_cols)
    return df.orderBy(uniform_hash(seed, *keys), *keys).limit(n)


def silhouette(
    df: DataFrame,
    zcols: Sequence[str],
    label: str = "is_anomaly",
    n: int = 2000,
    seed: int = 42,
    key_cols: Sequence[str] = ("source_file", "line_no"),
) -> tuple[int, float | None]:
    """(sample size, mean silhouette) with plain Euclidean distance; None with one class."""
    zcols = list(zcols)
    sample = seeded_sample(df.select(*key_cols, label, *zcols), n, seed, key_cols)
    rows = sample.select(label, *zcols).collect()
    m = len(rows)
    if m == 0:
        return 0, None
    y = np.array([r[0] for r in rows])
    X = np.array([[float(v) for v in r[1:]] for r in rows])
    classes = np.unique(y)
    if len(classes) < 2:
        return m, None
    spark = df.sparkSession
    payload = spark.sparkContext.broadcast((X, y))
    indexed = spark.createDataFrame([(i,) for i in range(m)], "i int").repartition(max(1, m // 250))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        Xa, ya = payload.value
        labels = np.unique(ya)
        blocks = (b["i"].to_numpy()[at : at + BLOCK_ROWS] for b in batches for at in range(0, len(b), BLOCK_ROWS))
        for i in blocks:
            d = np.sqrt(((Xa[i][:, None, :] - Xa[None, :, :]) ** 2).sum(axis=2))
            own = ya[i]
            s = np.zeros(len(i))
            for k, lab in enumerate(own):
                same = ya == lab
                n_same = int(same.sum())
                if n_same <= 1:
                    continue
                a = d[k, same].sum() / (n_same - 1)
                b_val = min(d[k, ya == other].mean() for other in labels if other != lab)
                den = max(a, b_val)
                s[k] = 0.0 if den == 0 else (b_val - a) / den
            yield pd.DataFrame({"s": s})

    value = indexed.mapInPandas(score, "s double").agg(F.avg("s")).collect()[0][0]
    return m, float(value)


def davies_bouldin(df: DataFrame, zcols: Sequence[str], label: str = "is_anomaly") -> tuple[dict, float | None]:
    """(rows per class, Davies-Bouldin index) on all rows; None with fewer than two classes."""
    zcols = list(zcols)
    cent_rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in zcols]).collect()
    counts = {r[label]: int(r["_n"]) for r in cent_rows}
    if len(cent_rows) < 2:
        return counts, None
    cents = {r[label]: np.array([float(r[c]) for c in zcols]) for r in cent_rows}
    # Distance of each row to its own centroid; centroids enter as literals (one per class).
    sq = None
    for k, c in enumerate(zcols):
        center = None
        for lab, vec in cents.items():
            center = (F.when(F.col(label) == F.lit(lab), F.lit(float(vec[k])))) if center is None else center.when(F.col(label) == F.lit(lab), F.lit(float(vec[k])))
        term = (F.col(c) - center) * (F.col(c) - center)
        sq = term if sq is None else sq + term
    spread = {r[label]: float(r["s"]) for r in df.groupBy(label).agg(F.avg(F.sqrt(sq)).alias("s")).collect()}
    labs = sorted(cents)
    scores = []
    for i in labs:
        worst = 0.0
        for j in labs:
            if i == j:
                continue
            dist = float(np.sqrt(((cents[i] - cents[j]) ** 2).sum()))
            val = 0.0 if dist == 0 else (spread[i] + spread[j]) / dist
            worst = max(worst, val)
        scores.append(worst)
    return counts, float(np.mean(scores))


def metric_row(spark, values: dict, schema: str) -> DataFrame:
    """A one-row DataFrame from named scalars (None and NaN become null)."""
    clean = {k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in values.items()}
    return spark.createDataFrame([tuple(clean.values())], schema)
