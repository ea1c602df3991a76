"""The anomaly detector: impute, standardise, isolation score, label and project.

`detect_anomalies` is one narrow stage over the readings: built-in
expressions for imputation, z-scores and the principal-axis projection, and
one Arrow-batched pandas UDF that walks the forest.  The forest is evaluated
once per row; the flag and label derive from that single score.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.features import (
    fit_medians,
    fit_pca,
    fit_scaler,
    projection_columns,
    require_columns,
    z_columns,
)
from sensorlens.operators.forest import grow_forest, mean_path_column, raw_score_column
from sensorlens.operators.quantiles import exact_quantiles
from sensorlens.schema import ANOMALOUS, NORMAL, SENSORS
from sensorlens.session import new_run_dir
from sensorlens.sources.model_store import DetectorModel, Forest


def _zcols(model: DetectorModel) -> list[str]:
    return [f"z_{f}" for f in model.features]


def with_z(df: DataFrame, model: DetectorModel) -> DataFrame:
    """Add z_<feature> for every model feature (nulls take the stored median)."""
    require_columns(df, model.features)
    return df.select("*", *z_columns(model.features, model.medians, model.means, model.scales))


def isolation_scores(df: DataFrame, model: DetectorModel) -> DataFrame:
    """Add `mean_path` (mean path length over the trees) and `raw_score` to each row."""
    z = with_z(df, model)
    mp = z.withColumn("mean_path", mean_path_column(df.sparkSession, model.forest, _zcols(model)))
    return mp.withColumn("raw_score", raw_score_column("mean_path", model.psi)).drop(*_zcols(model))


def label_columns(score: Column | str = "anomaly_score") -> dict[str, Column]:
    """is_anomaly is 1 when the score is strictly above 0; label names the class."""
    s = F.col(score) if isinstance(score, str) else score
    flag = F.when(s > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return {"is_anomaly": flag, "label": F.when(flag == 1, F.lit(ANOMALOUS)).otherwise(F.lit(NORMAL))}


def label_anomalies(df: DataFrame, score: str = "anomaly_score") -> DataFrame:
    return df.withColumns(label_columns(score))


def detect_anomalies(df: DataFrame, model: DetectorModel, keep_z: bool = False, keep_raw: bool = False) -> DataFrame:
    """Score every row: adds is_anomaly, label, anomaly_score, pca_1 and pca_2.

    anomaly_score is the raw isolation score minus the model's threshold, so a
    row is anomalous when its score is above 0.  Fails, naming them, when model
    features are absent from the input.
    """
    zc = _zcols(model)
    z = with_z(df, model)
    z = z.withColumn("mean_path", mean_path_column(df.sparkSession, model.forest, zc))
    z = z.withColumn("raw_score", raw_score_column("mean_path", model.psi))
    score = (F.col("raw_score") - F.lit(model.threshold)).alias("anomaly_score")
    z = z.select("*", score, *projection_columns(zc, model.pca_means, model.loadings))
    labels = label_columns("anomaly_score")
    extra = (zc if keep_z else []) + (["mean_path", "raw_score"] if keep_raw else [])
    return z.select(
        *df.columns, labels["is_anomaly"].alias("is_anomaly"), labels["label"].alias("label"), "anomaly_score", "pca_1", "pca_2", *extra
    )


def fit_detector(
    clean: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str] = SENSORS,
    n_estimators: int = 100,
    max_samples: int = 256,
    contamination: float = 0.03,
    seed: int = 42,
    model_id: str | None = None,
) -> DetectorModel:
    """Fit the whole detector on clean readings.

    Medians, then mean and population deviation of the imputed features, then
    an isolation forest on standardised rows, the contamination quantile of the
    raw scores of all rows as threshold, and two principal axes.  Pass a
    materialised table: each step reads it once.
    """
    features = list(features)
    require_columns(clean, features)
    med_rows = fit_medians(clean, features).orderBy("position").collect()
    medians = [float(r["median"]) for r in med_rows]
    scaler = fit_scaler(clean, features, medians)
    means = [m for m, _ in scaler]
    scales = [s for _, s in scaler]
    z = clean.select(*key_cols, *z_columns(features, medians, means, scales))
    zc = [f"z_{f}" for f in features]
    nodes = grow_forest(z, zc, key_cols, n_estimators, max_samples, seed).collect()
    forest = Forest.from_rows(
        [r["tree_id"] for r in nodes], [r["node_id"] for r in nodes], [r["feature"] for r in nodes],
        [r["cut"] for r in nodes], [r["size"] for r in nodes],
    )
    psi = max(r["size"] for r in nodes)
    pca_means, axes, ratios = fit_pca(z, zc)
    draft = DetectorModel(
        model_id=model_id or f"iforest-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}",
        features=tuple(features),
        medians=tuple(medians),
        means=tuple(means),
        scales=tuple(scales),
        pca_means=tuple(pca_means),
        loadings=tuple(tuple(float(axes[k][p]) for k in range(axes.shape[0])) for p in range(len(features))),
        forest=forest,
        n_estimators=n_estimators,
        max_samples=max_samples,
        psi=psi,
        contamination=contamination,
        random_state=seed,
        threshold=0.0,
        explained_variance=tuple(float(r) for r in ratios),
        trained_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0),
    )
    # Written once, as the quantile reads the scores several times and each reading costs a walk of the forest.
    path = new_run_dir(clean.sparkSession, "raw_scores")
    isolation_scores(clean.select(*key_cols, *features), draft).select("raw_score").write.parquet(path)
    raw = clean.sparkSession.read.parquet(path)
    q = exact_quantiles(raw, "raw_score", [1.0 - contamination]).collect()[0]["q0"]
    return dataclasses.replace(draft, threshold=float(q))
